"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.tables import written


def _hook(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    linked = edges.join(smallest, "a")
    if larger_only:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", F.col("low").alias("b")))
    return linked.where("a > b").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    Takes one row per link between two long ids and returns ``node`` and
    ``component``, one row per node that has a link to another one.  Each
    round only exchanges links; rounds grow with the logarithm of the
    longest chain.  Links to itself and links with a null end are ignored.
    """
    a, b = F.greatest(left, right), F.least(left, right)
    edges = links.where(F.col(left) != F.col(right)).select(a.alias("a"), b.alias("b")).distinct()
    edges = written(edges, "components")
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen[0] == 0 or seen == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b"), F.col("b")).distinct())
        state = seen
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = written(_hook(_hook(both, True), False), "components")
