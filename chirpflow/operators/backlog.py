"""How many messages of a topic were waiting to be stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ingest_backlog(writes: DataFrame, block: str = "minute") -> DataFrame:
    """Messages that arrived, were stored and waited, per topic partition and UTC hour.

    ``writes`` has one row per write: partition, offset, arrived_at and
    stored_at.  A message counts once, from its first arrival to its first
    write, and waits from the former until just before the latter.  ``peak``
    is the greatest number that waited at one instant of the hour, those left
    over from earlier hours included.  Hours in which nothing arrives or is
    stored have no row.

    The number waiting is a running sum over a whole partition.  It is cut
    into blocks of time: each block is summed on its own, and only one row
    per block is carried on, so a busy partition is spread over many tasks.
    """
    messages = writes.groupBy("partition", "offset").agg(F.min("arrived_at").alias("arrived_at"), F.min("stored_at").alias("stored_at"))
    waits = (F.col("stored_at") > F.col("arrived_at")).cast("int")
    steps = F.array(
        F.struct(F.col("arrived_at").alias("at"), F.lit(1).alias("arrived"), F.lit(0).alias("stored"), waits.alias("change")),
        F.struct(F.col("stored_at").alias("at"), F.lit(0).alias("arrived"), F.lit(1).alias("stored"), (-waits).alias("change")))
    sums = [F.sum(c).alias(c) for c in ("arrived", "stored", "change")]
    instants = messages.select("partition", F.inline(steps)).groupBy("partition", "at").agg(*sums).withColumn("block", F.date_trunc(block, "at"))

    inside = Window.partitionBy("partition", "block").orderBy("at")
    blocks = instants.withColumn("waiting", F.sum("change").over(inside)).groupBy("partition", "block").agg(
        *sums, F.max("waiting").alias("top"), F.min("at").alias("first"))
    earlier = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.withColumn("before", F.coalesce(F.sum("change").over(earlier), F.lit(0))).withColumn("hour", F.date_trunc("hour", "block"))
    # What was left over counts unless the first change falls on the very start of the hour.
    left_over = F.when(F.col("first") > F.col("hour"), F.col("before")).otherwise(0)
    return carried.groupBy("partition", "hour").agg(
        F.sum("arrived").alias("arrived"), F.sum("stored").alias("stored"),
        F.max(F.greatest(F.col("before") + F.col("top"), left_over)).alias("peak"))
