"""How searches are watched, and how fresh the tweets are that they see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.operators.sequence import gap_runs, prior_max

SECOND = 1_000_000
# Stretches of the log, in microseconds, that one task looks at for one client or at all.
SESSION_BLOCK = 3600 * SECOND
VISIBILITY_BLOCK = 600 * SECOND


def search_sessions(requests: DataFrame, gap_seconds: int = 10) -> DataFrame:
    """Viewing sessions: the polls of one client with one body, with no pause of more than ``gap_seconds``.

    Null clients count as one client, and bodies are compared as they are,
    valid or not.  Gives ``started_at``, ``ended_at`` and ``polls``.
    """
    gap = gap_seconds * SECOND
    polls = requests.select("client", "body", F.unix_micros("received_at").alias("at"))
    runs = gap_runs(polls, ["client", "body"], "at", gap, max(SESSION_BLOCK, 2 * gap))
    return runs.select("client", "body", F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("ended_at"),
                       F.col("rows").alias("polls"))


def least_covering(values: DataFrame, group_col: str, value_col: str, shares: dict[str, float], coarse: int) -> DataFrame:
    """Per group and named share, the least value that at least this share of the values does not exceed.

    Exact for any number of values: the values are counted per ``coarse``
    range, the range that reaches the share is found, and only its different
    values are put in order.
    """
    counts = values.groupBy(group_col, value_col).agg(F.count("*").alias("n")).withColumn("_range", F.floor(F.col(value_col) / coarse))
    total = Window.partitionBy(group_col)
    up_to = Window.partitionBy(group_col).orderBy("_range")
    ranges = counts.groupBy(group_col, "_range").agg(F.sum("n").alias("n")).select(
        group_col, "_range", (F.sum("n").over(up_to) - F.col("n")).alias("_before"), F.col("n").alias("_here"), F.sum("n").over(total).alias("_total"))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(share).alias("share")) for name, share in shares.items()]))
    hit = ranges.select("*", wanted.alias("_wanted")).withColumn("_rank", F.ceil(F.col("_wanted.share") * F.col("_total"))).where(
        "_before < _rank AND _rank <= _before + _here")
    within = Window.partitionBy(group_col, "_wanted.name").orderBy(value_col)
    found = counts.join(hit, [group_col, "_range"]).withColumn("_reached", F.col("_before") + F.sum("n").over(within)).where("_reached >= _rank")
    return found.groupBy(group_col).agg(*[F.min(F.when(F.col("_wanted.name") == name, F.col(value_col))).alias(name) for name in shares])


def search_latency(requests: DataFrame, writes: DataFrame) -> DataFrame:
    """Per search kind, how old the newest tweet was that a request could see.

    ``requests`` has ``kind`` and ``received_at``, ``writes`` when each tweet
    arrived (``arrived_at``) and became visible (``stored_at``).  Both are
    put on one time line; the newest arrival so far is carried along it in
    blocks, so no request is compared with more than its own block.  A write
    visible at the instant of a request counts.
    """

    def at(time: str, place: int) -> Column:
        return F.unix_micros(time) * 2 + place

    line = writes.select(F.lit(None).cast("string").alias("kind"), at("stored_at", 0).alias("at"), F.unix_micros("arrived_at").alias("arrived")).unionByName(
        requests.select("kind", at("received_at", 1).alias("at"), F.lit(None).cast("bigint").alias("arrived")))
    seen = prior_max(line, [], "at", "arrived", "newest", VISIBILITY_BLOCK * 2).where(F.col("kind").isNotNull())
    ages = seen.select("kind", ((F.col("at") - 1) / 2 - F.col("newest")).cast("bigint").alias("age"))
    shown = least_covering(ages.where(F.col("age").isNotNull()), "kind", "age", {"median_age": 0.5, "p95_age": 0.95}, SECOND)
    per_kind = ages.groupBy("kind").agg(F.count("*").alias("requests"), F.count_if(F.col("age").isNull()).alias("blind"), F.max("age").alias("max_age"))
    seconds = [(F.col(c) / SECOND).alias(c) for c in ("median_age", "p95_age", "max_age")]
    return per_kind.join(shown, "kind", "left").select("kind", "requests", "blind", *seconds)
