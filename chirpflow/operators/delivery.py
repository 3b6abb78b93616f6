"""Whether every message of a topic reached the store, and only once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.sequence import BLOCK, gap_runs, previous_row_value


def delivery_problems(writes: DataFrame, block: int = BLOCK) -> DataFrame:
    """Runs of offsets that were never stored or were stored more than once.

    ``writes`` has one row per write with the message's ``partition`` and
    ``offset``.  Offsets rise by one per message, so a jump between two
    stored ones is a run of missed messages.  One row per longest run of one
    problem: ``first_offset``, ``last_offset``, ``problem`` (missed or
    repeated), ``messages`` and ``extra_writes``.  Work is cut into blocks of
    offsets, so a busy partition is spread over many tasks.
    """
    counts = writes.groupBy("partition", "offset").agg((F.count("*") - 1).alias("extra_writes"))
    jumps = previous_row_value(counts, ["partition"], "offset", "offset", "_before", block)
    missed = jumps.where(F.col("offset") - F.col("_before.value") > 1).select(
        "partition", (F.col("_before.value") + 1).alias("first_offset"), (F.col("offset") - 1).alias("last_offset"),
        F.lit("missed").alias("problem"), (F.col("offset") - F.col("_before.value") - 1).alias("messages"), F.lit(0).cast("bigint").alias("extra_writes"))
    repeated = gap_runs(counts.where("extra_writes > 0"), ["partition"], "offset", 1, block, ["extra_writes"]).select(
        "partition", F.col("first").alias("first_offset"), F.col("last").alias("last_offset"),
        F.lit("repeated").alias("problem"), F.col("rows").alias("messages"), "extra_writes")
    return missed.unionByName(repeated)
