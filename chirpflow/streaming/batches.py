"""Batch-keyed writes and reads for ``foreachBatch`` sinks, plus query running."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chirpflow.sources.fs import delete_own_folder, exists
from chirpflow.sources.store import committed_versions, current_version, staged, write_new_version

BATCH_COLUMN = "batch_id"
CATCH_UP = {"availableNow": True}


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``batch_id=N``; a retry replaces exactly those rows."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(partition_by or []), BATCH_COLUMN)
        .parquet(path)
    )


@contextmanager
def staged_batch(df: DataFrame, checkpoint: str) -> Iterator[DataFrame]:
    """A table that several writes of one micro-batch read, kept beside the checkpoint while they run.

    It lies on shared storage, so a lost executor costs no repeated work.
    """
    spark = df.sparkSession
    folder = f"{checkpoint.rstrip('/')}-staged-{uuid.uuid4().hex}"
    try:
        yield staged(df, folder)
    finally:
        delete_own_folder(spark, folder)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by ``write_batch`` under a folder, with their batch id.

    ``schema`` (without the batch id) gives their shape, also when no batch
    has written anything yet.
    """
    full = f"{schema}, {BATCH_COLUMN} bigint"
    if not exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None, path: str | None = None) -> StreamingQuery:
    """Start a streaming write with its checkpoint and trigger (default: catch up, then stop)."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP))
    return writer.start(path) if path else writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a catch-up query to finish; a failure is raised here."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


THROUGH_COLUMN = "through_batch"


def compact_counts(spark: SparkSession, batches_dir: str, schema: str, keys: list[str], target_root: str) -> str | None:
    """Fold every batch written so far into one table of each key's latest count.

    For outputs of running counts (a count only grows, so the latest is the
    greatest).  The table is written as a new version under ``target_root``
    and records the last batch it covers, so readers need only the batches
    after it; the batch folders themselves are left in place.  Returns the
    version folder, or ``None`` when nothing has been written yet.
    """
    rows = read_batches(spark, batches_dir, schema)
    through = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    if through is None:
        return None
    latest = (
        rows.where(F.col(BATCH_COLUMN) <= through)
        .groupBy(*keys)
        .agg(F.max("count").alias("count"))
        .withColumn(THROUGH_COLUMN, F.lit(through).cast("bigint"))
    )
    return write_new_version(latest, target_root)


def latest_counts(spark: SparkSession, batches_dir: str, schema: str, keys: list[str],
                  compacted_root: str | None = None) -> DataFrame:
    """Each key's latest count: the newest compaction plus the batches written after it."""
    rows = read_batches(spark, batches_dir, schema).select(*keys, "count", BATCH_COLUMN)
    if compacted_root and committed_versions(spark, compacted_root):
        base = spark.read.parquet(current_version(spark, compacted_root))
        through = base.agg(F.max(THROUGH_COLUMN)).first()[0]
        newer = rows.where(F.col(BATCH_COLUMN) > through) if through is not None else rows
        rows = newer.select(*keys, "count").unionByName(base.select(*keys, "count"))
    return rows.groupBy(*keys).agg(F.max("count").alias("count"))
