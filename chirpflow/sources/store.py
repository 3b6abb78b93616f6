"""The day-partitioned tweet store and other written tables.

The store is Parquet partitioned by ``event_day`` (the UTC day of the
tweet; a null day gets its own partition).  A predicate on ``event_day``
prunes whole folders; one on ``date`` skips row groups by statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.dates import event_day
from chirpflow.schemas import STORED_TWEET, TWEET_FIELDS
from chirpflow.sources.fs import _fs, exists

STORE_PARTITION = "event_day"


def to_store_rows(tweets: DataFrame) -> DataFrame:
    """The five tweet fields plus the partition day."""
    return tweets.select(*TWEET_FIELDS, event_day(F.col("date")).alias(STORE_PARTITION))


def balanced_by_day(rows: DataFrame) -> DataFrame:
    """Group rows by day before a partitioned write (REBALANCE hint).

    Adaptive execution then sizes the write tasks: a busy day is split over
    several tasks and small days are merged, so each day gets a few
    reasonably sized files instead of one file per task per day.
    """
    return rows.hint("rebalance", STORE_PARTITION)


def append_store(tweets: DataFrame, path: str | None, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append tweets to a store; duplicates and all-null rows are kept.

    A store in a folder is partitioned by day.  Without a path the options
    of the format name the collection, which takes the five tweet fields.
    """
    if path is None:
        tweets.select(*TWEET_FIELDS).write.mode("append").format(fmt).options(**(options or {})).save()
        return
    writer = balanced_by_day(to_store_rows(tweets)).write.mode("append").format(fmt).options(**(options or {}))
    writer.partitionBy(STORE_PARTITION).save(path)


def read_store_layout(spark: SparkSession, path: str | None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a store back as ``append_store`` wrote it; a folder that nothing was written to yet has no rows."""
    if path is None:
        return spark.read.format(fmt).options(**(options or {})).load().select(*TWEET_FIELDS)
    if not exists(spark, path):
        return spark.createDataFrame([], STORED_TWEET)
    return spark.read.schema(STORED_TWEET).format(fmt).options(**(options or {})).load(path)


def staged(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table and read it back, so that later steps do not repeat the work behind it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a plain Parquet table."""
    df.write.mode(mode).parquet(path)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions of a versioned table whose write committed (``_SUCCESS`` present)."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    versions = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if name.startswith("version=") and name[8:].isdigit():
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(int(name[8:]))
    return sorted(versions)


def write_new_version(df: DataFrame, root: str, partition_by: str | None = None) -> str:
    """Write ``df`` as the next version of a versioned table and return its folder.

    Readers take the newest committed version, so the previous one stays
    the readable table until this write has succeeded.
    """
    spark = df.sparkSession
    done = committed_versions(spark, root)
    target = f"{root.rstrip('/')}/version={(done[-1] + 1) if done else 1:06d}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)
    return target


def current_version(spark: SparkSession, root: str) -> str:
    """Folder of the newest committed version of a versioned table."""
    done = committed_versions(spark, root)
    if not done:
        raise FileNotFoundError(f"no committed version under {root}")
    return f"{root.rstrip('/')}/version={done[-1]:06d}"
