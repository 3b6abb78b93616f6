"""Reading the raw tables of a tweet data folder.

Each table is a Parquet file or folder named ``<table>.parquet`` inside one
folder.  The readers only name columns; Catalyst prunes the rest and pushes
filters into the scan.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chirpflow.schemas import TWEET_FIELDS
from chirpflow.sources.fs import is_directory


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a named Parquet table."""
    return spark.read.parquet(table_path(tables_dir, name))


def as_utc_timestamp(df: DataFrame, *columns: str) -> DataFrame:
    """Give wall-clock columns the TIMESTAMP type (identity in a UTC session).

    Comparisons with literals still reach the Parquet scan, because Catalyst
    unwraps this cast.
    """
    return df.withColumns({c: F.col(c).cast("timestamp") for c in columns})


def read_store(spark: SparkSession, tables_dir: str, name: str = "tweet_store") -> DataFrame:
    """The stored tweet collection: storage key ``_id`` plus the five tweet fields."""
    df = read_table(spark, tables_dir, name).select("_id", *TWEET_FIELDS)
    return as_utc_timestamp(df, "date")


def read_messages(spark: SparkSession, tables_dir: str, name: str = "tweet_messages") -> DataFrame:
    """A message topic export: topic, partition, offset, timestamp, value."""
    df = read_table(spark, tables_dir, name).select("topic", "partition", "offset", "timestamp", "value")
    return as_utc_timestamp(df, "timestamp")


def read_snapshots(spark: SparkSession, tables_dir: str, name: str = "snapshot_messages") -> DataFrame:
    """The leaderboard topic export, one message per published snapshot."""
    return read_messages(spark, tables_dir, name)


def read_archive_records(spark: SparkSession, tables_dir: str, name: str = "archive_records") -> DataFrame:
    """Raw CSV archive records: source_file, record_no, record."""
    return read_table(spark, tables_dir, name).select("source_file", "record_no", "record")


def read_archive_zips(spark: SparkSession, tables_dir: str, name: str = "archive_zips") -> DataFrame:
    """Zip archives as a binary-file source gives them: path, content."""
    return read_table(spark, tables_dir, name).select("path", "content")


def read_search_requests(spark: SparkSession, tables_dir: str, name: str = "search_requests") -> DataFrame:
    """The web server's log of search request bodies."""
    df = read_table(spark, tables_dir, name).select("request_id", "received_at", "client", "body")
    return as_utc_timestamp(df, "received_at")


def read_store_writes(spark: SparkSession, tables_dir: str, name: str = "store_writes") -> DataFrame:
    """The log of messages written to the store: partition, offset, arrived_at, stored_at."""
    df = read_table(spark, tables_dir, name).select("partition", "offset", "arrived_at", "stored_at")
    return as_utc_timestamp(df, "arrived_at", "stored_at")


def stream_location(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, dict]:
    """Folder that a file stream of a named table watches, and the options that pick its files."""
    path = table_path(tables_dir, name)
    return (path, {}) if is_directory(spark, path) else (tables_dir, {"pathGlobFilter": f"{name}.parquet"})


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A named Parquet table read as a file stream (new files become new micro-batches).

    A table stored as a single file is streamed from its folder with a file
    name filter, because a file stream source watches folders.
    """
    path, options = stream_location(spark, tables_dir, name)
    reader = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def local_rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A short list as a table that is part of the plan, so reading it starts no Python workers."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema=fields), schema)


# Upper bound on the tasks a small input is spread over.
SPREAD_MAX = 256


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows over the cluster's cores when the input has fewer splits than that.

    A large table already has one task per file split, so this is a no-op
    there.  A small table stored as one row group would otherwise run
    CPU-heavy row work (regular expressions, JSON, CSV) in a single task.
    The spread is capped so a tiny input on a large cluster does not turn
    into thousands of near-empty tasks.
    """
    target = partitions or min(df.sparkSession.sparkContext.defaultParallelism, SPREAD_MAX)
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
