"""Merging the small files that continuous ingest leaves in finished days of the tweet store.

A streaming sink owns the log of the files it wrote, so compaction never
touches them.  Merged files go to a folder beside the store, and a versioned
catalog records them together with the ingested files they replace.  A
reader takes the merged files and every ingested file that is not replaced.
A new catalog version appears at once and complete: readers see the rows of a
day in its old files or in its merged ones, an interrupted run leaves only
files that no catalog names, and ingest can go on at any time.

Replaced files stay where they are, for readers that still use an older
version of the catalog; ``replaced_files`` lists them for a clean-up.
One compaction of a store may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chirpflow.schemas import STORED_TWEET
from chirpflow.sources.fs import exists
from chirpflow.sources.store import STORE_PARTITION, committed_versions, current_version, write_new_version

TARGET_BYTES = 128 << 20
# A file the catalog knows: written by a compaction (merged) or by the ingest, and whether readers still use it.
CATALOG = "path string, merged boolean, current boolean"


def _beside(store: str, part: str) -> str:
    return f"{store.rstrip('/')}-merged/{part}"


def _catalog(spark: SparkSession, store: str) -> DataFrame:
    root = _beside(store, "catalog")
    if not committed_versions(spark, root):
        return spark.createDataFrame([], CATALOG)
    return spark.read.schema(CATALOG).parquet(current_version(spark, root))


def _read(spark: SparkSession, base: str, paths: list[str], schema: StructType = STORED_TWEET) -> DataFrame:
    """Rows of some files below a partitioned folder, with the file and place each comes from."""
    if not paths:
        return spark.createDataFrame([], schema).select("*", F.lit("").alias("path"), F.lit(0).cast("long").alias("bytes"), F.lit(0).cast("long").alias("row_no"))
    rows = spark.read.schema(schema).option("basePath", base).parquet(*paths)
    return rows.select(*schema.names, F.input_file_name().alias("path"), F.col("_metadata.file_size").alias("bytes"),
                       F.col("_metadata.row_index").alias("row_no"))


def read_files(spark: SparkSession, store: str, files: list, schema: StructType = STORED_TWEET) -> DataFrame:
    """Rows of chosen files of a store, given by path and whether they are merged ones, with the file and place each comes from."""
    return _read(spark, store, [f.path for f in files if not f.merged], schema).unionByName(
        _read(spark, _beside(store, "data"), [f.path for f in files if f.merged], schema))


def replace_files(spark: SparkSession, store: str, files: list, rows: DataFrame) -> None:
    """Let ``rows`` take the place of some files, at once for every reader.

    ``rows`` has the columns of the store and ``piece``, which numbers the new files of a day.
    """
    target = f"{_beside(store, 'data')}/run={uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(STORE_PARTITION, "piece").parquet(target)
    made = spark.read.schema(rows.schema).parquet(target).inputFiles()
    changes = spark.createDataFrame([(f.path, f.merged, False) for f in files] + [(p, True, True) for p in made], CATALOG)
    known = _catalog(spark, store).join(changes, "path", "left_anti")
    write_new_version(known.unionByName(changes), _beside(store, "catalog"))


def current_rows(spark: SparkSession, store: str, schema: StructType = STORED_TWEET) -> DataFrame:
    """All rows of a store with the file that holds each, and whether it is a merged one."""
    # The lists of paths are as long as the ones that Spark's own file index keeps.
    listed = _catalog(spark, store).collect()
    replaced = {r.path for r in listed if not r.current}
    ingested = spark.read.schema(schema).parquet(store).inputFiles() if exists(spark, store) else []
    live = _read(spark, store, [p for p in ingested if p not in replaced], schema)
    merged = _read(spark, _beside(store, "data"), [r.path for r in listed if r.merged and r.current], schema)
    return live.withColumn("merged", F.lit(False)).unionByName(merged.withColumn("merged", F.lit(True)))


def read_compacted_store(spark: SparkSession, store: str, schema: StructType = STORED_TWEET) -> DataFrame:
    """All rows of a store that a stream appends to and compaction merges."""
    return current_rows(spark, store, schema).select(*schema.names)


def day_files(spark: SparkSession, store: str) -> DataFrame:
    """Stored tweets and data files per day, the day of undated tweets included: event_day, tweets, files."""
    files = current_rows(spark, store).groupBy(STORE_PARTITION, "path").agg(F.count("*").alias("tweets"))
    return files.groupBy(STORE_PARTITION).agg(F.sum("tweets").alias("tweets"), F.count("*").alias("files"))


def compact_finished_days(spark: SparkSession, store: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge the files of every day before the newest one, and of undated tweets; returns the number of days merged.

    A day is rewritten into as few files as ``target_bytes`` allows.  Days
    that have no more files than that, and days without new files since they
    were merged, stay as they are.
    """
    rows = current_rows(spark, store)
    files = rows.groupBy(STORE_PARTITION, "path", "merged").agg(F.max("bytes").alias("bytes")).collect()
    newest = max((f.event_day for f in files if f.event_day is not None), default=None)
    days: dict = {}
    for f in files:
        if f.event_day is None or f.event_day < newest:
            days.setdefault(f.event_day, []).append(f)
    plan = []
    for day, members in days.items():
        pieces = max(-(-sum(f.bytes for f in members) // target_bytes), 1)
        if len(members) > pieces and not all(f.merged for f in members):
            plan.append((day, pieces))
    if not plan:
        return 0
    old = [f for day, _ in plan for f in days[day]]
    # One row per day, so this side stays small.
    pieces = F.broadcast(spark.createDataFrame(plan, "day date, pieces int"))
    # Rows are dealt by where they came from, so that copies spread and a repeated task deals them alike.
    merged = (
        read_files(spark, store, old).join(pieces, F.col(STORE_PARTITION).eqNullSafe(F.col("day")))
        .withColumn("piece", F.pmod(F.xxhash64("path", "row_no"), F.col("pieces")))
        .select(*STORED_TWEET.names, "piece")
        .repartition(STORE_PARTITION, "piece")
    )
    replace_files(spark, store, old, merged)
    return len(plan)


def replaced_files(spark: SparkSession, store: str) -> DataFrame:
    """Files whose rows now live in merged ones; they may go once no reader uses an older catalog."""
    return _catalog(spark, store).where(~F.col("current")).select("path")
