"""Ingesting archive files as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chirpflow.operators.archive import parse_fields, rejects, shape_tweets, validate_records
from chirpflow.schemas import BINARY_FILE
from chirpflow.sources.archives import scan_csv_files
from chirpflow.sources.store import STORE_PARTITION, balanced_by_day
from chirpflow.streaming.batches import staged_batch, start, write_batch


def landed_files(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                 recursive: bool = False) -> DataFrame:
    """New CSV files in a landing folder (and its subfolders when ``recursive``) as (path, content) rows."""
    reader = spark.readStream.schema(BINARY_FILE).format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


def live_archive_ingest(files: DataFrame, store_path: str, rejects_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Validate each landed file's records once; accepted rows to the store, rejects to their table.

    The checkpoint records which files were taken.  Each batch is validated
    once (staged beside the checkpoint for its two writes), and both outputs are keyed by the
    batch id, so a retried batch replaces its own rows.  The store stays
    partitioned by ``event_day`` first.
    """
    validated = validate_records(parse_fields(scan_csv_files(files)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        with staged_batch(batch, checkpoint) as records:
            write_batch(balanced_by_day(shape_tweets(records)), store_path, batch_id, [STORE_PARTITION])
            write_batch(rejects(records, "path"), rejects_path, batch_id)

    writer = validated.writeStream.foreachBatch(publish)
    return start(writer, checkpoint, trigger)
