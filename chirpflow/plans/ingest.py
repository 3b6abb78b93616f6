"""Ingest jobs: archive records, zip archives and the tweet message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.operators import archive, classifier, messages
from chirpflow.operators.quality import dedup_store as dedup
from chirpflow.operators.search import search_condition
from chirpflow.session import configure_session, new_run_dir
from chirpflow.sources import store as store_io
from chirpflow.sources.archives import scan_zip_members as scan_zips
from chirpflow.sources.tables import read_archive_records, read_archive_zips, read_messages, read_store, spread
from chirpflow.sources.topics import publish
from chirpflow.schemas import RAW_FIELDS


def _parsed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return archive.parse_fields(spread(read_archive_records(spark, tables_dir)))


def parse_archive_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive record split into its six positional fields and a field count."""
    return _parsed_records(spark, tables_dir).select("source_file", "record_no", *RAW_FIELDS, "n_fields")


def archive_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive records the ingest refuses, with the first reason that applies."""
    return archive.rejects(archive.validate_records(_parsed_records(spark, tables_dir)))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects per source file and reason, with the file's record count."""
    return archive.reject_summary(archive.validate_records(_parsed_records(spark, tables_dir)))


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date field of each archive record read as a UTC wall-clock timestamp."""
    return archive.normalize_dates(_parsed_records(spark, tables_dir))


def accepted_archive_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted archive records shaped as stored tweets (without writing them)."""
    return archive.shape_tweets(archive.validate_records(_parsed_records(spark, tables_dir)))


def ingest_validated(validated: DataFrame, run: str, source_col: str) -> None:
    """Append accepted records to the run's store and write its rejects table.

    The validated records are first written to a staging table of the run,
    so the parse and checks run once, also when an executor is lost.
    """
    staged = store_io.staged(validated, f"{run}/validated")
    store_io.append_store(archive.shape_tweets(staged), f"{run}/store")
    store_io.write_table(archive.rejects(staged, source_col), f"{run}/rejects")


def archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load archive records into a day-partitioned store, rejects into their own table.

    Returns the store as written.  Accepted plus rejected rows equal the
    records read.
    """
    run = new_run_dir(spark, "archive_ingest")
    validated = archive.validate_records(_parsed_records(spark, tables_dir))
    ingest_validated(validated, run, "source_file")
    return store_io.read_store_layout(spark, f"{run}/store")


def scan_zip_members(spark: SparkSession, tables_dir: str, member: str = "posts.csv") -> DataFrame:
    """Records of the named CSV member of every zip archive, split into fields."""
    configure_session(spark)
    records = scan_zips(read_archive_zips(spark, tables_dir), member)
    return archive.parse_fields(records).select("path", "record_no", *RAW_FIELDS, "n_fields")


def zip_archive_ingest(spark: SparkSession, tables_dir: str, member: str = "posts.csv") -> DataFrame:
    """Load the CSV member of every zip archive into a day-partitioned store."""
    configure_session(spark)
    run = new_run_dir(spark, "zip_archive_ingest")
    records = scan_zips(read_archive_zips(spark, tables_dir), member)
    validated = archive.validate_records(archive.parse_fields(records))
    ingest_validated(validated, run, "path")
    return store_io.read_store_layout(spark, f"{run}/store")


def archive_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every accepted archive record as one JSON tweet message.

    Messages go to a topic folder (a Kafka topic in production through
    ``chirpflow.sources.topics.publish``); rejects are written beside it.
    Returns the published values.
    """
    run = new_run_dir(spark, "archive_publish")
    validated = store_io.staged(archive.validate_records(_parsed_records(spark, tables_dir)), f"{run}/validated")
    publish(archive.shape_tweets(validated).select(messages.encode_value().alias("value")), f"{run}/topic")
    store_io.write_table(archive.rejects(validated), f"{run}/rejects")
    return spark.read.text(f"{run}/topic")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tweet message decoded into typed fields, one row per message."""
    configure_session(spark)
    return messages.decode_messages(spread(read_messages(spark, tables_dir)), keep=["partition", "offset"])


def message_decode_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic partition and decoding problem."""
    configure_session(spark)
    return messages.decode_audit(spread(read_messages(spark, tables_dir)))


def late_messages(spark: SparkSession, tables_dir: str, lag_seconds: int = 86400) -> DataFrame:
    """Messages dated well before the newest date seen earlier in their partition.

    The decoded positions and dates are written once to a narrow staging
    table, which both passes of the blocked scan then read.
    """
    configure_session(spark)
    run = new_run_dir(spark, "late_messages")
    source = read_messages(spark, tables_dir)
    store_io.write_table(messages.message_times(spread(source)), f"{run}/times")
    return messages.late_messages(source, lag_seconds, times=spark.read.parquet(f"{run}/times"))


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tweets encoded as JSON wire messages and written to a topic folder."""
    configure_session(spark)
    run = new_run_dir(spark, "encode_messages")
    store = read_store(spark, tables_dir)
    encoded = store.select("_id", messages.encode_value().alias("value"))
    store_io.write_table(encoded, f"{run}/encoded")
    written = spark.read.parquet(f"{run}/encoded")
    publish(written, f"{run}/topic")
    return written


def store_day_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate the stored collection into the day-partitioned store layout."""
    configure_session(spark)
    run = new_run_dir(spark, "store_day_layout")
    store_io.append_store(read_store(spark, tables_dir), f"{run}/store")
    return store_io.read_store_layout(spark, f"{run}/store")


STORE_DAY_LAYOUT_SQL = '''SELECT id, date, "user", text, retweets, CAST(date AS DATE) AS event_day FROM tweet_store'''


def dedup_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the store without exact copies as a new version and return it."""
    configure_session(spark)
    run = new_run_dir(spark, "dedup_store")
    target = store_io.write_new_version(dedup(read_store(spark, tables_dir)), f"{run}/tweets")
    return spark.read.parquet(target)


def _labelled_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    validated = archive.validate_records(_parsed_records(spark, tables_dir))
    return classifier.labelled_records(validated.where(F.col("reason").isNull()))


def polarity_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn polarity from labelled archive records and predict it for the held-out ones.

    With nothing to learn from, predictions are null.
    """
    train, test = classifier.split_by_id(_labelled_records(spark, tables_dir))
    if train.isEmpty():
        return test.select("id", "label", F.lit(None).cast("int").alias("predicted"), F.lit(None).cast("double").alias("p_positive"))
    model = classifier.train_polarity(train)
    return classifier.predict_polarity(model, test)


def mood_trend(spark: SparkSession, tables_dir: str, by="text", query="that|with", start=None, end=None) -> DataFrame:
    """Daily mood of the stored tweets a search matches, learned from all labelled archive records."""
    labelled = _labelled_records(spark, tables_dir)
    found = read_store(spark, tables_dir).where(search_condition(spark, by, query, start, end))
    return classifier.daily_mood(found, None if labelled.isEmpty() else classifier.train_polarity(labelled))
