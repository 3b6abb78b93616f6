"""The whole path of an archive: records to topic messages, to the store and to the live leaderboard.

Every step is a stream with a checkpoint of its own.  The first one commits
its messages through the file sink's log, which the later ones read, so a
message is there once for all of them, whenever a step stops and starts
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpflow.operators.archive import parse_fields, rejects, shape_tweets, validate_records
from chirpflow.operators.messages import decode_messages, encode_value
from chirpflow.schemas import SNAPSHOT, TWEET_FIELDS
from chirpflow.sources.fs import exists
from chirpflow.sources.store import STORE_PARTITION, balanced_by_day, to_store_rows
from chirpflow.streaming.batches import read_batches, start, write_batch
from chirpflow.streaming.leaderboard import history_and_messages, latest_snapshot, live_leaderboard

# The batch id of the rows that a store starts with.
FIRST_ROWS = -1


def publish_accepted(records: DataFrame, topic: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish every accepted archive record as one JSON message to a topic folder."""
    tweets = shape_tweets(validate_records(parse_fields(records)))
    writer = tweets.select(encode_value().cast("binary").alias("value")).writeStream.format("parquet").outputMode("append")
    return start(writer, checkpoint, trigger, topic)


def write_rejected(records: DataFrame, rejects_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write every refused archive record with its reason."""
    writer = rejects(validate_records(parse_fields(records))).writeStream.format("parquet").outputMode("append")
    return start(writer, checkpoint, trigger, rejects_path)


def topic_messages(spark: SparkSession, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The messages of a topic folder as a stream."""
    reader = spark.readStream.schema("value binary")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(topic)


def has_messages(spark: SparkSession, topic: str) -> bool:
    """True once a message was published to a topic folder."""
    return exists(spark, topic) and not spark.read.schema("value binary").parquet(topic).isEmpty()


def store_messages(messages: DataFrame, first_rows: DataFrame, store: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Append every message to a store that starts with ``first_rows``.

    The first rows are written before the stream begins, and again if that
    was interrupted.  Each batch owns its files, so a repeated batch replaces
    its own rows.
    """
    if not exists(first_rows.sparkSession, checkpoint):
        write_batch(balanced_by_day(to_store_rows(first_rows)), store, FIRST_ROWS, [STORE_PARTITION])

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(balanced_by_day(to_store_rows(batch)), store, batch_id, [STORE_PARTITION])

    return start(decode_messages(messages).writeStream.foreachBatch(append), checkpoint, trigger)


def stored_rows(spark: SparkSession, store: str) -> DataFrame:
    """The rows of a store written by ``store_messages``."""
    return read_batches(spark, store, "id bigint, date timestamp, user string, text string, retweets int, event_day date").select(
        *TWEET_FIELDS, STORE_PARTITION)


def publish_leaders(history: DataFrame, messages: DataFrame, leaderboard: str, checkpoint: str, k: int = 20,
                    trigger: dict | None = None) -> StreamingQuery:
    """Publish the ``k`` users with the most stored rows after every batch, as one message per batch id.

    ``history`` is a stream of the rows that the store started with.  Start
    this once the topic has a message; before that there is nothing to publish.
    """
    return live_leaderboard(history_and_messages(history, messages), leaderboard, checkpoint, k, trigger)


def last_leaders(spark: SparkSession, leaderboard: str) -> DataFrame:
    """The entries of the last leaderboard message: rank, user, count."""
    entries = latest_snapshot(spark, leaderboard).select(F.posexplode(F.from_json("value", SNAPSHOT)).alias("at", "e"))
    return entries.select((F.col("at") + 1).cast("int").alias("rank"), "e.user", "e.count")
