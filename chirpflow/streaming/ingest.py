"""Streaming ingest of the tweet topic into the store, and its quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chirpflow.operators.messages import decode_messages, quarantine, with_event_day
from chirpflow.schemas import TWEET_FIELDS
from chirpflow.sources.store import STORE_PARTITION
from chirpflow.streaming.batches import start


def message_ingest(messages: DataFrame, store_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode every message and append it to the day-partitioned store.

    Each message gives exactly one row, undecodable ones included (their
    day is null and lands in its own partition).  The Parquet file sink
    commits files through its own log together with the checkpoint, so
    every message is stored exactly once across restarts and retries.
    Each task writes its own rows (no shuffle), so ingest keeps the
    parallelism of the topic's partitions even when a batch holds one day.
    """
    rows = with_event_day(decode_messages(messages)).select(*TWEET_FIELDS, STORE_PARTITION)
    writer = rows.writeStream.format("parquet").partitionBy(STORE_PARTITION).outputMode("append")
    return start(writer, checkpoint, trigger, store_path)


def message_quarantine(messages: DataFrame, quarantine_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Divert messages that do not decode fully to a quarantine table, with their class."""
    writer = quarantine(messages).writeStream.format("parquet").outputMode("append")
    return start(writer, checkpoint, trigger, quarantine_path)
