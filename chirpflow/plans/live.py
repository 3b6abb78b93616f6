"""Streaming jobs over the bundled tables, run until caught up.

Each job streams its input tables (new files become new micro-batches),
keeps its checkpoint in a fresh folder under the session's checkpoint
folder, runs until the input is consumed and returns the published result.
In production the same streaming functions run with a Kafka source and a
processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpflow.operators.requests import ANSWER, ANSWER_COLUMNS
from chirpflow.schemas import ARCHIVE_RECORD, SEARCH_REQUEST, STORE_EXPORT
from chirpflow.session import configure_session, new_run_dir
from chirpflow.sources.store import read_store_layout
from chirpflow.sources.tables import read_store, stream_location, stream_table
from chirpflow.sources.topics import publish, read_topic_stream
from chirpflow.streaming import ingest, leaderboard, relay, replay, requests, trend
from chirpflow.streaming.batches import read_batches, run_to_end

NAMES = {"store": "tweet_store", "messages": "tweet_messages", "snapshots": "snapshot_messages",
         "requests": "search_requests"}


def _messages(spark: SparkSession, tables_dir: str, name: str = "tweet_messages") -> DataFrame:
    folder, options = stream_location(spark, tables_dir, name)
    return read_topic_stream(spark, folder, options=options)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, NAMES["store"], STORE_EXPORT)


def message_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the tweet topic into a day-partitioned store; returns the stored rows."""
    configure_session(spark)
    run = new_run_dir(spark, "message_ingest")
    run_to_end(ingest.message_ingest(_messages(spark, tables_dir), f"{run}/store", f"{run}/checkpoint"))
    return read_store_layout(spark, f"{run}/store")


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the tweet topic and keep the messages that do not decode fully."""
    configure_session(spark)
    run = new_run_dir(spark, "message_quarantine")
    run_to_end(ingest.message_quarantine(_messages(spark, tables_dir), f"{run}/quarantine", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/quarantine")


def live_leaderboard(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The last leaderboard snapshot published over history plus the tweet stream.

    Every snapshot is also sent to a topic folder of the run.
    """
    configure_session(spark)
    run = new_run_dir(spark, "live_leaderboard")
    tweets = leaderboard.history_and_messages(_history(spark, tables_dir), _messages(spark, tables_dir))
    run_to_end(leaderboard.live_leaderboard(tweets, f"{run}/snapshots", f"{run}/checkpoint", k,
                                            send=lambda values: publish(values, f"{run}/topic")))
    return leaderboard.latest_snapshot(spark, f"{run}/snapshots")


def live_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's running tweet count over history plus the tweet stream."""
    configure_session(spark)
    run = new_run_dir(spark, "live_user_counts")
    tweets = leaderboard.history_and_messages(_history(spark, tables_dir), _messages(spark, tables_dir))
    run_to_end(leaderboard.live_user_counts(tweets, f"{run}/counts", f"{run}/checkpoint"))
    return leaderboard.current_user_counts(spark, f"{run}/counts")


def live_search_trend(spark: SparkSession, tables_dir: str, by="text", query="that|with", start=None,
                      end=None) -> DataFrame:
    """A search's daily counts kept current over history plus the tweet stream."""
    configure_session(spark)
    run = new_run_dir(spark, "live_search_trend")
    tweets = leaderboard.history_and_messages(_history(spark, tables_dir), _messages(spark, tables_dir))
    run_to_end(trend.live_search_trend(tweets, by, query, f"{run}/counts", f"{run}/checkpoint", start, end))
    return trend.current_trend(spark, f"{run}/counts")


def live_snapshot_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest readable snapshot after following the leaderboard topic."""
    configure_session(spark)
    run = new_run_dir(spark, "live_snapshot_relay")
    snapshots = _messages(spark, tables_dir, NAMES["snapshots"])
    run_to_end(relay.snapshot_relay(snapshots, f"{run}/current", f"{run}/checkpoint"))
    return relay.relayed_snapshot(spark, f"{run}/current")


def live_request_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search requests answered as they arrive, over the stored tweets."""
    configure_session(spark)
    run = new_run_dir(spark, "live_request_answers")
    stream = stream_table(spark, tables_dir, NAMES["requests"], SEARCH_REQUEST)
    query = requests.live_request_answers(
        stream, read_store(spark, tables_dir), f"{run}/answers", f"{run}/quarantine", f"{run}/checkpoint",
    )
    run_to_end(query)
    return read_batches(spark, f"{run}/answers", ANSWER).select(*ANSWER_COLUMNS)


def archive_replay(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Take the archive through the tweet topic into the store; returns the last leaderboard published on the way.

    Without an accepted record nothing is published and there are no rows.
    """
    configure_session(spark)
    return replay_archive(spark, tables_dir, new_run_dir(spark, "archive_replay"), k)


def replay_archive(spark: SparkSession, tables_dir: str, run: str, k: int = 20, files_per_batch: int | None = None) -> DataFrame:
    """Run or resume every step of a replay whose topic, store and checkpoints are in folder ``run``."""
    records = stream_table(spark, tables_dir, "archive_records", ARCHIVE_RECORD, files_per_batch)
    run_to_end(replay.publish_accepted(records, f"{run}/topic", f"{run}/checkpoints/topic"))
    run_to_end(replay.write_rejected(records, f"{run}/rejects", f"{run}/checkpoints/rejects"))
    if not replay.has_messages(spark, f"{run}/topic"):
        return replay.last_leaders(spark, f"{run}/leaderboard")
    messages = replay.topic_messages(spark, f"{run}/topic", files_per_batch)
    run_to_end(replay.store_messages(messages, read_store(spark, tables_dir), f"{run}/store", f"{run}/checkpoints/store"))
    run_to_end(replay.publish_leaders(_history(spark, tables_dir), messages, f"{run}/leaderboard", f"{run}/checkpoints/leaderboard", k))
    return replay.last_leaders(spark, f"{run}/leaderboard")
