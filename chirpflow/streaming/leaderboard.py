"""The live leaderboard and running user counts over history plus the tweet stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpflow.operators.leaderboard import LEADERBOARD_SIZE, count_by_user, pack_snapshot, rank_top
from chirpflow.operators.messages import decode_messages
from chirpflow.schemas import SNAPSHOT, TWEET_FIELDS
from chirpflow.sources.fs import exists
from chirpflow.streaming.batches import latest_counts, read_batches, start, write_batch


def history_and_messages(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Stored history (a file stream of the store) plus decoded messages, as one stream.

    History is read as a stream rather than a static table, so a restarted
    query neither recounts it nor misses history written while it was down;
    the store written by the ingest query must not be streamed here as well,
    or each tweet would count twice.
    """
    return history.select(*TWEET_FIELDS).unionByName(decode_messages(messages).select(*TWEET_FIELDS))


def live_leaderboard(tweets: DataFrame, snapshot_dir: str, checkpoint: str, k: int = LEADERBOARD_SIZE,
                     trigger: dict | None = None, send: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Keep per-user counts as stream state and publish the top ``k`` after each micro-batch.

    The state holds one counter per user, partitioned across tasks, and
    each batch emits only the counters it changed (update mode).  Counts
    never decrease, so a user who neither changed nor was in the previous
    snapshot cannot enter the top ``k``: the new snapshot is ranked from the
    changed counters plus the previous snapshot's ``k`` entries, and a batch
    costs its own rows rather than a pass over every user.  The previous
    snapshot is the last one published by an earlier batch (kept in memory
    by the query, read from the folder after a restart), so a retried batch
    ranks the same candidates.  Nothing is published while there are no
    rows.  A snapshot of ``k`` users cannot tell who came next, so a query
    that goes on from its checkpoint may lower ``k`` but not raise it.

    ``send`` also gets each snapshot as a row with a ``value``, for example
    to pass it to ``chirpflow.sources.topics.publish``.  A batch that is
    retried sends its snapshot again.
    """
    _check_size(tweets.sparkSession, f"{checkpoint.rstrip('/')}-size", k)

    # The last snapshots this query published, newest last: (batch id, value).
    # Each holds at most k entries; after a restart the folder is read instead.
    published: list[tuple[int, str]] = []

    def previous_entries(spark: SparkSession, batch_id: int) -> DataFrame:
        earlier = [value for published_id, value in published if published_id < batch_id]
        if not earlier:
            return snapshot_entries(spark, snapshot_dir, before_batch=batch_id)
        value = spark.createDataFrame([(earlier[-1],)], "value string")
        return value.select(F.explode(F.from_json("value", SNAPSHOT)).alias("e")).select("e.user", "e.count")

    def publish(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        candidates = (
            changed.select("user", "count")
            .unionByName(previous_entries(spark, batch_id))
            .groupBy("user")
            .agg(F.max("count").alias("count"))
        )
        snapshot = pack_snapshot(rank_top(candidates, k)).take(1)
        if snapshot:
            values = spark.createDataFrame(snapshot, "value string")
            write_batch(values, snapshot_dir, batch_id)
            if send:
                send(values)
            published[:] = [p for p in published if p[0] < batch_id][-1:] + [(batch_id, snapshot[0].value)]

    writer = count_by_user(tweets).writeStream.outputMode("update").foreachBatch(publish)
    return start(writer, checkpoint, trigger)


def _check_size(spark: SparkSession, path: str, k: int) -> None:
    """Remember the leaderboard size beside the checkpoint and refuse a larger one later."""
    known = spark.read.schema("k int").parquet(path).agg(F.min("k")).first()[0] if exists(spark, path) else None
    if known is not None and k > known:
        raise ValueError(f"the leaderboard of this checkpoint holds {known} users; start a new checkpoint for {k}")
    if known != k:
        spark.createDataFrame([(k,)], "k int").write.mode("append").parquet(path)


def snapshot_entries(spark: SparkSession, snapshot_dir: str, before_batch: int | None = None) -> DataFrame:
    """The (user, count) entries of the last snapshot published before a batch (at most k rows)."""
    published = read_batches(spark, snapshot_dir, "value string")
    if before_batch is not None:
        published = published.where(F.col("batch_id") < before_batch)
    last = published.orderBy(F.desc("batch_id")).limit(1)
    return last.select(F.explode(F.from_json("value", SNAPSHOT)).alias("e")).select("e.user", "e.count")


def latest_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The last published snapshot (one row), the one that replaced all before it."""
    return read_batches(spark, snapshot_dir, "value string").orderBy(F.desc("batch_id")).limit(1).select("value")


def live_user_counts(tweets: DataFrame, counts_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep every user's running count; each batch writes only the users it changed."""

    def publish(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, counts_dir, batch_id)

    writer = count_by_user(tweets).writeStream.outputMode("update").foreachBatch(publish)
    return start(writer, checkpoint, trigger)


def current_user_counts(spark: SparkSession, counts_dir: str, compacted_root: str | None = None) -> DataFrame:
    """Each user's latest running count (counts only grow, so the latest is the greatest).

    With ``compacted_root`` (see ``chirpflow.streaming.batches.compact_counts``)
    only the batches after the newest compaction are read.
    """
    return latest_counts(spark, counts_dir, "user string, count bigint", ["user"], compacted_root)
