"""Streams equal batch: split inputs into files, restart between micro-batches."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chirpflow.operators import leaderboard, search
from chirpflow.operators.messages import decode_messages, quarantine
from chirpflow.plans import history, live, requests, snapshots
from chirpflow.schemas import MESSAGE, STORE_EXPORT
from chirpflow.sources.tables import read_messages, read_store
from chirpflow.sources.topics import publish
from chirpflow.streaming import ingest, relay, trend
from chirpflow.streaming import leaderboard as live_board
from chirpflow.streaming.batches import run_to_end
from tests.helpers import rows


def _message(offset, user, day, text="good"):
    """A made-up tweet message for the tests."""
    body = {"id": offset, "date": f"2009-04-{day:02d}T10:00:00", "user": user, "text": text, "retweets": 1}
    return ("tweets", 0, offset, dt.datetime(2026, 1, 1, 0, 0, offset), 0, None, json.dumps(body).encode())


def _store_row(i, user, day):
    """A made-up stored tweet for the tests."""
    return (f"h{i}", i, dt.datetime(2009, 4, day, 9, 0, 0), user, "good", 2)


class Feed:
    """Folders that a test fills file by file, as a topic and a store would grow."""

    def __init__(self, spark, root):
        self.spark, self.root, self.n = spark, root, 0

    def add(self, folder, data, schema):
        self.n += 1
        self.spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{self.root}/{folder}/part{self.n:04d}")

    def stream(self, folder, schema, files_per_batch=None):
        reader = self.spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return (
            reader.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .parquet(f"{self.root}/{folder}")
        )


def test_live_leaderboard_steps_with_restarts(spark, scratch):
    """History of three tweets by ann; bob arrives over two steps, one late; a third step is empty."""
    feed = Feed(spark, scratch)
    feed.add("history", [_store_row(i, "ann", 6) for i in range(3)], STORE_EXPORT)
    feed.add("messages", [], MESSAGE)

    def step():
        def tweets():
            return live_board.history_and_messages(
                feed.stream("history", STORE_EXPORT), feed.stream("messages", MESSAGE)
            )

        run_to_end(live_board.live_leaderboard(tweets(), f"{scratch}/snapshots", f"{scratch}/ck", 20))
        run_to_end(trend.live_search_trend(tweets(), "text", "good", f"{scratch}/trend", f"{scratch}/ck2"))
        run_to_end(ingest.message_ingest(feed.stream("messages", MESSAGE), f"{scratch}/store", f"{scratch}/ck3"))
        got = live_board.latest_snapshot(spark, f"{scratch}/snapshots").collect()
        days = {r.day: r["count"] for r in trend.current_trend(spark, f"{scratch}/trend").collect()}
        stored = spark.read.parquet(f"{scratch}/store").count() if step.ran else 0
        step.ran = True
        return (json.loads(got[0].value) if got else None), days, 3 + stored

    step.ran = False
    assert step() == ([{"user": "ann", "count": 3}], {6: 3}, 3)
    feed.add("messages", [_message(1, "bob", 7), _message(2, "bob", 7)], MESSAGE)
    assert step() == ([{"user": "ann", "count": 3}, {"user": "bob", "count": 2}], {6: 3, 7: 2}, 5)
    feed.add("messages", [_message(3, "bob", 8), _message(4, "bob", 1)], MESSAGE)
    final = ([{"user": "bob", "count": 4}, {"user": "ann", "count": 3}], {1: 1, 6: 3, 7: 2, 8: 1}, 7)
    assert step() == final
    published = spark.read.parquet(f"{scratch}/snapshots").count()
    assert step() == final
    assert spark.read.parquet(f"{scratch}/snapshots").count() == published


def test_cold_start_publishes_first_batch(spark, scratch):
    feed = Feed(spark, scratch)
    feed.add("history", [], STORE_EXPORT)
    feed.add("messages", [_message(1, "bob", 7), _message(2, "bob", 7)], MESSAGE)
    tweets = live_board.history_and_messages(feed.stream("history", STORE_EXPORT), feed.stream("messages", MESSAGE))
    run_to_end(live_board.live_leaderboard(tweets, f"{scratch}/snapshots", f"{scratch}/ck", 20))
    assert json.loads(live_board.latest_snapshot(spark, f"{scratch}/snapshots").collect()[0].value) == [
        {"user": "bob", "count": 2}
    ]


def _split_into_files(spark, feed, folder, df, parts, schema):
    with_part = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        feed.add(folder, with_part.where(F.col("_part") == p).drop("_part").collect(), schema)


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_results_equal_batch(spark, sf001, scratch, parts):
    """Messages split into files, one micro-batch per file, with a restart after every batch."""
    feed = Feed(spark, scratch)
    feed.add("history", read_store(spark, sf001).collect(), STORE_EXPORT)
    messages = spark.read.parquet(f"{sf001}/tweet_messages.parquet")
    _split_into_files(spark, feed, "messages", messages, parts, MESSAGE)

    def tweets():
        return live_board.history_and_messages(
            feed.stream("history", STORE_EXPORT),
            feed.stream("messages", MESSAGE, files_per_batch=1),
        )

    for _ in range(parts + 1):
        run_to_end(live_board.live_leaderboard(tweets(), f"{scratch}/snap", f"{scratch}/ck1", 20))
        run_to_end(live_board.live_user_counts(tweets(), f"{scratch}/counts", f"{scratch}/ck2"))
        run_to_end(trend.live_search_trend(tweets(), "text", "that|with", f"{scratch}/trend", f"{scratch}/ck3"))
        run_to_end(ingest.message_ingest(feed.stream("messages", MESSAGE, 1), f"{scratch}/store", f"{scratch}/ck4"))

    everything = history.all_tweets(spark, sf001)
    batch_snapshot = leaderboard.pack_snapshot(leaderboard.top_users(everything)).collect()[0].value
    live_snapshot = live_board.latest_snapshot(spark, f"{scratch}/snap").collect()[0].value
    assert json.loads(live_snapshot) == json.loads(batch_snapshot)
    assert rows(live_board.current_user_counts(spark, f"{scratch}/counts")) == rows(leaderboard.count_by_user(everything))
    assert [tuple(r) for r in trend.current_trend(spark, f"{scratch}/trend").collect()] == [
        tuple(r) for r in search.search_trend(everything, "text", "that|with").collect()
    ]
    stored = spark.read.parquet(f"{scratch}/store")
    decoded = decode_messages(read_messages(spark, sf001))
    assert stored.count() == decoded.count()
    cols = ["id", "date", "user", "text", "retweets"]
    assert stored.select(cols).exceptAll(decoded.select(cols)).count() == 0


def test_live_jobs_on_tables(spark, sf001):
    everything = history.all_tweets(spark, sf001)
    got = json.loads(live.live_leaderboard(spark, sf001).collect()[0].value)
    expected = json.loads(leaderboard.pack_snapshot(leaderboard.top_users(everything)).collect()[0].value)
    assert got == expected
    assert rows(live.message_quarantine(spark, sf001).select("partition", "offset", "class")) == rows(
        quarantine(read_messages(spark, sf001)).select("partition", "offset", "class")
    )
    relayed = live.live_snapshot_relay(spark, sf001).collect()
    assert [tuple(r) for r in relayed] == [tuple(r) for r in snapshots.current_snapshot(spark, sf001).collect()]
    assert rows(live.live_request_answers(spark, sf001)) == rows(requests.search_log_replay(spark, sf001))


def test_relay_keeps_latest_across_restarts(spark, scratch):
    feed = Feed(spark, scratch)

    # Made-up snapshots: one readable, one truncated, one empty, one with a string count.
    def snap(off, ts, value):
        return ("top", 0, off, dt.datetime(2026, 1, 1, 0, 0, ts), 0, None, value)

    feed.add("snaps", [snap(0, 1, b'[{"user":"a","count":1}]')], MESSAGE)

    def step():
        run_to_end(relay.snapshot_relay(feed.stream("snaps", MESSAGE), f"{scratch}/cur", f"{scratch}/ck"))
        return [r.offset for r in relay.relayed_snapshot(spark, f"{scratch}/cur").collect()]

    assert step() == [0]
    feed.add("snaps", [snap(1, 2, b"[{trunc"), snap(2, 0, b"[]")], MESSAGE)
    assert step() == [0]
    feed.add("snaps", [snap(3, 5, b'[{"user":"b","count":"7"}]')], MESSAGE)
    assert step() == [3]


def test_console_preview_runs(spark, sf001, scratch):
    from chirpflow.operators.leaderboard import count_by_user
    from chirpflow.streaming.preview import console_preview

    from chirpflow.sources.tables import stream_table

    stream = stream_table(spark, sf001, "tweet_messages", MESSAGE)
    run_to_end(console_preview(decode_messages(stream), f"{scratch}/ck1", rows=3))
    run_to_end(console_preview(count_by_user(decode_messages(stream)), f"{scratch}/ck2", rows=3, complete=True))


def test_retried_batches_replace_their_own_rows(spark, scratch):
    from chirpflow.streaming.batches import read_batches, write_batch

    first = spark.createDataFrame([("a", 1), ("b", 2)], "user string, count bigint")
    write_batch(first, f"{scratch}/out", 0)
    write_batch(first, f"{scratch}/out", 1)
    write_batch(first.limit(1), f"{scratch}/out", 1)
    got = read_batches(spark, f"{scratch}/out", "user string, count bigint")
    assert got.where("batch_id = 0").count() == 2
    assert got.where("batch_id = 1").count() == 1
    empty = read_batches(spark, f"{scratch}/missing", "user string, count bigint")
    assert empty.count() == 0 and empty.columns == ["user", "count", "batch_id"]


def test_leaderboard_recovers_when_a_batch_is_retried(spark, scratch):
    """A batch that published and then failed before its commit is run again with the same candidates."""
    feed = Feed(spark, scratch)
    feed.add("history", [_store_row(i, "ann", 6) for i in range(2)], STORE_EXPORT)
    feed.add("messages", [_message(1, "bob", 7), _message(2, "bob", 7), _message(3, "bob", 8)], MESSAGE)
    topic = f"{scratch}/topic"
    sent = []

    def send(values):
        sent.append(values.first().value)
        if len(sent) == 2:
            raise OSError("made up for the test: the topic is away")
        publish(values, topic)

    def run():
        tweets = live_board.history_and_messages(feed.stream("history", STORE_EXPORT), feed.stream("messages", MESSAGE))
        run_to_end(live_board.live_leaderboard(tweets, f"{scratch}/snapshots", f"{scratch}/ck", 20, send=send))

    run()
    feed.add("messages", [_message(4, "ann", 8), _message(5, "ann", 8)], MESSAGE)
    with pytest.raises(StreamingQueryException):
        run()
    run()
    assert len(sent) == 3 and sent[1] == sent[2]
    assert json.loads(sent[2]) == [{"user": "ann", "count": 4}, {"user": "bob", "count": 3}]
    assert sorted(r.value for r in spark.read.text(topic).collect()) == sorted([sent[0], sent[2]])
    assert sorted(r.value for r in spark.read.parquet(f"{scratch}/snapshots").collect()) == sorted([sent[0], sent[2]])


def test_compacted_counts_equal_all_batches(spark, sf001, scratch):
    from chirpflow.streaming.batches import compact_counts

    feed = Feed(spark, scratch)
    feed.add("history", read_store(spark, sf001).collect(), STORE_EXPORT)
    _split_into_files(spark, feed, "messages", spark.read.parquet(f"{sf001}/tweet_messages.parquet"), 4, MESSAGE)

    def run_once():
        tweets = live_board.history_and_messages(
            feed.stream("history", STORE_EXPORT), feed.stream("messages", MESSAGE, files_per_batch=1)
        )
        query = live_board.live_user_counts(tweets, f"{scratch}/counts", f"{scratch}/ck", trigger={"once": True})
        run_to_end(query)

    run_once()
    run_once()
    assert compact_counts(spark, f"{scratch}/counts", "user string, count bigint", ["user"], f"{scratch}/compacted")
    for _ in range(4):
        run_once()
    everything = leaderboard.count_by_user(history.all_tweets(spark, sf001))
    compacted = live_board.current_user_counts(spark, f"{scratch}/counts", f"{scratch}/compacted")
    assert rows(compacted) == rows(everything)
    assert rows(live_board.current_user_counts(spark, f"{scratch}/counts")) == rows(everything)
    assert compact_counts(spark, f"{scratch}/missing", "user string, count bigint", ["user"], f"{scratch}/c2") is None
