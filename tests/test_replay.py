"""The path from archive record to leaderboard message, stopped and resumed, and the merging of small store files."""

from __future__ import annotations

import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from chirpflow.plans.ingest import accepted_archive_tweets, archive_rejects
from chirpflow.plans.live import replay_archive
from chirpflow.sources.compaction import compact_finished_days, day_files, read_compacted_store, replaced_files
from chirpflow.sources.store import read_store_layout
from chirpflow.sources.tables import read_messages, read_store
from chirpflow.sources.topics import read_topic_stream
from chirpflow.streaming.batches import run_to_end
from chirpflow.streaming.ingest import message_ingest
from chirpflow.streaming.replay import stored_rows
from tests.helpers import ordered_rows, rows


def forget_last_commit(checkpoint: str) -> None:
    """Bring a checkpoint of the test to the state of a job that stopped before its last batch was confirmed."""
    last = max(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(last)
    if os.path.exists(crc := f"{checkpoint}/commits/.{os.path.basename(last)}.crc"):
        os.remove(crc)


def test_replay_survives_stops_at_every_step(spark, sf001, scratch):
    records = spark.read.parquet(f"{sf001}/archive_records.parquet")
    read_store(spark, sf001).write.parquet(f"{scratch}/tables/tweet_store.parquet")
    first, second = (records.where(F.pmod(F.hash("record"), F.lit(2)) == i) for i in (0, 1))
    first.repartition(3).write.parquet(f"{scratch}/tables/archive_records.parquet")
    run = f"{scratch}/run"
    replay_archive(spark, f"{scratch}/tables", run, files_per_batch=1)
    second.repartition(2).write.mode("append").parquet(f"{scratch}/tables/archive_records.parquet")
    for step in ("topic", "rejects", "store", "leaderboard"):
        forget_last_commit(f"{run}/checkpoints/{step}")
        leaders = replay_archive(spark, f"{scratch}/tables", run, files_per_batch=2)
    columns = ["id", "date", "user", "text", "retweets"]
    stored = read_store(spark, sf001).select(columns).union(accepted_archive_tweets(spark, sf001).select(columns))
    assert Counter(stored_rows(spark, f"{run}/store").select(columns).collect()) == Counter(stored.collect())
    counts = Counter(r.user for r in stored.select("user").collect())
    top = sorted(counts.items(), key=lambda c: (-c[1], c[0] is None, c[0] or ""))[:20]
    assert ordered_rows(leaders) == [(i, user, n) for i, (user, n) in enumerate(top, 1)]
    assert rows(spark.read.parquet(f"{run}/rejects")) == rows(archive_rejects(spark, sf001))


def test_replay_without_accepted_records_publishes_nothing(spark, sf001, scratch):
    read_store(spark, sf001).write.parquet(f"{scratch}/tables/tweet_store.parquet")
    spark.createDataFrame([("a.csv", 1, "short")], "source_file string, record_no long, record string").write.parquet(
        f"{scratch}/tables/archive_records.parquet")
    assert replay_archive(spark, f"{scratch}/tables", f"{scratch}/run").collect() == []


def test_compaction_keeps_rows_and_lets_ingest_go_on(spark, sf001, scratch):
    messages = spark.read.parquet(f"{sf001}/tweet_messages.parquet")
    late = messages.where("offset % 7 = 0")

    def ingest():
        topic = read_topic_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
        run_to_end(message_ingest(topic, f"{scratch}/store", f"{scratch}/checkpoint"))

    messages.where("offset % 7 != 0").repartition(4).write.parquet(f"{scratch}/topic")
    ingest()
    before = rows(read_store_layout(spark, f"{scratch}/store"))
    assert rows(read_compacted_store(spark, f"{scratch}/store")) == before
    assert compact_finished_days(spark, f"{scratch}/store") > 0
    assert rows(read_compacted_store(spark, f"{scratch}/store")) == before
    newest = max(r.event_day for r in day_files(spark, f"{scratch}/store").collect() if r.event_day)
    assert all(r.files == 1 for r in day_files(spark, f"{scratch}/store").collect() if r.event_day != newest)
    assert compact_finished_days(spark, f"{scratch}/store") == 0
    late.repartition(2).write.mode("append").parquet(f"{scratch}/topic")
    ingest()
    everything = rows(read_store_layout(spark, f"{scratch}/store"))
    assert rows(read_compacted_store(spark, f"{scratch}/store")) == everything and len(everything) == read_messages(spark, sf001).count()
    assert compact_finished_days(spark, f"{scratch}/store", target_bytes=4000) > 0
    assert rows(read_compacted_store(spark, f"{scratch}/store")) == everything
    assert compact_finished_days(spark, f"{scratch}/store", target_bytes=4000) == 0
    assert replaced_files(spark, f"{scratch}/store").count() > 0


def test_nothing_to_compact(spark, scratch):
    assert compact_finished_days(spark, f"{scratch}/store") == 0 and read_compacted_store(spark, f"{scratch}/store").collect() == []
