"""Deletion notices on a store that is also appended to and compacted; all tweets are made up for the test."""

from __future__ import annotations

import os

from chirpflow.schemas import TWEET
from chirpflow.sources.compaction import compact_finished_days, read_compacted_store, replaced_files
from chirpflow.sources.deletions import apply_deletions
from chirpflow.sources.store import append_store
from tests.helpers import rows, ts

DAYS = [ts(f"2024-01-0{d} 10:00:00") for d in (1, 2, 3)]
NOTICE = "id bigint, user string"


def test_named_rows_go_and_others_stay(spark, scratch):
    store = f"{scratch}/store"
    tweets = [(1, DAYS[0], "ann", "hello", 0), (1, DAYS[1], "bob", "copy", 0), (2, DAYS[1], "Ann", "@ann", 1), (3, DAYS[2], "cid", "kept", 2),
              (3, DAYS[2], "cid", "kept", 2), (None, None, None, None, None), (4, None, "ann ", "", None), (5, None, "ann", None, None)]
    for part in (tweets[:3], tweets[3:]):
        append_store(spark.createDataFrame(part, TWEET), store)

    def left():
        return rows(read_compacted_store(spark, store).select(*TWEET.names))

    assert apply_deletions(spark, store, spark.createDataFrame([(None, None), (99, "nobody")], NOTICE), f"{scratch}/0") == 0
    notices = spark.createDataFrame([(1, None), (1, None), (None, "ann"), (None, None)], NOTICE)
    untouched = {f for f in os.listdir(f"{store}/event_day=2024-01-03")}
    assert apply_deletions(spark, store, notices, f"{scratch}/1") > 0
    remaining = sorted(tweets[2:7], key=repr)
    assert left() == remaining
    assert {f for f in os.listdir(f"{store}/event_day=2024-01-03")} == untouched
    assert not any("2024-01-03" in r.path for r in replaced_files(spark, store).collect())
    assert apply_deletions(spark, store, notices, f"{scratch}/2") == 0

    # Ingest and compaction go on, and a later notice also reaches merged files.
    append_store(spark.createDataFrame([(6, DAYS[1], "dee", "new", 0), (7, ts("2024-01-09 00:00:00"), "dee", "newest", 0)], TWEET), store)
    assert compact_finished_days(spark, store) > 0
    apply_deletions(spark, store, spark.createDataFrame([(2, "dee")], NOTICE), f"{scratch}/3")
    assert left() == sorted(tweets[3:7], key=repr)
    apply_deletions(spark, store, spark.createDataFrame([(3, "cid"), (4, None)], NOTICE), f"{scratch}/4")
    assert left() == [(None,) * 5]
