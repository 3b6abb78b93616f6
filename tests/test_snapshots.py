"""Leaderboard snapshots: unpacking, the current one, the pie page and leader changes."""

from __future__ import annotations

import datetime as dt

from chirpflow.operators import leaderboard
from chirpflow.operators.sequence import previous_row_value
from chirpflow.plans import snapshots
from chirpflow.sources.tables import read_snapshots
from tests import bruteforce


def test_unpack_matches_python(spark, odd_dir, sf01):
    for folder in (odd_dir, sf01):
        raw = read_snapshots(spark, folder).collect()
        expected = set()
        for r in raw:
            elements = bruteforce.snapshot_elements(r.value)
            for pos, (user, count) in enumerate(elements or [], 1):
                label = user.split(" ")[0] if user is not None else None
                expected.add((r.partition, r.offset, pos, user, label, count))
        got = {tuple(r) for r in snapshots.unpack_snapshots(spark, folder).collect()}
        assert got == expected


def _current_python(raw):
    readable = [r for r in raw if bruteforce.snapshot_elements(r.value) is not None]
    return max(readable, key=lambda r: (r.timestamp, r.partition, r.offset)) if readable else None


def test_current_snapshot_and_page(spark, odd_dir):
    raw = read_snapshots(spark, odd_dir).collect()
    best = _current_python(raw)
    got = snapshots.current_snapshot(spark, odd_dir).collect()
    assert [(r.partition, r.offset) for r in got] == [(best.partition, best.offset)]
    page = snapshots.leaderboard_page(spark, odd_dir).collect()
    elements = bruteforce.snapshot_elements(best.value)
    assert [(r.user, r["count"]) for r in page] == elements
    total = sum(c for _, c in elements if c is not None)
    if total:
        assert abs(sum(r.share for r in page if r.share is not None) - 1.0) < 1e-9


def test_leader_changes_match_python(spark, odd_dir, sf01):
    for folder in (odd_dir, sf01):
        raw = sorted(read_snapshots(spark, folder).collect(), key=lambda r: (r.topic, r.partition, r.offset))
        expected, last = set(), {}
        for r in raw:
            elements = bruteforce.snapshot_elements(r.value)
            if not elements:
                continue
            leader, count = elements[0]
            key = (r.topic, r.partition)
            if key not in last or last[key] != leader:
                expected.add((r.partition, r.offset, leader, last.get(key), count))
            last[key] = leader
        got = {tuple(r) for r in snapshots.leader_changes(spark, folder).collect()}
        assert got == expected


def test_previous_value_across_blocks_keeps_null_values(spark):
    data = [("t", 0, o, v) for o, v in enumerate(["a", None, None, "b", "b", "c", None])]
    df = spark.createDataFrame(data, "topic string, partition int, offset bigint, v string")
    got = {r.offset: r.p for r in previous_row_value(df, ["topic", "partition"], "offset", "v", "p", block=2).collect()}
    assert got[0] is None
    assert [got[i].value for i in range(1, 7)] == ["a", None, None, "b", "b", "c"]


def test_relay_and_current_agree_on_empty_input(spark):
    empty = spark.createDataFrame([], "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    assert leaderboard.current_snapshot(empty).count() == 0
    # A made-up truncated snapshot.
    bad = spark.createDataFrame(
        [("t", 0, 0, dt.datetime(2026, 1, 1), b"[{"), ("t", 0, 1, dt.datetime(2026, 1, 2), b'[{"user":"a"}] x')], empty.schema
    )
    assert leaderboard.current_snapshot(bad).count() == 0
