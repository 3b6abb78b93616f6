"""Physical plans: pushdown, pruning, top-k without a global sort, no Python in the hot path."""

from __future__ import annotations

import pytest

from chirpflow.plans import history, store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_reaches_the_scan(spark, sf01):
    plan = _plan(store.filter_date_range(spark, sf01))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in plan
    assert "LessThanOrEqual(date," in plan


def test_retweet_equality_reaches_the_scan(spark, sf01):
    assert "EqualTo(retweets,3)" in _plan(store.filter_retweets(spark, sf01))


def test_leaderboard_reads_only_user_and_is_a_top_k(spark, sf01):
    plan = _plan(store.count_by_user(spark, sf01))
    assert "ReadSchema: struct<user:string>" in plan
    top = _plan(history.top_users(spark, sf01))
    assert "TakeOrderedAndProject" in top
    assert "partial_count" in top


def test_search_path_has_no_python(spark, sf01):
    for df in (store.search_trend(spark, sf01), store.filter_user(spark, sf01), history.all_tweets(spark, sf01)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_date_range_on_the_day_store_prunes_partitions(spark, sf001):
    from chirpflow.operators import search
    from chirpflow.plans import ingest

    stored = ingest.store_day_layout(spark, sf001)
    filtered = search.filter_date_range(stored, "2011-04-01T12:00:00", "2011-04-03")
    plan = _plan(filtered)
    assert "PartitionFilters: [isnotnull(event_day" in plan
    assert "event_day#" in plan and ">= 2011-04-01" in plan
    dates = {r.date.date().isoformat() for r in filtered.collect()}
    assert dates and min(dates) >= "2011-04-01" and max(dates) <= "2011-04-03"
    from chirpflow.sources.tables import read_store

    expected = search.filter_date_range(read_store(spark, sf001), "2011-04-01T12:00:00", "2011-04-03").count()
    assert filtered.count() == expected
    trend = search.search_trend(stored, "user", "a", "2011-04-01", "2011-04-02")
    assert "PartitionFilters: [isnotnull(event_day" in _plan(trend)


READ_ONLY_JOBS = [
    ("store", "search_trend"), ("store", "search_combined"), ("store", "top_users_by_day"), ("store", "duplicate_ids"),
    ("store", "case_variant_users"), ("store", "distinct_users_by_day"), ("store", "user_activity_quantiles"),
    ("history", "top_users"), ("history", "top_user_trends"), ("history", "user_activity_span"),
    ("history", "approx_top_users"), ("snapshots", "leader_changes"), ("snapshots", "leaderboard_page"),
    ("ingest", "reject_summary"), ("ingest", "decode_messages"), ("requests", "popular_searches"),
    ("requests", "search_log_replay"), ("ingest", "late_messages"),
]


@pytest.mark.parametrize("module,job", READ_ONLY_JOBS, ids=[j for _, j in READ_ONLY_JOBS])
def test_no_cross_joins_and_no_python(spark, sf001, module, job):
    import importlib

    df = getattr(importlib.import_module(f"chirpflow.plans.{module}"), job)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInArrow"):
        assert operator not in plan, operator
