"""History plus messages, per-user activity and the sketches' error bounds."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from chirpflow.plans import history, store
from chirpflow.sources.tables import read_messages, read_store
from tests import bruteforce


def _all_rows(spark, folder):
    stored = [(r.id, r.date, r.user, r.text, r.retweets) for r in read_store(spark, folder).collect()]
    decoded = [bruteforce.decode(r.value)[1:] for r in read_messages(spark, folder).collect()]
    return stored + decoded


def _leaderboard(counter, k):
    ordered = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    return ordered[:k]


def test_top_users_and_snapshot_match_python(spark, odd_dir, sf01):
    import json

    for folder in (odd_dir, sf01):
        counter = collections.Counter(r[2] for r in _all_rows(spark, folder))
        expected = _leaderboard(counter, 20)
        got = history.top_users(spark, folder).collect()
        assert [(r.user, r["count"]) for r in got] == expected
        assert [r.rank for r in got] == list(range(1, len(expected) + 1))
        snapshot = json.loads(history.leaderboard_snapshot(spark, folder).collect()[0].value)
        assert [(e["user"], e["count"]) for e in snapshot] == expected
        shares = history.leaderboard_share(spark, folder).collect()
        assert abs(sum(r.share for r in shares) - 1.0) < 1e-9


def test_all_tweets_keeps_every_row(spark, odd_dir):
    got = history.all_tweets(spark, odd_dir)
    assert got.count() == read_store(spark, odd_dir).count() + read_messages(spark, odd_dir).count()
    assert {r.source for r in got.select("source").distinct().collect()} == {"store", "message"}


def test_approx_top_users_bounds(spark, sf01):
    all_rows = _all_rows(spark, sf01)
    n = len(all_rows)
    exact = collections.Counter(r[2] for r in all_rows)
    got = history.approx_top_users(spark, sf01).collect()
    assert got[0].user == exact.most_common(1)[0][0]
    for r in got:
        assert exact[r.user] <= r["count"] <= exact[r.user] + 0.001 * n
    listed = {r.user for r in got}
    assert all(u in listed for u, c in exact.items() if c > n / 20)


def test_approx_distinct_users_within_bound(spark, sf01):
    exact = {r.day: r.users for r in store.distinct_users_by_day(spark, sf01).collect()}
    approx = store.approx_distinct_users_by_day(spark, sf01).collect()
    assert {r.day for r in approx} == set(exact)
    for r in approx:
        assert abs(r.users - exact[r.day]) <= 0.06 * exact[r.day]


def test_activity_quantiles_ranks(spark, sf01):
    counts = sorted(c for u, c in collections.Counter(
        r.user for r in read_store(spark, sf01).collect()).items() if u is not None)
    u = len(counts)
    got = {r.p: r.value for r in store.user_activity_quantiles(spark, sf01).collect()}
    assert got[1.0] == counts[-1]
    for p in (0.5, 0.9, 0.99, 0.999):
        lo = sum(1 for c in counts if c < got[p])
        hi = sum(1 for c in counts if c <= got[p])
        assert lo - 0.001 * u <= p * u <= hi + 0.001 * u


def test_user_activity_span_matches_python(spark, odd_dir):
    spans = {}
    for _, date, user, *_ in _all_rows(spark, odd_dir):
        s = spans.setdefault(user, [0, None, None, set()])
        s[0] += 1
        if date is not None:
            s[1] = date if s[1] is None else min(s[1], date)
            s[2] = date if s[2] is None else max(s[2], date)
            s[3].add(date.date())
    got = {r.user: (r.tweets, r.first_seen, r.last_seen, r.active_days) for r in
           history.user_activity_span(spark, odd_dir).collect()}
    assert got == {u: (s[0], s[1], s[2], len(s[3])) for u, s in spans.items()}


def test_top_user_trends_match_python(spark, odd_dir):
    all_rows = _all_rows(spark, odd_dir)
    top = _leaderboard(collections.Counter(r[2] for r in all_rows), 20)
    rank = {u: i + 1 for i, (u, _) in enumerate(top)}
    expected = collections.Counter(
        (rank[r[2]], r[2], r[1].year if r[1] else None, r[1].month if r[1] else None, r[1].day if r[1] else None)
        for r in all_rows if r[2] in rank
    )
    got = {tuple(r)[:5]: r["count"] for r in history.top_user_trends(spark, odd_dir).collect()}
    assert got == dict(expected)


def test_case_variants_and_backfill(spark, odd_dir):
    rows = read_store(spark, odd_dir).collect()
    spellings = collections.defaultdict(collections.Counter)
    for r in rows:
        if r.user is not None:
            spellings[r.user.lower()][r.user] += 1
    expected = {k: (len(v), sum(v.values()), sorted(v)) for k, v in spellings.items() if len(v) > 1}
    got = {r.folded: (r.variants, r.tweets, list(r.spellings)) for r in store.case_variant_users(spark, odd_dir).collect()}
    assert got == expected
    filled = store.backfill_retweets(spark, odd_dir)
    by_id = {r._id: r for r in rows}
    for r in filled.collect():
        original = by_id[r._id]
        if original.retweets is not None:
            assert (r.retweets, r.filled) == (original.retweets, False)
        elif original.id is None:
            assert (r.retweets, r.filled) == (None, False)
        else:
            assert r.filled and 0 <= r.retweets <= 9
    assert filled.where(F.col("filled")).groupBy("id").agg(F.countDistinct("retweets").alias("n")).where("n > 1").count() == 0


def test_approx_top_users_bounds_with_many_users(spark):
    """Far more distinct users than the sketch tracks, with one hot and a few warm users."""
    from chirpflow.operators.activity import approx_top_users

    n = 600_000
    users = spark.range(n).select(
        F.when(F.col("id") % 10 == 0, F.lit("hot"))
        .when(F.col("id") % 50 == 1, F.concat(F.lit("warm"), (F.col("id") % 7).cast("string")))
        .otherwise(F.concat(F.lit("u"), (F.xxhash64("id") % 200000).cast("string")))
        .alias("user")
    ).repartition(8)
    exact = {r.user: r["count"] for r in users.groupBy("user").count().collect()}
    assert len(exact) > 50_000
    got = approx_top_users(users, 20).collect()
    assert got[0].user == "hot"
    for r in got:
        assert exact[r.user] <= r["count"] <= exact[r.user] + 0.001 * n
    order = [(-r["count"], r.user) for r in got]
    assert order == sorted(order)


def test_approx_distinct_users_with_large_days(spark):
    """A day with hundreds of thousands of distinct users, and a small one."""
    import datetime as dt

    from chirpflow.operators.activity import approx_distinct_users_by_day

    rows = spark.range(400_000).select(
        F.when(F.col("id") % 100 == 0, F.lit(dt.datetime(2011, 4, 2, 12))).otherwise(F.lit(dt.datetime(2011, 4, 1, 12)))
        .alias("date"),
        F.concat(F.lit("u"), (F.col("id") % 250_000).cast("string")).alias("user"),
    )
    exact = {r.day: r.users for r in rows.groupBy(F.to_date("date").alias("day")).agg(F.countDistinct("user").alias("users")).collect()}
    got = approx_distinct_users_by_day(rows).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        assert abs(r.users - exact[r.day]) <= 0.06 * exact[r.day]
        assert r.tweets == rows.where(F.to_date("date") == r.day).count()
