"""A third of all rows on one key: one user, one id and one group of copies.

The rows are built here (made up for the test).  Every job must return
complete, exact results; the checks compare with plain aggregations.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chirpflow.operators import activity, leaderboard, quality, search

N = 300_000


@pytest.fixture(scope="module")
def skewed(spark):
    base = spark.range(N).select(
        F.col("id").alias("n"),
        (F.col("id") % 3 == 0).alias("hot"),
    )
    start = F.lit(dt.datetime(2011, 3, 20))
    rows = base.select(
        F.concat(F.lit("k"), F.col("n").cast("string")).alias("_id"),
        F.when(F.col("hot"), F.lit(7)).otherwise(F.col("n") + 100).cast("bigint").alias("id"),
        F.when(F.col("hot"), start).otherwise(start + F.make_interval(secs=F.col("n") * 17 % 7_257_600)).alias("date"),
        F.when(F.col("hot"), F.lit("daily_wirebot")).otherwise(F.concat(F.lit("u"), (F.col("n") % 5000).cast("string"))).alias("user"),
        F.when(F.col("hot"), F.lit("same text")).otherwise(F.concat(F.lit("t"), F.col("n").cast("string"))).alias("text"),
        F.when(F.col("hot"), F.lit(3)).otherwise((F.col("n") % 10).cast("int")).alias("retweets"),
    ).repartition(16)
    return rows.cache()


def test_top_users_and_per_day_leaderboards(skewed):
    top = leaderboard.top_users(skewed, 5).collect()
    assert (top[0].user, top[0]["count"]) == ("daily_wirebot", N // 3)
    by_day = activity.top_users_by_day(skewed, 3)
    exact = (
        skewed.groupBy(F.to_date("date").alias("day"), "user").count()
        .groupBy("day").agg(F.max("count").alias("best"))
    )
    joined = by_day.where("rank = 1").join(exact, "day")
    assert joined.where(F.col("count") != F.col("best")).count() == 0
    assert by_day.select("day").distinct().count() == exact.count()


def test_duplicates_and_copies(skewed):
    dup = {r.id: (r.copies, r.variants) for r in quality.duplicate_ids(skewed).collect()}
    assert dup == {7: (N // 3, 1)}
    deduped = quality.dedup_store(skewed)
    assert deduped.count() == N - N // 3 + 1
    assert deduped.where("id = 7").collect()[0]._id == skewed.where("id = 7").agg(F.min("_id")).collect()[0][0]


def test_spans_distinct_users_and_trend(skewed):
    span = {r.user: r for r in activity.user_activity_span(skewed).collect()}
    assert span["daily_wirebot"].tweets == N // 3 and span["daily_wirebot"].active_days == 1
    per_day = {r.day: r for r in activity.distinct_users_by_day(skewed).collect()}
    exact = {r.day: r for r in skewed.groupBy(F.to_date("date").alias("day")).agg(
        F.countDistinct("user").alias("users"), F.count(F.lit(1)).alias("tweets")).collect()}
    assert {d: (r.users, r.tweets) for d, r in per_day.items()} == {d: (r.users, r.tweets) for d, r in exact.items()}
    trend = search.search_trend(skewed, "user", "^daily_wirebot$").collect()
    assert [(r.year, r.month, r.day, r["count"]) for r in trend] == [(2011, 3, 20, N // 3)]


def test_sketches_on_the_hot_key(skewed):
    approx = activity.approx_top_users(skewed, 3).collect()
    assert approx[0].user == "daily_wirebot" and N // 3 <= approx[0]["count"] <= N // 3 + 0.001 * N
    quantiles = {r.p: r.value for r in activity.user_activity_quantiles(skewed).collect()}
    assert quantiles[1.0] == N // 3
