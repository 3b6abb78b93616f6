"""Per-user and per-day activity: daily series, spans, per-day leaderboards and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.functions.dates import event_day
from chirpflow.operators.leaderboard import LEADERBOARD_SIZE, count_by_user, leaderboard_order, rank_top, top_users
from chirpflow.operators.search import day_parts, in_range

# Quantile probabilities reported for tweets per user.
ACTIVITY_PROBABILITIES = [0.5, 0.9, 0.99, 0.999, 1.0]
# percentile_approx accuracy: rank error at most 1/ACCURACY of the users.
QUANTILE_ACCURACY = 10_000
# Relative standard error of the distinct-user estimate.
DISTINCT_RSD = 0.01
# Fewest items the frequent-items sketch tracks, and items per requested user; its error is about
# 3.5/items of all rows, so with eight per user it stays below half of the k-th part of them.
TOP_K_TRACKED = 8192
TOP_K_TRACKED_EACH = 8
# Buckets a day's users are spread over before the per-day top-k.
TOP_K_SALT = 32


def user_daily_counts(tweets: DataFrame) -> DataFrame:
    """Rows per user and UTC day; null user and null day are groups of their own."""
    return tweets.groupBy("user", event_day(F.col("date")).alias("day")).agg(F.count(F.lit(1)).alias("count"))


def distinct_users_by_day(tweets: DataFrame) -> DataFrame:
    """Distinct non-null users and all rows per UTC day (rows with a date).

    Grouping by (day, user) first collapses each user's rows map-side, so a
    busy day is counted without one task seeing all of its rows.
    """
    per_user = (
        tweets.where(F.col("date").isNotNull())
        .groupBy(event_day(F.col("date")).alias("day"), "user")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_user.groupBy("day").agg(F.count("user").alias("users"), F.sum("_n").alias("tweets"))


def approx_distinct_users_by_day(tweets: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users and exact rows per UTC day, in one pass (HyperLogLog++)."""
    return (
        tweets.where(F.col("date").isNotNull())
        .groupBy(event_day(F.col("date")).alias("day"))
        .agg(F.approx_count_distinct("user", rsd).alias("users"), F.count(F.lit(1)).alias("tweets"))
    )


def retweet_histogram(tweets: DataFrame) -> DataFrame:
    """Rows per UTC day and retweet value; nulls are groups of their own."""
    return tweets.groupBy(event_day(F.col("date")).alias("day"), "retweets").agg(F.count(F.lit(1)).alias("count"))


def user_activity_span(tweets: DataFrame) -> DataFrame:
    """Per user: all rows, first and last non-null date and the number of active days."""
    per_day = tweets.groupBy("user", event_day(F.col("date")).alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("date").alias("_first"), F.max("date").alias("_last")
    )
    return per_day.groupBy("user").agg(
        F.sum("_n").alias("tweets"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
        F.count("_day").alias("active_days"),
    )


def top_k_per_group(counts: DataFrame, group_col: str, k: int, salt_buckets: int = TOP_K_SALT) -> DataFrame:
    """The first ``k`` users of each group in leaderboard order, with their rank.

    Each group's users are first cut to ``k`` within hash buckets of the
    user name, then ranked per group among at most ``k * salt_buckets``
    candidates, so a busy group never sorts all of its users in one task.
    """
    bucket = F.pmod(F.xxhash64("user"), F.lit(salt_buckets))
    order = leaderboard_order()
    local = Window.partitionBy(group_col, "_bucket").orderBy(*order)
    candidates = (
        counts.withColumn("_bucket", bucket)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
    )
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy(group_col).orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group_col, "rank", "user", "count")


def top_users_by_day(tweets: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Each UTC day's own leaderboard of its ``k`` busiest users."""
    counts = (
        tweets.where(F.col("date").isNotNull())
        .groupBy(event_day(F.col("date")).alias("day"), "user")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return top_k_per_group(counts, "day", k)


def top_users_in_range(tweets: DataFrame, start, end, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """The leaderboard of tweets dated within an inclusive range."""
    cond = in_range(start, end, day_column="event_day" if "event_day" in tweets.columns else None)
    scoped = tweets.where(F.col("date").isNotNull())
    return top_users(scoped if cond is None else scoped.where(cond), k)


def top_user_trends(tweets: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Daily counts of each of the top ``k`` users.

    The tweets are counted once per (user, day); the leaderboard is ranked
    from those counts, and the same counts are kept for the top ``k``
    users.  Both branches share one scan and one shuffle (Spark reuses the
    exchange), and the leaderboard (at most ``k`` rows) is broadcast.
    """
    daily = tweets.groupBy("user", *day_parts()).agg(F.count(F.lit(1)).alias("count"))
    totals = daily.groupBy("user").agg(F.sum("count").alias("count"))
    top = rank_top(totals, k).select("rank", F.col("user").alias("_top_user"))
    joined = daily.join(F.broadcast(top), daily["user"].eqNullSafe(top["_top_user"]))
    return joined.select("rank", "user", "year", "month", "day", "count")


def user_activity_quantiles(tweets: DataFrame, probabilities=ACTIVITY_PROBABILITIES,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of tweets per user (null user excluded); p = 1 is the exact maximum."""
    counts = count_by_user(tweets.where(F.col("user").isNotNull()))
    inner = [p for p in probabilities if p < 1.0]
    agg = counts.agg(
        F.percentile_approx("count", inner, accuracy).alias("_q"),
        F.max("count").alias("_max"),
    )
    pairs = [F.struct(F.lit(float(p)).alias("p"), F.get(F.col("_q"), i).alias("value")) for i, p in enumerate(inner)]
    if any(p >= 1.0 for p in probabilities):
        pairs.append(F.struct(F.lit(1.0).alias("p"), F.col("_max").alias("value")))
    return agg.select(F.explode(F.array(*pairs)).alias("_r")).select(
        "_r.p", F.col("_r.value").cast("bigint").alias("value")
    ).where(F.col("value").isNotNull())


def approx_top_users(tweets: DataFrame, k: int = LEADERBOARD_SIZE, tracked: int | None = None) -> DataFrame:
    """Heavy users with bounded-error counts in one pass (frequent-items sketch).

    Each estimate is at least the exact count and exceeds it by at most
    about ``3.5 / tracked`` of all rows, where ``tracked`` grows with ``k``
    unless it is given; null users are an item like any other.  The sketch keeps twice ``k`` candidates so ties at the cut follow
    the leaderboard order.
    """
    tracked = tracked or max(TOP_K_TRACKED, TOP_K_TRACKED_EACH * k)
    sketch = tweets.agg(F.call_function("approx_top_k", F.col("user"), F.lit(2 * k), F.lit(tracked)).alias("_top"))
    candidates = sketch.select(F.explode("_top").alias("_c")).select(
        F.col("_c.item").alias("user"), F.col("_c.count").cast("bigint").alias("count")
    )
    return candidates.orderBy(*leaderboard_order()).limit(k)
