"""How the all-time leaderboard stood at the end of each day."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.functions.dates import event_day
from chirpflow.operators.leaderboard import LEADERBOARD_SIZE


def _place() -> Column:
    """A value that sorts in leaderboard order: higher total first, then user, null last."""
    return F.struct((-F.col("total")).alias("total"), F.col("user").isNull().alias("unnamed"), F.coalesce("user", F.lit("")).alias("user"))


def _numbered_days(daily: DataFrame, k: int) -> DataFrame:
    """Days with tweets, numbered, and cut into periods in which several times ``k`` users tweeted: day, no, period."""
    in_order = Window.orderBy("day")
    before = F.coalesce(F.sum("active").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = daily.groupBy("day").agg(F.count("*").alias("active"))
    return days.select("day", F.row_number().over(in_order).alias("no"), F.floor(before / (4 * k)).alias("period"))


def running_totals(daily: DataFrame, days: DataFrame) -> DataFrame:
    """Each user's total at the end of every day they tweeted on, valid until the day numbered ``until``."""
    history = Window.partitionBy("user").orderBy("no")
    return daily.join(days, "day").select(
        "user", "no", "period", F.sum("count").over(history).alias("total"), F.lead("no").over(history).alias("until"))


def leaderboard_history(tweets: DataFrame, save: Callable[[DataFrame], DataFrame], k: int = LEADERBOARD_SIZE) -> DataFrame:
    """The ``k`` users with the most tweets up to the end of each UTC day: day, rank, user, count.

    Undated tweets and days without tweets are left out; null is a user, and
    equal totals are ordered by user, null last.

    Listing every user on every day would multiply users by days.  Totals
    never fall, so the k-th place among the users of one period is a bar that
    every listed user passes from the end of that period on.  A total is
    carried over the days only if it passes the bar of its own day, and is
    dropped where a later bar exceeds it.  ``save`` writes a table and reads
    it back, because the days and the totals are each used more than once.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    dated = tweets.where(F.col("date").isNotNull()).select(event_day(F.col("date")).alias("day"), "user")
    daily = save(dated.groupBy("day", "user").agg(F.count("*").alias("count")))
    days = save(_numbered_days(daily, k))
    totals = save(running_totals(daily, days).withColumn("place", _place()))

    best = totals.groupBy("period", "user").agg(F.min("place").alias("place"))
    kth = best.withColumn("rank", F.row_number().over(Window.partitionBy("period").orderBy("place"))).where(F.col("rank") <= k)
    reached = kth.where(F.col("rank") == k).select("period", F.col("place").alias("bar"))
    ends = days.groupBy("period").agg(F.max("no").alias("no")).join(reached, "period").select("no", "bar")
    so_far = Window.orderBy("no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bars = save(days.join(ends, "no", "left").select("day", "no", F.min("bar").over(so_far).alias("bar")))

    passes = F.col("bar").isNull() | (F.col("place") <= F.col("bar"))
    contenders = totals.join(bars.select("no", "bar"), "no").where(passes).drop("bar")
    last_day = bars.agg(F.max("no").alias("last_day"))
    until = F.coalesce(F.col("until") - 1, F.col("last_day"))
    carried = contenders.crossJoin(F.broadcast(last_day)).select("user", "total", "place", F.explode(F.sequence("no", until)).alias("no"))
    ranked = carried.join(bars, "no").where(passes).withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy("place")))
    return ranked.where(F.col("rank") <= k).select("day", F.col("rank").cast("int").alias("rank"), "user", F.col("total").alias("count"))
