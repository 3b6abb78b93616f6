"""Searches over stored tweets and their daily trends.

A search matches the text or the user name against a regular expression
(Java syntax, unanchored, case-insensitive with Unicode folding, not
escaped) or the retweet count by equality, optionally inside an inclusive
time range, and counts the matches per UTC calendar day.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.dates import instant_literal, to_instant
from chirpflow.functions.text import matches, validate_pattern

# Search kinds, with the numeric codes the web form sends.
SEARCH_KINDS = {"text": "text", "user": "user", "retweets": "retweets", "1": "text", "2": "user", "3": "retweets"}

_INT = re.compile(r"^\s*(-?\d+)\s*$")


def search_kind(by) -> str:
    """Normalise a search kind: text, user or retweets, or the codes 1, 2, 3."""
    kind = SEARCH_KINDS.get(str(by).strip().lower()) if by is not None else None
    if kind is None:
        raise ValueError(f"unknown search kind: {by!r}; use text, user or retweets (1, 2, 3)")
    return kind


def retweet_count(query) -> int:
    """A retweet search argument as an integer; a non-integer is an error."""
    if isinstance(query, bool):
        raise ValueError(f"not an integer retweet count: {query!r}")
    if isinstance(query, int):
        value = query
    else:
        m = _INT.match(str(query)) if query is not None else None
        if not m:
            raise ValueError(f"not an integer retweet count: {query!r}")
        value = int(m.group(1))
    if not -(2**31) <= value < 2**31:
        raise ValueError(f"retweet count out of range: {query!r}")
    return value


def in_range(start=None, end=None, column: str = "date", day_column: str | None = None) -> Column | None:
    """Inclusive range condition on a timestamp column; a bare date is its midnight.

    With ``day_column`` (the store's ``event_day`` partition column) the
    matching day bounds are added as well, so the scan skips whole day
    folders instead of only row groups.
    """
    cond = None
    if start is not None:
        cond = F.col(column) >= instant_literal(start)
        if day_column:
            cond = cond & (F.col(day_column) >= F.lit(to_instant(start).date()))
    if end is not None:
        upper = F.col(column) <= instant_literal(end)
        if day_column:
            upper = upper & (F.col(day_column) <= F.lit(to_instant(end).date()))
        cond = upper if cond is None else cond & upper
    return cond


def _day_column(tweets: DataFrame) -> str | None:
    return "event_day" if "event_day" in tweets.columns else None


def search_condition(spark: SparkSession, by, query, start=None, end=None, day_column: str | None = None) -> Column:
    """The row condition of a search; invalid arguments raise ``ValueError``."""
    kind = search_kind(by)
    if kind == "retweets":
        cond = F.col("retweets") == F.lit(retweet_count(query))
    else:
        if not isinstance(query, str):
            raise ValueError(f"a {kind} search needs a pattern string, got {query!r}")
        validate_pattern(spark, query)
        cond = matches(kind, query)
    rng = in_range(start, end, day_column=day_column)
    return cond if rng is None else cond & rng


def filter_text(tweets: DataFrame, pattern: str) -> DataFrame:
    """Tweets whose text contains a match of the pattern."""
    return tweets.where(search_condition(tweets.sparkSession, "text", pattern))


def filter_user(tweets: DataFrame, pattern: str) -> DataFrame:
    """Tweets whose user name contains a match of the pattern (``ann`` finds ``Joanna``)."""
    return tweets.where(search_condition(tweets.sparkSession, "user", pattern))


def filter_retweets(tweets: DataFrame, n) -> DataFrame:
    """Tweets with exactly ``n`` retweets."""
    return tweets.where(search_condition(tweets.sparkSession, "retweets", n))


def filter_date_range(tweets: DataFrame, start=None, end=None) -> DataFrame:
    """Tweets dated within ``[start, end]``; a null date never matches."""
    cond = in_range(start, end, day_column=_day_column(tweets))
    return tweets if cond is None else tweets.where(cond)


def day_parts(column: str = "date") -> list[Column]:
    """UTC year, month and day of a timestamp column."""
    ts = F.col(column)
    return [F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day")]


def count_by_day(tweets: DataFrame) -> DataFrame:
    """Rows per UTC calendar day, in time order; null dates form the first row."""
    return (
        tweets.groupBy(*day_parts())
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"), F.asc_nulls_first("day"))
    )


def search_trend(tweets: DataFrame, by, query, start=None, end=None) -> DataFrame:
    """Daily counts of the tweets a search matches."""
    cond = search_condition(tweets.sparkSession, by, query, start, end, _day_column(tweets))
    return count_by_day(tweets.where(cond))


def hourly_trend(tweets: DataFrame, by, query, start=None, end=None) -> DataFrame:
    """Counts of the tweets a search matches per UTC hour, in time order; null dates form the first row."""
    cond = search_condition(tweets.sparkSession, by, query, start, end, _day_column(tweets))
    hours = tweets.where(cond).groupBy(F.date_trunc("hour", "date").alias("hour"))
    return hours.agg(F.count(F.lit(1)).alias("count")).orderBy(F.asc_nulls_first("hour"))


def combined_condition(spark: SparkSession, text_pattern=None, user_pattern=None, retweets=None,
                       start=None, end=None, day_column: str | None = None) -> Column:
    """All given search conditions together; no condition at all matches every row."""
    conds = []
    if text_pattern is not None:
        conds.append(search_condition(spark, "text", text_pattern))
    if user_pattern is not None:
        conds.append(search_condition(spark, "user", user_pattern))
    if retweets is not None:
        conds.append(search_condition(spark, "retweets", retweets))
    rng = in_range(start, end, day_column=day_column)
    if rng is not None:
        conds.append(rng)
    cond = F.lit(True)
    for c in conds:
        cond = cond & c
    return cond


def search_combined(tweets: DataFrame, text_pattern=None, user_pattern=None, retweets=None,
                    start=None, end=None) -> DataFrame:
    """Daily counts of the tweets matching every given condition."""
    cond = combined_condition(tweets.sparkSession, text_pattern, user_pattern, retweets, start, end,
                              _day_column(tweets))
    return count_by_day(tweets.where(cond))


def day_label() -> Column:
    """``year/month/day`` without zero padding, null for the null-date row."""
    return F.when(F.col("year").isNotNull(), F.concat_ws("/", "year", "month", "day"))


def trend_page(trend: DataFrame) -> DataFrame:
    """Line-chart rows: the daily counts with a display label, ordered by the numbers."""
    return trend.select("year", "month", "day", day_label().alias("label"), "count").orderBy(
        F.asc_nulls_first("year"), F.asc_nulls_first("month"), F.asc_nulls_first("day")
    )


def trend_reply(trend: DataFrame) -> DataFrame:
    """The daily counts as the one JSON array the web server returns.

    Each element is ``{"_id": {"year", "month", "day"}, "count"}`` in time
    order, the null-date group first; no matches give ``[]``.  The trend has
    one row per day, so the array is bounded by the number of days.
    """
    element = F.struct(
        F.struct(F.col("year").isNotNull().alias("dated"), "year", "month", "day").alias("key"),
        F.struct(F.struct("year", "month", "day").alias("_id"), F.col("count")).alias("payload"),
    )
    ordered = F.sort_array(F.collect_list(element))
    payload = F.transform(ordered, lambda x: x["payload"])
    return trend.agg(F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))
