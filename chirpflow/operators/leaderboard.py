"""User counts, the top-k leaderboard and its JSON snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.functions import json as J
from chirpflow.functions.text import utf8_text
from chirpflow.operators.sequence import previous_row_value
from chirpflow.operators.stages import computed_once

LEADERBOARD_SIZE = 20


def count_by_user(tweets: DataFrame) -> DataFrame:
    """Rows per user name, compared exactly; null users form one group.

    Partial aggregation before the shuffle keeps a prolific user from
    becoming a hot task.
    """
    return tweets.groupBy("user").agg(F.count(F.lit(1)).alias("count"))


def leaderboard_order() -> list[Column]:
    """Count descending, then user ascending by code point, null users last."""
    return [F.desc("count"), F.asc_nulls_last("user")]


def rank_top(counts: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """The first ``k`` rows of per-user counts in leaderboard order, with their rank.

    ``limit`` after ``orderBy`` plans as a top-k (``TakeOrderedAndProject``):
    every task keeps only its best ``k`` rows, so no global sort happens.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    top = counts.orderBy(*leaderboard_order()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*leaderboard_order())).cast("int").alias("rank"), "user", "count")


def top_users(tweets: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """The ``k`` users with the most tweets: rank, user, count."""
    return rank_top(count_by_user(tweets), k)


def with_share(top: DataFrame) -> DataFrame:
    """Each row's share of the total count of the (at most k) rows given."""
    total = F.sum("count").over(Window.partitionBy())
    return top.withColumn("share", F.when(total != 0, F.col("count") / total))


def pack_snapshot(top: DataFrame) -> DataFrame:
    """The leaderboard as one JSON array ``[{"user", "count"}, ...]`` in rank order.

    A null user is written as ``"user": null``.  With no rows the result is
    empty, so nothing is published.  The input holds at most k rows.
    """
    ordered = F.sort_array(F.collect_list(F.struct("rank", "user", "count")))
    packed = top.agg(ordered.alias("_entries")).where(F.size("_entries") > 0)
    entries = F.transform("_entries", lambda x: F.struct(x["user"].alias("user"), x["count"].alias("count")))
    return packed.select(F.to_json(entries, {"ignoreNullFields": "false"}).alias("value"))


def parsed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshot messages with their text, keeping those whose value is a JSON array."""
    texts = computed_once(
        snapshots.select("topic", "partition", "offset", "timestamp", F.col("value").alias("_raw")),
        {"value": utf8_text(F.col("_raw"))},
    ).drop("_raw")
    staged = computed_once(texts, {"_json": J.parse(F.col("value"))})
    readable = computed_once(staged, {"_array": J.is_array(F.col("value"), F.col("_json"))})
    return readable.where(F.col("_array")).drop("_array")


def explode_snapshots(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of parsed snapshots (rows with a ``_json`` array)."""
    elements = F.call_function("variant_get", F.col("_json"), F.lit("$"), F.lit("array<variant>"))
    exploded = parsed.select(*keep, F.posexplode(elements).alias("_pos", "_element"))
    user = J.as_string(J.field(F.col("_element"), "user"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("position"),
        user.alias("user"),
        F.substring_index(user, " ", 1).alias("label"),
        J.leading_integer(J.field(F.col("_element"), "count")).alias("count"),
    )


def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """One row per listed user of every readable snapshot.

    ``user`` is the element's user string (null if absent), ``label`` the user
    up to its first space, ``count`` the element's count read as an integer
    (a numeric string gives its leading integer).  Equal labels stay
    separate rows.
    """
    return explode_snapshots(parsed_snapshots(snapshots), ["partition", "offset"])


def current_snapshot(snapshots: DataFrame) -> DataFrame:
    """The readable snapshot a newly connected viewer should see: the latest one.

    Latest means greatest timestamp, then higher partition, then higher
    offset.  One row, or none when no snapshot is readable.
    """
    return (
        parsed_snapshots(snapshots)
        .orderBy(F.desc("timestamp"), F.desc("partition"), F.desc("offset"))
        .limit(1)
        .select("partition", "offset", "timestamp", "value")
    )


def leaderboard_page(snapshots: DataFrame) -> DataFrame:
    """Pie-chart rows of the current snapshot with each user's share of its total."""
    current = current_snapshot(snapshots).withColumn("_json", J.parse(F.col("value")))
    rows = explode_snapshots(current, [])
    return with_share(rows).orderBy("position")


def leader_changes(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose first-placed user differs from the previous snapshot of the partition.

    Only non-empty readable snapshots count.  The first one of each partition
    is listed with a null ``previous``.  The previous snapshot is found with a
    blocked scan over offsets, so a long-lived partition never lands in one
    task.
    """
    elements = F.call_function("variant_get", F.col("_json"), F.lit("$"), F.lit("array<variant>"))
    first = F.get(elements, 0)
    leaders = (
        parsed_snapshots(snapshots)
        .where(F.size(elements) > 0)
        .select(
            "topic",
            "partition",
            "offset",
            J.as_string(J.field(first, "user")).alias("leader"),
            J.leading_integer(J.field(first, "count")).alias("leader_count"),
        )
    )
    with_prev = previous_row_value(leaders, ["topic", "partition"], "offset", "leader", "_prev")
    changed = F.col("_prev").isNull() | ~F.col("leader").eqNullSafe(F.col("_prev.value"))
    return with_prev.where(changed).select(
        "partition", "offset", "leader", F.col("_prev.value").alias("previous"), "leader_count"
    )
