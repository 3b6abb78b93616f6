"""Store hygiene: repeated ids, exact copies, missing values and case variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.hashing import synthetic_retweets
from chirpflow.schemas import TWEET_FIELDS


def duplicate_ids(store: DataFrame) -> DataFrame:
    """Ids held by two or more rows, with the number of copies and of distinct versions.

    Two grouping steps, each with map-side partial aggregation: first per
    id and version, then per id.  A hot id is collapsed before it is
    shuffled.
    """
    versions = (
        store.where(F.col("id").isNotNull())
        .groupBy("id", "date", "user", "text", "retweets")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_id = versions.groupBy("id").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("variants")
    )
    return per_id.where(F.col("copies") > 1)


def dedup_store(store: DataFrame) -> DataFrame:
    """One row per group of exact copies (all five fields equal, nulls equal).

    The least storage key of each group is kept.  Grouping treats nulls as
    equal values, so rows with all five fields null form one group.
    """
    return store.groupBy(*TWEET_FIELDS).agg(F.min("_id").alias("_id")).select("_id", *TWEET_FIELDS)


def quality_report(store: DataFrame) -> DataFrame:
    """Missing values per tweet column, plus rows in which all five are missing.

    One pass computes every counter; the result is turned into rows.
    """
    all_null = F.lit(True)
    for c in TWEET_FIELDS:
        all_null = all_null & F.col(c).isNull()
    counters = [F.count(F.lit(1)).alias("rows")]
    counters += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in TWEET_FIELDS]
    counters.append(F.count_if(all_null).alias("null_all_null"))
    names = [*TWEET_FIELDS, "all_null"]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("column"), F.col(f"null_{n}").alias("nulls")) for n in names])
    )
    return store.agg(*counters).select("rows", stacked.alias("_r")).select("_r.column", "rows", "_r.nulls")


def case_variant_users(store: DataFrame) -> DataFrame:
    """Names that differ only in case: the folded name, its spellings and their tweets.

    Folding is full Unicode lower-casing.  Spellings are grouped first, so
    the list per folded name holds distinct spellings only.
    """
    spellings = (
        store.where(F.col("user").isNotNull())
        .groupBy(F.lower("user").alias("folded"), "user")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    grouped = spellings.groupBy("folded").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("_n").alias("tweets"),
        F.sort_array(F.collect_list("user")).alias("spellings"),
    )
    return grouped.where(F.col("variants") >= 2)


def backfill_retweets(store: DataFrame) -> DataFrame:
    """Supply missing retweet counts from the id, never overwriting a stored one."""
    filled = F.col("retweets").isNull() & F.col("id").isNotNull()
    return store.select(
        "_id",
        "id",
        "date",
        "user",
        "text",
        F.coalesce(F.col("retweets"), synthetic_retweets(F.col("id"))).alias("retweets"),
        filled.alias("filled"),
    )
