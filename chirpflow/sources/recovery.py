"""Appending the tweets that a topic still holds but the store lacks, after a stream job was down."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.schemas import STORED_TWEET, TWEET_FIELDS
from chirpflow.sources.store import append_store, read_store_layout, staged, to_store_rows


def missing_tweets(topic: DataFrame, stored: DataFrame) -> DataFrame:
    """Tweets of the topic that the store lacks, one row per missing copy.

    The store keeps no offsets, so tweets are compared by their five fields,
    nulls equal to nulls.  A tweet that the topic holds three times and the
    store once is missing twice; one that only the store holds is ignored.
    Copies are counted before the shuffle, so a tweet with very many of them
    does not fill one task.
    """
    held = topic.select(*TWEET_FIELDS, F.lit(1).alias("_copies")).unionByName(stored.select(*TWEET_FIELDS, F.lit(-1).alias("_copies")))
    lacking = held.groupBy(*TWEET_FIELDS).agg(F.sum("_copies").alias("_copies")).where("_copies > 0")
    # A million copies per inner sequence keep the generated arrays small.
    parts = lacking.select("*", F.explode(F.expr("sequence(0L, (_copies - 1) DIV 1000000)")).alias("_part"))
    copies = F.expr("sequence(1L, least(1000000L, _copies - _part * 1000000))")
    return parts.select(*TWEET_FIELDS, F.explode(copies).alias("_copy")).drop("_copy")


def recover_missing(spark: SparkSession, topic: DataFrame, store_path: str, work_dir: str) -> DataFrame:
    """Append the missing tweets to a day-partitioned store and return them.

    They are first written to ``work_dir``, a new folder, because the store
    they are compared with changes.  A run that stops while it appends can be
    repeated: what already arrived counts as stored.  The stream job must not
    write to the store in the meantime.
    """
    missing = staged(to_store_rows(missing_tweets(topic, read_store_layout(spark, store_path))), f"{work_dir}/missing")
    append_store(missing, store_path)
    return missing.select(*STORED_TWEET.names)
