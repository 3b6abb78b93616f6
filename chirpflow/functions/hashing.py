"""Repeatable synthetic values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed of the synthetic retweet count; changing it changes every backfill.
RETWEET_SEED = "retweets-v1"


def synthetic_retweets(tweet_id: Column, seed: str = RETWEET_SEED) -> Column:
    """An integer 0 to 9 derived only from the tweet id and a fixed seed.

    The archive carries no retweet count; its producer drew one at random.
    Hashing the id instead makes reruns, retries and repartitioning agree,
    and gives equal ids equal values.  Null ids give null.
    """
    digest = F.md5(F.concat(F.lit(seed + ":"), tweet_id.cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.when(tweet_id.isNotNull(), F.pmod(value, F.lit(10)).cast("int"))
