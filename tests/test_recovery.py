"""Recovery of tweets that a topic holds and the store lacks."""

from __future__ import annotations

from collections import Counter

from chirpflow.operators.messages import decode_messages
from chirpflow.schemas import TWEET
from chirpflow.sources.recovery import missing_tweets, recover_missing
from chirpflow.sources.store import append_store, read_store_layout
from chirpflow.sources.tables import read_messages
from tests.helpers import rows, ts


def test_copies_and_nulls(spark):
    # Made-up tweets: three copies of which one is stored, an undecodable one twice, one only in the store.
    good, other, empty = (1, ts("2009-04-06 22:19:45"), "ann", "Good", 3), (2, None, "Ann", "good ", None), (None,) * 5
    topic = spark.createDataFrame([good, good, good, empty, empty, other], TWEET)
    stored = spark.createDataFrame([good, empty, (2, None, "Ann", "good", None)], TWEET)
    assert Counter(map(tuple, missing_tweets(topic, stored).collect())) == {good: 2, empty: 1, other: 1}
    assert missing_tweets(topic.limit(0), stored).collect() == []


def test_recovery_can_be_repeated(spark, odd_dir, scratch):
    tweets = decode_messages(read_messages(spark, odd_dir))
    everything = rows(tweets.select("id", "date", "user", "text", "retweets"))
    append_store(decode_messages(read_messages(spark, odd_dir).where("offset % 3 = 0")), f"{scratch}/store")
    before = read_store_layout(spark, f"{scratch}/store").count()
    assert recover_missing(spark, tweets, f"{scratch}/store", f"{scratch}/first").count() == len(everything) - before > 0
    assert rows(read_store_layout(spark, f"{scratch}/store").select("id", "date", "user", "text", "retweets")) == everything
    assert recover_missing(spark, tweets, f"{scratch}/store", f"{scratch}/second").count() == 0


def test_a_store_that_does_not_exist_yet(spark, sf001, scratch):
    tweets = decode_messages(read_messages(spark, sf001))
    assert recover_missing(spark, tweets, f"{scratch}/store", scratch).count() == tweets.count()
