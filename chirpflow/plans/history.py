"""Jobs over stored history plus decoded messages: the leaderboard family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.operators import activity, leaderboard
from chirpflow.operators.messages import decode_messages
from chirpflow.schemas import TWEET_FIELDS
from chirpflow.session import configure_session, new_run_dir
from chirpflow.sources.tables import read_messages, read_store
from chirpflow.sources.topics import publish


def combine_history(store: DataFrame, decoded: DataFrame) -> DataFrame:
    """Stored rows and decoded messages as one tweet table, every row of both kept.

    ``source`` tells which side a row came from; nothing is matched on id.
    """
    return store.select(F.lit("store").alias("source"), *TWEET_FIELDS).unionByName(
        decoded.select(F.lit("message").alias("source"), *TWEET_FIELDS)
    )


def all_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history plus decoded new messages."""
    configure_session(spark)
    return combine_history(read_store(spark, tables_dir), decode_messages(read_messages(spark, tables_dir)))


def top_users(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` users with the most tweets over history plus messages."""
    return leaderboard.top_users(all_tweets(spark, tables_dir), k)


def leaderboard_share(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Each top-``k`` user's share of the top-``k`` total."""
    return leaderboard.with_share(top_users(spark, tables_dir, k))


def leaderboard_snapshot(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The current top users packed into one JSON snapshot message (none when empty).

    The message is published to a topic folder of the run, from which it is returned.
    """
    topic = f"{new_run_dir(spark, 'leaderboard_snapshot')}/topic"
    publish(leaderboard.pack_snapshot(top_users(spark, tables_dir, k)), topic)
    return spark.read.text(topic)


def approx_top_users(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Heavy users with bounded-error counts, in one pass over history plus messages."""
    return activity.approx_top_users(all_tweets(spark, tables_dir), k)


def user_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's first and last tweet time, tweets and active days."""
    return activity.user_activity_span(all_tweets(spark, tables_dir))


def top_user_trends(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Daily tweet counts of each of the top ``k`` users."""
    return activity.top_user_trends(all_tweets(spark, tables_dir), k)
