"""Terms that a day's tweets use far more than the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.functions.dates import event_day

# Letters with their combining marks, and decimal digits, of any script.
TERM = r"[\p{L}\p{M}\p{Nd}]+"
USUAL_DAYS = 7


def posts_per_term(tweets: DataFrame) -> DataFrame:
    """How many of each UTC day's tweets contain each term: day, term, posts."""
    terms = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(TERM), 0), F.lower))
    return tweets.where(F.col("date").isNotNull()).select(event_day(F.col("date")).alias("day"), F.explode(terms).alias("term")).groupBy("day", "term").agg(
        F.count("*").alias("posts"))


def trending_terms(tweets: DataFrame, k: int = 20) -> DataFrame:
    """Each day's ``k`` terms that stand out most from the seven days before.

    ``usual`` is a term's mean number of posts over the seven preceding
    calendar days, absent ones counting 0, and ``score`` how far the day
    exceeds it.  Days within the first week have nothing to compare with and
    are left out.  Every task keeps its own ``k`` best terms of a day before
    they are ranked together.
    """
    dated = tweets.where("date IS NOT NULL AND text IS NOT NULL")
    first = dated.agg(event_day(F.min("date")).alias("first_day"))
    week = Window.partitionBy("term").orderBy(F.unix_date("day")).rangeBetween(-USUAL_DAYS, -1)
    usual = F.coalesce(F.sum("posts").over(week), F.lit(0)) / USUAL_DAYS
    scored = posts_per_term(dated).withColumn("usual", usual).withColumn("score", (F.col("posts") - F.col("usual")) / F.sqrt(F.col("usual") + 1))
    best = Window.partitionBy("day").orderBy(F.desc("score"), F.desc("posts"), "term")
    comparable = scored.crossJoin(F.broadcast(first)).where(F.datediff("day", "first_day") >= USUAL_DAYS)
    return comparable.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "day", F.col("rank").cast("int").alias("rank"), "term", "posts", "usual", "score")
