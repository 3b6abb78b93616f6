"""Post polarity learned from the archive's labelled records (Spark ML).

Features come from the text only: the presence of lower-cased word tokens,
hashed into a fixed-size vector, fed to a multinomial naive Bayes model.
Every stage is a distributed Spark ML stage; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.dates import event_day

NEGATIVE, POSITIVE = 0, 4
# Records whose id is a multiple of TEST_MODULUS are held out for testing,
# so repeated records always fall on the same side.
TEST_MODULUS = 5
HASH_FEATURES = 1 << 18
TOKEN_PATTERN = r"[^\p{L}\p{N}_@#']+"


def labelled_records(accepted: DataFrame) -> DataFrame:
    """Accepted records labelled negative (0) or positive (4); other labels are left out."""
    label = F.col("c0").try_cast("int")
    return accepted.where(label.isin(NEGATIVE, POSITIVE)).select(
        F.col("tweet_id").alias("id"), label.alias("label"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    )


def split_by_id(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and test sets by a rule on the id."""
    held_out = F.pmod(F.col("id"), F.lit(TEST_MODULUS)) == 0
    return labelled.where(~held_out), labelled.where(held_out)


def polarity_pipeline() -> Pipeline:
    """Word tokens, hashed presence features and a multinomial naive Bayes model.

    Training is one distributed aggregation of feature counts per label, so
    it scales with the records without iterative passes.
    """
    tokens = RegexTokenizer(inputCol="text", outputCol="_tokens", pattern=TOKEN_PATTERN, toLowercase=True)
    presence = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=HASH_FEATURES, binary=True)
    model = NaiveBayes(featuresCol="_features", labelCol="_target", modelType="multinomial", smoothing=1.0)
    return Pipeline(stages=[tokens, presence, model])


def train_polarity(train: DataFrame) -> PipelineModel:
    """Fit the pipeline on labelled records."""
    target = (F.col("label") == POSITIVE).cast("double")
    return polarity_pipeline().fit(train.withColumn("_target", target))


def daily_mood(tweets: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Mood of the tweets of each UTC day, in time order: day, tweets, positive, negative, mood.

    ``mood`` is the mean probability that a tweet is positive.  Tweets
    without a text are counted in ``tweets`` only, undated ones form the
    first row, and without a model no tweet has a mood.
    """
    if model is None:
        scored = tweets.select("date", F.lit(None).cast("double").alias("p"))
    else:
        read = model.transform(tweets.select("date", F.col("text").isNull().alias("_silent"), F.coalesce("text", F.lit("")).alias("text")))
        scored = read.select("date", F.when(~F.col("_silent"), vector_to_array("probability")[1]).alias("p"))
    return scored.groupBy(event_day(F.col("date")).alias("day")).agg(
        F.count("*").alias("tweets"), F.count_if(F.col("p") >= 0.5).alias("positive"), F.count_if(F.col("p") < 0.5).alias("negative"),
        F.avg("p").alias("mood")).orderBy(F.asc_nulls_first("day"))


def predict_polarity(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Predicted label (0 or 4) and probability of positive for each record."""
    scored = model.transform(records)
    p_positive = vector_to_array("probability")[1]
    return scored.select(
        "id",
        "label",
        F.when(p_positive >= 0.5, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE)).alias("predicted"),
        p_positive.alias("p_positive"),
    )
