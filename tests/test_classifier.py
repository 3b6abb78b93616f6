"""Polarity classifier: held-out accuracy and ranking quality."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from chirpflow.plans import ingest


def test_held_out_quality(spark, sf01):
    scored = ingest.polarity_classifier(spark, sf01).cache()
    n = scored.count()
    assert n > 100
    assert scored.where(F.pmod("id", F.lit(5)) != 0).count() == 0
    assert {r.label for r in scored.select("label").distinct().collect()} == {0, 4}
    accuracy = scored.where(F.col("label") == F.col("predicted")).count() / n
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_positive", labelCol="_y").evaluate(
        scored.withColumn("_y", (F.col("label") == 4).cast("double"))
    )
    assert accuracy >= 0.75
    assert auc >= 0.80
    assert scored.where((F.col("p_positive") < 0) | (F.col("p_positive") > 1)).count() == 0


def test_nothing_to_learn_from(spark, odd_dir, scratch):
    spark.read.parquet(f"{odd_dir}/archive_records.parquet").where("false").write.parquet(f"{scratch}/archive_records.parquet")
    assert ingest.polarity_classifier(spark, scratch).collect() == []
