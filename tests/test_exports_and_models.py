"""Exports that are read back, and the boosted and cross-validated sentiment models."""

import datetime as dt
import os

from compare import spark_rows
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fanpulse.plans import scoring, sentiment
from fanpulse.sources import tables as tb


def test_scored_capture_equals_its_export(spark, base, tmp_path):
    got = scoring.score_capture_files(spark, base, str(tmp_path / "out"))
    want = scoring.score_capture(tb.capture_lines(spark, base), sentiment.saved_model(spark, base))
    assert got.count() > 0 and spark_rows(got) == spark_rows(want)
    assert got.where(F.col("text").contains("https") | ~F.col("prediction").isin(0.0, 1.0)).count() == 0


def test_boosted_trees_learn_on_the_test_rows(spark, base):
    got = sentiment.boosted_sentiment(spark, base).cache()
    split = sentiment.train_test_split(spark, base).where("split = 'test'")
    assert spark_rows(got.select("NewIndex")) == spark_rows(split.select("NewIndex"))
    assert got.where("(probability > 0.5) <> (prediction = 1.0)").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        got.withColumn("label", F.col("label").cast("double")))
    assert auc >= 0.70


def test_the_best_cross_validated_setting_is_chosen(spark, base):
    rows = sentiment.cross_validated_sentiment(spark, base).collect()
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["mean_auc"] == max(r["mean_auc"] for r in rows)
    assert chosen[0]["mean_auc"] > 0.70
