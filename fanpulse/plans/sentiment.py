"""Sentiment model jobs: features, splits, training, evaluation, scoring.

The model is trained from the labelled table and published as one
PipelineModel under the shared folder; scoring jobs load the newest complete
version, training one first only when none exists.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse import session as ss
from fanpulse.models import sentiment as sm
from fanpulse.plans.text import remove_stop_words_expr
from fanpulse.functions import text as tx
from fanpulse.sources import tables as tb


def _training(spark: SparkSession, base: str) -> DataFrame:
    return sm.labelled(tb.dealt(tb.read_table(spark, base, "training_tweets")))


def _hashed(spark: SparkSession, base: str, buckets: int) -> DataFrame:
    t = tb.training_tweets(spark, base)
    terms = remove_stop_words_expr(tx.post_tokens("SentimentText"), sm.default_stop_words())
    rows = t.select("NewIndex", terms.alias("terms"))
    return HashingTF(inputCol="terms", outputCol="tf_vec", numFeatures=buckets).transform(rows)


def _explode_vector(df: DataFrame, vec: str, value: str) -> DataFrame:
    """(bucket, value) rows for the non-zero entries of a vector column."""
    entries = F.transform(vector_to_array(F.col(vec)),
                          lambda x, i: F.struct(i.cast("int").alias("bucket"), x.alias(value)))
    return df.select("*", F.inline(F.filter(entries, lambda e: e[value] != 0)))


def hashed_term_frequency(spark: SparkSession, base: str,
                          buckets: int = sm.NUM_FEATURES) -> DataFrame:
    """Hashed term counts per training text (Murmur3 x86 32-bit, seed 42, mod B)."""
    hashed = _hashed(spark, base, buckets)
    return _explode_vector(hashed, "tf_vec", "tf").select("NewIndex", "bucket", "tf")


def idf_weights(spark: SparkSession, base: str, buckets: int = sm.NUM_FEATURES) -> DataFrame:
    """IDF fitted over all rows; weight = tf * ln((N + 1) / (doc_freq + 1)).

    The fitted document frequencies form a table of at most B rows, joined to
    the term rows by broadcast (B is a model setting, not a data size).
    """
    hashed = _hashed(spark, base, buckets)
    model = IDF(inputCol="tf_vec", outputCol="w_vec").fit(hashed)
    idf = model.idf.toArray().tolist()
    doc_freq = list(model.docFreq)
    weights = spark.createDataFrame(
        [(i, int(doc_freq[i]), float(idf[i])) for i in range(len(idf))],
        "bucket int, doc_freq bigint, idf double")
    terms = _explode_vector(hashed, "tf_vec", "tf").select("NewIndex", "bucket", "tf")
    return (terms.join(F.broadcast(weights), "bucket")
            .select("NewIndex", "bucket", "tf", "doc_freq",
                    (F.col("tf") * F.col("idf")).alias("weight")))


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    t = tb.training_tweets(spark, base)
    return t.select("NewIndex", sm.split_label(F.col("NewIndex")).alias("split"))


def _scored_test(model, test: DataFrame) -> DataFrame:
    scored = sm.score(model, test)
    return scored.select(F.col("key").alias("NewIndex"), F.col("label").cast("int").alias("label"),
                         "probability",
                         F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def sentiment_forest(spark: SparkSession, base: str) -> DataFrame:
    """Forest trained on the training split (IDF fitted there only), scored on the test split."""
    data = _training(spark, base)
    model = sm.fit_forest(data.where(F.col("split") == "train"))
    return _scored_test(model, data.where(F.col("split") == "test"))


def boosted_sentiment(spark: SparkSession, base: str) -> DataFrame:
    # Boosting checkpoints its intermediate state every few iterations.
    ss.ensure_checkpoint_dir(spark)
    data = _training(spark, base)
    model = sm.sentiment_pipeline(sm.boosted()).fit(data.where(F.col("split") == "train"))
    return _scored_test(model, data.where(F.col("split") == "test"))


def cross_validated_sentiment(spark: SparkSession, base: str) -> DataFrame:
    data = _training(spark, base)
    _, rows = sm.cross_validate(data.where(F.col("split") == "train"))
    return spark.createDataFrame(rows, "num_trees int, max_depth int, mean_auc double, "
                                       "chosen boolean")


def holdout_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC area of the forest's test-row probabilities."""
    scored = sentiment_forest(spark, base).cache()
    try:
        auc = sm.auc_evaluator("label", "probability").evaluate(
            scored.withColumn("label", F.col("label").cast("double")))
        n = scored.count()
    finally:
        scored.unpersist()
    return spark.createDataFrame([(float(auc), int(n))], "auc double, rows bigint")


def holdout_accuracy(spark: SparkSession, base: str, model: str = "forest") -> DataFrame:
    scored = (sentiment_forest(spark, base) if model == "forest"
              else boosted_sentiment(spark, base))
    return scored.agg(
        F.avg((F.col("prediction") == F.col("label").cast("double")).cast("double"))
        .alias("accuracy"),
        F.count(F.lit(1)).alias("rows"))


def save_and_reload_model(spark: SparkSession, base: str) -> DataFrame:
    """Fit, save as one artefact, load back, and score the test rows with both."""
    data = _training(spark, base)
    model = sm.fit_forest(data.where(F.col("split") == "train"))
    root = sm.model_root(spark, tb.table_path(base, "training_tweets"), "sentiment-roundtrip")
    path = sm.publish_model(spark, model, root)
    reloaded = sm.load_model(path)
    test = data.where(F.col("split") == "test")
    before = sm.score(model, test.select("key", sm.TEXT_COL), prediction="prediction_before",
                      probability="probability_before")
    after = sm.score(reloaded, before, prediction="prediction_after", probability="probability_after")
    return after.select(F.col("key").alias("NewIndex"), "prediction_before", "prediction_after")


def retrain(spark: SparkSession, training: DataFrame, model_root: str):
    """Split, cross-validate, test and publish; returns (model path, metric rows).

    Nothing is fitted before the split, and the cross-validated best chain is
    refitted on the training rows only, so no held-out row shapes the model.
    """
    ss.ensure_checkpoint_dir(spark)
    data = sm.labelled(tb.dealt(training)).cache()
    try:
        train = data.where(F.col("split") == "train")
        test = data.where(F.col("split") == "test")
        best, cv_rows = sm.cross_validate(train)
        test_auc = sm.auc_evaluator().evaluate(best.transform(test))
        counts = {r["split"]: r["n"] for r in
                  data.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
        path = sm.publish_model(spark, best, model_root)
    finally:
        data.unpersist()
    chosen = next(r for r in cv_rows if r[3])
    metrics = [("cv_auc", float(chosen[2])), ("test_auc", float(test_auc)),
               ("train_rows", float(counts.get("train", 0))),
               ("test_rows", float(counts.get("test", 0)))]
    return path, metrics


def retrain_from_labelled_file(spark: SparkSession, csv_path: str, model_root: str) -> DataFrame:
    """Retrain from the labelled CSV file (header, fixed six-column schema) and
    publish the model under `model_root`; returns the metrics table."""
    from fanpulse.sources.files import read_labelled_csv
    _, metrics = retrain(spark, read_labelled_csv(spark, csv_path), model_root)
    return spark.createDataFrame(metrics, "metric string, value double")


def retrain_sentiment_model(spark: SparkSession, base: str) -> DataFrame:
    root = sm.model_root(spark, tb.table_path(base, "training_tweets"))
    _, metrics = retrain(spark, tb.training_tweets(spark, base), root)
    return spark.createDataFrame(metrics, "metric string, value double")


def saved_model(spark: SparkSession, base: str):
    """The newest complete model trained from this folder's labelled table,
    training and publishing one first when there is none."""
    root = sm.model_root(spark, tb.table_path(base, "training_tweets"))
    path = sm.latest_model_path(spark, root)
    if path is None:
        path, _ = retrain(spark, tb.training_tweets(spark, base), root)
    return sm.load_model(path)


def score_table(spark: SparkSession, base: str) -> DataFrame:
    """Score the labelled table with the saved model, keeping all its columns."""
    model = saved_model(spark, base)
    return sm.score(model, tb.training_tweets(spark, base), text_col="SentimentText")
