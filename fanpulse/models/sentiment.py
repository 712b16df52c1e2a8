"""The post sentiment model: post-aware tokens, stop words, hashed term counts,
IDF weighting and a random forest, kept as one MLlib PipelineModel.

Every step from raw text to label lives inside the pipeline (the tokenizer is
an SQLTransformer), so the saved artefact scores a batch table and a stream
identically and needs no Python on the scoring path.  Splits and folds come
from a hash of the row key, so they repeat whatever the partitioning.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse import session as ss

# Settings of the sentiment model: 200 hashed buckets, 100 trees of depth 5,
# seed 42, an 80/20 split and 3 folds.
NUM_FEATURES = 200
NUM_TREES = 100
MAX_DEPTH = 5
SEED = 42
SPLIT_WEIGHTS = (0.8, 0.2)
NUM_FOLDS = 3
BOOST_ITERATIONS = 100

TEXT_COL = "text"
TOKENS_COL = "_tokens"
TERMS_COL = "_terms"
TF_COL = "_tf"
FEATURES_COL = "_features"
RAW_COL = "_raw"
PROB_COL = "_prob"
PRED_COL = "_pred"
INTERNAL_COLS = [TOKENS_COL, TERMS_COL, TF_COL, FEATURES_COL, RAW_COL, PROB_COL, PRED_COL]

# The scoring tokenizer in Spark SQL, equal to fanpulse.functions.text.post_tokens:
# split on Python white space, drop @mentions, #tags and `RT`, rejoin, then take
# lower-cased ASCII letter runs.  Null text is scored as empty text.  Letters are lowered
# once for the text, which costs far less than a call of lower() for every word.
POST_TOKENS_SQL = (
    "SELECT *, regexp_extract_all(translate(array_join(filter("
    "split(coalesce(" + TEXT_COL + ", ''), '[\\\\t-\\\\r\\\\x1c-\\\\x20\\\\x85\\\\p{Z}]+'), "
    "t -> t != '' AND NOT startswith(t, '@') AND NOT startswith(t, '#') AND t != 'RT'), ' '), "
    "'" + ascii_uppercase + "', '" + ascii_lowercase + "'), '[a-z]+', 0) AS " + TOKENS_COL + " FROM __THIS__"
)


def default_stop_words() -> list[str]:
    """Spark's standard English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def feature_stages(num_features: int = NUM_FEATURES, stop_words: list[str] | None = None):
    return [
        SQLTransformer(statement=POST_TOKENS_SQL),
        StopWordsRemover(inputCol=TOKENS_COL, outputCol=TERMS_COL,
                         stopWords=stop_words or default_stop_words(), caseSensitive=False),
        HashingTF(inputCol=TERMS_COL, outputCol=TF_COL, numFeatures=num_features),
        IDF(inputCol=TF_COL, outputCol=FEATURES_COL),
    ]


def forest(num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED):
    return RandomForestClassifier(featuresCol=FEATURES_COL, labelCol="label",
                                  predictionCol=PRED_COL, probabilityCol=PROB_COL,
                                  rawPredictionCol=RAW_COL, numTrees=num_trees,
                                  maxDepth=max_depth, seed=seed)


def boosted(iterations: int = BOOST_ITERATIONS, seed: int = SEED):
    clf = GBTClassifier(featuresCol=FEATURES_COL, labelCol="label", predictionCol=PRED_COL,
                        maxIter=iterations, seed=seed)
    return clf.setProbabilityCol(PROB_COL).setRawPredictionCol(RAW_COL)


def sentiment_pipeline(classifier=None, num_features: int = NUM_FEATURES) -> Pipeline:
    return Pipeline(stages=feature_stages(num_features) + [classifier or forest()])


def unit_hash(key: Column, seed: int) -> Column:
    """A uniform number in [0, 1) from a hash of the key and seed."""
    return (F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
            / F.lit(float(1 << 53)))


def split_label(key: Column, weights=SPLIT_WEIGHTS, seed: int = SEED) -> Column:
    """`train` or `test` from the key alone, in the given proportions."""
    u = unit_hash(key, seed)
    return F.when(u < F.lit(weights[0] / sum(weights)), F.lit("train")).otherwise(F.lit("test"))


def fold_index(key: Column, folds: int = NUM_FOLDS, seed: int = SEED) -> Column:
    return F.floor(unit_hash(key, seed + 1) * folds).cast("int")


def labelled(training: DataFrame, key: str = "NewIndex", text: str = "SentimentText",
             label: str = "Sentiment") -> DataFrame:
    """Training rows in the model's shape: key, text, label and split."""
    return training.select(
        F.col(key).alias("key"),
        F.col(text).alias(TEXT_COL),
        F.col(label).cast("double").alias("label"),
        split_label(F.col(key)).alias("split"),
    )


def auc_evaluator(label_col: str = "label", score_col: str = RAW_COL):
    """Exact area under ROC (no binning; tied scores count half)."""
    return BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col,
                                         metricName="areaUnderROC", numBins=0)


def fit_forest(train: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
               seed: int = SEED) -> PipelineModel:
    return sentiment_pipeline(forest(num_trees, max_depth, seed)).fit(train)


def cross_validate(train: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                   folds: int = NUM_FOLDS, seed: int = SEED):
    """3-fold cross-validation of the whole chain; returns (best model, rows of results).

    Folds come from a hash of the row key.  Each fold refits tokenizer-to-forest
    on its own training part, so no held-out fold shapes the features.
    """
    clf = forest(num_trees, max_depth, seed)
    grid = (ParamGridBuilder().addGrid(clf.numTrees, [num_trees])
            .addGrid(clf.maxDepth, [max_depth]).build())
    cv = CrossValidator(estimator=sentiment_pipeline(clf), estimatorParamMaps=grid,
                        evaluator=auc_evaluator(), numFolds=folds, seed=seed,
                        foldCol="fold", parallelism=1)
    with_folds = train.withColumn("fold", fold_index(F.col("key"), folds, seed))
    cv_model = cv.fit(with_folds)
    metrics = cv_model.avgMetrics
    best = max(range(len(metrics)), key=lambda i: metrics[i])
    rows = []
    for i, params in enumerate(grid):
        values = {p.name: v for p, v in params.items()}
        rows.append((int(values["numTrees"]), int(values["maxDepth"]), float(metrics[i]),
                     i == best))
    return cv_model.bestModel, rows


def score(model: PipelineModel, table: DataFrame, text_col: str = TEXT_COL,
          prediction: str = "prediction", probability: str = "probability") -> DataFrame:
    """Add the label and the probability of `positive` to any table with a text column.

    The table's own columns are kept unchanged; a table that has a column of
    an output's name needs another name for the output.
    """
    clash = {prediction, probability} & set(table.columns)
    if clash:
        raise ValueError(f"the table already has {sorted(clash)}; choose other output names")
    own = F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias("_row")
    out = model.transform(table.select(own, F.col(f"`{text_col}`").alias(TEXT_COL)))
    return out.select("_row.*", vector_to_array(F.col(PROB_COL))[1].alias(probability),
                      F.col(PRED_COL).alias(prediction))


# ---------------------------------------------------------------- artefacts

def model_root(spark: SparkSession, training_path: str, name: str = "sentiment") -> str:
    """Shared-folder home of the models trained from one training table."""
    digest = hashlib.sha1(training_path.encode()).hexdigest()[:16]
    return f"{ss.shared_dir(spark)}/fanpulse/models/{name}-{digest}"


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


COMPLETE_MARKER = "_COMPLETE"


def publish_model(spark: SparkSession, model: PipelineModel, root: str) -> str:
    """Save the model as a new version under `root` and mark it complete.

    Loaders only take versions carrying the marker, so a half-written model is
    never served and the previous version stays current until this one is done.
    """
    path = f"{root}/v={time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    model.write().save(path)
    fs, marker = _fs(spark, f"{path}/{COMPLETE_MARKER}")
    fs.create(marker, False).close()
    return path


def latest_model_path(spark: SparkSession, root: str) -> str | None:
    """Newest complete model version under `root`, or None."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(p)
                    if st.isDirectory() and st.getPath().getName().startswith("v=")),
                   reverse=True)
    for name in names:
        _, marker = _fs(spark, f"{root}/{name}/{COMPLETE_MARKER}")
        if fs.exists(marker):
            return f"{root}/{name}"
    return None


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
