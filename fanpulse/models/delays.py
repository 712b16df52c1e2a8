"""The arrival-delay classifier: route key, delay classes, category indexes,
feature vector and a multiclass random forest, all as MLlib stages."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Arrival-delay class boundaries in minutes, left-closed: classes 0 to 3.
DELAY_CLASS_SPLITS = [float("-inf"), -15.0, 0.0, 30.0, float("inf")]

# Categorical fields indexed by frequency, most frequent first.
CATEGORY_COLUMNS = ["Carrier", "DayOfMonth", "DayOfWeek", "DayOfYear", "Origin", "Dest", "Route"]
NUMERIC_FEATURES = ["DepDelay", "Distance"]
FOREST_SEED = 42
TREE_MEMORY_MB = 1024


def route(origin: Column | str = "Origin", dest: Column | str = "Dest") -> Column:
    """Origin-Dest; null when either part is null."""
    o = F.col(origin) if isinstance(origin, str) else origin
    d = F.col(dest) if isinstance(dest, str) else dest
    return F.concat(o, F.lit("-"), d)


ROUTE_SQL = "SELECT *, concat(Origin, '-', Dest) AS Route FROM __THIS__"


def delay_class(arr_delay: Column | str = "ArrDelay") -> Column:
    """The delay class as a SQL expression, equal to the Bucketizer stage."""
    x = F.col(arr_delay) if isinstance(arr_delay, str) else arr_delay
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(x < -15, 0.0).when(x < 0, 1.0).when(x < 30, 2.0).otherwise(3.0))


def bucketizer() -> Bucketizer:
    return Bucketizer(splits=DELAY_CLASS_SPLITS, inputCol="ArrDelay",
                      outputCol="ArrDelayBucket", handleInvalid="keep")


def indexer() -> StringIndexer:
    return StringIndexer(inputCols=CATEGORY_COLUMNS,
                         outputCols=[f"{c}_index" for c in CATEGORY_COLUMNS],
                         stringOrderType="frequencyDesc", handleInvalid="keep")


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=NUMERIC_FEATURES + [f"{c}_index" for c in CATEGORY_COLUMNS],
                           outputCol="Features_vec")


def feature_model(flights: DataFrame) -> PipelineModel:
    """Route, class and index stages fitted on all flight rows."""
    return Pipeline(stages=[SQLTransformer(statement=ROUTE_SQL), bucketizer(),
                            indexer()]).fit(flights)


def max_category_count(model: PipelineModel) -> int:
    """Largest number of distinct values among the indexed fields."""
    idx = model.stages[-1]
    return max(len(labels) for labels in idx.labelsArray)


def feature_vectors(flights: DataFrame, model: PipelineModel) -> DataFrame:
    """Rows with both delays present, with their class and nine-number vector."""
    kept = flights.where(F.col("DepDelay").isNotNull() & F.col("ArrDelay").isNotNull())
    indexed = model.transform(kept)
    return assembler().transform(indexed)


def forest(max_bins: int, seed: int = FOREST_SEED) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol="Features_vec", labelCol="ArrDelayBucket",
                                  maxBins=max_bins, maxMemoryInMB=TREE_MEMORY_MB, seed=seed)


def forecast_model(past: DataFrame, seed: int = FOREST_SEED) -> PipelineModel:
    """Every step from flight row to forecast class, fitted to past flights, as one model that can be saved.

    Values that the past doesn't hold share an index of their own, and an unknown distance counts as 0.
    """
    known = past.where(F.col("DepDelay").isNotNull() & F.col("ArrDelay").isNotNull())
    steps = Pipeline(stages=[SQLTransformer(statement=ROUTE_SQL), indexer(), SQLTransformer(
        statement="SELECT *, coalesce(Distance, 0D) AS KnownDistance FROM __THIS__")]).fit(known)
    vector = VectorAssembler(inputCols=["DepDelay", "KnownDistance", *[f"{c}_index" for c in CATEGORY_COLUMNS]], outputCol="Features_vec")
    prepared = vector.transform(steps.transform(known)).withColumn("ArrDelayBucket", delay_class())
    widest = max(len(labels) for labels in steps.stages[1].labelsArray)
    return PipelineModel([*steps.stages, vector, forest(max(32, widest + 1), seed).fit(prepared)])
