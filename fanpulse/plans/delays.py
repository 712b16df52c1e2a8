"""Arrival-delay classifier jobs over the flight table."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanpulse.models import delays as dm
from fanpulse.models import sentiment as sm
from fanpulse.models.sentiment import unit_hash
from fanpulse.sources import tables as tb

# Share of rows used to train the delay classifier; the rest are held out.
TRAIN_SHARE = 0.7
SPLIT_SEED = 42


def arrival_delay_classes(spark: SparkSession, base: str) -> DataFrame:
    f = tb.flights(spark, base)
    return dm.bucketizer().transform(
        f.select("FlightDate", "Carrier", "FlightNum", "Origin", "Dest", "CRSDepTime", "ArrDelay"))


def category_indexes(spark: SparkSession, base: str) -> DataFrame:
    """Per categorical field: value, frequency and frequency rank (0 = most frequent).

    Ties order by the value's text.  Each field's distinct values are few (the
    dictionary of carriers, days, airports and routes), so the ranking window
    per field holds distinct values, never flight rows.
    """
    f = tb.flights(spark, base).withColumn("Route", dm.route())
    stacked = f.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in dm.CATEGORY_COLUMNS])).alias("kv")).select("kv.column", "kv.value")
    freq = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("frequency"))
    w = Window.partitionBy("column").orderBy(F.col("frequency").desc(),
                                             F.col("value").asc_nulls_last())
    return freq.withColumn("index", (F.row_number().over(w) - 1).cast("double"))


def delay_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    f = tb.flights(spark, base)
    model = dm.feature_model(f)
    vec = dm.feature_vectors(f, model)
    return vec.select("FlightDate", "Carrier", "FlightNum", "Origin", "Dest", "ArrDelayBucket",
                      vector_to_array("Features_vec").alias("Features_vec"))


def delay_class_forest(spark: SparkSession, base: str) -> DataFrame:
    """Train on a hashed 70% of the feature rows, score the other 30%.

    The forest's category bins are sized from the largest indexed field.
    """
    f = tb.flights(spark, base)
    model = dm.feature_model(f)
    vec = dm.feature_vectors(f, model)
    u = unit_hash(F.xxhash64(*[F.col(c) for c in f.columns]), SPLIT_SEED)
    vec = vec.withColumn("_u", u)
    train = vec.where(F.col("_u") < TRAIN_SHARE)
    test = vec.where(F.col("_u") >= TRAIN_SHARE)
    clf = dm.forest(max(32, dm.max_category_count(model) + 1)).fit(train)
    return clf.transform(test).select("FlightDate", "Carrier", "FlightNum", "Origin", "Dest",
                                      "ArrDelayBucket", "prediction")


def forecast_flight_delays(spark: SparkSession, base: str, since: str | None = None, root: str | None = None) -> DataFrame:
    """Forecast the delay class of flights from the day `since` on, once they have left, by a model of the flights before.

    `since` defaults to the first day of the latest month.  The model is saved under `root` as a new version, and the
    forecast comes from the saved one.
    """
    f = tb.flights(spark, base)
    since = since or f.select(F.trunc(F.max("FlightDate"), "month")).first()[0]
    day = F.lit(since).cast("date")
    root = root or sm.model_root(spark, tb.table_path(base, "flights"), "delay-forecast")
    model = sm.load_model(sm.publish_model(spark, dm.forecast_model(f.where(F.col("FlightDate") < day)), root))
    later = f.where((F.col("FlightDate") >= day) & F.col("DepDelay").isNotNull())
    return model.transform(later).select("FlightDate", "Carrier", "FlightNum", "Origin", "Dest", "DepDelay",
                                         dm.delay_class().alias("ArrDelayBucket"), "prediction")


def delay_class_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Held-out accuracy of the delay classifier and the majority-class share."""
    return class_accuracy(delay_class_forest(spark, base))


def class_accuracy(scored: DataFrame) -> DataFrame:
    """Held-out accuracy and the share of the most common class, for comparison."""
    total = scored.agg(F.count(F.lit(1)).alias("rows"),
                       F.avg((F.col("prediction") == F.col("ArrDelayBucket")).cast("double"))
                       .alias("accuracy"))
    majority = (scored.groupBy("ArrDelayBucket").agg(F.count(F.lit(1)).alias("n"))
                .select(F.max("n")).scalar())
    return total.select("rows", "accuracy", (majority / F.col("rows")).alias("majority_share"))


# ------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views) stating what each job returns.

ARRIVAL_DELAY_CLASSES_SQL = """
SELECT FlightDate, Carrier, FlightNum, Origin, Dest, CRSDepTime, ArrDelay,
       CASE WHEN ArrDelay IS NULL THEN NULL
            WHEN ArrDelay < -15 THEN 0.0 WHEN ArrDelay < 0 THEN 1.0
            WHEN ArrDelay < 30 THEN 2.0 ELSE 3.0 END AS ArrDelayBucket
FROM flights
"""

CATEGORY_INDEXES_SQL = """
WITH v AS (
  SELECT 'Carrier' AS "column", Carrier AS value FROM flights
  UNION ALL SELECT 'DayOfMonth', CAST(DayOfMonth AS VARCHAR) FROM flights
  UNION ALL SELECT 'DayOfWeek', CAST(DayOfWeek AS VARCHAR) FROM flights
  UNION ALL SELECT 'DayOfYear', CAST(DayOfYear AS VARCHAR) FROM flights
  UNION ALL SELECT 'Origin', Origin FROM flights
  UNION ALL SELECT 'Dest', Dest FROM flights
  UNION ALL SELECT 'Route', Origin || '-' || Dest FROM flights),
c AS (SELECT "column", value, count(*) AS frequency FROM v GROUP BY "column", value)
SELECT "column", value, frequency,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY frequency DESC, value ASC NULLS LAST) - 1
            AS DOUBLE) AS "index"
FROM c
"""
