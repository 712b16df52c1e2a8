"""File-format readers: labelled CSV, typed compressed JSON lines, whole-file JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The labelled training file: six columns, header line, quotes doubled inside fields.
LABELLED_SCHEMA = T.StructType([
    T.StructField("NewIndex", T.LongType()), T.StructField("Index", T.LongType()),
    T.StructField("ItemID", T.LongType()), T.StructField("Sentiment", T.IntegerType()),
    T.StructField("SentimentSource", T.StringType()),
    T.StructField("SentimentText", T.StringType()),
])

# The flight-feature JSON lines: 13 nullable fields with dates and zoned timestamps.
FLIGHT_FEATURE_SCHEMA = T.StructType([
    T.StructField("ArrDelay", T.DoubleType()), T.StructField("CRSArrTime", T.TimestampType()),
    T.StructField("CRSDepTime", T.TimestampType()), T.StructField("Carrier", T.StringType()),
    T.StructField("DayOfMonth", T.IntegerType()), T.StructField("DayOfWeek", T.IntegerType()),
    T.StructField("DayOfYear", T.IntegerType()), T.StructField("DepDelay", T.DoubleType()),
    T.StructField("Dest", T.StringType()), T.StructField("Distance", T.DoubleType()),
    T.StructField("FlightDate", T.DateType()), T.StructField("FlightNum", T.StringType()),
    T.StructField("Origin", T.StringType()),
])

# Zoned timestamp text, e.g. 2025-11-01T08:15:00.000000+00:00.
ZONED_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# A tracking-dictionary document: {"topic": ..., "terms": [...]}.
TRACKED_TERMS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("terms", T.ArrayType(T.StringType())),
])


def read_labelled_csv(spark: SparkSession, path: str,
                      schema: T.StructType = LABELLED_SCHEMA) -> DataFrame:
    """Headed CSV with a fixed schema; multi-line quoted fields and doubled quotes allowed."""
    return (spark.read.schema(schema).option("header", "true").option("multiLine", "true")
            .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def read_typed_json(spark: SparkSession, path: str,
                    schema: T.StructType = FLIGHT_FEATURE_SCHEMA) -> DataFrame:
    """JSON lines with an explicit schema; the compression codec follows the file name."""
    return (spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd")
            .option("timestampFormat", ZONED_TIMESTAMP_FORMAT).json(path))


def read_whole_file_json(spark: SparkSession, path: str,
                         schema: T.StructType = TRACKED_TERMS_SCHEMA) -> DataFrame:
    """One JSON value per file (possibly pretty-printed over many lines)."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)
