"""Readers for the project's tables, stored one Parquet dataset per name."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse import session as ss
from fanpulse.sinks import versions

# Rows of heavy work that a task gets: fewer aren't worth a task of their own, more are split.
FEWEST_ROWS = 20_000
MOST_ROWS = 250_000
# The same where a task also keeps its decoded rows for later steps.
MOST_KEPT_ROWS = 100_000


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table; Catalyst prunes columns and pushes filters into the scan.

    The session settings the jobs rely on (UTC time, adaptive execution) are
    applied here, so a job gives the same dates whatever session it runs in.
    """
    ss.apply_job_conf(spark)
    return spark.read.parquet(table_path(base, name))


def tweet_messages(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "tweet_messages"))


def scored_tweets(spark: SparkSession, base: str) -> DataFrame:
    """The serving table.

    Where `spark.fanpulse.servingTable` names a versioned table, its newest
    complete version is read; before there is one, or without the setting, the
    table in the folder.
    """
    root = spark.conf.get("spark.fanpulse.servingTable", None)
    newest = versions.read(spark, root) if root else None
    if newest is None:
        return read_table(spark, base, "scored_tweets")
    ss.apply_job_conf(spark)
    return newest


def training_tweets(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "training_tweets"))


def flights(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "flights")


def capture_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "capture_lines")


def roster_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "roster_lines")


def team_tags(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "team_tags")


def tracked_terms(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tracked_terms")


def lexicon(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lexicon")


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows out to as many tasks as `spark.fanpulse.inputTasks` asks for.

    Off unless that is set: it shuffles the whole input, which only pays where
    heavy row work (JSON decoding, tagging) meets a table of a few large files.
    """
    tasks = df.sparkSession.conf.get("spark.fanpulse.inputTasks", None)
    return df.repartition(int(tasks)) if tasks else df


def dealt(df: DataFrame) -> DataFrame:
    """The rows on enough tasks for heavy work on each of them.

    A file is read by as few tasks as it has row groups, however large they are.  Where
    that leaves a task far more than its share, the rows are dealt out anew.
    """
    if df.sparkSession.conf.get("spark.fanpulse.inputTasks", None):
        return spread(df)
    rows, largest = (df.groupBy(F.spark_partition_id()).count()
                     .agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first())
    tasks = max(math.ceil(rows / MOST_ROWS), min(df.sparkSession.sparkContext.defaultParallelism, rows // FEWEST_ROWS))
    return df.repartition(tasks) if tasks > 1 and largest > 2 * rows / tasks else df


def dealt_in_order(df: DataFrame, *order: str) -> DataFrame:
    """The rows on enough tasks for heavy work on each of them, every task with its own range of `order`.

    Dealt by time, a task meets few days.  A table with a folder for each day then gets
    about as many files as there are tasks and days, not one a day from every task.
    """
    tasks = df.sparkSession.conf.get("spark.fanpulse.inputTasks", None)
    if tasks is None:
        rows = df.count()
        tasks = max(math.ceil(rows / MOST_KEPT_ROWS), min(df.sparkSession.sparkContext.defaultParallelism, rows // FEWEST_ROWS))
    return df.repartitionByRange(int(tasks), *order) if int(tasks) > 1 else df


def register_views(spark: SparkSession, base: str, names: list[str]) -> None:
    """Register tables as temporary views so they can be queried with Spark SQL."""
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)
