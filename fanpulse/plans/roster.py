"""Jobs over the comma-separated executive roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.sources import tables as tb
from fanpulse.sources.delimited import split_records


def roster_records(spark: SparkSession, base: str) -> DataFrame:
    return split_records(tb.roster_lines(spark, base), "line",
                         ["name", "company", "title"], header="name,company,title")


def jobs_per_name(spark: SparkSession, base: str) -> DataFrame:
    return roster_records(spark, base).groupBy("name").agg(F.count(F.lit(1)).alias("total"))


# Reference SQL (DuckDB dialect) for the roster jobs.
ROSTER_RECORDS_SQL = """
SELECT string_split(line, ',')[1] AS name, string_split(line, ',')[2] AS company,
       string_split(line, ',')[3] AS title
FROM roster_lines WHERE line <> '' AND line <> 'name,company,title'
"""

JOBS_PER_NAME_SQL = f"SELECT name, count(*) AS total FROM ({ROSTER_RECORDS_SQL}) GROUP BY name"
