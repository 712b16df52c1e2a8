"""Delimited text lines to records, with no quoting rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def split_records(lines: DataFrame, line_col: str, fields: list[str], sep: str = ",",
                  header: str | None = None) -> DataFrame:
    """Split each line at every `sep`; the first len(fields) pieces become columns.

    Empty lines and lines equal to `header` give no row.  Short lines give nulls,
    extra pieces are ignored, and nothing is trimmed or unquoted.
    """
    line = F.col(line_col)
    keep = line.isNotNull() & (line != "")
    if header is not None:
        keep = keep & (line != header)
    pieces = F.split(line, _regex_literal(sep), -1)
    return lines.where(keep).select(
        *[F.try_element_at(pieces, F.lit(i + 1)).alias(name) for i, name in enumerate(fields)])


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)


def read_delimited_text(spark: SparkSession, path: str, fields: list[str], sep: str = ",",
                        header: str | None = None) -> DataFrame:
    """Read a text file of delimited lines into records."""
    return split_records(spark.read.text(path), "value", fields, sep, header)
