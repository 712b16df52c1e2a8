"""One HTML file per day from report rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def literal(value: Column | str) -> Column:
    """A value as HTML text that shows it literally; null shows nothing."""
    text = F.coalesce((F.col(value) if isinstance(value, str) else value).cast("string"), F.lit(""))
    return reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), ESCAPES.items(), text)


def write_daily_pages(rows: DataFrame, path: str, title: str, day: str = "day", order: str = "topic") -> None:
    """Write path/day=<day>/ with one text file, an HTML table of the day's rows; a rerun replaces the days it holds.

    A day's rows become one page, so they should be a summary, not posts.
    """
    shown = [c for c in rows.columns if c != day]
    tag = lambda name, inner: F.concat(F.lit(f"<{name}>"), inner, F.lit(f"</{name}>"))
    head = "".join(f"<th>{c.replace('_', ' ')}</th>" for c in shown)
    line = tag("tr", F.concat(*[tag("td", literal(c)) for c in shown]))
    lines = rows.groupBy(day).agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("by"), line.alias("line")))), lambda r: r["line"]), "\n").alias("lines"))
    heading = F.concat(F.lit(f"{title}, "), F.col(day).cast("string"))
    page = F.concat(F.lit('<!DOCTYPE html><html><head><meta charset="utf-8">'), tag("title", heading), F.lit("</head><body>"),
                    tag("h1", heading), F.lit(f"<table><tr>{head}</tr>\n"), F.col("lines"), F.lit("</table></body></html>"))
    (lines.select(day, page.alias("value")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day).text(path))
