"""Health of the post topic: what arrived each day, and what of it was usable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse import session as ss
from fanpulse.functions import text as tx
from fanpulse.operators import posts as po


def message_kinds(messages: DataFrame, limit: str = "1 hour") -> DataFrame:
    """A small row per message, decoded once and written to the shared folder: dt, msg_offset, id (of a post), other, link, late."""
    spark = messages.sparkSession
    late = F.col("arrival_ts") > tx.parse_created_at(F.col("post.created_at")) + F.expr(f"INTERVAL {limit}")
    rows = po.with_decoded(messages).select(
        F.to_date("arrival_ts").alias("dt"), "msg_offset", F.when(F.col("is_post"), F.col("post.id")).alias("id"),
        (F.col("is_object") & ~F.col("is_post")).alias("other"),
        (F.col("is_post") & F.col("post.text").contains("https")).alias("link"), (F.col("is_post") & late).alias("late"))
    path = ss.run_dir(spark, "message-kinds")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def first_seen(kinds: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """(id, first): the first offset of every post, by these messages and an index of earlier ones."""
    seen = kinds.where("id IS NOT NULL").select("id", F.col("msg_offset").alias("first"))
    return (seen if index is None else seen.union(index.select("id", "first"))).groupBy("id").agg(F.min("first").alias("first"))


def daily_quality(kinds: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """One row per arrival day.

    A post is repeated if a message with a smaller offset holds the same id, on whatever day.  With the index that
    `first_seen` gave for earlier days, only the new days' messages are needed.
    """
    marked = kinds.join(first_seen(kinds, index), "id", "left")
    count = lambda c: F.count_if(F.expr(c))
    return marked.groupBy("dt").agg(
        F.count("*").alias("messages"), F.count("id").alias("posts"), count("other").alias("other_objects"),
        count("id IS NULL AND NOT other").alias("unreadable"), count("link").alias("link_posts"),
        count("msg_offset > first").alias("repeated_posts"), count("late").alias("late_posts"))
