"""Batch scoring jobs that use the saved sentiment model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse import session as ss
from fanpulse.models import sentiment as sm
from fanpulse.operators import posts as po
from fanpulse.operators import reports as rp
from fanpulse.plans.archive import capture_posts
from fanpulse.plans.sentiment import saved_model
from fanpulse.sinks import json_files as jf
from fanpulse.sinks import serving, versions
from fanpulse.sources import tables as tb

SCORED_CAPTURE_SCHEMA = ("file_path string, line_no int, id bigint, screen_name string, "
                         "text string, prediction double")


def score_capture(lines: DataFrame, model) -> DataFrame:
    """Score link-free posts decoded from captured lines."""
    posts = po.filter_ads(capture_posts(lines))
    scored = sm.score(model, posts.select("file_path", "line_no", "id", "screen_name", "text"))
    return scored.select("file_path", "line_no", "id", "screen_name", "text", "prediction")


def score_capture_files(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Score captured lines, export as JSON lines, and return the export read back."""
    scored = score_capture(tb.dealt(tb.capture_lines(spark, base)), saved_model(spark, base))
    out = path or ss.run_dir(spark, "scored_capture")
    jf.write_json_lines(scored, out, mode="overwrite")
    return jf.read_json_lines(spark, out, SCORED_CAPTURE_SCHEMA)


def rescore_serving_table(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Score every stored post again with the current model, publish the new labels, and show which ones changed.

    The versioned table is `root`, else the one that `spark.fanpulse.servingTable` names, else a new one.  A table
    without versions is taken from the folder.  The old version stays readable, and
    rows appended while this runs stay in the new one with their old labels.
    """
    root = root or spark.conf.get("spark.fanpulse.servingTable", None) or ss.run_dir(spark, "serving_table")
    before = versions.current_version(spark, root)
    stored = rp.dedupe_serving_table(versions.read(spark, root, before) if before else tb.scored_tweets(spark, base))
    scored = sm.score(saved_model(spark, base), stored, prediction="new_prediction")
    ss.ensure_checkpoint_dir(spark)
    scored = scored.select(*stored.columns, "new_prediction").checkpoint(eager=True)
    versions.publish(scored.withColumn("prediction", F.col("new_prediction")).select(*stored.columns), root, replaces=before or None)
    return scored.select("id", "text", "teams", "batch_time", F.col("prediction").alias("old_prediction"), "new_prediction",
                         (~F.col("prediction").eqNullSafe(F.col("new_prediction"))).alias("changed"))


def score_day(messages: DataFrame, tags: DataFrame, model, day) -> DataFrame:
    """One arrival day's link-free posts, tagged and scored, ready for the serving table."""
    posts = (po.decode_messages(tb.dealt(messages.where(F.to_date("arrival_ts") == F.lit(day).cast("date"))))
             .transform(po.filter_ads))
    tagged = po.tag_teams(posts, tags)
    scored = sm.score(model, tagged)
    return scored.withColumn("dt", F.lit(day).cast("date"))


def daily_scoring_run(spark: SparkSession, base: str, day: str | None = None,
                      serving_path: str | None = None) -> DataFrame:
    """Score day D, replace that day in the serving table, and report per-topic sentiment.

    Only D's folder is rewritten, so a rerun of the same day leaves the table as
    it was, and one that finds no posts empties the day.  The rows are scored and written aside
    first and then take the old ones' place, so a run that fails on the way leaves the day alone.  The day defaults to
    the newest arrival day.
    """
    messages = tb.tweet_messages(spark, base)
    if day is None:
        day = messages.agg(F.max(F.to_date("arrival_ts"))).first()[0]
    model = saved_model(spark, base)
    scored = score_day(messages, tb.team_tags(spark, base), model, day)
    out = serving_path or ss.run_dir(spark, "serving")
    rows = scored.select("msg_offset", "id", "screen_name", "text", "followers", "created_at",
                         "teams", "prediction", F.col("arrival_ts").alias("batch_time"))
    folder = f"{out}/dt={day}"
    aside = ss.run_dir(spark, "scored-day")
    rows.write.parquet(aside)
    staged = spark.read.schema(rows.schema).parquet(aside)
    if staged.isEmpty():
        staged.write.mode("overwrite").parquet(folder)
    else:
        serving.replace_partitions(staged.withColumn("dt", F.lit(day).cast("date")), out, ["dt"])
    written = spark.read.schema(rows.schema).parquet(folder)
    # The report (one row per teams value) is checkpointed to the shared folder,
    # so it stays valid after a later run replaces the day's files.
    ss.ensure_checkpoint_dir(spark)
    return day_report(written).checkpoint(eager=True)


def daily_scoring_summary(spark: SparkSession, base: str, day: str | None = None,
                          serving_path: str | None = None) -> DataFrame:
    """The daily scoring run's day summary: total, positive and negative posts."""
    report = daily_scoring_run(spark, base, day, serving_path)
    return report.agg(F.sum("posts").cast("bigint").alias("total"),
                      F.sum("positive").cast("bigint").alias("positive"),
                      F.sum("negative").cast("bigint").alias("negative"))


def day_report(day_rows: DataFrame) -> DataFrame:
    """Posts, positives and negatives per teams value."""
    return (rp.sentiment_counts(day_rows.groupBy("teams")).drop("positive_share"))
