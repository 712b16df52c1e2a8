"""Streaming jobs: stream equals batch, and a restart neither loses nor doubles rows."""

import os
import tempfile

from pyspark.sql import functions as F

from compare import spark_rows
from fanpulse.functions import dictionaries
from fanpulse.operators import posts as po
from fanpulse.operators import reports as rp
from fanpulse.streaming import jobs
from fanpulse.streaming.sources import file_messages


def _split_messages(spark, base, parts=4):
    """Copy the message table into several files, so a replay has several batches."""
    folder = tempfile.mkdtemp(prefix="fanpulse-msgs-")
    msgs = spark.read.parquet(f"{base}/tweet_messages.parquet")
    (msgs.withColumn("_p", F.col("msg_offset") % parts).repartition(parts, "_p").drop("_p")
     .write.mode("overwrite").parquet(folder))
    return folder, msgs


def test_live_counts_equal_batch_after_restart(spark, base):
    folder, msgs = _split_messages(spark, base)
    tags = spark.read.parquet(f"{base}/team_tags.parquet")
    run = jobs.StreamRun(spark, "t_live", root=tempfile.mkdtemp(prefix="fanpulse-run-"))
    first = file_messages(spark, folder, max_files_per_trigger=1)
    jobs.live_topic_counts(spark, first, tags, run)
    # A second start from the same checkpoint finds nothing new and changes nothing.
    again = file_messages(spark, folder, max_files_per_trigger=1)
    got = jobs.live_topic_counts(spark, again, tags, run)
    batches = len([d for d in os.listdir(run.out) if d.startswith("batch_id=")])
    assert batches >= 2
    want = rp.topic_counts(po.tag_teams(po.filter_ads(po.decode_messages(msgs)), tags))
    assert spark_rows(got) == spark_rows(want)


def test_merged_counts_equal_batch(spark, base):
    folder, msgs = _split_messages(spark, base, 6)
    run = jobs.StreamRun(spark, "t_merge", root=tempfile.mkdtemp(prefix="fanpulse-run-"))
    got = jobs.posts_per_window(spark, file_messages(spark, folder, 1), run, 60, merge_every=2)
    batches = len([d for d in os.listdir(run.out) if d.startswith("batch_id=")])
    merged = sorted(os.listdir(f"{run.out}/merged"))
    assert merged == [f"v={n - 1:012d}" for n in range(2, batches, 2)] and len(merged) > 1
    posts = po.decode_messages(msgs).where(F.col("created_ts").isNotNull())
    want = spark_rows(posts.groupBy(F.window("created_ts", "60 seconds").alias("w")).count()
                      .select("w.start", "w.end", "count"))
    assert spark_rows(got) == want
    # A merge that was cut short has no _SUCCESS file: the counts come from what it was made of.
    os.remove(f"{run.out}/merged/{merged[-1]}/_SUCCESS")
    assert spark_rows(jobs.merged_counts(spark, run.out, ["window_start", "window_end"], "posts")) == want


def test_windows_equal_batch(spark, base):
    folder, msgs = _split_messages(spark, base)
    run = jobs.StreamRun(spark, "t_win", root=tempfile.mkdtemp(prefix="fanpulse-run-"))
    got = jobs.posts_per_window(spark, file_messages(spark, folder, 2), run, 60)
    posts = po.decode_messages(msgs).where(F.col("created_ts").isNotNull())
    want = (posts.groupBy(F.window("created_ts", "60 seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("posts"))
            .select(F.col("w.start"), F.col("w.end"), "posts"))
    assert spark_rows(got) == spark_rows(want)


def test_stream_scores_equal_batch_scores(spark, base):
    from fanpulse.models import sentiment as sm
    from fanpulse.plans.sentiment import saved_model
    folder, msgs = _split_messages(spark, base)
    tags = spark.read.parquet(f"{base}/team_tags.parquet")
    model = saved_model(spark, base)
    run = jobs.StreamRun(spark, "t_score", root=tempfile.mkdtemp(prefix="fanpulse-run-"))
    got = jobs.score_stream(spark, file_messages(spark, folder, 1), tags, model, run)
    batch = sm.score(model, po.tag_teams(po.filter_ads(po.decode_messages(msgs)), tags))
    assert spark_rows(got.select("msg_offset", "prediction")) == \
        spark_rows(batch.select("msg_offset", "prediction"))


def test_streams_take_large_dictionaries(spark, base, monkeypatch):
    monkeypatch.setattr(dictionaries.fits, "__defaults__", (10,))
    monkeypatch.setattr(dictionaries.collect_bounded, "__defaults__", (10,))    # as if a larger one couldn't be compiled
    folder = tempfile.mkdtemp(prefix="fanpulse-msgs-")
    messages = spark.read.parquet(f"{base}/tweet_messages.parquet").limit(200)
    messages.write.mode("overwrite").parquet(folder)
    tags = spark.read.parquet(f"{base}/team_tags.parquet")
    got = jobs.live_topic_counts(spark, file_messages(spark, folder), tags, jobs.StreamRun(spark, "large"))
    tagged = po.tag_teams(po.filter_ads(po.decode_messages(messages)), tags)
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in tagged.groupBy("teams").count().collect()}
