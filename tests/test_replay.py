"""Strict decoding, and the live job's restarts, replays and resets."""

import glob
import json
import os
import tempfile

import pytest

from compare import spark_rows
from fanpulse.models import sentiment as sm
from fanpulse.operators import posts as po
from fanpulse.plans import scoring, streams
from fanpulse.plans.sentiment import saved_model
from fanpulse.streaming import jobs
from fanpulse.streaming.sources import file_messages

POST = {"id": 1, "text": "x", "created_at": "Sat Nov 01 00:02:03 +0000 2025", "user": {"followers_count": 5}}


def decoded(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "msg_offset int, value string")
    return {r["msg_offset"]: r for r in po.decode_posts(df, "value", ["msg_offset"]).collect()}


def test_an_odd_field_is_null_and_drops_no_post(spark):
    # Made-up posts whose side fields have unexpected kinds.
    odd = [{"user": {"followers_count": "12"}}, {"user": {"followers_count": 3.5}}, {"user": "someone"},
           {"created_at": "Sat Nov 01 00:02:03 +0200 2025"}, {"lang": None}]
    got = decoded(spark, [json.dumps(POST | o) for o in odd])
    assert set(got) == set(range(5))
    assert [got[i]["followers"] for i in range(5)] == [None, None, None, 5, 5]
    assert got[3]["created_ts"] is None and got[4]["created_ts"] is not None


def test_what_is_no_post_gives_no_row(spark):
    whole = json.dumps(POST)
    bad = [json.dumps(POST | {"text": 5}), json.dumps(POST | {"text": {}}), json.dumps(POST | {"id": "1"}),
           json.dumps(POST | {"id": 1.5}), whole + " garbage", whole.replace('"', "'"), whole[:-3], "", None, "[1]"]
    assert not decoded(spark, bad)
    assert set(decoded(spark, [whole, json.dumps(whole), json.dumps(json.dumps(whole)), f"  {whole}\n"])) == {0, 1, 2, 3}


@pytest.fixture(scope="module")
def topic(spark, base):
    folder = tempfile.mkdtemp(prefix="fanpulse-msgs-")
    spark.read.parquet(f"{base}/tweet_messages.parquet").limit(300).repartition(3).write.mode("overwrite").parquet(folder)
    return folder


def test_live_job_replays_and_resets(spark, base, topic):
    tags, model = spark.read.parquet(f"{base}/team_tags.parquet"), saved_model(spark, base)
    run = jobs.StreamRun(spark, "replay", root=tempfile.mkdtemp(prefix="fanpulse-run-"))

    def go(**kw):
        out = jobs.live_scoring_job(spark, file_messages(spark, topic, 1), tags, model, run, available_now=True, **kw)
        return (out.count(), spark.read.parquet(f"{run.root}/raw").count(), spark.read.json(f"{run.root}/archive").count())

    first = go()
    assert first[0] == first[2] > 0 and first[1] == 300
    commits = sorted(p for p in glob.glob(f"{run.checkpoint}/*/commits/[0-9]*"))
    assert len(commits) == 3
    for p in (commits[-1], os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")):
        if os.path.exists(p):
            os.remove(p)    # as if the job had died before it noted the batch
    assert go() == first
    assert go(reset=True) == first      # the archives keep each message once
    assert go() == first


def test_reload_gives_the_same_table_for_every_handover(spark, base):
    folder = tempfile.mkdtemp(prefix="fanpulse-reload-")
    messages = spark.read.parquet(f"{base}/tweet_messages.parquet").where("msg_offset % 8 < 3")
    messages.write.parquet(f"{folder}/tweet_messages.parquet")
    for name in ("team_tags", "training_tweets"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    run = jobs.StreamRun(spark, "reload", root=tempfile.mkdtemp(prefix="fanpulse-run-"))
    posts = po.filter_ads(po.decode_messages(messages))
    want = {r["id"]: r["m"] for r in posts.groupBy("id").agg({"msg_offset": "max"}).toDF("id", "m").collect()}

    def archived():
        return spark.read.parquet(f"{run.root}/raw").count(), spark.read.json(f"{run.root}/archive").count()

    results = [spark_rows(streams.reset_and_reload(spark, folder, since, run))
               for since in (None, "1999-01-01", "2099-01-01")]
    assert results[0] == results[1] == results[2]
    table = streams.reset_and_reload(spark, folder, None, run)
    assert {r["id"]: r["msg_offset"] for r in table.collect()} == want
    assert archived() == (messages.count(), posts.count())
    # An ordinary run goes on from there, and finds nothing that the reload has taken already.
    live = jobs.live_scoring_job(spark, file_messages(spark, f"{folder}/tweet_messages.parquet"), spark.read.parquet(f"{base}/team_tags.parquet"),
                                 saved_model(spark, folder), run, available_now=True)
    assert live.count() == posts.count() and spark_rows(jobs.newest_posts(live)) == results[0]


def test_a_capture_is_one_file_a_slice_and_keeps_every_value(spark):
    # Made-up values with every sign that a line of text could lose.
    odd = ["a\nb", "\\n", "\\\n\\", "x\r\n\\r\\\\n", "\t\ttab", "", " ", '{"text": "a\\nb"}', None, "e\t\n"]
    folder = tempfile.mkdtemp(prefix="fanpulse-msgs-")
    rows = [(i, v) for i, v in enumerate(odd)]
    (spark.createDataFrame(rows, "msg_offset long, value string").selectExpr(
        "msg_offset", "'t' AS topic", "0 AS partition", "timestamp'2025-11-01' AS arrival_ts", "binary(NULL) AS key", "value")
     .repartition(3).write.mode("overwrite").parquet(folder))
    run = jobs.StreamRun(spark, "all", root=tempfile.mkdtemp(prefix="fanpulse-run-"))
    lines = jobs.capture_topic(spark, file_messages(spark, folder), run)
    assert sorted(tuple(r) for r in lines.collect()) == [r for r in rows if r[1] is not None]
    assert len(glob.glob(f"{run.out}/slice=*/part-*")) == 1


def test_empty_days_and_captures(spark, base):
    folder = tempfile.mkdtemp(prefix="fanpulse-days-")
    assert scoring.daily_scoring_run(spark, base, "1999-01-01", folder).count() == 0
    assert scoring.daily_scoring_summary(spark, base, "1999-01-01", folder).count() == 1
    empty = spark.read.parquet(f"{base}/capture_lines.parquet").limit(0)
    assert scoring.score_capture(empty, saved_model(spark, base)).count() == 0


def test_scoring_keeps_a_table_s_own_prediction(spark, base):
    table, model = spark.read.parquet(f"{base}/scored_tweets.parquet").limit(50), saved_model(spark, base)
    with pytest.raises(ValueError):
        sm.score(model, table)
    out = sm.score(model, table, prediction="again")
    assert spark_rows(out.select(*table.columns)) == spark_rows(table) and "again" in out.columns
