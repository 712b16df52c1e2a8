"""Heavy work on tables that lie in one row group is shared by several tasks."""

import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from fanpulse.functions import text as tx
from fanpulse.models import sentiment as sm
from fanpulse.plans import scoring, sentiment
from fanpulse.sources import tables as tb
from fanpulse.streaming import jobs
from fanpulse.streaming.sources import file_messages


@pytest.fixture
def small_shares(monkeypatch):
    monkeypatch.setattr(tb, "FEWEST_ROWS", 10)
    monkeypatch.setattr(tb, "MOST_ROWS", 1000)


def test_one_row_group_is_dealt_out_and_small_tables_are_left_alone(spark, tmp_path, small_shares):
    spark.range(5000).coalesce(1).write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    sizes = [r["count"] for r in tb.dealt(table).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 5 and sum(sizes) == 5000 and max(sizes) < 1100
    few = table.limit(9)
    assert tb.dealt(few) is few and tb.dealt(table.limit(0)).count() == 0


def test_the_model_s_tokens_are_those_of_the_shared_tokenizer(spark):
    # Made-up texts with letters whose lower case is, or isn't, an ASCII letter.
    texts = ["RT @a: Go OWLS Go", "Kelvin İstanbul STRASSEß", "", None, "#x @y RT", "don't STOP"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    got = SQLTransformer(statement=sm.POST_TOKENS_SQL).transform(rows)
    assert got.where(~F.col(sm.TOKENS_COL).eqNullSafe(tx.post_tokens("text"))).count() == 0


def test_a_long_slice_is_captured_into_several_files(spark, base, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "CAPTURE_FILE_ROWS", 1000)
    run = jobs.StreamRun(spark, "capture", root=str(tmp_path / "capture"))
    got = jobs.capture_topic(spark, file_messages(spark, tb.table_path(base, "tweet_messages")), run)
    assert got.count() == tb.tweet_messages(spark, base).where("value IS NOT NULL").count()
    assert len(list((tmp_path / "capture/out").glob("slice=0/part-*"))) == 4


def test_stream_batches_are_dealt_out(spark, base, tmp_path, small_shares):
    messages, tags = (tb.table_path(base, t) for t in ("tweet_messages", "team_tags"))
    model = sentiment.saved_model(spark, base)
    run = jobs.StreamRun(spark, "scores", root=str(tmp_path / "scores"))
    jobs.score_stream(spark, file_messages(spark, messages), spark.read.parquet(tags), model, run)
    assert len(list((tmp_path / "scores/out").glob("batch_id=0/part-*"))) > 1


def test_live_batches_are_dealt_out(spark, base, tmp_path, small_shares):
    messages, tags = (tb.table_path(base, t) for t in ("tweet_messages", "team_tags"))
    run = jobs.StreamRun(spark, "live", root=str(tmp_path / "live"))
    jobs.live_scoring_job(spark, file_messages(spark, messages), spark.read.parquet(tags),
                          sentiment.saved_model(spark, base), run, available_now=True)
    assert len({f.name[:10] for f in (tmp_path / "live/raw").glob("dt=*/batch=*/part-*")}) > 1


def live_files(spark, base, folder):
    """Part files of each sink by day, after a batch of 600 made-up messages that mix 20 days."""
    (spark.range(600).selectExpr(
        "id AS msg_offset", "'t' AS topic", "0 AS partition", "date_add(DATE'2025-11-01', int(id % 20))::timestamp AS arrival_ts",
        "binary(NULL) AS key", "to_json(struct(id, 'made-up post' AS text)) AS value")
     .coalesce(1).write.parquet(str(folder / "messages")))
    run = jobs.StreamRun(spark, "live", root=str(folder / "live"))
    table = jobs.live_scoring_job(spark, file_messages(spark, str(folder / "messages")), tb.team_tags(spark, base),
                                  sentiment.saved_model(spark, base), run, available_now=True)
    assert table.count() == 600
    return {sink: list((folder / "live" / sink).glob("**/dt=*/batch=*/part-*")) for sink in ("raw", "archive", "serving")}


def test_a_live_batch_of_many_days_gives_each_day_few_files(spark, base, tmp_path, small_shares):
    tasks = min(spark.sparkContext.defaultParallelism, 60)
    for files in live_files(spark, base, tmp_path).values():
        assert len({f.name[:10] for f in files}) > 1 and 20 <= len(files) < 20 + tasks


def test_a_task_of_a_live_batch_keeps_a_small_share(spark, base, tmp_path, small_shares, monkeypatch):
    monkeypatch.setattr(tb, "MOST_KEPT_ROWS", 30)
    files = live_files(spark, base, tmp_path)["raw"]
    assert len({f.name[:10] for f in files}) >= 15


def test_training_rows_are_dealt_out(spark, base, small_shares):
    sizes = sentiment._training(spark, base).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 1


def test_scored_captures_are_dealt_out(spark, base, tmp_path, small_shares):
    scoring.score_capture_files(spark, base, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
