"""Numbered, atomic table versions, and the jobs that publish, append, rescore and report by them."""

import tempfile

import pytest

from compare import spark_rows
from fanpulse.models import sentiment as sm
from fanpulse.plans import reports, scoring
from fanpulse.plans.sentiment import saved_model
from fanpulse.sinks import versions


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="fanpulse-table-") + "/table"


def test_versions_are_numbered_and_whole(spark, root):
    assert versions.read(spark, root) is None
    assert versions.publish(spark.range(3), root, "json") == 1
    assert versions.append(spark.range(3, 5), root) == 2
    assert versions.publish(spark.range(9), root, replaces=1) == 3     # keeps what version 2 appended
    counts = [versions.read(spark, root, v).count() for v in (1, 2, 3)]
    assert counts == [3, 5, 11] and versions.read(spark, root).count() == 11
    spark.range(100).write.json(f"{root}/data-unfinished")             # as if a writer had died before its commit
    assert versions.read(spark, root).count() == 11
    with pytest.raises(ValueError):
        versions.publish(spark.range(1), root, "parquet", replaces=2)
    assert versions.publish(spark.range(1), root, "parquet") == 4


def test_two_writers_never_share_a_number(spark, root, monkeypatch):
    versions.publish(spark.range(1), root)
    take, others = versions._take_number, [1]

    def beaten(spark_, root_, version, record):
        if others:
            others.pop()
            versions.append(spark.range(10), root)                     # another writer commits first
        return take(spark_, root_, version, record)

    monkeypatch.setattr(versions, "_take_number", beaten)
    assert versions.append(spark.range(100), root) == 3
    assert versions.read(spark, root).count() == 111


def test_reports_follow_each_version(spark, base, root):
    spark.conf.set("spark.fanpulse.servingTable", root)
    try:
        first = reports.refresh_serving_reports(spark, base)
        table = spark.read.parquet(f"{base}/scored_tweets.parquet")
        assert first.selectExpr("sum(stored_rows)").first()[0] == table.count()
        ids = table.select("id").distinct().count()
        assert reports.sentiment_summary(spark, base).first()["total"] == ids
        versions.append(table.limit(1).selectExpr("-1L AS id", *[c for c in table.columns if c != "id"]), root)
        assert reports.sentiment_summary(spark, base).first()["total"] == ids + 1
        again = reports.refresh_serving_reports(spark, base)
        assert again.selectExpr("sum(posts)").first()[0] == ids + 1
    finally:
        spark.conf.unset("spark.fanpulse.servingTable")


def test_rescoring_replaces_labels_once(spark, base, root):
    first = scoring.rescore_serving_table(spark, base, root)
    changed = first.where("changed").count()
    assert 0 < changed < first.count() == spark.read.parquet(f"{base}/scored_tweets.parquet").select("id").distinct().count()
    want = sm.score(saved_model(spark, base), first.select("id", "text")).select("id", "prediction")
    assert spark_rows(versions.read(spark, root).select("id", "prediction")) == spark_rows(want)
    assert scoring.rescore_serving_table(spark, base, root).where("changed").count() == 0
