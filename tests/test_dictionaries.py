"""Dictionaries and lexicons too large to be compiled into a plan, and compaction of the serving table."""

import os
import tempfile

from compare import spark_rows
from fanpulse.functions import dictionaries as dic
from fanpulse.operators import posts as po
from fanpulse.operators import reports as rp
from fanpulse.plans import reports, text

MANY = dic.MAX_DICTIONARY_ROWS + 1
TEXTS = ["#OtterUp @otters", "@otters vs @comets", "@ironfoxes_fans", "#otterup", "", None, "x", "@otters vs @comets",
         "the River otters WIN", "\U0001f9a6 ab"]


def _grown(spark, rows, schema, filler):
    """The rows, and far more that match nothing."""
    small = spark.createDataFrame(rows, schema)
    return small, small.union(spark.range(MANY).selectExpr(*filler))


def test_large_tag_dictionary_tags_alike(spark):
    tags = [("@otters", "River Otters"), ("#OtterUp", "River Otters"), ("@comets", "North Comets"), ("b", "B"),
            ("ironfoxes", "Iron Foxes"), ("\U0001f9a6 a", "Sea Otters"), (None, "None"), ("x", None)]
    small, large = _grown(spark, tags, "tag string, topic string", ["concat('@ott~', id)", "'Nobody'"])
    posts = spark.createDataFrame(list(enumerate(TEXTS)), "n int, text string")
    assert dic.fits(small) and not dic.fits(large)
    assert spark_rows(po.tag_teams(posts, large)) == spark_rows(po.tag_teams(posts, small))
    assert spark_rows(rp.topic_counts_membership(posts, large)) == spark_rows(rp.topic_counts_membership(posts, small))
    every = [("", "All")]
    small, large = _grown(spark, every, "tag string, topic string", ["concat('@ott~', id)", "'Nobody'"])
    assert spark_rows(po.tag_teams(posts, large)) == spark_rows(po.tag_teams(posts, small))


def test_large_tracking_dictionary_filters_alike(spark):
    terms = [("Otters", ["@Otters", "river  otters", None]), ("Comets", ["@comets"]), ("Blank", [" "]), ("Null", None),
             (None, ["x"]), ("Both", ["@comets @otters"])]
    small, large = _grown(spark, terms, "topic string, terms array<string>", ["concat('t', id)", "array(concat('~', id))"])
    posts = spark.createDataFrame([(n, t, "en" if n != 7 else "de") for n, t in enumerate(TEXTS)],
                                  "n int, text string, lang string")
    got = spark_rows(po.track_filter(posts, large))
    assert got == spark_rows(po.track_filter(posts, small)) and len(got) == 3


def test_a_large_lexicon_finds_nouns_and_stems(spark):
    base = tempfile.mkdtemp(prefix="fanpulse-lexicon-")
    rows = [(1, "games game Game w7 games"), (1, "games game Game w7 games"), (2, None), (None, "w99999 the players")]
    spark.createDataFrame(rows, "NewIndex int, SentimentText string").write.parquet(f"{base}/training_tweets.parquet")
    (spark.createDataFrame([("game", "NN", "game"), ("games", "NNS", "game"), ("players", "NNS", "player"),
                            ("players", "VB", "player")], "word string, pos_tag string, stem string")
     .union(spark.range(100_000).selectExpr("concat('w', id)", "'NN'", "concat('v', id)"))
     .write.parquet(f"{base}/lexicon.parquet"))
    assert spark_rows(text.noun_mentions(spark, base)) == [
        (1, ("game", "w7")), (1, ("game", "w7")), (2, ()), (None, ("w99999",))]
    assert spark_rows(text.stem_texts(spark, base)) == [
        (1, "game game game w game", 21), (1, "game game game w game", 21), (2, "", 0), (None, "w player", 8)]


def test_reports_read_the_newest_complete_compaction(spark, base):
    root = tempfile.mkdtemp(prefix="fanpulse-serving-")
    before = reports.sentiment_summary(spark, base).first()["total"]
    spark.conf.set("spark.fanpulse.servingTable", root)
    try:
        assert reports.sentiment_summary(spark, base).first()["total"] == before
        compacted = reports.dedupe_serving_table(spark, base).count()
        assert reports.sentiment_summary(spark, base).first()["total"] == compacted < before
        # A version without _SUCCESS was cut short.
        spark.range(1).write.parquet(f"{root}/v=99999999999999-cut")
        os.remove(f"{root}/v=99999999999999-cut/_SUCCESS")
        assert reports.sentiment_summary(spark, base).first()["total"] == compacted
    finally:
        spark.conf.unset("spark.fanpulse.servingTable")
