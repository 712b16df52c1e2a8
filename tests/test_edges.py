"""Hand-made edge cases for the operators, on small rows built here."""

import json

from pyspark.sql import functions as F

from fanpulse.functions import text as tx
from fanpulse.operators import flights as fo
from fanpulse.operators import posts as po
from fanpulse.operators import reports as rp
from fanpulse.models import delays as dm

TAGS = [("@otters", "River Otters"), ("#OtterUp", "River Otters"), ("@comets", "North Comets"),
        ("#CometTail", "North Comets"), ("ironfoxes", "Iron Foxes"), ("#NeverSeen", "Quiet Owls")]


def _messages(spark, values):
    rows = [(i, "t", 0, None, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "msg_offset bigint, topic string, partition int, arrival_ts timestamp, "
              "key binary, value string")


def test_decode_one_to_three_encodings_and_bad_messages(spark):
    # Made-up post objects for the test.
    post = {"created_at": "Thu Aug 31 10:00:00 +0000 2017", "id": 7, "text": "hi\tthere",
            "user": {"screen_name": "ann", "followers_count": 3}, "lang": "en", "extra": [1]}
    once = json.dumps(post)
    twice = json.dumps(once)
    thrice = json.dumps(twice)
    bad = ["{bad", json.dumps('{"limit": {"track": 1}}'), None, "plain text",
           json.dumps(once[:40]), json.dumps({"id": 8}), json.dumps({"text": "no id"})]
    out = po.decode_messages(_messages(spark, [once, twice, thrice] + bad)).collect()
    assert [r["msg_offset"] for r in out] == [0, 1, 2]
    assert {(r["id"], r["text"], r["screen_name"], r["followers"], r["lang"]) for r in out} == \
        {(7, "hi\tthere", "ann", 3, "en")}
    assert out[0]["created_ts"].isoformat() == "2017-08-31T10:00:00"


def test_filter_ads_is_case_sensitive(spark):
    df = spark.createDataFrame([("see https://x",), ("xhttpsx",), ("see http://x",),
                                ("HTTPS://X",), ("",)], "text string")
    kept = [r["text"] for r in po.filter_ads(df).collect()]
    assert kept == ["see http://x", "HTTPS://X", ""]


def test_tagging_examples(spark):
    tags = spark.createDataFrame(TAGS, "tag string, topic string")
    df = spark.createDataFrame([("#OtterUp @otters",), ("@otters vs @comets",),
                                ("@ironfoxes_fans",), ("#otterup",), (None,)], "text string")
    got = [r["teams"] for r in po.tag_teams(df, tags).collect()]
    assert got == ["River Otters", "North Comets River Otters", "Iron Foxes", "Some Team",
                   "Some Team"]


def test_tokenizers(spark):
    df = spark.createDataFrame([("RT @bob: Don't stop #win 24x7 café",), ("rt RT: (@bob) a#b",),
                                ("@a #b RT",), ("",), (None,),
                                ("a b c\x1cd",)], "t string")
    rows = df.select(tx.strip_markup("t").alias("s"), tx.letter_tokens("t").alias("l"),
                     tx.post_tokens("t").alias("p")).collect()
    assert rows[0]["s"] == "Don't stop 24x7 café"
    assert rows[0]["l"] == ["rt", "bob", "don", "t", "stop", "win", "x", "caf"]
    assert rows[0]["p"] == ["don", "t", "stop", "x", "caf"]
    assert rows[1]["p"] == ["rt", "rt", "bob", "a", "b"]
    assert rows[2]["p"] == [] and rows[2]["s"] == ""
    assert rows[3]["p"] == [] and rows[4]["p"] == [] and rows[4]["s"] is None
    assert rows[5]["s"] == "a b c d"


def test_model_tokenizer_equals_column_tokenizer(spark):
    from fanpulse.models import sentiment as sm
    from pyspark.ml.feature import SQLTransformer
    texts = ["RT @bob: Don't stop #win 24x7 café", "a b c", None, "  ", "x\ny"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    via_sql = SQLTransformer(statement=sm.POST_TOKENS_SQL).transform(df)
    rows = via_sql.select(sm.TOKENS_COL, tx.post_tokens("text").alias("c")).collect()
    assert all(r[0] == r[1] for r in rows)


def test_stop_words_keep_order_and_repeats(spark):
    from fanpulse.plans.text import remove_stop_words_expr, stop_word_list
    df = spark.createDataFrame([(["not", "good", "good"],)], "t array<string>")
    assert df.select(remove_stop_words_expr(F.col("t"), stop_word_list())).first()[0] == \
        ["good", "good"]


def test_latest_orders_by_time_not_text(spark):
    rows = [(1, "a", "x", 5, "Wed Aug 30 10:00:00 +0000 2017", "T", 1.0, None),
            (2, "b", "y", 5, "Thu Aug 31 10:00:00 +0000 2017", "T", 1.0, None),
            (3, "c", "z", 5, "garbage", "T", 1.0, None)]
    df = spark.createDataFrame(rows, "id bigint, screen_name string, text string, "
                                     "followers bigint, created_at string, teams string, "
                                     "prediction double, batch_time timestamp")
    out = rp.latest_by_sentiment(df, 1.0, k=2).collect()
    assert [r["id"] for r in out] == [2, 1]
    assert all(r["match_count"] == 3 for r in out)


def test_min_followers(spark):
    rows = [(i, "a", "x", f, "Wed Aug 30 10:00:00 +0000 2017", "T", 1.0, None)
            for i, f in [(1, 99), (2, 100), (3, 101), (4, None)]]
    df = spark.createDataFrame(rows, "id bigint, screen_name string, text string, "
                                     "followers bigint, created_at string, teams string, "
                                     "prediction double, batch_time timestamp")
    out = rp.latest_for_team_min_followers(df, "T", 100).collect()
    assert sorted(r["id"] for r in out) == [2, 3]


def test_distinct_tail_numbers_counts_null(spark):
    df = spark.createDataFrame([("N1",), ("N1",), ("",), (None,)], "TailNum string")
    assert fo.distinct_tail_numbers(df).first()[0] == 2


def test_even_histogram_constant_column(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,), (None,)], "DepDelay double")
    rows = fo.even_histogram(df, "DepDelay", 10).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in rows] == [(0, 5.0, 5.0, 3)]


def test_edge_histogram(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (15.0,), (60.0,), (61.0,), (None,),
                                (float("nan"),)], "x double")
    rows = fo.edge_histogram(spark, df, [0, 15, 30, 45, 60]).collect()
    assert [r["count"] for r in rows] == [1, 1, 0, 1]


def test_delay_classes_and_indexes(spark):
    df = spark.createDataFrame([(-16.0,), (-15.0,), (0.0,), (29.9,), (30.0,), (None,)],
                               "ArrDelay double")
    got = [r[0] for r in dm.bucketizer().transform(df).select("ArrDelayBucket").collect()]
    assert got == [0.0, 1.0, 2.0, 2.0, 3.0, None]
    from pyspark.ml.feature import StringIndexer
    vals = spark.createDataFrame([(2,), (10,), (7,), (7,)], "v int")
    model = StringIndexer(inputCol="v", outputCol="i").fit(vals)
    assert model.labels == ["7", "10", "2"]


def test_running_total_two_level(spark):
    rows = [("2025-11-01 23:59:50",), ("2025-11-01 23:59:50",), ("2025-11-02 00:00:10",),
            ("2025-11-03 00:00:10",)]
    df = spark.createDataFrame(rows, "b string").select(F.to_timestamp("b").alias("batch_time"))
    out = rp.running_stored_total(df).orderBy("batch_time").collect()
    assert [(r["rows_in_batch"], r["running_total"]) for r in out] == [(2, 2), (1, 3), (1, 4)]


def test_dedupe_keeps_latest_and_is_idempotent(spark):
    rows = [(1, "a", "x", None, "c", "T", 0.0, "2025-11-01 00:00:00"),
            (1, "a", "x", None, "c", "T", 1.0, "2025-11-02 00:00:00"),
            (1, "a", "x", None, "c", "T", 1.0, "2025-11-02 00:00:00"),
            (2, "b", "y", 5, "c", "T", 0.0, "2025-11-01 00:00:00")]
    df = spark.createDataFrame(rows, "id bigint, screen_name string, text string, "
                                     "followers bigint, created_at string, teams string, "
                                     "prediction double, b string") \
        .withColumn("batch_time", F.to_timestamp("b")).drop("b")
    once = rp.dedupe_serving_table(df)
    twice = rp.dedupe_serving_table(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r["id"]: r["prediction"] for r in once.collect()} == {1: 1.0, 2: 0.0}


def test_watched_and_word_frequency(spark):
    from fanpulse.streaming.jobs import watched_authors
    counts = spark.createDataFrame([(1, "ann", 2), (1, "RMoff", 1), (1, "bob", 1)],
                                   "window_start int, screen_name string, posts long")
    assert sorted((r[1], r[2]) for r in watched_authors(counts).collect()) == \
        [("RMoff", 1), ("ann", 2)]
    words = spark.createDataFrame([("a",), ("  ",), ("A a",)], "text string").select(
        F.explode(tx.space_words("text")).alias("w")).groupBy("w").count()
    got = {r["w"]: r["count"] for r in words.collect()}
    assert got == {"a": 2, "A": 1, "": 3}


def test_membership_mode_includes_two_team_posts(spark):
    tags = spark.createDataFrame(TAGS, "tag string, topic string")
    rows = [(1, "a", "@otters vs @comets", 5, "Wed Aug 30 10:00:00 +0000 2017",
             "North Comets River Otters", 1.0, None),
            (2, "b", "@otters", 5, "Wed Aug 30 11:00:00 +0000 2017", "River Otters", 1.0, None)]
    df = spark.createDataFrame(rows, "id bigint, screen_name string, text string, "
                                     "followers bigint, created_at string, teams string, "
                                     "prediction double, batch_time timestamp")
    exact = [r["id"] for r in rp.latest_for_team(df, "River Otters").collect()]
    member = [r["id"] for r in rp.latest_for_team(df, "River Otters", tags=tags).collect()]
    assert exact == [2] and member == [2, 1]


def test_sql_over_registered_views_equals_dataframe(spark, base):
    from compare import spark_rows
    from fanpulse.plans import flights
    from fanpulse.sources.tables import register_views
    register_views(spark, base, ["flights"])
    for sql, job in [(flights.MONTHLY_FLIGHT_COUNTS_SQL, flights.monthly_flight_counts),
                     (flights.LATENESS_SUMMARY_SQL, flights.lateness_summary),
                     (flights.ROUTE_COUNTS_SQL, flights.route_counts)]:
        assert spark_rows(spark.sql(sql)) == spark_rows(job(spark, base))


def test_topic_catalogue(spark):
    tracked = spark.createDataFrame([("A", ["@a", "@a"]), ("B", ["#b"]), ("C", [])],
                                    "topic string, terms array<string>")
    assert sorted(r[0] for r in po.topic_catalogue(tracked).collect()) == ["A", "B", "C"]
    assert sorted(tuple(r) for r in po.tracking_list(tracked).collect()) == [("A", "@a"),
                                                                            ("B", "#b")]


def test_tail_histories_split_hot_groups(spark, base):
    from compare import assert_same, duck
    from fanpulse.operators import flights as fo
    from fanpulse.plans.flights import TAIL_HISTORIES_SQL
    flights = spark.read.parquet(f"{base}/flights.parquet")
    # Thresholds this low make the null and empty tail numbers (and busy
    # aircraft) hot, so they go through the salted, merged path.
    split = fo.tail_histories(flights, hot_share=0.002, min_hot_rows=5, piece_rows=4)
    assert_same(split, duck(base), TAIL_HISTORIES_SQL)
