"""Jobs without SQL statements, checked against plain-Python versions of their rules."""

import re

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from fanpulse.operators import posts as po
from fanpulse.plans import posts, text

WORD = re.compile(r"[^\W]+")  # Unicode letters, digits and underscores
TRACK = re.compile(r"[@#]?[^\W]+")


def py_strip(t):
    if t is None:
        return None
    return " ".join(p for p in t.split() if not p.startswith(("@", "#")) and p != "RT")


def py_letters(t):
    return [w.lower() for w in re.findall(r"[a-zA-Z]+", t or "")]


@pytest.fixture(scope="module")
def tables(spark, base):
    def rd(name):
        return spark.read.parquet(f"{base}/{name}.parquet")
    return rd


def test_track_filter(spark, base, tables):
    terms = {r["topic"]: r["terms"] for r in tables("tracked_terms").collect()}
    decoded = {r["msg_offset"]: r for r in posts.decode_messages(spark, base).collect()}
    want = {}
    for off, r in decoded.items():
        if r["lang"] != "en":
            continue
        tokens = {t.lower() for t in TRACK.findall(r["text"])}
        hit = sorted(topic for topic, ts in terms.items()
                     if any(all(w in tokens for w in term.lower().split()) for term in ts))
        if hit:
            want[off] = hit
    got = {r["msg_offset"]: r["matched_topics"] for r in posts.track_filter(spark, base).collect()}
    assert got == want


def test_noun_mentions_and_stems(spark, base, tables):
    lex = tables("lexicon").collect()
    nouns = {r["word"] for r in lex if r["pos_tag"] == "NN"}
    stems = {r["word"]: r["stem"] for r in lex}
    stops = set(text.stop_word_list())
    rows = tables("training_tweets").select("NewIndex", "SentimentText").collect()
    got_n = {r["NewIndex"]: r["nouns"] for r in text.noun_mentions(spark, base).collect()}
    got_s = {r["NewIndex"]: (r["normalised"], r["length"])
             for r in text.stem_texts(spark, base).collect()}
    for r in rows:
        s = py_strip(r["SentimentText"]) or ""
        assert got_n[r["NewIndex"]] == [w for w in WORD.findall(s) if w in nouns]
        kept = [stems.get(w, w) for w in py_letters(r["SentimentText"]) if w not in stops]
        norm = " ".join(kept)
        assert got_s[r["NewIndex"]] == (norm, len(norm))


def test_recent_search_per_topic(spark, base):
    n = 3
    got = posts.recent_search_per_topic(spark, base, n=n).collect()
    kept = posts.track_filter(spark, base).collect()
    decoded = {r["msg_offset"]: r for r in posts.decode_messages(spark, base).collect()}
    per_topic = {}
    for r in kept:
        d = decoded[r["msg_offset"]]
        for t in r["matched_topics"]:
            per_topic.setdefault(t, {})[d["id"]] = d
    want = set()
    for t, by_id in per_topic.items():
        order = sorted(by_id.values(),
                       key=lambda d: (d["created_ts"] is None,
                                      -(d["created_ts"].timestamp() if d["created_ts"] else 0),
                                      -d["id"]))
        for i, d in enumerate(order[:n]):
            want.add((t, i + 1, d["id"]))
    assert {(r["topic"], r["rank"], r["id"]) for r in got} == want


def test_capture_equals_messages(spark, base):
    from compare import spark_rows
    from fanpulse.plans import streams
    got = streams.capture_topic_to_files(spark, base)
    msgs = spark.read.parquet(f"{base}/tweet_messages.parquet").where("value IS NOT NULL")
    assert spark_rows(got) == spark_rows(msgs.select("msg_offset", F.col("value").alias("line")))


def test_daily_scoring_rerun_changes_nothing(spark, base):
    import tempfile
    from compare import spark_rows
    from fanpulse.plans import scoring
    target = tempfile.mkdtemp(prefix="fanpulse-serving-")
    first = scoring.daily_scoring_run(spark, base, day="2025-11-05", serving_path=target)
    other = scoring.daily_scoring_run(spark, base, day="2025-11-06", serving_path=target)
    before = spark_rows(spark.read.parquet(target))
    again = scoring.daily_scoring_run(spark, base, day="2025-11-05", serving_path=target)
    assert spark_rows(spark.read.parquet(target)) == before
    assert spark_rows(first) == spark_rows(again)
    msgs = spark.read.parquet(f"{base}/tweet_messages.parquet")
    day_posts = po.filter_ads(po.decode_messages(
        msgs.where(F.to_date("arrival_ts") == F.lit("2025-11-05").cast("date"))))
    assert sum(r["posts"] for r in first.collect()) == day_posts.count()
    assert other.count() > 0


def test_live_job_matches_batch_scoring(spark, base):
    from compare import spark_rows
    from fanpulse.models import sentiment as sm
    from fanpulse.plans import streams
    from fanpulse.plans.sentiment import saved_model
    got = streams.live_scoring_job(spark, base)
    msgs = spark.read.parquet(f"{base}/tweet_messages.parquet")
    tags = spark.read.parquet(f"{base}/team_tags.parquet")
    batch = sm.score(saved_model(spark, base),
                     po.tag_teams(po.filter_ads(po.decode_messages(msgs)), tags))
    cols = ["msg_offset", "id", "teams", "prediction"]
    assert spark_rows(got.select(*cols)) == spark_rows(batch.select(*cols))
    dt = got.select("msg_offset", "dt", "created_ts").collect()
    assert all(r["dt"] == r["created_ts"].date() for r in dt if r["created_ts"] is not None)


@pytest.mark.parametrize("fraction", [0.001, 0.01, 0.3])
def test_flight_sample_is_a_sub_multiset_of_the_right_size(spark, base, fraction):
    import math
    from collections import Counter
    from fanpulse.plans import flights as fp
    cols = ["FlightDate", "Carrier", "FlightNum", "TailNum", "Origin", "Dest", "DepDelay",
            "ArrDelay"]
    table = spark.read.parquet(f"{base}/flights.parquet").select(*cols)
    sample = fp.flight_sample(spark, base, fraction=fraction, seed=7)
    assert sample.columns == cols
    got = Counter(spark_rows(sample))
    have = Counter(spark_rows(table))
    assert all(have[r] >= n for r, n in got.items())
    n = sum(have.values())
    size = sum(got.values())
    assert abs(size - n * fraction) <= 3 * math.sqrt(n * fraction * (1 - fraction)) + 1
    again = fp.flight_sample(spark, base, fraction=fraction, seed=7)
    assert Counter(spark_rows(again)) == got


def test_json_lines_scan_reads_back_every_post(spark, base):
    from fanpulse.plans import posts
    back = posts.json_lines_scan(spark, base)
    decoded = posts.decode_messages(spark, base)
    assert {"id", "text", "created_at", "user"} <= set(back.columns)
    assert spark_rows(back.selectExpr("id", "text", "created_at", "user.screen_name")) == \
        spark_rows(decoded.select("id", "text", "created_at", "screen_name"))
