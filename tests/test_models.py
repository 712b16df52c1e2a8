"""Sentiment and delay models: exact feature laws, learned-signal bars, artefacts."""

import math
import struct

from pyspark.sql import functions as F

from fanpulse.models import sentiment as sm
from fanpulse.plans import delays, sentiment


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, as a signed integer (reference for the test)."""
    c1, c2 = 0xcc9e2d51, 0x1b873593
    h = seed & 0xffffffff
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, i * 4)[0]
        k = (k * c1) & 0xffffffff
        k = ((k << 15) | (k >> 17)) & 0xffffffff
        k = (k * c2) & 0xffffffff
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xffffffff
        h = (h * 5 + 0xe6546b64) & 0xffffffff
    tail = data[n * 4:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xffffffff
        k = ((k << 15) | (k >> 17)) & 0xffffffff
        k = (k * c2) & 0xffffffff
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85ebca6b) & 0xffffffff
    h ^= h >> 13
    h = (h * 0xc2b2ae35) & 0xffffffff
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def test_hashed_terms_match_plain_murmur3(spark, base):
    from fanpulse.plans.text import remove_stop_words
    terms = {r["NewIndex"]: r["filtered"] for r in remove_stop_words(spark, base).collect()}
    want = {}
    for key, ts in terms.items():
        for t in ts:
            b = murmur3_32(t.encode("utf-8")) % 200
            want[(key, b)] = want.get((key, b), 0.0) + 1.0
    got = {(r["NewIndex"], r["bucket"]): r["tf"]
           for r in sentiment.hashed_term_frequency(spark, base).collect()}
    assert got == want


def test_idf_weights_formula(spark, base):
    rows = sentiment.idf_weights(spark, base).collect()
    n = spark.read.parquet(f"{base}/training_tweets.parquet").count()
    df = {}
    for r in rows:
        df[r["bucket"]] = df.get(r["bucket"], 0) + 1
    for r in rows[:500]:
        assert r["doc_freq"] == df[r["bucket"]]
        assert math.isclose(r["weight"], r["tf"] * math.log((n + 1) / (r["doc_freq"] + 1)),
                            rel_tol=1e-9)


def test_split_share_and_repeatability(spark, base):
    a = sentiment.train_test_split(spark, base)
    n = a.count()
    test = a.where(F.col("split") == "test").count()
    assert abs(test / n - 0.2) <= 3 * math.sqrt(0.16 / n) + 0.005
    b = sentiment.train_test_split(spark, base.replace("sf0.01", "sf0.01/"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_exact_auc_matches_brute_force(spark):
    rows = [(0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.3, 0.0), (0.3, 1.0), (0.1, 0.0), (0.5, 0.0)]
    df = spark.createDataFrame(rows, "probability double, label double")
    auc = sm.auc_evaluator("label", "probability").evaluate(df)
    pos = [s for s, l in rows if l == 1.0]
    neg = [s for s, l in rows if l == 0.0]
    brute = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert math.isclose(auc, brute / (len(pos) * len(neg)))


def test_forest_bars_and_reload(spark, base):
    auc = sentiment.holdout_auc(spark, base).first()
    assert auc["auc"] >= 0.70
    acc = sentiment.holdout_accuracy(spark, base).first()
    assert acc["accuracy"] >= 0.65
    rt = sentiment.save_and_reload_model(spark, base)
    assert rt.columns == ["NewIndex", "prediction_before", "prediction_after"]
    assert rt.count() and not rt.where("prediction_before <> prediction_after").count()


def test_score_table_keeps_columns_and_handles_null_text(spark, base):
    model = sentiment.saved_model(spark, base)
    df = spark.createDataFrame([(1, None), (2, ""), (3, "great win tonight")],
                               "NewIndex bigint, SentimentText string")
    out = sm.score(model, df, text_col="SentimentText").collect()
    assert [r["NewIndex"] for r in out] == [1, 2, 3]
    assert out[0]["prediction"] == out[1]["prediction"]
    assert all(r["prediction"] in (0.0, 1.0) for r in out)


def test_delay_forest_beats_majority(spark, base):
    acc = delays.class_accuracy(delays.delay_class_forest(spark, base)).first()
    assert acc["accuracy"] > acc["majority_share"]


def test_category_indexes_agree_with_feature_vectors(spark, base):
    idx = {(r["column"], r["value"]): r["index"]
           for r in delays.category_indexes(spark, base).collect()}
    vec = delays.delay_feature_vectors(spark, base).limit(50).collect()
    for r in vec:
        assert r["Features_vec"][2] == idx[("Carrier", r["Carrier"])]
        assert r["Features_vec"][6] == idx[("Origin", r["Origin"])]
        assert r["Features_vec"][8] == idx[("Route", f"{r['Origin']}-{r['Dest']}")]
