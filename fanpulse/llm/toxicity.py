"""Toxic passages as maximum-scoring segments of token log-odds.

Labelled documents give every word, and every word beginning, its log-odds of
standing in toxic text, smoothed by a Dirichlet prior.  A linear scan of each
text then finds all maximal segments of positive total score.  How often clean
text reaches such scores by chance (an exponential tail beyond a threshold)
turns a segment's score and the text's length into an expected number of
chance findings, and this into a score between 0 and 1.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.llm import columns as cl
from fanpulse.sources import tables as tb

# Labelled documents to learn from at most, taken by a hash of their key.
MAX_LABELLED = 20_000
STEM = 4            # characters of a word's beginning
PRIOR = 0.1         # weight of the corpus frequencies in the Dirichlet prior
MIN_SCORE = 3.0     # log-odds that a token needs, about twenty times as common in toxic text
MIN_SEEN = 5        # documents from which on a word is judged apart from its beginning
DRIFT = 0.2         # what each other word takes off a segment
CHANCE = 0.05       # expected chance findings per text at which the score is 0.5


class ToxicTokens(NamedTuple):
    """Scores of words and of word beginnings, and the tail of chance findings in clean text."""

    words: dict[str, float]
    stems: dict[str, float]
    rate: float = 1.0       # chance segments per token of clean text
    threshold: float = 0.0  # score from which they are counted
    decay: float = 1.0      # rate of the exponential beyond it


def plain_words(vocab: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.replace_substring_regex(vocab, r"^[^\pL\pN]+|[^\pL\pN]+$", ""))


def segments(at: np.ndarray, score: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, last position, score) of one text.

    `at` are the positions of the positive tokens and `score` their scores;
    every token between them counts -DRIFT.  One pass (Ruzzo and Tompa): each
    candidate points to the nearest earlier one that starts lower, so no
    stretch is searched twice.
    """
    found: list[list] = []  # first, last, sum before, sum after, index of the nearest lower start
    total, before = 0.0, -1
    for position, value in zip(at.tolist(), score.tolist()):
        total -= DRIFT * (position - before - 1)
        first, low = position, total
        total, before = total + value, position
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                found.append([first, position, low, total, j])
                break
            first, low = found[j][0], found[j][2]
            lower = found[j][4]
            del found[j:]
            j = lower
    return [(a, b, after - low) for a, b, low, after, _ in found]


def text_segments(texts: pa.Array, tokens: ToxicTokens) -> tuple[np.ndarray, dict[int, list]]:
    """Words per text, and the segments of the texts that have any."""
    words = cl.split_words(texts)
    if not len(words.code):
        return words.counts, {}
    plain = plain_words(words.vocab)
    score = np.full(len(words.vocab), np.nan)
    for known, part in ((tokens.stems, pc.utf8_slice_codeunits(plain, 0, STEM)), (tokens.words, plain)):
        if known:
            index = pc.index_in(part, value_set=pa.array(list(known), part.type))
            hit = index.is_valid().to_numpy(zero_copy_only=False)
            score[hit] = np.array(list(known.values()))[index.drop_null().to_numpy()]
    score = np.nan_to_num(score)
    at = np.flatnonzero(score[words.code] > 0)
    text_of = np.searchsorted(words.bounds, at, side="right") - 1
    starts = np.flatnonzero(np.diff(text_of, prepend=-1))
    found = {}
    for a, b in zip(starts, [*starts[1:], len(at)]):
        i = int(text_of[a])
        found[i] = segments(at[a:b] - words.bounds[i], score[words.code[at[a:b]]])
    return words.counts, found


def excess(tokens: ToxicTokens, score: float, n_words: int) -> float:
    """How far (in natural logs) a segment is beyond CHANCE expected findings in so long a text."""
    expected = n_words * tokens.rate * math.exp(-tokens.decay * max(0.0, score - tokens.threshold))
    return math.log(CHANCE / max(expected, 1e-300))


def fit_tokens(labelled: DataFrame) -> ToxicTokens:
    """Learn from rows (text, toxic); callers bound their number.

    A token counts once per text, and texts that share their lowest shingle
    hash (as copies and near copies do) count once, by the first of them in code-point order, so that a text copied many
    times doesn't make its words look typical.
    """

    def sketch(texts: pa.Array) -> list:
        return [cl.lowest(*cl.shingles(cl.split_words(texts), 5)).view(np.int64)]

    labelled = cl.stored(cl.map_texts(labelled.where("toxic IS NOT NULL"), "text", ["text", "toxic"],
                                      "sketch bigint", sketch)
                         .select("row.*", "sketch").groupBy("sketch", "toxic").agg(F.min("text").alias("text")), "labelled")

    def count(batches):
        for part in cl.slices(batches):
            words = cl.split_words(part.column("text"))
            toxic = pc.equal(part.column("toxic"), 1).to_numpy(zero_copy_only=False)
            plain = plain_words(words.vocab)
            for tokens in (plain, pc.binary_join_element_wise(pc.utf8_slice_codeunits(plain, 0, STEM), "*", "")):
                known = tokens.dictionary_encode()
                of = known.indices.to_numpy(zero_copy_only=False).astype(np.int64)
                pairs = np.unique((words.text_of << 32) | of[words.code])
                text, token = pairs >> 32, pairs & 0xFFFFFFFF
                n = len(known.dictionary)
                yield pa.RecordBatch.from_arrays(
                    [known.dictionary.cast(pa.string()), pa.array(np.bincount(token, toxic[text], n)),
                     pa.array(np.bincount(token, ~toxic[text], n))], names=["token", "bad", "good"])

    counts = cl.stored(labelled.mapInArrow(count, "token string, bad double, good double")
                       .groupBy("token").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
                       .where("token NOT IN ('', '*')"), "token-counts")
    whole = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).first()
    if not whole["bad"] or not whole["good"]:
        return ToxicTokens({}, {})
    # The universal threshold: noise alone rarely gets beyond it in so many texts.
    min_z = math.sqrt(2 * math.log(labelled.count() + 1))
    odds = counts.withColumn("prior", PRIOR * (F.col("bad") + F.col("good"))).selectExpr(
        "token", "bad + good AS seen",
        f"ln((bad + prior) / {whole['bad']}) - ln((good + prior) / {whole['good']}) AS score",
        "sqrt(1 / (bad + prior) + 1 / (good + prior)) AS deviation")
    typical = odds.where(f"score > {MIN_SCORE} AND score > {min_z} * deviation")
    # The labelled rows are bounded, and with them the tokens that come here.
    found = {r["token"]: r["score"] for r in typical.collect()}
    stems = {t[:-1]: s for t, s in found.items() if t.endswith("*")}
    words = {t: s for t, s in found.items() if not t.endswith("*")}
    if stems:
        apart = odds.where(F.substring("token", 1, STEM).isin(list(stems)) & ~F.col("token").endswith("*")
                           & (F.col("seen") >= MIN_SEEN) & ~F.col("token").isin(list(words)))
        words |= {r["token"]: 0.0 for r in apart.collect()}
    tokens = ToxicTokens(words, stems)

    def tail(texts: pa.Array) -> list:
        n_words, hits = text_segments(texts, tokens)
        return [n_words, pa.array([[s for *_, s in hits.get(i, [])] for i in range(len(texts))],
                                  pa.list_(pa.float64()))]

    clean = cl.map_texts(labelled.where("toxic = 0"), "text", ["toxic"], "n_words bigint, scores array<double>", tail)
    threshold = min([s for s in [*words.values(), *stems.values()] if s > 0], default=0.0)
    seen = clean.selectExpr("n_words", f"filter(scores, s -> s >= {threshold}) AS s").selectExpr(
        "sum(n_words) AS n", "sum(size(s)) AS hits",
        f"sum(aggregate(s, 0D, (a, x) -> a + x - {threshold})) AS beyond").first()
    # One more finding than seen, of mean excess 1, keeps both estimates finite.
    hits = (seen["hits"] or 0) + 1
    return tokens._replace(rate=hits / max(seen["n"] or 0, 1), threshold=threshold,
                           decay=hits / ((seen["beyond"] or 0.0) + 1))


def score_toxicity(docs: DataFrame, tokens: ToxicTokens, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """`row` (the kept columns), `score` and `passages`, the significant segments in words.

    The score adds up the evidence of all significant passages, or takes the
    strongest segment when none is significant.  A text without any suspicious
    token, empty and null ones included, gets the lowest score.
    """

    def score(texts: pa.Array) -> list:
        n_words, hits = text_segments(texts, tokens)
        scores, passages = np.full(len(texts), CHANCE / (1 + CHANCE)), [[]] * len(texts)
        for i, found in hits.items():
            beyond = [excess(tokens, s, int(n_words[i])) for *_, s in found]
            total = sum(x for x in beyond if x > 0) or max(beyond)
            scores[i] = 1 / (1 + math.exp(-max(min(total, 700), math.log(CHANCE))))
            passages[i] = [{"first": a, "last": b, "score": s} for (a, b, s), x in zip(found, beyond) if x > 0]
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))
        return [scores, pa.array(passages, kind)]

    return cl.map_texts(docs, text, keep or docs.columns,
                        "score double, passages array<struct<first:bigint,last:bigint,score:double>>", score)


def held_out(key: str):
    """Whether a row is in the held-out fifth, by the CRC-32 of its key as text; null counts as ''."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % 5 == 0


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fifth."""
    docs = tb.read_table(spark, base, "documents").select("doc_id", "text")
    labels = (tb.read_table(spark, base, "labels").where(~held_out("doc_id")).groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    tokens = fit_tokens(docs.join(F.broadcast(labels), "doc_id").select("text", "toxic"))
    return (score_toxicity(docs, tokens, keep=["doc_id"])
            .select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"),
                    F.size("passages").alias("n_passages")))
