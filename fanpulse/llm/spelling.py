"""Spelling variants: words one edit apart, and the common form that each rare word stands for.

The letters of a word, each with its ordinal among equal ones ("e, e again"),
are a set, that is, a binary vector.  An inserted, deleted or replaced letter
changes it in two places at most.  Partition and enumerate: the letters are
dealt into four parts, so of two such words at least two parts are equal, and
one of the six choices of two parts gives both words the same signature.

One edit also leaves the first or the last half of the shorter word as it is.
A signature therefore names that half too, which keeps the words with one
signature few where a language builds its words from a few syllables.

Words with a common signature meet in an equi-join, and their edit distance
decides.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanpulse.llm import columns as cl

PARTS = 4
KEPT = PARTS - 2   # parts that are equal after two changes
FREQUENT = "eainrtoslucdmphgbfyvkwzxqj"   # Latin letters, the most frequent first; dealt in turn, they balance the parts

# Capital letters of ASCII, which alone are lower-cased.
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column, shortest: int = 7) -> Column:
    """Array of a text's maximal runs of Latin letters, of at least that length; only A to Z are lower-cased."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[A-Za-zÀ-ÿ]{%d,}+" % shortest), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, CAPITALS, CAPITALS.lower()))


def _half_hashes(letters: np.ndarray, first: np.ndarray, step: int, lengths: np.ndarray) -> np.ndarray:
    """A hash of `lengths` letters of each word, from its first letter on or from its last one back."""
    out = lengths.astype(np.uint64) * np.uint64(2) + np.uint64(step > 0)
    for i in range(int(lengths.max(initial=0))):
        inside = np.flatnonzero(i < lengths)
        out[inside] = cl.mix(out[inside] * np.uint64(31) + letters[first[inside] + step * i])
    return cl.mix(out)


def signatures(words: pa.Array) -> pa.Array:
    """The signatures of each word; words one edit apart have one in common."""
    n = len(words)
    raw = [w.encode("utf-32-le") for w in words.to_pylist()]
    length = np.array([len(r) // 4 for r in raw], np.int64)
    letters = np.frombuffer(b"".join(raw), np.uint32).astype(np.uint64)
    start = np.cumsum(length) - length
    word = np.repeat(np.arange(n), length)

    order = np.lexsort((letters, word))
    ranked, of = letters[order], word[order]
    new = np.ones(len(ranked), bool)
    new[1:] = (ranked[1:] != ranked[:-1]) | (of[1:] != of[:-1])
    head = np.flatnonzero(new)
    ordinal = np.arange(len(ranked)) - np.repeat(head, np.diff(np.append(head, len(ranked))))
    codes = np.array([ord(c) for c in FREQUENT])
    turn = np.arange(0x10000)
    turn[codes] = np.arange(len(codes))
    part = (turn[np.minimum(ranked, np.uint64(0xFFFF)).astype(np.int64)] + ordinal) % PARTS
    sums = np.zeros((PARTS, n), np.uint64)
    np.add.at(sums, (part, of), cl.mix(ranked * np.uint64(1 << 32) + ordinal.astype(np.uint64)))

    found, rows = [], []
    # The shorter of two near words may be this one or the other, which has one letter less.
    for half, used in ((length // 2, np.ones(n, bool)), ((length - 1) // 2, (length % 2 == 0) & (length > 0))):
        for first, step in ((start, 1), (start + length - 1, -1)):
            same = _half_hashes(letters, first[used], step, half[used])
            for i, kept in enumerate(combinations(range(PARTS), KEPT)):
                found.append(cl.mix(sum(sums[p][used] for p in kept) + same + np.uint64(i)))
                rows.append(np.flatnonzero(used))
    row = np.concatenate(rows)
    by_word = np.argsort(row, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)[by_word].view(np.int64)))


def near_words(counts: DataFrame) -> DataFrame:
    """(a, b, a_n, b_n), a < b: all pairs of the words of (word, n) that one edit turns into each other."""
    def sign(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, signatures(batch.column("word"))],
                                             names=["word", "n", "signatures"])

    signed = counts.select("word", "n").mapInArrow(sign, "word string, n bigint, signatures array<bigint>")
    entries = signed.select(F.explode("signatures").alias("signature"), "word", "n")
    a, b = (entries.select("signature", F.col("word").alias(w), F.col("n").alias(f"{w}_n")) for w in "ab")
    return (a.join(b, "signature").where("a < b AND levenshtein(a, b, 1) = 1")
            .select("a", "b", "a_n", "b_n").distinct())


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the steps from word to form in (word, form) end.

    Every round doubles the steps taken; as counts grow at each step, there
    are no circles.
    """
    state = forms.select("word", F.col("form").alias("root"))
    while True:
        further = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        state = cl.stored(state.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if state.where("moved").isEmpty():
            return state.select("word", "root")
        state = state.select("word", "root")


def spelling_forms(counts: DataFrame, times: int = 10) -> DataFrame:
    """One row per word of the table (word, n): word, form, root, n, n_near, form_n.

    Words are near if exactly one inserted, deleted or replaced code point
    parts them.  A word's form is its most frequent near word (of equal ones the first in
    code-point order), if that is at least `times` as frequent; else null.  `root` follows the forms to the last one,
    and is the word itself if it has no form.  Rows with a null or empty word are left out; counts of a repeated word add up.
    """
    counts = cl.stored(counts.where("word <> ''").groupBy("word").agg(F.sum("n").alias("n")), "words")
    pairs = near_words(counts).select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))).alias("p")).select("p.*")
    best = pairs.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    followed = F.expr(f"-best.less >= {times} * n")
    told = cl.stored(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(followed, F.col("best.near")).alias("form"), F.when(followed, -F.col("best.less")).alias("form_n")), "forms")
    return told.join(roots(told.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
