"""Quality filtering by weak supervision.

Each rule looks at one property of a text and votes good, bad or abstains.
Expectation-maximisation over the votes of the whole corpus estimates how
often each rule votes how on good and on bad texts, without labels, and every
text gets the posterior probability of being good.  Rules that contradict the
rest weigh little, and no single rule can reject a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.llm import columns as cl
from fanpulse.sources import tables as tb

STATISTICS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
              "n_repeat_words bigint, n_lines bigint, n_upper bigint, n_letters bigint, "
              "n_marked bigint, n_distinct bigint")

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50

# name, SQL value, and the bounds of the two votes: bad beyond the second,
# good within the first, no vote between them.
RULES = [
    ("symbols", "n_symbols / n_words", 0.02, 0.10),
    ("capitals", "n_upper / greatest(n_letters, 1)", 0.20, 0.50),
    ("marked_words", "n_marked / n_words", 0.30, 0.50),
    ("repeated_words", "n_repeat_words / n_words", 0.15, 0.40),
    ("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", 0.20, 0.50),
    ("few_distinct_words", "1 - n_distinct / least(n_words, 200)", 0.50, 0.80),
    ("word_length", "abs(word_chars / n_words - 5.5)", 2.0, 4.5),
]


def text_statistics(texts: pa.Array) -> list:
    """Counts per text, in the order of STATISTICS.

    n_repeat_words counts the words that lie in a three-word window found at
    least twice in the same text, its first occurrence included.
    """
    words, lines = cl.split_words(texts), cl.split_lines(texts)
    data, bounds = cl.text_bytes(texts)
    of = words.text_of.astype(np.uint64)
    chars = pc.utf8_length(words.vocab).to_numpy(zero_copy_only=False)
    marked = pc.match_substring_regex(words.vocab, r"[^\pL\pN.,;:'’)\"]$").to_numpy(zero_copy_only=False)

    code = words.code.astype(np.uint64)
    covered = np.zeros(len(code), bool)
    if len(code) > 2:
        inside = of[2:] == of[:-2]
        window = cl.mix(cl.mix(cl.mix(code[:-2] + (of[:-2] << np.uint64(32))) + code[1:-1]) + code[2:])
        at = np.flatnonzero(inside)
        order = at[np.argsort(window[at], kind="stable")]
        same = window[order[1:]] == window[order[:-1]]
        twice = np.concatenate([order[1:][same], order[:-1][same]])
        for step in range(3):
            covered[twice + step] = True

    def distinct(w: cl.Words) -> np.ndarray:
        pairs = np.unique((w.text_of << 32) | w.code)
        return np.bincount(pairs >> 32, minlength=len(texts)).astype(np.int64)

    symbol = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
    byte = np.arange(256)
    upper = (byte >= 65) & (byte <= 90)
    letter = upper | (byte >= 97) & (byte <= 122)
    return [words.counts, cl.sums(chars[words.code] if len(code) else code.astype(np.int64), words.bounds),
            cl.sums(symbol[data], bounds), lines.counts - distinct(lines), cl.sums(covered, words.bounds),
            lines.counts, cl.sums(upper[data], bounds), cl.sums(letter[data], bounds),
            cl.sums(marked[words.code] if len(code) else covered, words.bounds), distinct(words)]


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Posterior probability of `good` for each distinct row of votes (1 good, 0 bad, 2 none).

    A two-class mixture in which every rule has its own chances of voting
    good, bad or not at all in each class.  It starts from the majority and
    from the belief that rules are right more often than not, which also fixes
    which class is the good one.
    """
    if not len(votes):
        return np.zeros(0)
    good, bad = (votes == 1).sum(1), (votes == 0).sum(1)
    post = (good + 1.0) / (good + bad + 2.0)
    for _ in range(rounds):
        logit = np.zeros(len(votes))
        for sign, p, lean in ((1, post, (3.0, 1.0, 1.0)), (-1, 1 - post, (1.0, 3.0, 1.0))):
            w = p * counts
            logit += sign * np.log(w.sum() + 1)
            for j in range(votes.shape[1]):
                seen = np.array([w[votes[:, j] == v].sum() for v in (1, 0, 2)]) + lean
                logit += sign * np.log(seen / seen.sum())[np.array([1, 0, 2])[votes[:, j]]]
        new = 1 / (1 + np.exp(-np.clip(logit, -500, 500)))
        if np.abs(new - post).max() < 1e-9:
            return new
        post = new
    return post


def score_quality(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`row` (the kept columns), the counts, `base_failed`, `quality` and `kept` per document.

    A text with under 50 words, or with over half its words in repeated
    three-word windows, fails outright (null and empty texts among them).  The
    others are kept when the posterior probability `quality` is at least 0.5.
    Repeated rows and null keys are scored like any other row.
    """
    found = cl.map_texts(docs, text, keep or docs.columns, STATISTICS, text_statistics)
    vote = " + ".join(
        f"{3 ** i} * CASE WHEN {value} > {bad} THEN 0 WHEN {value} <= {good} THEN 1 ELSE 2 END"
        for i, (_, value, good, bad) in enumerate(RULES))
    failed = F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > 50 * n_words")
    found = found.withColumn("base_failed", failed).withColumn(
        "votes", F.when(F.expr("n_words > 0"), F.expr(vote)).cast("int"))
    # At most 3 ** len(RULES) distinct rows of votes, however large the corpus.
    seen = found.where("votes IS NOT NULL").groupBy("votes").count().orderBy("votes").toPandas()
    codes = seen["votes"].to_numpy(dtype=np.int64)
    votes = codes[:, None] // 3 ** np.arange(len(RULES)) % 3
    post = fit_votes(votes, seen["count"].to_numpy(dtype=float))
    table = docs.sparkSession.createDataFrame(
        [(int(c), float(p)) for c, p in zip(codes, post)], "votes int, quality double")
    return (found.join(F.broadcast(table), "votes", "left")
            .withColumn("quality", F.coalesce("quality", F.lit(0.0)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    scored = score_quality(tb.read_table(spark, base, "documents"), keep=["doc_id"])
    return scored.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "quality")
