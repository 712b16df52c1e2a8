"""Find benchmark passages in documents by greedy string tiling.

Shared runs of five words say which documents and items to compare.  For such
a pair the longest common runs are marked first, none overlapping another,
until no run of five words is left.  The share of the item that the marks
cover doesn't depend on their order in the document, so passages whose
sentences were moved around are found too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.llm import columns as cl
from fanpulse.llm.toxicity import plain_words
from fanpulse.sources import tables as tb

SHORTEST = 5                # words of the shortest run that counts
COVERAGE = 0.5              # share of an item's words from which on it has leaked
BLOCK_CHARS = 16 << 20      # benchmark text that goes to the tasks at once
BASE, PRIME = 1_000_003, (1 << 61) - 1


def window_hashes(words: list[int], free: list[bool], size: int) -> Iterator[tuple[int, int]]:
    """(start, rolling hash) of every window of unmarked words."""
    top = pow(BASE, size - 1, PRIME)
    value = run = 0
    for i, word in enumerate(words):
        if not free[i]:
            value = run = 0
            continue
        if run >= size:
            value = (value - words[i - size] * top) % PRIME
        value = (value * BASE + word) % PRIME
        run += 1
        if run >= size:
            yield i - size + 1, value


def tiles(item: list[int], text: list[int], shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Greedy tiling: (start in item, start in text, length), longest first where they compete."""
    free_item, free_text = [True] * len(item), [True] * len(text)
    found: list[tuple[int, int, int]] = []
    size = max(shortest, len(item) // 2)
    while True:
        where: dict[int, list[int]] = {}
        for start, value in window_hashes(text, free_text, size):
            where.setdefault(value, []).append(start)
        matches, longest = [], 0
        for a, value in window_hashes(item, free_item, size):
            for b in where.get(value, ()):
                n = 0
                while (a + n < len(item) and b + n < len(text) and free_item[a + n] and free_text[b + n]
                       and item[a + n] == text[b + n]):
                    n += 1
                if n >= size:
                    matches.append((a, b, n))
                    longest = max(longest, n)
        if longest > 2 * size:
            size = longest      # mark much longer matches before their parts
            continue
        for a, b, n in sorted(matches, key=lambda m: (-m[2], m[0], m[1])):
            if all(free_item[a:a + n]) and all(free_text[b:b + n]):
                found.append((a, b, n))
                free_item[a:a + n] = free_text[b:b + n] = [False] * n
        if _again(matches, free_item, free_text, size):
            continue
        if size == shortest:
            return found
        size = max(shortest, size // 2)


def _again(matches: list, free_item: list[bool], free_text: list[bool], size: int) -> bool:
    """Whether any match still has `size` unmarked words in a row in both texts."""
    for a, b, n in matches:
        run = 0
        for k in range(n):
            run = run + 1 if free_item[a + k] and free_text[b + k] else 0
            if run >= size:
                return True
    return False


def _plain(texts: pa.Array) -> cl.Words:
    """Lower-case words without surrounding punctuation; what has no letter or digit is left out."""
    words = cl.split_words(texts)
    encoded = plain_words(words.vocab).dictionary_encode()
    code = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)[words.code]
    full = pa.compute.not_equal(encoded.dictionary, "").to_numpy(zero_copy_only=False)[code]
    return cl.Words(code[full], encoded.dictionary, np.concatenate([[0], np.cumsum(full)])[words.bounds])


def _search(items: list[str], texts: list[str], coverage: float):
    """A function that finds the leaked ones of some items in a slice of texts."""
    known = _plain(pa.array(texts, pa.string()))
    runs, bounds = cl.shingles(known, SHORTEST)
    long_enough = np.repeat(known.counts >= SHORTEST, np.diff(bounds))
    owner = np.repeat(np.arange(len(items)), np.diff(bounds))[long_enough]
    order = np.argsort(runs[long_enough], kind="stable")
    seeds, owner = runs[long_enough][order], owner[order]
    hashed = cl.word_hashes(known.vocab) >> np.uint64(4)
    words = [hashed[known.code[a:b]].tolist() for a, b in zip(known.bounds, known.bounds[1:])]

    def search(column: pa.Array) -> list:
        found: list[list] = [[] for _ in range(len(column))]
        text = _plain(column)
        if len(seeds) and len(text.code):
            run, at = cl.shingles(text, SHORTEST)
            first = np.searchsorted(seeds, run)
            hits = np.flatnonzero(seeds[np.minimum(first, len(seeds) - 1)] == run)
            last = np.searchsorted(seeds, run[hits], side="right")
            doc = np.searchsorted(at, hits, side="right") - 1
            place = hits - at[doc] + text.bounds[doc]
            pairs: dict[tuple[int, int], list[int]] = {}
            for d, p, lo, hi in zip(doc.tolist(), place.tolist(), first[hits].tolist(), last.tolist()):
                for i in set(owner[lo:hi].tolist()):
                    pairs.setdefault((d, i), []).append(p)
            codes = cl.word_hashes(text.vocab) >> np.uint64(4)
            for (d, i), starts in pairs.items():
                # A run of n words holds n - 4 seeds, so fewer can't cover enough.
                if SHORTEST * len(starts) < coverage * len(words[i]):
                    continue
                near, end = [], -1  # only words inside a seed can be part of a tile
                for p in starts:
                    if p > end:
                        near.append(-1)
                    near += codes[text.code[max(p, end):p + SHORTEST]].tolist()
                    end = p + SHORTEST
                share = sum(n for *_, n in tiles(words[i], near)) / len(words[i])
                if share >= coverage:
                    found[d].append({"item": items[i], "coverage": share})
        return [pa.array(found, pa.list_(pa.struct([("item", pa.string()), ("coverage", pa.float64())])))]

    return search


def leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None,
          item: str = "item_id", item_text: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """`row` (the kept columns) and `found`, the leaked items of each document with their coverage.

    All documents are searched for all items.  A large benchmark is cut into
    blocks of bounded size, and each document meets every block.  Empty and
    null texts match nothing, and neither do items of under five words.
    """
    items = benchmark.select(cl.column(item).cast("string").alias("item"), cl.column(item_text).alias("text")).where(
        "text IS NOT NULL").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_CHARS
    kind = "found array<struct<item:string,coverage:double>>"
    names, found = keep or docs.columns, None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        search = _search([r["item"] for r in part], [r["text"] for r in part], coverage)
        if found is None:
            found = cl.map_texts(docs, text, names if blocks == 1 else [*names, *{text} - {*names}], kind, search)
        else:
            found = cl.map_texts(found.select("row", "found", cl.column(text, "row").alias("text")), "text",
                                 ["row", "found"], kind.replace("found", "more", 1), search).select(
                "row.row", F.concat("row.found", "more").alias("found"))
    return found


def document_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of it that they hold."""
    found = leaks(tb.read_table(spark, base, "documents"), tb.read_table(spark, base, "benchmark"), keep=["doc_id"])
    return found.select("row.doc_id", F.explode("found").alias("leak")).select(
        "doc_id", F.col("leak.item").cast("long").alias("item_id"), "leak.coverage")
