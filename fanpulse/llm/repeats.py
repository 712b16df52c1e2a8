"""Remove long byte strings that stand more than once in a corpus.

Every window of LENGTH bytes has an anchor: the lowest hash among its short
substrings.  Equal windows have equal anchors, so only the stretches of text
around a repeated anchor need comparing.  Of stretches that are equal as a
whole, one is compared for all.

Stretches with the same anchor meet in one task.  In a suffix array over their
words, places that begin with the same run of words stand together: windows
are equal if their whole words do so and the parts of words at their ends agree.
An anchor with more stretches than one task should hold, as around a passage
that much of the corpus shares, has its windows counted by all tasks instead.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.llm import columns as cl
from fanpulse.llm.suffixes import suffix_array
from fanpulse.sources import tables as tb

LENGTH = 200
ANCHOR = 32
COMPARED = 4 << 20      # bytes of stretches that share a suffix array, unless one anchor has more
CROWD = COMPARED // (2 * LENGTH)    # most different stretches of one anchor that meet in a task


class Stretches(NamedTuple):
    """Runs of windows with the same anchor."""

    text: np.ndarray        # which text
    start: np.ndarray       # first byte of the first window, in all texts' bytes
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray     # hash of all bytes


def hashes(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Hashes of all substrings of each length, by joining those of powers of two."""
    level = cl.mix(data.astype(np.uint64) + np.uint64(1))
    parts: list = [None] * len(lengths)
    size = 1
    while True:
        for i, length in enumerate(lengths):
            if length & size:
                short = length & (size - 1)     # what the smaller powers have covered
                parts[i] = _join(level, parts[i], size, len(data) - size - short + 1) if short else level
        if 2 * size > max(lengths):
            return parts
        level = _join(level, level, size, len(data) - 2 * size + 1)
        size *= 2


def _join(left: np.ndarray, right: np.ndarray, gap: int, count: int) -> np.ndarray:
    """Hash of the left part and the right one that starts `gap` bytes after it."""
    count = max(count, 0)
    out = left[:count] * np.uint64(0x9E3779B97F4A7C15) + right[gap:gap + count]
    return out ^ (out >> np.uint64(31))


def find_stretches(data: np.ndarray, bounds: np.ndarray) -> Stretches:
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none, none, none)
    short, window = hashes(data, ANCHOR, LENGTH)
    scattered, size, span = cl.mix(short), 1, LENGTH - ANCHOR + 1
    low = scattered
    while 2 * size <= span:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:len(window)], low[span - size:][:len(window)])
    of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(window)]
    inside = np.arange(len(window)) + LENGTH <= bounds[1:][of]
    # A new stretch also begins behind an anchor's first place, if the same hash
    # follows: so no stretch has more windows than span, and its first and last
    # window cover all of it.
    new = np.ones(len(window), bool)
    new[1:] = (low[1:] != low[:-1]) | (of[1:] != of[:-1]) | (scattered[:len(window) - 1] == low[:-1])
    start = np.flatnonzero(new & inside)
    stop = np.append(np.flatnonzero(new), len(window))
    stop = stop[np.searchsorted(stop, start, side="right")]
    count = np.minimum(stop, bounds[1:][of[start]] - LENGTH + 1) - start
    content = cl.mix(window[start] + cl.mix(window[start + count - 1] + count.astype(np.uint64)))
    return Stretches(of[start], start, count, low[start].view(np.int64), content.view(np.int64))


def repeated_windows(data: np.ndarray, bounds: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Which bytes start a window that another place with the same anchor starts too.

    `bounds` are those of the stretches; windows don't reach across them.
    """
    out = np.zeros(len(data), bool)
    if len(data) < LENGTH:
        return out
    # Words with their trailing space or line break, as codes; 0 ends a stretch.
    begins = np.zeros(len(data), bool)
    begins[1:] = (data[:-1] == 32) | (data[:-1] == 10)
    begins[bounds[:-1]] = True
    cuts = np.append(np.flatnonzero(begins), len(data))
    words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    code = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
    of_word = np.searchsorted(bounds, cuts[:-1], side="right") - 1
    at = np.arange(len(code)) + of_word             # place of each word among the symbols
    symbols = np.zeros(len(code) + len(bounds) - 1, np.int64)
    symbols[at] = code

    order = suffix_array(symbols)
    shared = np.zeros(len(order), np.int64)         # symbols shared with the next in order
    pair = np.flatnonzero(symbols[order[:-1]] > 0)
    padded = np.append(symbols, np.zeros(LENGTH + 1, np.int64))
    for k in range(LENGTH):                         # no window has more words
        same = padded[order[pair] + k]
        pair = pair[(same == padded[order[pair + 1] + k]) & (same > 0)]
        if not len(pair):
            break
        shared[pair] = k + 1
    longest = np.zeros(len(order) + 1, np.int64)
    longest[order] = np.maximum(shared, np.append(0, shared[:-1]))

    start = np.arange(len(data) - LENGTH + 1)
    of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(start)]
    start = start[start + LENGTH <= bounds[1:][of]]
    # A window is the end of a word, some whole words and the beginning of another word.
    next_word = np.searchsorted(cuts, start, side="right")
    whole = np.searchsorted(cuts, start + LENGTH - 1, side="right") - 1 - next_word
    first = at[np.minimum(next_word, len(at) - 1)]
    may = (whole <= 0) | (longest[first] >= whole)
    start, next_word, whole, first = start[may], next_word[may], whole[may], first[may]

    # Places that share their whole words stand together in the order.
    rank = np.zeros(len(order) + 1, np.int64)
    rank[order] = np.arange(len(order))
    group = np.zeros(len(start), np.int64)
    by = np.argsort(whole, kind="stable")
    counts, begin = np.unique(whole[by], return_index=True)
    for k, some in zip(counts, np.split(by, begin[1:])):
        if k > 0:
            group[some] = np.cumsum(np.append(1, shared[:-1] < k))[rank[first[some]]]
    left = np.where(whole < 0, start + LENGTH, cuts[next_word])
    right = np.where(whole < 0, start + LENGTH, cuts[next_word + np.maximum(whole, 0)])
    ends = end_hashes(data, start, left) + cl.mix(end_hashes(data, right, start + LENGTH) + cl.mix((left - start).astype(np.uint64)))
    words_and_anchor = cl.mix(group.astype(np.uint64) * np.uint64(LENGTH + 1) + np.maximum(whole, 0).astype(np.uint64)) + cl.mix(
        anchor.view(np.uint64))[np.searchsorted(bounds, start, side="right") - 1]
    key = cl.mix(cl.mix(ends) + words_and_anchor)
    by = np.argsort(key, kind="stable")
    equal = key[by][1:] == key[by][:-1]
    out[start[by[1:][equal]]] = out[start[by[:-1][equal]]] = True
    return out


def end_hashes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of data[start:stop], for substrings of up to LENGTH bytes: polynomials modulo 2**64."""
    base = 0x9E3779B97F4A7C15

    def powers(of: int) -> np.ndarray:
        return np.cumprod(np.append(np.uint64(1), np.full(len(data), of, np.uint64)), dtype=np.uint64)

    terms = cl.mix(data.astype(np.uint64) + np.uint64(1)) * powers(base)[:-1]
    upto = np.append(np.uint64(0), np.cumsum(terms, dtype=np.uint64))
    return (upto[stop] - upto[start]) * powers(pow(base, -1, 1 << 64))[start]


def each_window(stretches: DataFrame) -> DataFrame:
    """(content, at, window): place and hash of every window of (content, first, bytes)."""

    def split(batches):
        for part in cl.slices(batches, "bytes", max_bytes=1 << 19):
            data, bounds = cl.text_bytes(part.column("bytes").cast(pa.large_binary()))
            start = np.arange(max(0, len(data) - LENGTH + 1))
            of = np.searchsorted(bounds, start, side="right") - 1
            inside = start + LENGTH <= bounds[1:][of]
            start, of = start[inside], of[inside]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.column("content").to_numpy()[of]), pa.array(part.column("first").to_numpy()[of] + start - bounds[of]),
                 pa.array(hashes(data, LENGTH)[0][start].view(np.int64))], names=["content", "at", "window"])

    return stretches.select("content", "first", "bytes").mapInArrow(split, "content bigint, at bigint, window bigint")


def counted_spans(stretches: DataFrame) -> DataFrame:
    """(content, first, last): runs of windows that stand more than once among the stretches."""
    windows = each_window(stretches)
    twice = cl.stored(windows.groupBy("window").count().where("count > 1").select("window"), "windows")

    def join_up(batches):
        for batch in batches:
            content, at = batch.column("content").to_numpy(), batch.column("at").to_numpy()
            if len(at):
                new = np.flatnonzero(np.append(True, (content[1:] != content[:-1]) | (at[1:] != at[:-1] + 1)))
                last = np.append(new[1:], len(at)) - 1
                yield pa.RecordBatch.from_arrays([pa.array(content[new]), pa.array(at[new]), pa.array(at[last])],
                                                 names=["content", "first", "last"])

    return cl.having(windows, "window", twice).select("content", "at").mapInArrow(
        join_up, "content bigint, first bigint, last bigint")


def spans_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one places of the runs of true."""
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(content, copies, windows) for each distinct text of (text, content).

    `content` is the text's hash, `copies` how often it stands, and `windows`
    lists the runs (first, last) of window starts that stand elsewhere too.
    """

    def describe(texts: pa.Array) -> list:
        data, bounds = cl.text_bytes(texts)
        found = find_stretches(data, bounds)
        offsets = np.concatenate([[0], np.cumsum(np.bincount(found.text, minlength=len(texts)))]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(v)) for v in (found.anchor, found.content)]

    found = cl.stored(cl.map_texts(docs, "text", ["content"], "anchors array<bigint>, contents array<bigint>", describe)
                      .groupBy("row.content").agg(F.count("*").alias("copies"), F.any_value("anchors").alias("anchors"),
                                                  F.any_value("contents").alias("contents")), "anchors")
    each = found.select("content", F.posexplode(F.arrays_zip("anchors", "contents")).alias("place", "s")).select(
        "content", "place", F.col("s.anchors").alias("anchor"), F.col("s.contents").alias("stretch"))
    # One of several equal stretches stands for all; an anchor with no other has nothing to compare.
    kinds = each.groupBy("anchor", "stretch").agg(
        F.count("*").alias("n"), F.min(F.struct("content", "place")).alias("shown"))
    repeated = kinds.groupBy("anchor").agg(F.sum("n").alias("all"), F.count("*").alias("kinds")).where("all > 1")
    kinds = kinds.join(repeated, "anchor")
    wanted = cl.stored(
        each.join(kinds, ["anchor", "stretch"])
        .withColumn("whole", F.col("n") > 1)
        .withColumn("sent", (F.col("kinds") > 1) & (F.col("shown") == F.struct("content", "place")))
        .where("whole OR sent").groupBy(F.col("content").alias("wanted")).agg(
            F.collect_list(F.when(F.col("whole"), F.col("place"))).alias("whole"),
            F.collect_list(F.when(F.col("sent") & (F.col("kinds") <= CROWD), F.col("place"))).alias("sent"),
            F.collect_list(F.when(F.col("sent") & (F.col("kinds") > CROWD), F.col("place"))).alias("crowded")), "wanted")

    one_each = docs.groupBy("content").agg(F.any_value("text").alias("text"))
    chosen = one_each.join(wanted, F.col("content") == F.col("wanted")).drop("wanted")
    kind = pa.list_(pa.struct([("anchor", pa.int64()), ("first", pa.int64()), ("bytes", pa.binary())]))

    def cut(texts: pa.Array, whole: pa.Array, *sent: pa.Array) -> list:
        data, bounds = cl.text_bytes(texts)
        found = find_stretches(data, bounds)
        base = np.searchsorted(found.text, np.arange(len(texts)))
        done, out = [], [[] for _ in sent]
        for i in range(len(texts)):
            at = np.sort(whole[i].values.to_numpy()) + base[i]
            first = found.start[at] - bounds[i]
            done.append([{"first": a, "last": b} for a, b in zip(first.tolist(), (first + found.windows[at] - 1).tolist())])
            for places, pieces in zip(sent, out):
                pieces.append([{"anchor": int(found.anchor[j]), "first": int(found.start[j] - bounds[i]),
                                "bytes": data[found.start[j]:found.start[j] + found.windows[j] + LENGTH - 1].tobytes()}
                               for j in (places[i].values.to_numpy() + base[i]).tolist()])
        return [pa.array(done, SPANS), *(pa.array(pieces, kind) for pieces in out)]

    pieces = cl.stored(cl.map_texts(
        chosen, "text", ["content"], "done array<struct<first:bigint,last:bigint>>, "
        "sent array<struct<anchor:bigint,first:bigint,bytes:binary>>, "
        "crowded array<struct<anchor:bigint,first:bigint,bytes:binary>>", cut, also=["whole", "sent", "crowded"]), "stretches")

    def compare(batches):
        held, size = [], 0

        def answer(rows: pa.Table) -> pa.RecordBatch:
            data, bounds = cl.text_bytes(rows.column("bytes").combine_chunks().cast(pa.large_binary()))
            hit = repeated_windows(data, bounds, rows.column("anchor").to_numpy())
            hit[bounds[1:] - 1] = False             # a window never starts there; it keeps runs apart
            first, last = spans_of(hit)
            of = np.searchsorted(bounds, first, side="right") - 1
            shift = rows.column("first").to_numpy()[of] - bounds[of]
            return pa.RecordBatch.from_arrays(
                [pa.array(rows.column("content").to_numpy()[of]), pa.array(first + shift), pa.array(last - 1 + shift)],
                names=["content", "first", "last"])

        # Rows come sorted by anchor; an anchor's rows are never parted.
        for batch in batches:
            held.append(batch)
            size += pc.sum(pc.binary_length(batch.column("bytes"))).as_py() or 0
            if size > COMPARED:
                rows = pa.Table.from_batches(held)
                anchors = rows.column("anchor").to_numpy()
                end = int(np.searchsorted(anchors, anchors[-1]))
                if end:
                    for part in parts(rows.slice(0, end)):
                        yield answer(part)
                    held = rows.slice(end).to_batches()
                    size = pc.sum(pc.binary_length(rows.column("bytes").slice(end))).as_py() or 0
        if held:
            for part in parts(pa.Table.from_batches(held)):
                yield answer(part)

    def parts(rows: pa.Table):
        """Cut a table between anchors into parts of about COMPARED bytes."""
        upto = np.cumsum(pc.binary_length(rows.column("bytes")).to_numpy())
        anchors = rows.column("anchor").to_numpy()
        at = 0
        while at < len(anchors):
            want = np.searchsorted(upto, (upto[at - 1] if at else 0) + COMPARED)
            to = len(anchors) if want >= len(anchors) else max(
                int(np.searchsorted(anchors, anchors[want])), int(np.searchsorted(anchors, anchors[at], side="right")))
            yield rows.slice(at, to - at)
            at = to

    sent = pieces.select("row.content", F.explode("sent").alias("s")).select("content", "s.*")
    answers = sent.repartition("anchor").sortWithinPartitions("anchor").select("content", "anchor", "first", "bytes").mapInArrow(
        compare, "content bigint, first bigint, last bigint")
    spans = pieces.select("row.content", F.explode("done").alias("s")).select("content", "s.*").union(answers)
    if not wanted.where("size(crowded) > 0").isEmpty():
        spans = spans.union(counted_spans(pieces.select("row.content", F.explode("crowded").alias("s")).select("content", "s.*")))
    return (found.select("content", "copies").join(
        spans.groupBy("content").agg(F.collect_list(F.struct("first", "last")).alias("windows")), "content", "left")
        .where("copies > 1 OR windows IS NOT NULL"))


def remove_repeats(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`row` (the kept columns), n_bytes, `removed` and `kept` (the remaining bytes) per document.

    Goes every byte covered by a string of LENGTH bytes that also starts
    anywhere else in the table, in the same text or another; `removed` lists
    the runs (first, last) of bytes.  All copies go, none is spared.  Texts are
    taken as UTF-8, so what is kept may begin or end inside a character.  Null
    and empty texts have nothing to lose.
    """
    rows = docs.select(F.struct(*[cl.column(c) for c in keep or docs.columns]).alias("row"),
                       F.coalesce(cl.column(text), F.lit("")).alias("text")).withColumn("content", F.xxhash64("text"))
    spans = repeated_spans(rows.where(F.octet_length("text") >= LENGTH).select("text", "content"))
    joined = rows.join(spans.withColumnRenamed("content", "found"), F.col("content") == F.col("found"), "left")

    def cut(texts: pa.Array, copies: pa.Array, windows: pa.Array) -> list:
        data, bounds = cl.text_bytes(texts)
        removed, kept = [], []
        for i in range(len(texts)):
            own = data[bounds[i]:bounds[i + 1]]
            if copies[i].is_valid and copies[i].as_py() > 1:
                removed.append([{"first": 0, "last": len(own) - 1}])
                kept.append(b"")
            elif windows[i].is_valid:
                change = np.zeros(len(own) + 1, np.int32)
                np.add.at(change, windows[i].values.field(0).to_numpy(), 1)
                np.add.at(change, windows[i].values.field(1).to_numpy() + LENGTH, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed.append([{"first": a, "last": b - 1} for a, b in zip(*(x.tolist() for x in spans_of(gone)))])
                kept.append(own[~gone].tobytes())
            else:
                removed.append([])
                kept.append(own.tobytes())
        return [np.diff(bounds), pa.array(removed, SPANS), pa.array(kept, pa.binary())]

    return cl.map_texts(joined, "text", ["row"], "n_bytes bigint, removed array<struct<first:bigint,last:bigint>>, kept binary",
                        cut, also=["copies", "windows"]).select("row.row", "n_bytes", "removed", "kept")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Bytes of every document, how many go in how many runs, and a digest of the rest."""
    found = remove_repeats(tb.read_table(spark, base, "documents"), keep=["doc_id"])
    return found.select("row.doc_id", "n_bytes",
                        F.expr("aggregate(removed, 0L, (n, r) -> n + r.last - r.first + 1) AS n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
