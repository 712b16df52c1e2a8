"""Exact Jaccard self-join of documents on their word shingles, and its groups.

Equal sets meet first, by a fingerprint.  For the distinct sets, the size
decides how partners are found:

* Light: two small sets can only differ by one shingle, so each set looks up
  all its subsets with one shingle less.  A hit is a link; nothing is verified.
* Heavy: sets that may differ by d shingles are dealt by hash into more than d
  blocks, some of which are then equal in both.  Inverted lists by block content
  are scanned, and each proposal is verified on the full sets.

The boundary is the size from which enumerating subsets costs more than the
list entries and the verification of a set.

A list of similar documents is not expanded into its pairs.  Its members are
compared with a few hubs among them; only members that then still lie in
different groups are compared with each other.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.llm import columns as cl
from fanpulse.llm.components import connected_components
from fanpulse.sources import tables as tb

LIST = "array<bigint>"
SKETCH = 256    # bytes that sum up a set, for ruling out pairs
FIRST = 16      # lists by which a member tells whether it met another one before
HUBS = 4        # members of a list with which all others are compared first
PART = 1024     # members of a list that are compared with each other at once


def most_changes(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Shingles by which a set of that size and one at least as large may differ and still be linked."""
    return size * (100 - percent) // percent


def spare_blocks(changes):
    """Blocks dealt beyond the possible changes: so many are equal in a linked pair."""
    return 1 + (changes + 5) // 6


def enough_shared(size: str, percent: int) -> str:
    """SQL: whether `shared` blocks are enough for a pair whose smaller set has that size."""
    return f"2 * shared >= 1 + ({size} * {100 - percent} div {percent} + 5) div 6"


def light_limit(percent: int) -> int:
    """The largest size of the smaller set for which subsets are enumerated.

    One change costs as many subsets as the set has shingles, about what
    verifying it would read; two changes already cost the square of that.
    """
    size = 1
    while sum(comb(size + 1, d) for d in range(1, most_changes(size, percent) + 1)) <= size + 1 + most_changes(size, percent):
        size += 1
    return size - 1


def bands(limit: int, percent: int, largest: int) -> np.ndarray:
    """Lower bounds of the size bands of heavy sets; a linked pair spans two bands at most."""
    found = [limit + 1]
    while found[-1] <= largest:
        found.append(max(found[-1] + 1, found[-1] * 100 // percent + 1))
    return np.array(found)


def word_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, ascending, and the texts' bounds among them."""
    found, bounds = cl.shingles(cl.split_words(pa.compute.ascii_lower(texts)), size)
    of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    return found[new], np.concatenate([[0], np.cumsum(np.bincount(of[new], minlength=len(bounds) - 1))])


def _rows(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def fingerprints(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each set's scattered hashes: taking a shingle off the set takes its hash off the sum."""
    total = np.zeros(len(bounds) - 1, np.uint64)
    np.add.at(total, np.repeat(np.arange(len(total)), np.diff(bounds)), cl.mix(values))
    return total


def outlines(texts: pa.Array, size: int, percent: int) -> list:
    """Number of shingles, fingerprint, light subsets and sketch of each text's set."""
    values, bounds = word_sets(texts, size)
    counts = np.diff(bounds)
    of = np.repeat(np.arange(len(counts)), counts)
    total = fingerprints(values, bounds)
    # Each shingle flips one bit, so two sketches differ in one bit a changed shingle at most.
    bit = (cl.mix(values + np.uint64(2)) % np.uint64(8 * SKETCH)).astype(np.int64)
    sketch = np.zeros((len(counts), SKETCH), np.uint8)
    np.bitwise_xor.at(sketch, (of, bit >> 3), np.left_shift(1, bit & 7).astype(np.uint8))
    # A set with one shingle more than a small one must have enough for the pair to be linked.
    light = (counts <= light_limit(percent) + 1) & (100 * (counts - 1) >= percent * counts) & (counts > 1)
    subsets = total[of[light[of]]] - cl.mix(values[light[of]])
    return [counts, total.view(np.int64), _rows(subsets, np.where(light, counts, 0)),
            pa.array([s.tobytes() for s in sketch], pa.binary())]


def sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, SKETCH // 8)


def few_changes(x: np.ndarray, y: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these sketches, and so many shingles together, may be linked."""
    return np.bitwise_count(x ^ y).sum(1, dtype=np.int64) * (100 + percent) <= size * (100 - percent)


def block_contents(texts: pa.Array, size: int, percent: int) -> list:
    """Fingerprint and block contents of each text's set; a set for light partners only has none."""
    values, bounds = word_sets(texts, size)
    counts = np.diff(bounds)
    of = np.repeat(np.arange(len(counts)), counts)
    starts = bands(light_limit(percent), percent, int(counts.max(initial=0)))
    smallest = np.searchsorted(starts, -(-counts * percent // 100), side="right") - 1
    own = np.searchsorted(starts, counts, side="right") - 1
    blocks, keys = np.zeros(len(counts), np.int64), []
    for band, used in ((own, own >= 0), (smallest, (smallest >= 0) & (smallest != own))):
        changes = most_changes(starts[np.minimum(band + 1, len(starts) - 1)] - 1, percent)
        n = np.where(used, changes + spare_blocks(changes), 0)
        first = np.cumsum(n) - n
        content = np.zeros(int(n.sum()), np.uint64)
        inside = used[of]
        place = (cl.mix(values[inside] + np.uint64(1)) >> np.uint64(20)) % n[of[inside]].astype(np.uint64)
        np.add.at(content, first[of[inside]] + place.astype(np.int64), cl.mix(values[inside]))
        row = np.repeat(np.arange(len(n)), n)
        label = (band[row].astype(np.uint64) << np.uint64(32)) + (np.arange(len(row)) - first[row]).astype(np.uint64)
        # n - changes blocks are equal in a linked pair.  Where under half as many are
        # empty, half of them are full; elsewhere the empty ones are listed too.
        full = content != 0
        empty = np.bincount(row[~full], minlength=len(n))
        listed = full | (2 * empty >= n - changes)[row]
        keys.append((row[listed], cl.mix(content + cl.mix(label))[listed]))
        blocks += np.bincount(row[listed], minlength=len(n))
    row, key = (np.concatenate(x) for x in zip(*keys))
    return [fingerprints(values, bounds).view(np.int64), _rows(key[np.argsort(row, kind="stable")], blocks)]


def full_sets(texts: pa.Array, size: int) -> list:
    values, bounds = word_sets(texts, size)
    return [fingerprints(values, bounds).view(np.int64), _rows(values, np.diff(bounds))]


def plausible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, shared blocks) that blocks and sketches don't rule out."""

    def check(batches):
        for batch in batches:
            good = few_changes(*(sketches(batch.column(c)) for c in "xy"), batch.column("size").to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(good))

    return (pairs.join(nodes.selectExpr("node AS a", "n_shingles AS m", "sketch AS x"), "a")
            .join(nodes.selectExpr("node AS b", "n_shingles AS n", "sketch AS y"), "b")
            .where(enough_shared("least(m, n)", percent))
            .selectExpr("a", "b", "m + n AS size", "x", "y").mapInArrow(check, "a bigint, b bigint"))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set fingerprints that are similar enough, by their full sets."""

    def check(batches):
        for batch in batches:
            good = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                p, q = x.values.to_numpy(), y.values.to_numpy()
                both = len(np.intersect1d(p, q, assume_unique=True))
                good.append(100 * both >= percent * (len(p) + len(q) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return (pairs.join(sets.selectExpr("node AS a", "shingles AS x"), "a")
            .join(sets.selectExpr("node AS b", "shingles AS y"), "b")
            .select("a", "b", "x", "y").mapInArrow(check, "a bigint, b bigint"))


def hub_pairs(lists: DataFrame) -> DataFrame:
    """Pairs (a, b, shared blocks) of a list's members with its hubs; two hubs of a list meet once."""
    return (lists.select("node", "hubs", F.explode(F.array_distinct("hubs")).alias("hub"))
            .where("node <> hub AND (node > hub OR NOT array_contains(hubs, node))")
            .groupBy(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b"))
            .agg(F.count("*").alias("shared")))


def met_pairs(lists: DataFrame, groups: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share a list but no group, and whose sketches don't differ too much.

    Long lists are compared part against part, each pair of parts in
    a row of its own.  Similar sets share many lists.  They are paired in the
    first of them only, as far as the first lists of each member tell.  `size` is that of the smaller set
    where the sets are too large for their sketches to say much, and else 0.
    """
    member = lists.join(groups, "node", "left").select(
        "block", "node", F.coalesce("component", "node").alias("component"))
    mixed = member.groupBy("block").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    parts = F.ceil(F.col("n") / PART).cast("int")
    # Sets of different groups make each list that they share a mixed one, so all of them are compared.
    none = F.array_repeat(F.lit(np.iinfo(np.int64).max), FIRST)
    first = lists.groupBy("node").agg(F.slice(F.concat(F.sort_array(F.collect_list("block")), none), 1, FIRST).alias("first"))
    dealt = (member.join(mixed, "block").join(nodes.select("node", "n_shingles", "sketch"), "node").join(first, "node")
             .withColumn("part", F.pmod(F.hash("node"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1))))
    meeting = dealt.groupBy("block", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q")).agg(
        F.collect_list(F.struct("node", "component", "n_shingles", "part", "sketch", "first")).alias("members"))

    def compare(batches):
        for batch in batches:
            for block, p, q, members in zip(*(batch.column(c).to_pylist() for c in ("block", "p", "q")), batch.column("members")):
                node, group, size, part = (members.values.field(i).to_numpy() for i in range(4))
                sketch = sketches(members.values.field(4))
                first = members.values.field(5).flatten().to_numpy().reshape(-1, FIRST)
                for i in range(len(node) - 1):
                    near = (group[i + 1:] != group[i]) & few_changes(sketch[i + 1:], sketch[i], size[i + 1:] + size[i], percent)
                    if p != q:
                        near &= part[i + 1:] != part[i]
                    if not near.any():
                        continue
                    other = i + 1 + np.flatnonzero(near)
                    other = other[~np.isin(first[other], first[i][first[i] < block]).any(1)]
                    told = (size[other] + size[i]) * (100 - percent) <= 7 * SKETCH // 2 * (100 + percent)
                    if len(other):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.minimum(node[other], node[i])), pa.array(np.maximum(node[other], node[i])),
                             pa.array(np.where(told, 0, np.minimum(size[other], size[i])))], ["a", "b", "size"])

    return meeting.select("block", "p", "q", "members").mapInArrow(compare, "a bigint, b bigint, size bigint")


def unsettled(lists: DataFrame, groups: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that may be linked; large sets must also share enough lists."""
    pairs = cl.stored(met_pairs(lists, groups, nodes, percent).distinct(), "met")
    large = pairs.where("size > 0")
    listed = cl.having(lists, "node", large.select("a").union(large.select("b")).distinct()).groupBy("node").agg(
        F.collect_list("block").alias("blocks"))
    sharing = (large.join(listed.selectExpr("node AS a", "blocks AS x"), "a")
               .join(listed.selectExpr("node AS b", "blocks AS y"), "b")
               .withColumn("shared", F.size(F.array_intersect("x", "y"))).where(enough_shared("size", percent)))
    return pairs.where("size = 0").select("a", "b").union(sharing.select("a", "b"))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3,
                   percent: int = 90) -> DataFrame:
    """`key`, `n_shingles` and `component` of every document.

    Documents are linked when their sets of distinct `size`-word shingles share
    at least `percent` % of their union; a shorter text is one shingle, and one
    without words (or null) is linked with nothing.  `component` is the lowest
    key reachable by links, the document's own included.  Rows with a null key
    take part; a group of nothing else has a null component.
    """
    texts = docs.select(cl.column(key).alias("key"), cl.column(text).alias("text"))
    found = cl.stored(cl.map_texts(
        texts, "text", ["key"], f"n_shingles bigint, node bigint, subsets {LIST}, sketch binary",
        lambda t: outlines(t, size, percent)).select("row.key", "n_shingles", "node", "subsets", "sketch"), "outlines")
    nodes = cl.stored(found.where("n_shingles > 0").groupBy("node").agg(
        F.min("key").alias("key"), *[F.any_value(c).alias(c) for c in ("n_shingles", "subsets", "sketch")]), "sets")

    light = (nodes.select(F.col("node").alias("a"), F.explode("subsets").alias("b"))
             .join(nodes.select(F.col("node").alias("b")), "b").select("a", "b"))

    # Each distinct set lists its blocks once; they are dealt once, for both the count and the join.
    blocks = cl.map_texts(texts, "text", ["key"], f"node bigint, blocks {LIST}",
                          lambda t: block_contents(t, size, percent)).where("size(blocks) > 0")
    entries = blocks.groupBy("node").agg(F.any_value("blocks").alias("blocks")).select(
        "node", F.explode("blocks").alias("block")).repartition("block")
    # Hubs are the first in orders that hold for all lists, so that similar documents share them; with
    # one order only, an outlier that comes first would leave its whole group to pairwise comparison.
    hubs = F.array(*[F.min_by("node", F.xxhash64("node", F.lit(order))) for order in range(HUBS)])
    shared = entries.groupBy("block").agg(hubs.alias("hubs"), F.count("*").alias("n")).where("n > 1")
    lists = cl.stored(entries.join(shared, "block").select("block", "node", "hubs"), "lists")

    def similar(pairs: DataFrame) -> DataFrame:
        """Verify pairs on full sets, made again from one text for each set that a pair names."""
        pairs = cl.stored(pairs, "pairs")
        named = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node")
        wanted = cl.stored(nodes.join(named, "node", "left_semi").select("key", "node"), "wanted")
        again = cl.having(texts, "key", wanted.select("key").distinct())
        full = cl.map_texts(again, "text", ["key"], f"node bigint, shingles {LIST}", lambda t: full_sets(t, size))
        return verified(pairs, cl.stored(cl.having(full, "node", wanted.select("node")).select("node", "shingles")
                                         .dropDuplicates(["node"]), "full-sets"), percent)

    near_hub = plausible(hub_pairs(lists), nodes, percent)
    groups = connected_components(light.union(similar(near_hub)))
    rest = similar(unsettled(lists, groups, nodes, percent))
    groups = connected_components(groups.selectExpr("node AS a", "component AS b").union(rest))

    named = nodes.select("node", "key").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("key").alias("lowest"))
    names = named.join(lowest, "component").select(F.col("node").alias("named"), "lowest")
    return found.join(names, F.expr("node = named AND n_shingles > 0"), "left").select(
        "key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("key")).alias("component"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Number of shingles and group of similar documents for every document."""
    return similar_groups(tb.read_table(spark, base, "documents")).selectExpr(
        "key AS doc_id", "n_shingles", "component AS component_id")
