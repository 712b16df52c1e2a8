"""Approximate nearest neighbours by cosine, with a tree of k-means cells.

The tree is fitted to a bounded sample of the vectors; all vectors are then
sorted into its leaves.  A query goes through the tree best bin first: a
priority queue holds the cells seen so far, the most similar one is opened
next, and leaves come out in the order in which they are worth a visit.  How
many leaves to visit is measured: for some vectors the true neighbours are
found by comparing them with all others, and the visits are widened until the
wanted share of these neighbours lies in the visited leaves.

Vectors and queries of a leaf meet in blocks of bounded size.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanpulse.llm import columns as cl
from fanpulse.sources import tables as tb

SAMPLE_BYTES = 32 << 20   # of 4-byte components, which bounds the sample that the tree is fitted to
SAMPLE_ROWS = 100_000     # likewise
BRANCHES = 8
LEAF_ROWS = 200           # rows a leaf should hold ...
LEAF_SAMPLE = 8           # ... unless that takes fewer rows of the sample than this
MEASURED = 256            # vectors compared with all others to set the number of visits
FIRST = 8                 # leaves that are visited before the others
BLOCK_BYTES = 1 << 20     # of 8-byte components in a block of vectors or queries


class Tree(NamedTuple):
    """Cells by number, the root first: centre, cells inside (none: a leaf)."""

    centres: np.ndarray
    inside: list[range]


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows * rows).sum(1, keepdims=True)), np.finfo(np.float64).tiny)


def _split(points: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Centres of up to BRANCHES cells and the cell of each point, by k-means on directions."""
    centres = points[rng.choice(len(points), min(BRANCHES, len(points)), replace=False)]
    for _ in range(10):
        cell = (points @ centres.T).argmax(1)
        used, cell = np.unique(cell, return_inverse=True)
        sums = np.zeros((len(used), points.shape[1]))
        np.add.at(sums, cell, points)
        centres = unit(sums)
    return centres, (points @ centres.T).argmax(1)


def fit_tree(points: np.ndarray, leaf: int) -> Tree:
    """Cut the unit vectors into cells until a cell holds at most `leaf` of them."""
    rng = np.random.default_rng(7)
    centres, inside, waiting, at = [points.mean(0)], [range(0)], [points], 0
    while at < len(waiting):
        own, waiting[at] = waiting[at], None
        if len(own) > leaf:
            found, cell = _split(own, rng)
            parts = [own[cell == i] for i in range(len(found))]
            if max(map(len, parts)) < len(own):
                inside[at] = range(len(centres), len(centres) + len(found))
                centres += list(found)
                inside += [range(0)] * len(found)
                waiting += parts
        at += 1
    return Tree(np.array(centres), inside)


def leaves_of(tree: Tree, rows: np.ndarray) -> np.ndarray:
    """The leaf of each unit vector: down the tree by the most similar centre."""
    leaf = np.zeros(len(rows), np.int64)
    waiting = [(0, np.arange(len(rows)))]
    while waiting:
        cell, own = waiting.pop()
        leaf[own] = cell
        if tree.inside[cell] and len(own):
            best = (rows[own] @ tree.centres[tree.inside[cell]].T).argmax(1)
            waiting += [(c, own[best == i]) for i, c in enumerate(tree.inside[cell])]
    return leaf


def visiting_order(tree: Tree, row: np.ndarray, most: int | None = None) -> list[int]:
    """The first leaves for a unit vector, best bin first."""
    queue, order = [(0.0, 0)], []
    while queue and (most is None or len(order) < most):
        _, cell = heapq.heappop(queue)
        if not tree.inside[cell]:
            order.append(cell)
        else:
            for c, near in zip(tree.inside[cell], tree.centres[tree.inside[cell]] @ row):
                heapq.heappush(queue, (-near, c))
    return order


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows, added up component by component, so that equal pairs get equal values wherever they stand."""
    dot, x, y = (np.zeros(len(a)) for _ in range(3))
    for p, q in zip(a.T, b.T):
        dot += p * q
        x += p * p
        y += q * q
    return dot / (np.sqrt(x) * np.sqrt(y))


def best_pairs(queries: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and cosine of each query's k best rows, and of those equal to the last one."""
    near = unit(queries) @ unit(rows).T
    last = np.partition(near, -min(k, len(rows)), axis=1)[:, -min(k, len(rows))]
    q, r = np.nonzero(near >= last[:, None] - 1e-12)
    return q, r, cosines(queries[q], rows[r])


def _usable(table: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, k1, k2, vector), without vectors that have no direction; k1 and k2 tell vectors apart."""
    rows = table.select(cl.column(key).alias("id"), cl.column(vector).alias("vector")).where("id IS NOT NULL").where(
        "size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
        " AND exists(vector, x -> x <> 0)")
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("vector") == (common.n if common else 0)).select(
        "id", F.xxhash64("vector").alias("k1"), F.xxhash64(F.lit("second"), "vector").alias("k2"), "vector")


def _nearest(pairs: DataFrame, by: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id", "r1", "r2")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def needed_visits(rows: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """Leaves to visit so that they hold the wanted share of the true neighbours of some vectors."""
    asked = rows.orderBy("k1", "k2", "id").limit(MEASURED).select("k1", "k2", "vector").toArrow().combine_chunks()
    vectors = matrix(asked.column("vector").combine_chunks())
    own = np.array(asked.column("k1"))

    def compare(batches):
        for batch in batches:
            q, r, score = best_pairs(vectors, matrix(batch.column("vector")), k + 1)
            names = ["vec_id", "r1", "r2", "leaf"]
            picked = batch.select(["id", "k1", "k2", "leaf"]).take(pa.array(r))
            yield pa.RecordBatch.from_arrays([pa.array(q), *picked.columns, pa.array(score)], names=["query", *names, "score"])

    found = _nearest(rows.mapInArrow(compare, "query bigint, vec_id bigint, r1 bigint, r2 bigint, leaf bigint, score double"),
                     ["query"], k + 1).collect()
    orders = [{leaf: i for i, leaf in enumerate(visiting_order(tree, row))} for row in unit(vectors)]
    places = np.sort([orders[f.query][f.leaf] for f in found if f.r1 != own[f.query]])
    return int(places[int(np.ceil(recall * len(places))) - 1]) + 1 if len(places) else 1


def in_leaves(rows: DataFrame, calls: DataFrame, k: int, width: int) -> DataFrame:
    """(k1, k2, vec_id, r1, r2, score): the k best rows of blocks of a leaf for each query that calls there, if they score `least` or more."""
    # As many rows as the tree has leaves, however large the tables are.
    size = max(1, BLOCK_BYTES // (8 * width))
    parts = F.broadcast(rows.groupBy("leaf").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks")).join(
        calls.groupBy("leaf").agg(F.ceil(F.count("*") / size).cast("int").alias("groups")), "leaf"))
    held = (rows.join(parts, "leaf").withColumn("block", F.pmod("k1", "blocks").cast("int"))
            .groupBy("leaf", "block").agg(F.collect_list(F.struct("id", "k1", "k2", "vector")).alias("rows")))
    calling = (calls.join(parts, "leaf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .groupBy("leaf", "block", F.pmod("k1", "groups").alias("group"))
               .agg(F.collect_list(F.struct("k1", "k2", "least", "vector")).alias("queries")))

    def compare(batches):
        for batch in batches:
            for called, there in zip(batch.column("queries"), batch.column("rows")):
                called, there = called.values, there.values
                q, r, score = best_pairs(matrix(called.field("vector")), matrix(there.field("vector")), k)
                good = score >= called.field("least").to_numpy()[q]
                q, r, score = pa.array(q[good]), pa.array(r[good]), score[good]
                yield pa.RecordBatch.from_arrays(
                    [*[called.field(c).take(q) for c in ("k1", "k2")],
                     *[there.field(c).take(r) for c in ("id", "k1", "k2")], pa.array(score)],
                    names=["k1", "k2", "vec_id", "r1", "r2", "score"])

    return calling.join(held, ["leaf", "block"]).select("queries", "rows").mapInArrow(
        compare, "k1 bigint, k2 bigint, vec_id bigint, r1 bigint, r2 bigint, score double")


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.95,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of `table` with the largest cosine to each row of `queries` that were found.

    `queries` are rows of the table, or have its columns.  A row is no neighbour of itself; rows that are equal in key and vector
    count as one.  Equal scores are ordered by key.  Rows take no part if the
    key or vector is null, if the vector is empty or zero or holds a null or
    non-finite component, or if its length isn't the table's most common one.
    At least `recall` of the true neighbours are found, by the measured sample.
    """
    spark = table.sparkSession
    usable = _usable(table, key, vector)
    # Of equal vectors, only the first k + 1 keys can be among anyone's k nearest.
    among = F.dense_rank().over(Window.partitionBy("k1", "k2").orderBy("id"))
    rows = cl.stored(usable.withColumn("among", among).where(F.col("among") <= k + 1).drop("among")
                     .dropDuplicates(["k1", "k2", "id"]), "vectors")
    total = rows.count()
    if not total:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width = rows.select(F.size("vector")).first()[0]

    wanted = min(SAMPLE_ROWS, SAMPLE_BYTES // (4 * width))
    drawn = rows.where(F.pmod(F.xxhash64("k2", "id"), F.lit(1 << 20)) < int((1 << 20) * min(1, wanted / total))) if wanted < total else rows
    sample = unit(matrix(drawn.select("vector").toArrow().column("vector").combine_chunks()))
    tree = fit_tree(sample, max(LEAF_SAMPLE, LEAF_ROWS * len(sample) // total)) if len(sample) else Tree(np.zeros((1, width)), [range(0)])

    def sort_in(batches):
        for batch in batches:
            leaf = leaves_of(tree, unit(matrix(batch.column("vector"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])

    kind = rows.schema["vector"].dataType.simpleString()
    fields = f"id bigint, k1 bigint, k2 bigint, vector {kind}"
    rows = cl.stored(rows.selectExpr("cast(id AS bigint) AS id", "k1", "k2", "vector").mapInArrow(sort_in, fields + ", leaf bigint"), "leaves")
    visits = needed_visits(rows, tree, k, recall)

    def visit(batches):
        for batch in batches:
            order = [visiting_order(tree, row, visits) for row in unit(matrix(batch.column("vector")))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(order, pa.list_(pa.int64()))],
                                             names=[*batch.schema.names, "leaves"])

    asked = cl.stored(_usable(queries, key, vector).where(F.size("vector") == width).selectExpr("cast(id AS bigint) AS id", "k1", "k2", "vector"), "queries")
    different = asked.dropDuplicates(["k1", "k2"]).mapInArrow(visit, fields + ", leaves array<bigint>")
    calls = cl.stored(different.select("k1", "k2", "vector", F.posexplode("leaves").alias("place", "leaf")), "visits")
    # The first leaves give each query a score that the rest must reach, so that widening adds few candidates.
    near = cl.stored(_nearest(in_leaves(rows, calls.where(F.col("place") < FIRST).withColumn("least", F.lit(-2.0)), k + 1, width),
                              ["k1", "k2"], k + 1).drop("rank"), "first-found")
    least = near.groupBy("k1", "k2").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") > k)
    wider = calls.where(F.col("place") >= FIRST).join(least.drop("n"), ["k1", "k2"], "left").fillna(-2.0, "least")
    near = _nearest(near.union(in_leaves(rows, wider, k + 1, width)), ["k1", "k2"], k + 1).drop("rank")
    others = (asked.select("id", "k1", "k2").distinct().join(near, ["k1", "k2"])
              .where("NOT (id = vec_id AND k1 = r1 AND k2 = r2)"))
    return _nearest(others, ["id", "k1", "k2"], k).select(F.col("id").alias("query_id"), "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    table = tb.read_table(spark, base, "embeddings")
    return nearest_neighbours(table, table.where("vec_id % 50 = 0"))
