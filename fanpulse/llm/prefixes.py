"""The tree of conversation beginnings: which turns conversations share, and what storing them once would save.

Whole sequences are collapsed first: equal conversations become one sequence
with a weight, a representative (the smallest conversation) and the list of
those that end there.  Only the sequences are then cut into their prefixes,
which are the nodes of the tree, and the weights are added up.  A sequence that
is no proper prefix of another one, by an anti-join, is a leaf.

A prefix is known by two 64-bit hashes, each the exclusive or of the hashes of its turns with
their positions, so that a running aggregate gives all prefixes of a
conversation and no text leaves its row.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanpulse.llm import columns as cl

NODE = ["depth", "k1", "k2"]
PARENT = ["depth - 1", "p1", "p2"]   # the parent's NODE
RUN = 1 << 16     # conversation numbers that are joined to one text before the digest
CROWDED = 10_000  # a node with over one in so many of all nodes as children is sent to every task; there are no more than so many


def _parent(name: str) -> Column:
    """A column of the parent's NODE."""
    return F.expr(PARENT[NODE.index(name)]).alias(name)


def prefixes(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv, depth, k1, k2, p1, p2, chars): a row for each turn, with the keys of the prefix that it ends and of the one before."""
    said = turns.select(
        cl.column(conversation).alias("conv"), cl.column(turn).alias("turn"),
        F.coalesce(cl.column(role), F.lit("")).alias("role"), F.coalesce(cl.column(text), F.lit("")).alias("text")
    ).where("conv IS NOT NULL").select(
        "conv", "turn", F.xxhash64("role", "text").alias("h1"), F.xxhash64("text", F.lit("second"), "role").alias("h2"),
        F.char_length("text").cast("long").alias("chars"))
    order = Window.partitionBy("conv").orderBy("turn", "h1", "h2")
    placed = said.withColumn("depth", F.row_number().over(order)).select(
        "conv", "turn", "chars", "depth", "h1", "h2",
        F.xxhash64("depth", "h1").alias("t1"), F.xxhash64("h2", "depth").alias("t2"))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (placed.withColumn("k1", F.bit_xor("t1").over(upto)).withColumn("k2", F.bit_xor("t2").over(upto))
            .selectExpr("conv", "depth", "k1", "k2", "k1 ^ t1 AS p1", "k2 ^ t2 AS p2", "chars"))


def end_lists(whole: DataFrame) -> DataFrame:
    """NODE and ends_sha256, the digest of the conversations (conv) that end at a node, ascending and joined by commas.

    Runs of numbers are joined first, in all tasks; the digest then reads a node's runs in order and holds one at a time.
    """
    runs = whole.groupBy(*NODE, F.floor(F.col("conv") / RUN).alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))

    def table(rows):
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[*NODE, "ends_sha256"])

    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in [*NODE, "ids"])):
                if key != node:
                    if node:
                        done.append([*node, state.hexdigest()])
                    node, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            if done:
                yield table(done)
        if node:
            yield table([[*node, state.hexdigest()]])

    return runs.repartition(*NODE).sortWithinPartitions(*NODE, "run").mapInArrow(
        digest, "depth int, k1 bigint, k2 bigint, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id",
                turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    `conv_id` is the smallest conversation that starts so, `depth` the number
    of turns, `parent_conv_id` the name of the sequence without its last turn.  `n_convs` counts the conversations
    that start so, `n_children` the sequences with one more turn, `n_leaves`
    those below (or here) that nothing follows.  `saved_tokens` adds up, here and below, the
    characters of each node's last text for every conversation but one;
    `ends_sha256` is the digest of the conversations that end here.

    Turns are taken by turn number, null first, ties in an order given by their hashes; null roles and texts
    are empty.  Conversations are whole numbers; turns without one take no part.  The one-column table `conversations` may
    name further conversations, which have no turns.  Without any conversation there is no row.
    """
    paths = cl.stored(prefixes(turns, conversation, turn, role, text), "prefixes")
    ids = paths.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.toDF("conv").where("conv IS NOT NULL"))
    top = F.struct(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("k1"), F.lit(0).cast("long").alias("k2"))
    ends = paths.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("end"))
    whole = cl.stored(ids.distinct().join(ends, "conv", "left").select("conv", F.coalesce("end", top).alias("end"))
                      .select("conv", "end.*"), "conversations")

    sequences = whole.groupBy(*NODE).agg(F.min("conv").alias("conv"), F.count("*").alias("weight"))
    cut = sequences.selectExpr("conv", "weight", "depth AS length").join(
        paths.select("conv", *NODE, "p1", "p2", "chars"), "conv")
    roots = sequences.selectExpr("conv", "weight", "depth AS length", "0 AS depth", "0L AS k1", "0L AS k2", "0L AS p1",
                                 "0L AS p2", "0L AS chars")
    cut = cl.stored(cut.select(roots.columns).union(roots), "sequences")

    first = cl.stored(cut.groupBy(*NODE).agg(F.min("conv").alias("conv"), *[F.min(c).alias(c) for c in ("p1", "p2")]), "nodes")
    # A sequence names the nodes that no smaller conversation starts with: all from some depth on, or none.
    named = first.groupBy("conv").agg(F.min("depth").alias("named"))
    inner = cut.where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv", F.lit(1).alias("leaf"))

    below = Window.partitionBy("conv").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = cut.join(named, "conv", "left").join(leaves, "conv", "left").select(
        *NODE, "weight", "leaf", F.sum("chars").over(below).alias("all"),
        F.sum(F.when(F.col("depth") >= F.col("named"), F.col("chars")).otherwise(0)).over(below).alias("once"))
    # Each conversation holds its own texts; each node, counted with the sequence that names it, is kept once.
    totals = summed.groupBy(*NODE).agg(
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * F.col("all") - F.col("once")).alias("saved_tokens"))

    children = cl.stored(first.where("depth > 0").groupBy(*map(_parent, NODE)).agg(F.count("*").alias("n_children")), "children")
    told = first.join(named, "conv").withColumn("own", F.col("depth") > F.col("named"))
    return (told.join(parent_names(told, first, children), [*NODE], "left").join(totals, NODE).join(children, NODE, "left")
            .join(end_lists(whole), NODE, "left")
            .select(F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
                    F.when(F.col("own"), F.col("conv")).otherwise(F.col("parent")).alias("parent_conv_id"), "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def parent_names(told: DataFrame, first: DataFrame, children: DataFrame) -> DataFrame:
    """NODE and `parent`, the conversation that names the parent, for the nodes whose own conversation doesn't name it too.

    The few parents that hold a large share of all nodes go to every task, so that their children needn't meet in one.
    """
    asked = told.where("depth > 0 AND NOT own").select(*NODE, *[_parent(n).alias(f"of_{n}") for n in NODE])
    total = first.count()
    crowded = F.col("n_children") * CROWDED > total
    known = first.join(children, NODE).select(*[F.col(c).alias(f"of_{c}") for c in NODE], F.col("conv").alias("parent"), crowded.alias("crowded"))
    key = [f"of_{c}" for c in NODE]
    few = F.broadcast(known.where("crowded").drop("crowded"))
    return asked.join(few, key).union(asked.join(few, key, "left_anti").select(*key, *NODE)
                                      .join(known.where("NOT crowded").drop("crowded"), key)).select(*NODE, "parent")
