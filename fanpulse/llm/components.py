"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse.llm import columns as cl


def _lowest_neighbour(pairs: DataFrame) -> DataFrame:
    """Each a with the lowest of itself and its b's; grouped before the join, so a hub costs one row a task."""
    return pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its lowest node.

    Each round hangs the higher neighbours of a node, and then the node itself
    and its lower ones, on the lowest among them; the number of rounds grows
    with the logarithm of the largest component.  Every round starts from
    files in the shared folder.
    """
    edges = cl.stored(edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = both.join(_lowest_neighbour(both), "a").where("b > a").selectExpr("b AS a", "low AS b")
        large = large.where("a <> b").distinct()
        small = large.join(_lowest_neighbour(large), "a").select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                              F.struct(F.col("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
        edges = cl.stored(small.where("a <> b").distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.selectExpr("a AS node", "b AS component").union(
        edges.selectExpr("b AS node", "b AS component").distinct())
