"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelcraft.llm.storage import stored, with_group_min


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    hubs = with_group_min(both, ["a"], "b", "low")
    return hubs.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    hubs = with_group_min(edges, ["a"], "b", "low")
    return hubs.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a > b")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every node of ``edges(a, b)``; component is the smallest id reachable.

    Edges with a null end or from a node to itself are ignored.  Each step
    moves only pairs of ids; a node with very many neighbours is never
    gathered in one task.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges), None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state[0] == 0 or state == before:
            break
        before = state
        edges = stored(_small_star(stored(_large_star(edges).distinct())).distinct())
    leaves = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return leaves.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
