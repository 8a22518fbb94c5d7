"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.llm.shared import stored


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two bigint columns, ``a`` and ``b``. Returns ``node`` and
    ``component``, one row per node that has a link to another node; loops, repeated
    links and links with a null end add nothing. No links give an empty table.

    Each round hangs every node's larger neighbours, then its smaller ones, on the
    smallest node it knows. Both steps are a minimum per node (combined before the
    shuffle) and an equi-join, so a node with very many neighbours is never gathered
    in one task. The links end as one star around each component's smallest node.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(links.where("a <> b").select(high, low).distinct(), "links")
    before = None
    for _ in range(max_rounds):
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        edges = stored(_hang_smaller(_hang_larger(edges)), "links")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return (edges.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(least, "a")
            .select(F.col("larger").alias("a"), F.col("least").alias("b")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).union(moved).distinct()
