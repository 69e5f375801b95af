"""Connected components of a graph kept in DataFrames.

Edges point from the larger node to the smaller one. Each round hangs a
node's neighbours under its smallest one and then lets every node skip to
its parent's parent, until only stars are left. The number of rounds grows
with the logarithm of the longest chain, and each round is stored in the
shared checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.common import cut_lineage


def _tops(edges: DataFrame) -> DataFrame:
    """Each node with its smallest neighbour. Stored: Spark then exchanges both
    sides of the joins below and can split a node that many edges share."""
    return cut_lineage(edges.groupBy("node").agg(F.min("up").alias("top")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "up").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node that is not its own component.

    ``edges`` has two columns of one ordered type; direction, repeats, loops
    and edges with a null end do not matter.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = cut_lineage(edges.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("up")).distinct())
    before = _state(edges)
    while before[0]:
        tops = _tops(edges)
        hung = edges.join(tops, "node").filter(F.col("up") != F.col("top")).select(F.col("up").alias("node"), F.col("top").alias("up"))
        hung = cut_lineage(hung.union(tops).distinct())
        parents = _tops(hung).select(F.col("node").alias("up"), "top")
        edges = cut_lineage(hung.join(parents, "up", "left").select("node", F.coalesce("top", "up").alias("up")).distinct())
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select("node", F.col("up").alias("component"))
