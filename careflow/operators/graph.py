"""Connected components of a large graph with DataFrame rounds.

Implements the alternating large-star / small-star algorithm of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014).  Each round
is a few grouped aggregations and joins over the edge list; the number of
rounds grows with the logarithm of the component size, not its diameter.
No step emits all pairs of a node's neighbours, so a hub node costs one
aggregation, not a quadratic fan-out.  The edge list is checkpointed every
round to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        both.join(least, "u")
        .filter(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).filter(F.col("u") != F.col("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return (
        moved.unionByName(least.select("u", F.col("m").alias("v")))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Maps every node that has an edge to the smallest node of its component.

    ``edges`` has comparable columns ``u`` and ``v``.  Returns ``node`` and
    ``component``; nodes without edges are absent.  Raises if the rounds do
    not settle within ``max_rounds``.
    """
    current = (
        edges.select("u", "v").filter(F.col("u") != F.col("v")).distinct().checkpoint()
    )
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        changed = nxt.subtract(current).limit(1).count() + current.subtract(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    nodes = current.select(F.col("u").alias("node")).unionByName(
        current.select(F.col("v").alias("node"))
    ).distinct()
    pointer = current.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    return nodes.join(pointer, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
