"""Connected components of a large undirected graph with DataFrames.

Alternates the Large-Star and Small-Star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which converge in
O(log^2 n) rounds.  No node's neighbourhood is ever gathered in one task: the
edges of a node are spread over ``SPREAD`` parts by their other end, and both the
search for its smallest neighbour and the join that hands it back run per part.
Lineage is cut every round with a reliable checkpoint into the session's
checkpoint folder, so a lost executor only recomputes the current round.

At convergence every node points to the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.storage import cut_lineage

MAX_ROUNDS = 64
SPREAD = 64


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def with_lowest(adjacent: DataFrame) -> DataFrame:
    """``src, dst`` rows with ``low``, the smallest ``dst`` of the row's ``src``."""
    parts = adjacent.withColumn("part", F.pmod(F.xxhash64("dst"), F.lit(SPREAD)))
    low = parts.groupBy("src", "part").agg(F.min("dst").alias("low"))
    low = low.withColumn("low", F.min("low").over(Window.partitionBy("src")))
    return parts.join(low, ["src", "part"]).drop("part")


def _large_star(edges: DataFrame) -> DataFrame:
    return (with_lowest(_both_ways(edges)).where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` lead from larger to smaller nodes, as Large-Star leaves them."""
    low = with_lowest(edges)
    ends = F.explode(F.array("src", "dst"))
    return (low.select(ends.alias("src"), F.col("low").alias("dst"))
            .where(F.col("src") != F.col("dst")).distinct())


def _content(edges: DataFrame) -> tuple:
    """Number of edges and the sum of their hashes: equal sets of edges give equal values."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(node, component)`` for every node; ``component`` is the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` (any
    direction, self-loops ignored).
    """
    current = cut_lineage(edges.where(F.col("src") != F.col("dst"))
                          .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                          .distinct())
    before = _content(current)
    for _ in range(max_rounds):
        current = cut_lineage(_small_star(_large_star(current)))
        now = _content(current)
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    pointers = current.groupBy("src").agg(F.min("dst").alias("component"))
    labelled = nodes.join(pointers, nodes["node"] == pointers["src"], "left")
    return labelled.select("node", F.coalesce("component", "node").alias("component"))
