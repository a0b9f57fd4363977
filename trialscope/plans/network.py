"""Networks of organizations that sponsor and collaborate on the same trials."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.text import split_exact
from trialscope.operators.components import connected_components


def organization_links(trials: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (distinct non-blank organization names) and sponsor-collaborator edges."""
    def named(c):
        return c.isNotNull() & (c != "")

    pieces = trials.select("sponsor", F.explode(split_exact(F.col("collaborators"), "|")).alias("collaborator"))
    edges = (pieces.where(named(F.col("sponsor")) & named(F.col("collaborator")))
             .select(F.col("sponsor").alias("src"), F.col("collaborator").alias("dst")).distinct())
    sponsors = trials.select(F.col("sponsor").alias("node")).where(named(F.col("node")))
    collaborators = pieces.select(F.col("collaborator").alias("node")).where(named(F.col("node")))
    nodes = sponsors.unionByName(collaborators).distinct()
    return nodes, edges


def sponsor_collaboration_components(trials: DataFrame) -> DataFrame:
    """Each organization with its network (smallest member name) and the network's size."""
    nodes, edges = organization_links(trials)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("name"), "component", "size")
