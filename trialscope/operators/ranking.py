"""Frequencies and rankings.

Counting uses ``groupBy().agg(count)``, which Spark plans as a partial
aggregate before the shuffle and a final one after it, so a key holding a
large share of the rows is combined map-side and never lands whole in one task.
Top-k keeps ``orderBy`` next to ``limit`` so Spark plans a distributed
``TakeOrderedAndProject`` instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def frequency(df: DataFrame, *keys: str | Column, name: str = "n") -> DataFrame:
    """Rows per distinct key; NULL and '' are groups of their own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def rank_order(keys: list[str], count: str = "n", ascending: bool = False) -> list[Column]:
    """Count descending (or ascending), then keys ascending in code-point order, NULL last."""
    first = F.asc(count) if ascending else F.desc(count)
    return [first] + [F.asc_nulls_last(k) for k in keys]


def top_k(df: DataFrame, k: int, keys: list[str], count: str = "n") -> DataFrame:
    """The k rows with highest count; ties at rank k are cut by the key order."""
    return df.orderBy(*rank_order(keys, count)).limit(k)


def top_k_per_group(df: DataFrame, groups: list[str], keys: list[str], k: int,
                    count: str = "n", rank: str = "rank") -> DataFrame:
    """Top k rows of each group with a 1-based ``rank`` column.

    The filter on ``row_number() <= k`` lets Spark insert a per-partition group
    limit before the window's shuffle, so at most k rows per group and input
    partition move, however many distinct keys a group holds.
    """
    window = Window.partitionBy(*groups).orderBy(*rank_order(keys, count))
    return (df.withColumn(rank, F.row_number().over(window))
              .where(F.col(rank) <= k))
