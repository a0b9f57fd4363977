"""Spreading tables that are read in too few partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(table: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Hash-spread a table that is read in fewer partitions than there are cores, by the line key.

    Only for a table as read: there the number of partitions is known from its
    files, while after a shuffle Spark would have to run that shuffle to tell.
    Large inputs already have many partitions and are left alone; the key is the
    one copies are removed on, so no extra shuffle is added downstream.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    return table if table.rdd.getNumPartitions() >= cores else table.repartition(cores, *keys)
