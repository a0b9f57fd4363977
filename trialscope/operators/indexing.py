"""Gap-free row numbering and joining columns back by row number.

``row_index`` numbers rows 0..N-1 in a total order without a single-task
window: rows are range-partitioned on the order keys and sorted within each
partition, each row gets its position inside its partition, and a table of
per-partition counts (one row per partition, bounded by the partition count,
not by the data) gives every partition its starting offset.

The partition-tagged rows are written once as a reliable checkpoint before
they are counted and numbered: range bounds come from sampling, so two
separate evaluations could split the rows differently, and the offsets must
describe exactly the partitions that are numbered.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.storage import cut_lineage

PARTITION_SHIFT = 33


def row_index(df: DataFrame, order: list, name: str = "row_index", distinct: bool = False) -> DataFrame:
    """Add a 0-based, gap-free ``name`` column following ``order`` (keys must be unique).

    ``order`` holds column names or sort expressions such as ``F.desc("n")``.
    With ``distinct``, copies of a key (column names only) are removed first,
    inside the range partitions and thus without a shuffle of their own.
    """
    ranged = df.repartitionByRange(*order)
    if distinct:
        ranged = ranged.dropDuplicates(order)
    ranged = ranged.sortWithinPartitions(*order)
    tagged = (ranged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()))
    tagged = cut_lineage(tagged.withColumn(
        "_local", F.col("_local") - F.shiftleft(F.col("_pid").cast("bigint"), PARTITION_SHIFT)))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    indexed = tagged.join(F.broadcast(offsets), "_pid")
    return indexed.select(*df.columns, (F.col("_offset") + F.col("_local")).alias(name))


def join_on_index(columns: Mapping[str, DataFrame], index: str = "row_index") -> DataFrame:
    """Rebuild a table from separately indexed column lists ``(index, value)``.

    Each list is hash-partitioned on the index the same way, so the chained
    inner joins run without a further shuffle; only indexes present in every
    list survive, as with any inner join.
    """
    parts = [df.select(index, F.col("value").alias(name)).repartition(index)
             for name, df in columns.items()]
    table = parts[0]
    for part in parts[1:]:
        table = table.join(part, index, "inner")
    return table


def drop_first_row(indexed: DataFrame, index: str = "row_index") -> DataFrame:
    """Rows of a numbered table except the one at position 0 (a leading header)."""
    return indexed.where(F.col(index) != 0)
