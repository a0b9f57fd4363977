"""Per-key sequences split into time buckets.

Ordering the events of one key (a study's updates) with a plain window puts
the whole key in one task.  Here the window runs per ``(key, bucket)``, where
the bucket is a fixed span of event time, and only one summary row per
``(key, bucket)`` crosses bucket borders.  A key holding a large share of all
events is therefore spread over as many tasks as it has buckets, while the
result is exactly the one a single ordered pass per key would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def time_bucket(ts: Column, bucket_days: int = 1) -> Column:
    """Bucket number of a timestamp: whole ``bucket_days`` spans since the epoch (UTC)."""
    return F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS * bucket_days)).cast("bigint")


def with_previous(df: DataFrame, key: str, order: list[str], bucket: str,
                  carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the values of the previous row.

    The previous row is the one just before in ``order`` within the same
    ``key``; NULL for the first row of a key.  ``bucket`` must not decrease
    along ``order``.
    """
    inside = Window.partitionBy(key, bucket).orderBy(*order)
    row = F.struct(*[F.col(c) for c in carry])
    annotated = df.withColumn("_prev_in_bucket", F.lag(row).over(inside))

    last_of_bucket = df.groupBy(key, bucket).agg(
        F.max_by(row, F.struct(*[F.col(c) for c in order])).alias("_last"))
    across = Window.partitionBy(key).orderBy(bucket)
    carried = last_of_bucket.select(
        key, bucket, F.lag("_last").over(across).alias("_prev_bucket_last"))

    joined = annotated.join(carried, [key, bucket], "left")
    prev = F.coalesce(F.col("_prev_in_bucket"), F.col("_prev_bucket_last"))
    return joined.select(*df.columns, *[prev[c].alias(prefix + c) for c in carry])


def running_last(df: DataFrame, key: str, order: list[str], bucket: str,
                 value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest non-NULL ``value`` at or before each row of its key.

    ``value`` must not decrease along ``order`` where it is set (for example the
    start time of the session a row opens).
    """
    upto = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    annotated = df.withColumn("_in_bucket", F.max(value).over(upto))
    per_bucket = df.groupBy(key, bucket).agg(F.max(value).alias("_bucket_max"))
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(key, bucket, F.max("_bucket_max").over(earlier).alias("_before"))
    joined = annotated.join(carried, [key, bucket], "left")
    return joined.select(*df.columns, F.coalesce("_in_bucket", "_before").alias(name))
