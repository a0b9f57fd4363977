"""Idempotent per-micro-batch tables with periodic snapshots.

A ``foreachBatch`` sink writes the rows of micro-batch ``N`` to
``root/batch_id=N``, replacing whatever an earlier attempt of the same batch
left there.  Spark replays a batch with the same data after a failure, and the
checkpoint records which batches are done, so together they give exactly-once
results without a transactional table format.

Every ``SNAPSHOT_EVERY`` batches the state up to that batch is reduced (summed
counts, or the latest row per key) and written to
``root/_snapshots/upto=N``; the current answer is then the latest snapshot
combined with the batches after it, so reading it does not slow down as a
stream runs for a long time.  Folders starting with ``_`` are hidden from the
batch reader, and a snapshot is a pure function of the batches before it, so
rewriting it after a replay gives the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_EVERY = 20
SNAPSHOTS = "_snapshots"

Reducer = Callable[[DataFrame], DataFrame]


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write the rows of one micro-batch, replacing an earlier attempt of it."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All micro-batch rows written under ``root``, with their ``batch_id``.

    Returns an empty DataFrame of ``schema`` plus ``batch_id`` before any batch
    has been written.
    """
    try:
        return spark.read.schema(f"{schema}, batch_id bigint").parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch_id bigint")


def _latest_snapshot(spark: SparkSession, root: str, schema: str, before: int | None = None):
    folder = f"{root.rstrip('/')}/{SNAPSHOTS}"
    try:
        snaps = spark.read.schema(f"{schema}, batch_id bigint, upto bigint").parquet(folder)
    except AnalysisException:
        return None, -1
    marks = snaps.select("upto").distinct()
    if before is not None:
        marks = marks.where(F.col("upto") < before)
    upto = marks.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return snaps.where(F.col("upto") == upto).drop("upto"), upto


def current_state(spark: SparkSession, root: str, schema: str, reduce: Reducer,
                  upto: int | None = None) -> DataFrame:
    """The reduced state: the latest snapshot plus the batches written after it."""
    base, since = _latest_snapshot(spark, root, schema, before=None if upto is None else upto)
    later = read_batches(spark, root, schema).where(F.col("batch_id") > since)
    if upto is not None:
        later = later.where(F.col("batch_id") <= upto)
    rows = later if base is None else base.unionByName(later)
    return reduce(rows)


def write_batch_and_snapshot(df: DataFrame, root: str, batch_id: int, schema: str, reduce: Reducer,
                             every: int | None = None) -> None:
    """Write one micro-batch; every ``every`` batches (default ``SNAPSHOT_EVERY``) also snapshot the state."""
    every = every or SNAPSHOT_EVERY
    write_batch(df, root, batch_id)
    if batch_id > 0 and batch_id % every == 0:
        spark = df.sparkSession
        state = current_state(spark, root, schema, reduce, upto=batch_id)
        state.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{SNAPSHOTS}/upto={batch_id}")


def summed(keys: list[str], value: str = "n") -> Reducer:
    """Reducer for additive counts: one row per key with the summed value."""
    def reduce(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value),
                                       F.max("batch_id").alias("batch_id"))
    return reduce


def latest(keys: list[str]) -> Reducer:
    """Reducer for upserted rows: each key's row from its latest batch."""
    def reduce(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in keys]
        payload = F.struct(*[F.col(c) for c in others])
        picked = rows.groupBy(*keys).agg(F.max_by(payload, F.col("batch_id")).alias("_row"))
        return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
    return reduce
