"""Streams over the record update feed, read in arrival order.

* Hourly counts by event time: updates received more than ``max_delay`` after
  they were made are left out; an event-time watermark of the same delay lets
  Spark drop the state of closed hours and of the ``update_id`` de-duplication.
  Because the feed arrives in ``received_at`` order, the watermark never passes
  an update that the delay rule keeps, so the result does not depend on batch
  boundaries.
* Latest status per study: a streaming aggregate keeps, per study, the last
  status-setting upsert and the last delete in ``(updated_at, update_id)``
  order.  Both are maxima, so arrival order and redelivered copies do not
  matter.

Both write the updated rows of each micro-batch idempotently; the ``read_*``
functions take each key's row from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.streaming.batches import current_state, latest, write_batch_and_snapshot

UPDATES_SCHEMA = ("update_id bigint, study_id string, op string, status string, completion string, "
                  "enrollment bigint, sponsor string, source string, updated_at timestamp, received_at timestamp")
MICROS = 1_000_000


def update_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(UPDATES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


def _start(stream: DataFrame, handle, checkpoint_dir: str, available_now: bool, mode: str = "update"):
    writer = (stream.writeStream.outputMode(mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


HOURLY = "window_start timestamp, n bigint"
STATUS = ("study_id string, status string, status_at timestamp, status_update_id bigint, "
          "delete_at timestamp, delete_update_id bigint")


def start_hourly_counts(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                        max_delay_seconds: int = 6 * 3600, available_now: bool = True,
                        files_per_trigger: int = 1):
    """Hourly counts of updates by ``updated_at``, leaving out late arrivals."""
    updates = update_stream(spark, source_dir, files_per_trigger)
    on_time = updates.where(
        F.unix_micros("received_at") - F.unix_micros("updated_at") <= F.lit(max_delay_seconds * MICROS))
    watermarked = on_time.withWatermark("updated_at", f"{max_delay_seconds} seconds")
    once = watermarked.dropDuplicates(["update_id", "updated_at"])
    counts = once.groupBy(F.window("updated_at", "1 hour")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("window.start").alias("window_start"), "n")
        write_batch_and_snapshot(rows, state_dir, batch_id, HOURLY, latest(["window_start"]))
    return _start(counts, handle, checkpoint_dir, available_now)


def read_hourly_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    rows = current_state(spark, state_dir, HOURLY, latest(["window_start"]))
    return rows.drop("batch_id").orderBy("window_start")


def start_latest_status(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                        available_now: bool = True,
                        files_per_trigger: int = 1):
    """Per-study state: last status-setting upsert and last delete."""
    updates = update_stream(spark, source_dir, files_per_trigger)
    order = F.struct("updated_at", "update_id")
    sets_status = (F.col("op") == "upsert") & F.col("status").isNotNull()
    state = updates.groupBy("study_id").agg(
        F.max(F.when(sets_status, F.struct("updated_at", "update_id", "status"))).alias("last_status"),
        F.max(F.when(F.col("op") == "delete", order)).alias("last_delete"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "study_id",
            F.col("last_status.status").alias("status"),
            F.col("last_status.updated_at").alias("status_at"),
            F.col("last_status.update_id").alias("status_update_id"),
            F.col("last_delete.updated_at").alias("delete_at"),
            F.col("last_delete.update_id").alias("delete_update_id"))
        write_batch_and_snapshot(rows, state_dir, batch_id, STATUS, latest(["study_id"]))
    return _start(state, handle, checkpoint_dir, available_now)


def read_latest_status(spark: SparkSession, state_dir: str) -> DataFrame:
    current = current_state(spark, state_dir, STATUS, latest(["study_id"])).drop("batch_id")
    after_delete = (F.col("delete_at").isNull()
                    | (F.struct("status_at", "status_update_id") > F.struct(
                        F.col("delete_at").alias("status_at"), F.col("delete_update_id").alias("status_update_id"))))
    return current.where(F.col("status").isNotNull() & after_delete).select("study_id", "status", "status_at")
