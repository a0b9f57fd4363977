"""Streams over current-export files arriving in a folder.

Each arriving file holds raw lines of export files (``file_name, line_no, line``).
An export file may come whole or in parts, and lines may come again: every job
records the keys of the lines of each batch and skips those seen in earlier
batches.  Every job keeps its progress in a checkpoint folder and writes per-batch results idempotently (see
``trialscope.streaming.batches``); the ``read_*`` functions combine the batches
into the current answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.operators.lookup import exclude_exact
from trialscope.operators.ranking import frequency, top_k
from trialscope.plans.current import condition_pieces
from trialscope.sources.registry import TRIAL_COLUMNS, load_trials, trials_from_lines
from trialscope.streaming.batches import current_state, read_batches, summed, write_batch, \
    write_batch_and_snapshot

LINES_SCHEMA = "file_name string, line_no bigint, line string"
SEEN_FILES, SEEN_LINES = "_files", "_lines"
LINE_RANGES = "file_name string, first_line bigint, last_line bigint"
TRIALS_SCHEMA = (
    "file_name string, line_no bigint, study_id string, title string, acronym string, status string, "
    "conditions string, interventions string, sponsor string, collaborators string, enrollment bigint, "
    "funder_type string, study_type string, design string, start_raw string, completion_raw string, "
    "completion_date date")


def line_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw export lines from Parquet files arriving under ``source_dir``."""
    return (spark.readStream.schema(LINES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


def _batches_with_lines_of(ranges: DataFrame, batch_id: int) -> list[int]:
    """Batches before ``batch_id`` whose line numbers overlap its own in some file; a missing range overlaps all."""
    own = ranges.where(F.col("batch_id") == batch_id).select(
        "file_name", F.col("first_line").alias("own_first"), F.col("last_line").alias("own_last"))
    apart = (F.col("last_line") < F.col("own_first")) | (F.col("first_line") > F.col("own_last"))
    before = ranges.where(F.col("batch_id") < batch_id).join(own, "file_name").where(~F.coalesce(apart, F.lit(False)))
    return [row[0] for row in before.select("batch_id").distinct().collect()]


def unseen_trials(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Typed trials of lines not processed in an earlier micro-batch; records this batch's lines.

    An export file may arrive in several parts, and parts may arrive again, so
    copies are told by ``(file_name, line_no)``.  Stored line keys are only read
    from earlier batches that may hold the same lines: each batch records the first
    and last line number of its files.  Only batches before ``batch_id`` count as
    earlier, so a replayed batch sees what its first attempt saw.

    Spark reads the arriving files again for every use of ``batch``.  The keys are
    therefore taken from it once and kept only until they and their ranges are
    stored; the trials are the second and last use.

    Stored keys are small files but very many rows, so they are merged with the
    batch and never broadcast.  Trials are spread by key before copies are removed,
    so no task sorts a whole arriving file.
    """
    spark, keys = batch.sparkSession, ["file_name", "line_no"]
    files_root, lines_root = (f"{root.rstrip('/')}/{folder}" for folder in (SEEN_FILES, SEEN_LINES))
    arrived = batch.select(*keys).persist()
    try:
        write_batch(arrived, lines_root, batch_id)
        ranges = arrived.groupBy("file_name").agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
        write_batch(ranges, files_root, batch_id)
    finally:
        arrived.unpersist()
    earlier = _batches_with_lines_of(read_batches(spark, files_root, LINE_RANGES), batch_id)
    fresh = load_trials(batch, dedupe=False).repartition(*keys).dropDuplicates(keys)
    if earlier:
        known = read_batches(spark, lines_root, "file_name string, line_no bigint").where(F.col("batch_id").isin(earlier))
        fresh = fresh.join(known.select(*keys).hint("merge"), keys, "left_anti")
    return fresh


def _start(stream: DataFrame, handle, checkpoint_dir: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- ingestion

def start_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                 available_now: bool = True,
                 files_per_trigger: int = 1):
    """Append typed trial rows of each arriving file to the stored trials table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(unseen_trials(batch, table_dir, batch_id), table_dir, batch_id)
    return _start(line_stream(spark, source_dir, files_per_trigger), handle, checkpoint_dir, available_now)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored trials table built by ``start_ingest``."""
    return read_batches(spark, table_dir, TRIALS_SCHEMA).select(*TRIAL_COLUMNS)


# ---------------------------------------------------------------- running counts

CONDITION_COUNTS = "condition string, n bigint"
SPONSOR_COUNTS = "sponsor string, n bigint"
MONTH_COUNTS = "month int, n bigint"
NEW_IDS = "n bigint"


def start_condition_counts(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                           available_now: bool = True,
                           files_per_trigger: int = 1):
    """Keep running condition counts of the arriving files."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = frequency(condition_pieces(unseen_trials(batch, state_dir, batch_id)), "condition")
        write_batch_and_snapshot(counts, state_dir, batch_id, CONDITION_COUNTS, summed(["condition"]))
    return _start(line_stream(spark, source_dir, files_per_trigger), handle, checkpoint_dir, available_now)


def read_top_conditions(spark: SparkSession, state_dir: str, k: int = 5) -> DataFrame:
    totals = current_state(spark, state_dir, CONDITION_COUNTS, summed(["condition"])).drop("batch_id")
    return top_k(totals, k, ["condition"])


def start_non_pharma_sponsor_counts(spark: SparkSession, source_dir: str, parents: DataFrame, state_dir: str,
                                    checkpoint_dir: str, available_now: bool = True,
                                    files_per_trigger: int = 1):
    """Keep per-batch counts of sponsors that equal no parent name.

    The company lookup is a static table, materialized once and joined to every
    micro-batch's per-sponsor counts.
    """
    lookup = parents.select("parent_company").where(F.col("parent_company").isNotNull()).distinct().cache()
    lookup.count()

    def handle(batch: DataFrame, batch_id: int) -> None:
        trials = unseen_trials(batch, state_dir, batch_id)
        counts = exclude_exact(frequency(trials, "sponsor"), "sponsor", lookup, "parent_company")
        write_batch_and_snapshot(counts, state_dir, batch_id, SPONSOR_COUNTS, summed(["sponsor"]))
    return _start(line_stream(spark, source_dir, files_per_trigger), handle, checkpoint_dir, available_now)


def read_top_non_pharma_sponsors(spark: SparkSession, state_dir: str, k: int = 10) -> DataFrame:
    totals = current_state(spark, state_dir, SPONSOR_COUNTS, summed(["sponsor"])).drop("batch_id")
    return top_k(totals, k, ["sponsor"])


def start_monthly_completions(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                              year: int = 2023, available_now: bool = True,
                              files_per_trigger: int = 1):
    """Keep per-batch completion counts per month of ``year``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        trials = unseen_trials(batch, state_dir, batch_id).where(F.year("completion_date") == year)
        counts = frequency(trials, F.month("completion_date").cast("int").alias("month"))
        write_batch_and_snapshot(counts, state_dir, batch_id, MONTH_COUNTS, summed(["month"]))
    return _start(line_stream(spark, source_dir, files_per_trigger), handle, checkpoint_dir, available_now)


def read_monthly_completions(spark: SparkSession, state_dir: str) -> DataFrame:
    return current_state(spark, state_dir, MONTH_COUNTS, summed(["month"])).drop("batch_id").orderBy("month")


# ---------------------------------------------------------------- distinct studies

def start_distinct_studies(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                           available_now: bool = True,
                           files_per_trigger: int = 1):
    """Count study ids not seen before, keeping the seen ids in streaming state.

    ``dropDuplicates`` on the stream keeps every id seen so far in the state
    store (checkpointed), so each micro-batch only passes ids that are new.
    """
    lines = line_stream(spark, source_dir, files_per_trigger)
    ids = trials_from_lines(lines, dedupe=False).select("study_id").where(F.col("study_id").isNotNull())
    new_ids = ids.dropDuplicates(["study_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        write_batch_and_snapshot(counts, state_dir, batch_id, NEW_IDS, summed([]))
    return _start(new_ids, handle, checkpoint_dir, available_now)


def read_distinct_studies(spark: SparkSession, state_dir: str) -> DataFrame:
    counts = current_state(spark, state_dir, NEW_IDS, summed([]))
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))
