"""Analyses of the record update feed.

The feed holds upserts and deletes of registry records.  Copies of one
``update_id`` are exact redeliveries and count once.  A study's updates apply in
``(updated_at, update_id)`` order, whatever their arrival order.  Aggregates
that pick one winner per study use ``max_by`` (combined map-side, so a study
with very many updates is reduced before the shuffle); ordered per-study
sequences go through ``trialscope.operators.sequence``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.functions.dates import parse_partial_date
from trialscope.operators.latest import latest_per_key
from trialscope.operators.ranking import frequency
from trialscope.operators.sequence import running_last, time_bucket, with_previous
from trialscope.plans.compare import normalized_type

UPDATE_COLUMNS = ("update_id", "study_id", "op", "status", "completion", "enrollment",
                  "sponsor", "source", "updated_at", "received_at")
MICROS = 1_000_000


def dedupe_updates(updates: DataFrame) -> DataFrame:
    """One row per distinct update_id (copies are identical)."""
    return updates.dropDuplicates(["update_id"]).select(*UPDATE_COLUMNS)


def latest_update_per_study(updates: DataFrame) -> DataFrame:
    """Each study's update with the greatest (updated_at, update_id)."""
    cols = [c for c in UPDATE_COLUMNS if c != "study_id"]
    latest = latest_per_key(updates, ["study_id"], ["updated_at", "update_id"], cols)
    return latest.select("study_id", *cols)


def delay_micros(updates: DataFrame | None = None) -> Column:
    return F.unix_micros("received_at") - F.unix_micros("updated_at")


def late_updates(updates: DataFrame, max_delay_seconds: int = 24 * 3600) -> DataFrame:
    """Updates received more than ``max_delay_seconds`` after they were made."""
    late = updates.where(delay_micros() > F.lit(max_delay_seconds * MICROS))
    return late.dropDuplicates(["update_id"]).select(
        "update_id", "study_id", "updated_at", "received_at",
        F.floor(delay_micros() / F.lit(MICROS)).cast("bigint").alias("delay_seconds"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS)).cast("int"))


def daily_update_counts(updates: DataFrame) -> DataFrame:
    """Updates made per UTC day and operation."""
    return frequency(dedupe_updates(updates), utc_day(F.col("updated_at")).alias("day"), "op")


def status_transition_counts(updates: DataFrame, bucket_days: int = 30) -> DataFrame:
    """How often studies move from one status to another.

    The sequence of a study is its upserts with a status and its deletes, in
    ``(updated_at, update_id)`` order; a delete breaks the chain.
    """
    events = (dedupe_updates(updates)
              .where((F.col("op") == "delete") | ((F.col("op") == "upsert") & F.col("status").isNotNull()))
              .select("study_id", "updated_at", "update_id", "op", "status",
                      time_bucket(F.col("updated_at"), bucket_days).alias("bucket")))
    chained = with_previous(events, "study_id", ["updated_at", "update_id"], "bucket", ["op", "status"])
    moves = chained.where((F.col("op") == "upsert") & (F.col("prev_op") == "upsert")
                          & (F.col("prev_status") != F.col("status")))
    return frequency(moves.select(F.col("prev_status").alias("from_status"),
                                  F.col("status").alias("to_status")), "from_status", "to_status")


def update_sessions(updates: DataFrame, gap_seconds: int = 7 * 86_400, bucket_days: int = 30) -> DataFrame:
    """Bursts of updates per study, split where the quiet gap exceeds ``gap_seconds``."""
    events = dedupe_updates(updates).select(
        "study_id", "updated_at", "update_id",
        time_bucket(F.col("updated_at"), bucket_days).alias("bucket"))
    chained = with_previous(events, "study_id", ["updated_at", "update_id"], "bucket", ["updated_at"])
    gap = F.unix_micros("updated_at") - F.unix_micros("prev_updated_at")
    starts = chained.withColumn(
        "start", F.when(F.col("prev_updated_at").isNull() | (gap > F.lit(gap_seconds * MICROS)),
                        F.col("updated_at")))
    sessions = running_last(starts.drop("prev_updated_at"), "study_id", ["updated_at", "update_id"],
                            "bucket", "start", "session_start")
    return sessions.groupBy("study_id", "session_start").agg(
        F.max("updated_at").alias("session_end"), F.count(F.lit(1)).cast("bigint").alias("updates"))


def study_status_history(updates: DataFrame, bucket_days: int = 30) -> DataFrame:
    """Periods during which each study had one status: ``study_id, status, valid_from, valid_to``.

    ``valid_to`` is the moment the status changed or the study was deleted, NULL
    while it lasts.  Of several updates made at one moment only the last counts.
    """
    is_upsert = F.col("op") == "upsert"
    moments = (updates.where((F.col("op") == "delete") | (is_upsert & F.col("status").isNotNull()))
               .groupBy("study_id", "updated_at")
               .agg(F.max_by(F.when(is_upsert, F.col("status")), "update_id").alias("status"))
               .withColumn("bucket", time_bucket(F.col("updated_at"), bucket_days)))
    chained = with_previous(moments, "study_id", ["updated_at"], "bucket", ["status"])
    changes = chained.where(~F.col("status").eqNullSafe(F.col("prev_status")))
    # The next change is the previous one when time runs backwards.
    backwards = changes.select("study_id", "status", "updated_at", (-F.unix_micros("updated_at")).alias("before_now"),
                               (-F.col("bucket")).alias("bucket"))
    ended = with_previous(backwards, "study_id", ["before_now"], "bucket", ["updated_at"])
    return ended.where(F.col("status").isNotNull()).select(
        "study_id", "status", F.col("updated_at").alias("valid_from"), F.col("prev_updated_at").alias("valid_to"))


#: Fields of an update and the trial fields that they set.
SET_BY_UPDATES = {"status": "status", "completion": "completion_raw", "enrollment": "enrollment", "sponsor": "sponsor"}


def apply_updates(base: DataFrame, updates: DataFrame) -> DataFrame:
    """``base``, one row per study, after the update feed; adds ``last_update_id``.

    An upsert sets its non-NULL fields and creates an absent study; a delete
    removes the study and a later upsert starts it afresh, with NULL in all other
    columns of ``base``.  Everything reduces to one aggregate per study (last
    delete, last upsert and the last non-NULL value of each field), so no
    per-study ordering or replay is needed and the result is a pure function of
    the inputs: rerunning it changes nothing.
    """
    order = F.struct("updated_at", "update_id")
    is_upsert = F.col("op") == "upsert"

    def last_set(name: str) -> Column:
        return F.max(F.when(is_upsert & F.col(name).isNotNull(),
                            F.struct(F.col("updated_at"), F.col("update_id"), F.col(name).alias("v"))))

    per_study = updates.groupBy("study_id").agg(
        F.max(F.when(F.col("op") == "delete", order)).alias("last_delete"),
        F.max(F.when(is_upsert, order)).alias("last_upsert"),
        F.max_by("update_id", order).alias("last_update_id"),
        *[last_set(name).alias(f"u_{field}") for name, field in SET_BY_UPDATES.items()])
    fields = [c for c in base.columns if c != "study_id"]
    merged = base.select("study_id", *[F.col(c).alias(f"b_{c}") for c in fields],
                         F.lit(True).alias("in_base")).join(per_study, "study_id", "full")
    kept = F.col("last_delete").isNull()

    def updated(field: str) -> Column:
        """The field's last value from an upsert that no delete follows."""
        value = F.col(f"u_{field}")
        return F.when(kept | (F.struct(value["updated_at"], value["update_id"]) > F.col("last_delete")), value["v"])

    def result(field: str) -> Column:
        before = F.when(kept, F.col(f"b_{field}"))
        if field in SET_BY_UPDATES.values():
            return F.coalesce(updated(field), before)
        if field == "completion_date":
            text = updated("completion_raw")
            return F.when(text.isNotNull(), parse_partial_date(text)).otherwise(before)
        return before

    present = F.when(kept, F.col("in_base").isNotNull() | F.col("last_upsert").isNotNull()) \
               .otherwise(F.coalesce(F.col("last_upsert") > F.col("last_delete"), F.lit(False)))
    return merged.where(present).select("study_id", *[result(c).alias(c) for c in fields],
                                        F.col("last_update_id").cast("bigint").alias("last_update_id"))


def apply_record_updates(trials: DataFrame, updates: DataFrame) -> DataFrame:
    """Current registry table: the latest trial per study with the update feed applied."""
    keyed = trials.where(F.col("study_id").isNotNull() & (F.col("study_id") != ""))
    base = latest_per_key(keyed, ["study_id"], ["file_name", "line_no"],
                          ["title", "study_type", "status", "completion_raw", "completion_date", "enrollment", "sponsor"])
    return apply_updates(base, updates)


def refreshed_registry(merged: DataFrame, updates: DataFrame) -> DataFrame:
    """Merged exports with the update feed applied; studies that an upsert (re)created have the source ``update``."""
    current = apply_updates(merged.withColumn("study_type", normalized_type(F.col("study_type"))), updates)
    return current.select("study_id", F.coalesce("source", F.lit("update")).alias("source"), "title", "study_type",
                          "conditions", "sponsor", "status", "enrollment", "completion_raw", "completion_date",
                          "last_update_id")


# ---------------------------------------------------------------- reference SQL

UPDATES_SQL = """
WITH updates AS (SELECT DISTINCT * FROM record_updates)
"""

DEDUPE_UPDATES_SQL = UPDATES_SQL + """
SELECT update_id, study_id, op, status, completion, enrollment, sponsor, source, updated_at, received_at
FROM updates
"""

LATEST_UPDATE_PER_STUDY_SQL = UPDATES_SQL + """
SELECT study_id, update_id, op, status, completion, enrollment, sponsor, source, updated_at, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY updated_at DESC, update_id DESC) AS r
      FROM updates) WHERE r = 1
"""

LATE_UPDATES_SQL = UPDATES_SQL + """
SELECT update_id, study_id, updated_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(updated_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM updates WHERE epoch_us(received_at) - epoch_us(updated_at) > CAST(86400 AS BIGINT) * 1000000
"""

DAILY_UPDATE_COUNTS_SQL = UPDATES_SQL + """
SELECT CAST(timezone('UTC', updated_at) AS DATE) AS day, op, COUNT(*) AS n FROM updates GROUP BY 1, 2
"""

STATUS_TRANSITION_COUNTS_SQL = UPDATES_SQL + """,
events AS (SELECT study_id, updated_at, update_id, op, status FROM updates
           WHERE op = 'delete' OR (op = 'upsert' AND status IS NOT NULL)),
chained AS (SELECT *, lag(op) OVER w AS prev_op, lag(status) OVER w AS prev_status FROM events
            WINDOW w AS (PARTITION BY study_id ORDER BY updated_at, update_id))
SELECT prev_status AS from_status, status AS to_status, COUNT(*) AS n FROM chained
WHERE op = 'upsert' AND prev_op = 'upsert' AND prev_status <> status GROUP BY 1, 2
"""

UPDATE_SESSIONS_SQL = UPDATES_SQL + """,
chained AS (SELECT study_id, updated_at,
                   lag(updated_at) OVER (PARTITION BY study_id ORDER BY updated_at, update_id) AS prev
            FROM updates),
flagged AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(updated_at) - epoch_us(prev) > CAST(7 AS BIGINT) * 86400 * 1000000
                           THEN 1 ELSE 0 END AS is_start FROM chained),
numbered AS (SELECT *, SUM(is_start) OVER (PARTITION BY study_id ORDER BY updated_at
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
             FROM flagged)
SELECT study_id, MIN(updated_at) AS session_start, MAX(updated_at) AS session_end, COUNT(*) AS updates
FROM numbered GROUP BY study_id, s
"""

STUDY_STATUS_HISTORY_SQL = UPDATES_SQL + """,
moments AS (SELECT study_id, updated_at, CASE WHEN op = 'upsert' THEN status END AS status FROM updates
            WHERE op = 'delete' OR (op = 'upsert' AND status IS NOT NULL)
            QUALIFY row_number() OVER (PARTITION BY study_id, updated_at ORDER BY update_id DESC) = 1),
changes AS (SELECT * FROM moments
            QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY study_id ORDER BY updated_at)),
ended AS (SELECT *, lead(updated_at) OVER (PARTITION BY study_id ORDER BY updated_at) AS valid_to FROM changes)
SELECT study_id, status, updated_at AS valid_from, valid_to FROM ended WHERE status IS NOT NULL
"""
