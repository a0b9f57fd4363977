"""How the update feed is delivered, and which of its updates can be applied.

The figures of a day never change once it is over, so they are stored per day and
a further delivery only adds its own days.  Months and years are summed up from
the stored days, without reading the feed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.dates import completion_format
from trialscope.plans.updates import MICROS, dedupe_updates, delay_micros, utc_day

DAILY_SCHEMA = "day date, source string, updates bigint, redelivered bigint, late bigint, longest_delay_seconds bigint"


def delivered_by_day(updates: DataFrame, max_delay_seconds: int = 24 * 3600) -> DataFrame:
    """``day, source, updates, redelivered, late, longest_delay_seconds`` of every UTC day with deliveries."""
    once = updates.groupBy("update_id").agg(
        *[F.first(name).alias(name) for name in ("source", "updated_at", "received_at")], F.count("*").alias("copies"))
    delay = delay_micros()
    return once.groupBy(utc_day(F.col("received_at")).alias("day"), "source").agg(
        F.count("*").alias("updates"), F.sum(F.col("copies") - 1).alias("redelivered"),
        F.count_if(delay > max_delay_seconds * MICROS).alias("late"),
        F.max(F.floor(delay / F.lit(MICROS)).cast("bigint")).alias("longest_delay_seconds"))


def new_days(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Updates received on days that the stored figures lack."""
    return updates.join(stored.select("day").distinct(), utc_day(F.col("received_at")) == F.col("day"), "left_anti")


def delivery_report(daily: DataFrame) -> DataFrame:
    """``level, period_start, source`` and the figures of each day, month and year, from the daily figures."""
    levels = F.array(*[F.struct(F.lit(level).alias("level"), F.trunc("day", level).alias("period_start")) for level in ("month", "year")],
                     F.struct(F.lit("day").alias("level"), F.col("day").alias("period_start")))
    return daily.select("*", F.inline(levels)).groupBy("level", "period_start", "source").agg(
        *[F.sum(name).alias(name) for name in ("updates", "redelivered", "late")], F.max("longest_delay_seconds").alias("longest_delay_seconds"))


def checked_updates(updates: DataFrame, known: DataFrame) -> DataFrame:
    """Every update once, with the list of its ``reasons`` not to apply it; ``known`` holds distinct study ids.

    NULL stands for "unchanged" and is no fault.
    """
    ids = known.select(F.col("study_id").alias("known_id"))
    found = dedupe_updates(updates).join(ids, F.col("study_id") == F.col("known_id"), "left")
    checks = {
        "bad_op": ~F.col("op").isin("upsert", "delete"),
        "bad_id": ~F.col("study_id").rlike(r"^NCT[0-9]{8}\z"),
        "unknown_study": F.col("known_id").isNull(),
        "bad_completion": completion_format(F.col("completion")) == "invalid",
        "bad_enrollment": F.col("enrollment") < 0,
    }
    reasons = F.array_compact(F.array(*[F.when(failed, F.lit(reason)) for reason, failed in checks.items()]))
    return found.withColumn("reasons", reasons).drop("known_id")


# ---------------------------------------------------------------- reference SQL

FEED_DELIVERY_REPORT_SQL = """
WITH copies AS (
  SELECT update_id, any_value(source) AS source, any_value(updated_at) AS u, any_value(received_at) AS r, COUNT(*) AS n
  FROM record_updates GROUP BY update_id
),
levels AS (
  SELECT unnest(['day', 'month', 'year']) AS level, unnest([CAST(r AS DATE), CAST(date_trunc('month', r) AS DATE), CAST(date_trunc('year', r) AS DATE)])
         AS period_start, source, n, epoch_us(r) - epoch_us(u) AS delay FROM copies
)
SELECT level, period_start, source, COUNT(*) AS updates, CAST(SUM(n - 1) AS BIGINT) AS redelivered,
       COUNT(CASE WHEN delay > 86400000000 THEN 1 END) AS late, MAX(delay // 1000000) AS longest_delay_seconds
FROM levels GROUP BY ALL
"""
