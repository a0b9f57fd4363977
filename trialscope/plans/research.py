"""How research develops: who starts trials, on what, with which treatments, and when they end.

A start date is read like a completion date: ``yyyy-MM-dd``, or ``yyyy-MM`` as the
first day of the month.  Names and conditions are compared exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.dates import parse_partial_date
from trialscope.functions.text import split_conditions, split_exact
from trialscope.operators.latest import latest_per_key
from trialscope.operators.ranking import frequency


def _start_year() -> Column:
    return F.year(parse_partial_date(F.col("start_raw"))).cast("int").alias("year")


def sponsor_activity_by_year(trials: DataFrame) -> DataFrame:
    """Trials started per sponsor and year; trials without a valid start are left out."""
    return frequency(trials.select("sponsor", _start_year()).where(F.col("year").isNotNull()), "sponsor", "year")


def condition_trends(trials: DataFrame) -> DataFrame:
    """Trials per condition and start year, with the change from the year before.

    A condition's last year is followed by one with no trials, unless no trial
    at all starts that late.
    """
    started = trials.select("conditions", _start_year()).where(F.col("year").isNotNull())
    pieces = started.select("year", F.explode(F.array_distinct(split_conditions(F.col("conditions")))).alias("condition"))
    counts = frequency(pieces, "condition", "year")
    # Each count also stands in the next year, as what to compare with.
    both = counts.select("condition", F.inline(F.array(
        F.struct("year", "n", F.lit(0).cast("long").alias("before")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(0).cast("long").alias("n"), F.col("n").alias("before")))))
    latest = started.agg(F.max("year").alias("latest"))
    trend = both.groupBy("condition", "year").agg(F.sum("n").alias("n"), (F.sum("n") - F.sum("before")).alias("change"))
    return trend.join(F.broadcast(latest), F.col("year") <= F.col("latest")).select("condition", "year", "n", "change")


def trials_running_by_month(trials: DataFrame) -> DataFrame:
    """Trials started, completed and running in each month between the first start and the last completion.

    Trials without both dates, or completed before their start month, are left
    out.  After the first aggregate there is one row per month.
    """
    def month(day: Column) -> Column:
        return F.trunc(day, "month")

    dates = trials.select(month(parse_partial_date(F.col("start_raw"))).alias("start"),
                          month(F.col("completion_date")).alias("end")).where(F.col("end") >= F.col("start"))
    events = dates.select(F.inline(F.array(
        F.struct(F.col("start").alias("month_start"), F.lit(1).alias("started"), F.lit(0).alias("completed")),
        F.struct(F.col("end").alias("month_start"), F.lit(0).alias("started"), F.lit(1).alias("completed")))))
    counts = events.groupBy("month_start").agg(F.sum("started").alias("started"), F.sum("completed").alias("completed"))
    months = counts.agg(F.explode(F.sequence(F.min("month_start"), F.max("month_start"), F.expr("interval 1 month")))
                        .alias("month_start"))
    filled = months.join(counts, "month_start", "left").na.fill(0, ["started", "completed"])
    so_far = Window.orderBy("month_start")
    running = F.sum("started").over(so_far) - F.sum("completed").over(so_far) + F.col("completed")
    return filled.select("month_start", "started", "completed", running.alias("running")).orderBy("month_start")


def treatments_by_condition(trials: DataFrame) -> DataFrame:
    """Trials per condition and treatment listed together; an intervention is written ``KIND: name``."""
    def pieces(column: str) -> Column:
        return F.explode(F.filter(F.array_distinct(split_exact(F.col(column), "|")), lambda piece: piece != ""))

    pairs = (trials.select("interventions", pieces("conditions").alias("condition"))
             .select("condition", pieces("interventions").alias("piece")))
    counts, piece = frequency(pairs, "condition", "piece"), F.col("piece")
    colon = F.instr(piece, ": ")
    return counts.select("condition", F.when(colon > 0, F.left(piece, colon - 1)).alias("kind"),
                         F.when(colon > 0, F.substring(piece, colon + 2, F.length(piece))).otherwise(piece).alias("treatment"), "n")


def completion_slippage_by_sponsor(trials: DataFrame, legacy: DataFrame) -> DataFrame:
    """By how many months each sponsor's studies moved their completion between the exports.

    Each export counts with the latest row of a study; both rows need a date.
    """
    def months(df: DataFrame, name: str, *columns: str) -> DataFrame:
        ids = df.where(F.col("study_id") != "")
        rows = latest_per_key(ids, ["study_id"], ["file_name", "line_no"], ["completion_date", *columns])
        number = F.year("completion_date") * 12 + F.month("completion_date")
        return rows.select("study_id", number.cast("int").alias(name), *columns)

    shifts = months(trials, "now", "sponsor").join(months(legacy, "before"), "study_id").select(
        "sponsor", (F.col("now") - F.col("before")).alias("shift")).where(F.col("shift").isNotNull())
    return shifts.groupBy("sponsor").agg(
        F.count("*").alias("studies"), F.count_if(F.col("shift") > 0).alias("later"),
        F.count_if(F.col("shift") < 0).alias("earlier"), F.avg("shift").alias("mean_shift"), F.max("shift").alias("max_shift"))


def company_trials_and_penalties(trials: DataFrame, companies: DataFrame) -> DataFrame:
    """Per parent company, its penalties and the trials that it and its listed subsidiaries sponsor.

    Company rows that differ only in their place in the file are one penalty.
    Trials are counted per sponsor before they meet the list.
    """
    listed = companies.drop("file_name", "line_no").distinct().where(F.col("parent_company").isNotNull())
    amount = F.coalesce("penalty_amount", F.lit(0)) - F.coalesce("subtraction_from_penalty", F.lit(0))
    penalties = listed.groupBy("parent_company").agg(
        F.count("*").alias("penalties"), F.sum(amount).alias("penalty_total"), F.max("penalty_year").alias("last_penalty_year"))
    names = listed.select("parent_company", F.explode(F.array_distinct(F.array("parent_company", "company"))).alias("sponsor"))
    counts = frequency(trials, "sponsor")
    own = F.col("sponsor") == F.col("parent_company")
    sponsored = names.distinct().join(counts, "sponsor").groupBy("parent_company").agg(
        F.sum(F.when(own, F.col("n"))).alias("own_trials"), F.sum(F.when(~own, F.col("n"))).alias("subsidiary_trials"))
    return penalties.join(sponsored, "parent_company", "left").na.fill(0, ["own_trials", "subsidiary_trials"]).select(
        "parent_company", "penalties", "penalty_total", "last_penalty_year", "own_trials", "subsidiary_trials")
