"""The five headline answers as one report table.

Rows are ``(question, rank, key, n)``: the number of distinct studies, study
types by frequency, the top conditions, the top non-company sponsors and the
completions per month of a year, each in its own order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.operators.indexing import row_index
from trialscope.plans import current
from trialscope.plans.current import TRIALS_SQL


def _ranked(question: str, result: DataFrame, key: str, order) -> DataFrame:
    """Attach a 1-based rank to a result of at most k (or twelve) rows."""
    window = Window.orderBy(*order)
    return result.select(F.lit(question).alias("question"),
                         F.row_number().over(window).cast("int").alias("rank"),
                         F.col(key).cast("string").alias("key"), F.col("n").cast("bigint").alias("n"))


def registry_report(trials: DataFrame, parents: DataFrame, year: int = 2023,
                    k_conditions: int = 5, k_sponsors: int = 10) -> DataFrame:
    """Union of the five answers, keyed by question and rank."""
    studies = current.distinct_studies(trials).select(
        F.lit("distinct_studies").alias("question"), F.lit(1).alias("rank"),
        F.lit(None).cast("string").alias("key"), F.col("n").cast("bigint").alias("n"))
    type_counts = current.frequency(trials, "study_type")
    types = row_index(type_counts, [F.desc("n"), F.asc_nulls_last("study_type")], "_i").select(
        F.lit("type_frequencies").alias("question"), (F.col("_i") + 1).cast("int").alias("rank"),
        F.col("study_type").alias("key"), F.col("n").cast("bigint").alias("n"))
    conditions = _ranked("top_conditions", current.top_conditions(trials, k_conditions), "condition",
                         [F.desc("n"), F.asc_nulls_last("condition")])
    sponsors = _ranked("top_non_pharma_sponsors", current.top_non_pharma_sponsors(trials, parents, k_sponsors),
                       "sponsor", [F.desc("n"), F.asc_nulls_last("sponsor")])
    months = _ranked("monthly_completions", current.monthly_completions(trials, year), "month",
                     [F.asc("month")])
    return studies.unionByName(types).unionByName(conditions).unionByName(sponsors).unionByName(months)


# ---------------------------------------------------------------- reference SQL

REGISTRY_REPORT_SQL = TRIALS_SQL + """,
tf AS (SELECT study_type, COUNT(*) AS n FROM trials GROUP BY 1),
tc AS (SELECT condition, COUNT(*) AS n FROM (SELECT unnest(string_split(conditions, '|')) AS condition
       FROM trials WHERE conditions IS NOT NULL) GROUP BY 1 ORDER BY n DESC, condition ASC NULLS LAST LIMIT 5),
sc AS (SELECT sponsor, COUNT(*) AS n FROM trials t
       WHERE NOT EXISTS (SELECT 1 FROM parents p WHERE p.parent_company = t.sponsor)
       GROUP BY 1 ORDER BY n DESC, sponsor ASC NULLS LAST LIMIT 10),
mc AS (SELECT month(completion_date) AS month, COUNT(*) AS n FROM trials
       WHERE year(completion_date) = 2023 GROUP BY 1)
SELECT 'distinct_studies' AS question, 1 AS rank, CAST(NULL AS VARCHAR) AS key,
       (SELECT COUNT(DISTINCT study_id) FROM trials) AS n
UNION ALL
SELECT 'type_frequencies', CAST(row_number() OVER (ORDER BY n DESC, study_type ASC NULLS LAST) AS INTEGER),
       study_type, n FROM tf
UNION ALL
SELECT 'top_conditions', CAST(row_number() OVER (ORDER BY n DESC, condition ASC NULLS LAST) AS INTEGER),
       condition, n FROM tc
UNION ALL
SELECT 'top_non_pharma_sponsors', CAST(row_number() OVER (ORDER BY n DESC, sponsor ASC NULLS LAST) AS INTEGER),
       sponsor, n FROM sc
UNION ALL
SELECT 'monthly_completions', CAST(row_number() OVER (ORDER BY month) AS INTEGER), CAST(month AS VARCHAR), n
FROM mc
"""
