"""Analyses of the older pipe-layout export.

The older export keeps condition lists unsplit and writes dates as ``MMM yyyy``;
these analyses mirror the current-export questions on that layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.operators.lookup import exclude_exact
from trialscope.plans.current import COMPANY_PARENTS_SQL
from trialscope.operators.ranking import frequency, rank_order, top_k


def legacy_top_types(legacy: DataFrame, k: int = 4) -> DataFrame:
    """The k most frequent study types."""
    return top_k(frequency(legacy, "study_type"), k, ["study_type"])


def legacy_top_conditions(legacy: DataFrame, k: int = 6) -> DataFrame:
    """The k most frequent whole condition strings (lists left unsplit)."""
    return top_k(frequency(legacy, "conditions"), k, ["conditions"])


def legacy_top_non_pharma_sponsors(legacy: DataFrame, parents: DataFrame, k: int = 10,
                                   exclude: Sequence[str] = ("Pharmaceuticals",)) -> DataFrame:
    """Top k sponsors equal to no parent name and containing none of ``exclude``.

    The exclusion strings are a short literal list, so they are tested as one
    predicate on the per-sponsor counts; NULL sponsors stay a group.
    """
    counts = exclude_exact(frequency(legacy, "sponsor"), "sponsor", parents, "parent_company")
    for text in exclude:
        counts = counts.where(F.col("sponsor").isNull() | ~F.col("sponsor").contains(text))
    return top_k(counts, k, ["sponsor"])


def legacy_completions_by_date_text(legacy: DataFrame, year: int = 2023) -> DataFrame:
    """Rows per whole completion text whose characters 5 to 8 are the year."""
    kept = legacy.where(F.substring("completion_raw", 5, 4) == f"{year:04d}")
    return frequency(kept, "completion_raw").orderBy(*rank_order(["completion_raw"]))


def legacy_monthly_completions(legacy: DataFrame, year: int = 2023) -> DataFrame:
    """Rows per month of a year, from parsed ``MMM yyyy`` completion dates."""
    kept = legacy.where(F.year("completion_date") == year)
    return frequency(kept, F.month("completion_date").cast("int").alias("month")).orderBy("month")


# ---------------------------------------------------------------- reference SQL

LEGACY_SQL = r"""
WITH llines AS (SELECT DISTINCT file_name, line_no, line FROM legacy_lines),
lsplit AS (SELECT file_name, line_no, line, regexp_split_to_array(line, '[|\t]') AS f FROM llines),
legacy AS (
  SELECT file_name, line_no, f[1] AS study_id, f[2] AS sponsor, f[3] AS status,
         f[4] AS start_raw, f[5] AS completion_raw, f[6] AS study_type,
         f[7] AS submission_raw, f[8] AS conditions, f[9] AS interventions,
         CASE WHEN regexp_full_match(f[5], '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}')
              THEN CAST(strptime(f[5], '%b %Y') AS DATE) END AS completion_date
  FROM lsplit WHERE line <> '' AND f[1] <> 'Id'
)
"""

LOAD_LEGACY_EXPORT_SQL = LEGACY_SQL + "SELECT * FROM legacy"

LEGACY_TOP_TYPES_SQL = LEGACY_SQL + """
SELECT study_type, COUNT(*) AS n FROM legacy GROUP BY 1
ORDER BY n DESC, study_type ASC NULLS LAST LIMIT 4
"""

LEGACY_TOP_CONDITIONS_SQL = LEGACY_SQL + """
SELECT conditions, COUNT(*) AS n FROM legacy GROUP BY 1
ORDER BY n DESC, conditions ASC NULLS LAST LIMIT 6
"""

LEGACY_COMPLETIONS_BY_DATE_TEXT_SQL = LEGACY_SQL + """
SELECT completion_raw, COUNT(*) AS n FROM legacy
WHERE substring(completion_raw, 5, 4) = '2023'
GROUP BY 1 ORDER BY n DESC, completion_raw
"""

LEGACY_MONTHLY_COMPLETIONS_SQL = LEGACY_SQL + """
SELECT CAST(month(completion_date) AS INTEGER) AS month, COUNT(*) AS n FROM legacy
WHERE year(completion_date) = 2023 GROUP BY 1 ORDER BY 1
"""

LEGACY_TOP_NON_PHARMA_SPONSORS_SQL = LEGACY_SQL.replace("WITH llines", COMPANY_PARENTS_SQL + ",\nllines") + """
SELECT sponsor, COUNT(*) AS n FROM legacy l
WHERE NOT EXISTS (SELECT 1 FROM parents p WHERE p.parent_company = l.sponsor)
  AND (sponsor IS NULL OR NOT contains(sponsor, 'Pharmaceuticals'))
GROUP BY 1 ORDER BY n DESC, sponsor ASC NULLS LAST LIMIT 10
"""
