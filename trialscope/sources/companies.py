"""Loader for the quoted company penalty CSV.

Each raw line is parsed as one CSV record with Spark's own CSV parser
(``from_csv``): fields are separated by commas outside double quotes, and a
doubled quote inside a quoted field stands for one quote.  Blank fields are
NULL.  The distinct non-NULL ``parent_company`` values are the lookup used to
tell company sponsors from others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.text import digits_to_long

# Company-file columns by position.
COMPANY_FIELDS = (
    "company", "parent_company", "penalty_amount", "subtraction_from_penalty",
    "penalty_year", "penalty_date", "offense_group", "primary_offense", "agency",
    "civil_criminal", "facility_state", "hq_country_of_parent",
    "ownership_structure", "stock_ticker", "notes",
)
HEADER_FIRST_FIELD = "Company"
CSV_SCHEMA = ", ".join(f"`{name}` string" for name in COMPANY_FIELDS)
CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}


def company_records(lines: DataFrame) -> DataFrame:
    """Company lines split into their 15 raw text fields; header and empty lines kept."""
    return lines.select("file_name", "line_no", "line",
                        F.from_csv(F.col("line"), CSV_SCHEMA, CSV_OPTIONS).alias("r"))


def load_companies(lines: DataFrame) -> DataFrame:
    """Typed company table, one row per distinct ``(file_name, line_no)`` record."""
    recs = company_records(lines).where(
        (F.col("line") != "") & ~F.coalesce(F.col("r.company") == HEADER_FIRST_FIELD, F.lit(False)))
    def r(name):
        return F.col(f"r.{name}")

    typed = recs.select(
        "file_name", "line_no",
        r("company").alias("company"),
        r("parent_company").alias("parent_company"),
        digits_to_long(r("penalty_amount")).alias("penalty_amount"),
        digits_to_long(r("subtraction_from_penalty")).alias("subtraction_from_penalty"),
        digits_to_long(r("penalty_year")).try_cast("int").alias("penalty_year"),
        F.when(r("penalty_date").rlike(r"^[0-9]{8}\z"),
               F.try_to_date(r("penalty_date"), "yyyyMMdd")).alias("penalty_date"),
        *[r(name).alias(name) for name in COMPANY_FIELDS[6:]],
    )
    return typed.dropDuplicates(["file_name", "line_no"])


def parent_names(companies: DataFrame) -> DataFrame:
    """Distinct non-NULL parent company names: the company lookup."""
    return (companies.select("parent_company")
            .where(F.col("parent_company").isNotNull())
            .distinct())


# ---------------------------------------------------------------- reference SQL
# The typed company table written as plain SQL (DuckDB dialect) over ``company_lines``.

LOAD_COMPANY_FILE_SQL = r"""
WITH company_rows AS (SELECT DISTINCT file_name, line_no, line FROM company_lines),
fields AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: NULLIF(replace(regexp_replace(x, '^"(.*)"$', '\1', 's'), '""', '"'), '')) AS v
  FROM company_rows WHERE line <> ''
)
SELECT file_name, line_no, v[1] AS company, v[2] AS parent_company,
       CASE WHEN regexp_full_match(v[3], '[0-9]+') THEN TRY_CAST(v[3] AS BIGINT) END AS penalty_amount,
       CASE WHEN regexp_full_match(v[4], '[0-9]+') THEN TRY_CAST(v[4] AS BIGINT) END AS subtraction_from_penalty,
       CASE WHEN regexp_full_match(v[5], '[0-9]+') THEN TRY_CAST(v[5] AS INTEGER) END AS penalty_year,
       CASE WHEN regexp_full_match(v[6], '[0-9]{8}') THEN CAST(try_strptime(v[6], '%Y%m%d') AS DATE) END
         AS penalty_date,
       v[7] AS offense_group, v[8] AS primary_offense, v[9] AS agency, v[10] AS civil_criminal,
       v[11] AS facility_state, v[12] AS hq_country_of_parent, v[13] AS ownership_structure,
       v[14] AS stock_ticker, v[15] AS notes
FROM fields WHERE v[1] IS DISTINCT FROM 'Company'
"""
