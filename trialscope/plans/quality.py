"""Validation summaries and quarantine of raw export lines.

These jobs look at the raw lines before (or instead of) loading them, so a data
team can see what a delivery holds: headers, copies, short rows, bad ids and
how dates are written.  All checks are built-in column expressions evaluated in
one pass, followed by one partially aggregated ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.functions.dates import FULL_DATE, MONTH_ONLY, is_month_year
from trialscope.functions.text import clean_tab_piece, field
from trialscope.sources.companies import COMPANY_FIELDS, company_records
from trialscope.sources.legacy import LEGACY_WIDTH, legacy_parsed_lines
from trialscope.sources.registry import RECORD_WIDTH, parsed_lines, record_lines, typed_trial_columns

STUDY_ID_PATTERN = r"^NCT[0-9]{8}\z"


def _count_if(condition: Column) -> Column:
    return F.count_if(F.coalesce(condition, F.lit(False))).cast("bigint")


def valid_iso_date(text: Column) -> Column:
    return text.rlike(FULL_DATE) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()


def valid_month(text: Column) -> Column:
    return text.rlike(MONTH_ONLY) & F.try_to_date(text, "yyyy-MM").isNotNull()


def failed_checks(fields: Column) -> Column:
    """Array of the reasons a record line fails validation (empty when it passes)."""
    width = F.size(fields)
    first = clean_tab_piece(fields, 0)
    completion = clean_tab_piece(fields, RECORD_WIDTH - 1)
    reasons = [
        F.when(width < RECORD_WIDTH, F.lit("short_row")),
        F.when(width > RECORD_WIDTH, F.lit("extra_fields")),
        F.when(first == "", F.lit("blank_id")),
        F.when((first != "") & ~first.rlike(STUDY_ID_PATTERN), F.lit("bad_id")),
        F.when(completion.isNotNull() & (completion != "")
               & ~valid_iso_date(completion) & ~valid_month(completion), F.lit("bad_completion")),
    ]
    return F.filter(F.array(*reasons), lambda r: r.isNotNull())


def quarantine(lines: DataFrame) -> DataFrame:
    """One row per failing record line and failed check, with the raw line."""
    failing = record_lines(lines).select("file_name", "line_no", F.explode(failed_checks(F.col("fields"))).alias("reason"),
                                         "line")
    return failing.dropDuplicates(["file_name", "line_no", "reason"])


def clean_trials(lines: DataFrame) -> DataFrame:
    """Typed trials for exactly the record lines that pass every check.

    The checks run inside a generator, which Spark evaluates once per line; a
    filter would repeat them in every later expression.
    """
    passing = F.when(F.size(failed_checks(F.col("fields"))) == 0, F.array("fields"))
    records = record_lines(lines).select("file_name", "line_no", F.explode(passing).alias("fields"))
    return records.select("file_name", "line_no", *typed_trial_columns(F.col("fields"))).dropDuplicates(["file_name", "line_no"])


def validate_registry_export(lines: DataFrame) -> DataFrame:
    """Per-file validation summary of the raw current export.

    Each line is reduced to a few flags before copies are counted, so the
    shuffle that removes copies carries flags, not line text.
    """
    parsed = parsed_lines(lines)
    completion = clean_tab_piece(F.col("fields"), RECORD_WIDTH - 1)
    flags = parsed.select(
        "file_name", "line_no", F.col("first_field").alias("f0"),
        (F.col("first_field") == "Id").alias("is_header"), F.col("empty").alias("is_empty"),
        (F.size("fields") < RECORD_WIDTH).alias("short"),
        (completion == "").alias("blank_completion"),
        valid_month(completion).alias("month_only"),
        ((completion != "") & ~valid_iso_date(completion) & ~valid_month(completion)).alias("bad_completion"))
    per_line = flags.groupBy("file_name", "line_no").agg(
        *[F.first(c).alias(c) for c in flags.columns[2:]], F.count(F.lit(1)).alias("copies"))
    is_rec = ~F.col("is_header") & ~F.col("is_empty")
    return per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        _count_if(F.col("is_header")).alias("header_lines"),
        _count_if(F.col("is_empty")).alias("empty_lines"),
        _count_if(is_rec).alias("records"),
        _count_if(is_rec & F.col("short")).alias("short_rows"),
        _count_if(is_rec & (F.col("f0") == "")).alias("blank_ids"),
        F.count_distinct(F.when(is_rec & (F.col("f0") != ""), F.col("f0"))).cast("bigint").alias("distinct_ids"),
        _count_if(is_rec & F.col("blank_completion")).alias("blank_completions"),
        _count_if(is_rec & F.col("month_only")).alias("month_only_completions"),
        _count_if(is_rec & F.col("bad_completion")).alias("bad_completions"),
    )


def validate_legacy_export(lines: DataFrame) -> DataFrame:
    """Per-file validation summary of the older pipe-layout export."""
    parsed = legacy_parsed_lines(lines.dropDuplicates(["file_name", "line_no"]))
    f0 = field(F.col("fields"), 0)
    completion = field(F.col("fields"), 4)
    is_header = f0 == "Id"
    is_rec = ~is_header & (F.col("line") != "")
    width = F.size("fields")
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        _count_if(is_header).alias("header_lines"),
        _count_if(is_rec).alias("records"),
        _count_if(is_rec & (width < LEGACY_WIDTH)).alias("short_rows"),
        _count_if(is_rec & (width > LEGACY_WIDTH)).alias("extra_fields"),
        _count_if(is_rec & (f0 == "")).alias("blank_ids"),
        _count_if(is_rec & (completion == "")).alias("blank_completions"),
        _count_if(is_rec & (completion != "") & ~is_month_year(completion)).alias("bad_completions"),
    )


def validate_company_file(lines: DataFrame) -> DataFrame:
    """One-row quality summary of the company penalty list.

    Lines are first reduced to distinct full rows with their multiplicity; a
    second, small aggregate flags parent names that have case variants, and one
    final aggregate produces the summary.
    """
    recs = company_records(lines.dropDuplicates(["file_name", "line_no"]))
    is_header = F.coalesce(F.col("r.company") == "Company", F.lit(False))
    rows = recs.select(is_header.alias("is_header"), (F.col("line") != "").alias("non_empty"),
                       *[F.col(f"r.{c}").alias(c) for c in COMPANY_FIELDS])
    distinct_rows = rows.groupBy("is_header", "non_empty", *COMPANY_FIELDS).agg(
        F.count(F.lit(1)).alias("c"))
    is_row = ~F.col("is_header") & F.col("non_empty")
    variant_groups = (distinct_rows.where(is_row & F.col("parent_company").isNotNull())
                      .groupBy(F.upper("parent_company").alias("folded"))
                      .agg(F.count_distinct("parent_company").alias("spellings"))
                      .where(F.col("spellings") >= 2)
                      .select("folded", F.lit(True).alias("has_variant")))
    flagged = distinct_rows.join(variant_groups,
                                 F.upper(distinct_rows["parent_company"]) == variant_groups["folded"], "left")
    return flagged.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("is_header"), F.col("c"))), F.lit(0)).cast("bigint").alias("header_lines"),
        F.coalesce(F.sum(F.when(is_row, F.col("c"))), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(is_row & F.col("parent_company").isNull(), F.col("c"))), F.lit(0))
         .cast("bigint").alias("blank_parents"),
        F.count_distinct(F.when(is_row, F.col("parent_company"))).cast("bigint").alias("distinct_parents"),
        F.coalesce(F.sum(F.when(is_row, F.col("c") - 1)), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.count_distinct(F.when(is_row & F.col("has_variant"), F.col("parent_company")))
         .cast("bigint").alias("case_variant_parents"),
    )


# ---------------------------------------------------------------- reference SQL

CHECKED_LINES_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM registry_lines),
cleaned AS (SELECT file_name, line_no, line, trim(replace(line, '"', ''), ',') AS t FROM lines),
split AS (SELECT file_name, line_no, line, t, string_split(t, chr(9)) AS f FROM cleaned),
checks AS (
  SELECT *, f[14] AS c,
    (regexp_full_match(f[14], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[14], '%Y-%m-%d') IS NOT NULL) AS c_date,
    (regexp_full_match(f[14], '[0-9]{4}-[0-9]{2}') AND try_strptime(f[14] || '-01', '%Y-%m-%d') IS NOT NULL) AS c_month
  FROM split
)
"""

QUARANTINE_REGISTRY_ROWS_SQL = CHECKED_LINES_SQL + """
SELECT file_name, line_no, reason, line FROM (
  SELECT file_name, line_no, line, 'short_row' AS reason, len(f) < 14 AS bad FROM checks WHERE t <> '' AND f[1] <> 'Id'
  UNION ALL SELECT file_name, line_no, line, 'extra_fields', len(f) > 14 FROM checks WHERE t <> '' AND f[1] <> 'Id'
  UNION ALL SELECT file_name, line_no, line, 'blank_id', f[1] = '' FROM checks WHERE t <> '' AND f[1] <> 'Id'
  UNION ALL SELECT file_name, line_no, line, 'bad_id', f[1] <> '' AND NOT regexp_full_match(f[1], 'NCT[0-9]{8}')
            FROM checks WHERE t <> '' AND f[1] <> 'Id'
  UNION ALL SELECT file_name, line_no, line, 'bad_completion',
            c IS NOT NULL AND c <> '' AND NOT c_date AND NOT c_month
            FROM checks WHERE t <> '' AND f[1] <> 'Id'
) WHERE bad
"""

VALIDATE_REGISTRY_EXPORT_SQL = r"""
WITH copies AS (SELECT file_name, line_no, any_value(line) AS line, COUNT(*) AS k
                FROM registry_lines GROUP BY 1, 2),
cleaned AS (SELECT *, trim(replace(line, '"', ''), ',') AS t FROM copies),
split AS (SELECT *, string_split(t, chr(9)) AS f FROM cleaned),
flags AS (
  SELECT *, f[1] = 'Id' AS hdr, t = '' AS emp, f[1] <> 'Id' AND t <> '' AS rec, f[14] AS c,
    (regexp_full_match(f[14], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[14], '%Y-%m-%d') IS NOT NULL) AS c_date,
    (regexp_full_match(f[14], '[0-9]{4}-[0-9]{2}') AND try_strptime(f[14] || '-01', '%Y-%m-%d') IS NOT NULL) AS c_month
  FROM split
)
SELECT file_name, COUNT(*) AS lines, CAST(SUM(k) - COUNT(*) AS BIGINT) AS duplicate_rows,
  COUNT(CASE WHEN hdr THEN 1 END) AS header_lines, COUNT(CASE WHEN emp THEN 1 END) AS empty_lines, COUNT(CASE WHEN rec THEN 1 END) AS records,
  COUNT(CASE WHEN rec AND len(f) < 14 THEN 1 END) AS short_rows, COUNT(CASE WHEN rec AND f[1] = '' THEN 1 END) AS blank_ids,
  COUNT(DISTINCT CASE WHEN rec AND f[1] <> '' THEN f[1] END) AS distinct_ids,
  COUNT(CASE WHEN rec AND c = '' THEN 1 END) AS blank_completions,
  COUNT(CASE WHEN rec AND coalesce(c_month, false) THEN 1 END) AS month_only_completions,
  COUNT(CASE WHEN rec AND c <> '' AND NOT c_date AND NOT c_month THEN 1 END) AS bad_completions
FROM flags GROUP BY file_name
"""

VALIDATE_LEGACY_EXPORT_SQL = r"""
WITH llines AS (SELECT DISTINCT file_name, line_no, line FROM legacy_lines),
lsplit AS (SELECT *, regexp_split_to_array(line, '[|\t]') AS f FROM llines),
flags AS (SELECT *, f[1] = 'Id' AS hdr, f[1] <> 'Id' AND line <> '' AS rec, f[5] AS c FROM lsplit)
SELECT file_name, COUNT(*) AS lines, COUNT(CASE WHEN hdr THEN 1 END) AS header_lines, COUNT(CASE WHEN rec THEN 1 END) AS records,
  COUNT(CASE WHEN rec AND len(f) < 9 THEN 1 END) AS short_rows, COUNT(CASE WHEN rec AND len(f) > 9 THEN 1 END) AS extra_fields,
  COUNT(CASE WHEN rec AND f[1] = '' THEN 1 END) AS blank_ids, COUNT(CASE WHEN rec AND c = '' THEN 1 END) AS blank_completions,
  COUNT(CASE WHEN rec AND c <> '' AND NOT regexp_full_match(c, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}') THEN 1 END)
    AS bad_completions
FROM flags GROUP BY file_name
"""

COMPANY_VALUES_SQL = r"""
WITH company_rows AS (SELECT DISTINCT file_name, line_no, line FROM company_lines),
fields AS (
  SELECT file_name, line_no, line,
         list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: NULLIF(replace(regexp_replace(x, '^"(.*)"$', '\1', 's'), '""', '"'), '')) AS v
  FROM company_rows
)
"""

VALIDATE_COMPANY_FILE_SQL = COMPANY_VALUES_SQL + """,
flagged AS (SELECT *, line <> '' AND v[1] = 'Company' AS hdr, line <> '' AND v[1] IS DISTINCT FROM 'Company' AS is_row
            FROM fields),
row_values AS (SELECT v FROM flagged WHERE is_row),
variants AS (SELECT upper(p) AS u, COUNT(DISTINCT p) AS k
             FROM (SELECT v[2] AS p FROM row_values WHERE v[2] IS NOT NULL) GROUP BY 1)
SELECT COUNT(*) AS lines, COUNT(CASE WHEN hdr THEN 1 END) AS header_lines, COUNT(CASE WHEN is_row THEN 1 END) AS "rows",
       COUNT(CASE WHEN is_row AND v[2] IS NULL THEN 1 END) AS blank_parents,
       COUNT(DISTINCT CASE WHEN is_row THEN v[2] END) AS distinct_parents,
       COUNT(CASE WHEN is_row THEN 1 END) - (SELECT COUNT(*) FROM (SELECT DISTINCT v[1], v[2], v[3], v[4], v[5], v[6], v[7], v[8],
                                                  v[9], v[10], v[11], v[12], v[13], v[14], v[15] FROM row_values))
         AS repeated_rows,
       coalesce((SELECT SUM(k) FROM variants WHERE k >= 2), 0) AS case_variant_parents
FROM flagged
"""
