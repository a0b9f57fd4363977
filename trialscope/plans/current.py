"""Analyses of the current export's trials table.

Every function takes the typed trials DataFrame (see
``trialscope.sources.registry.load_trials``) and returns a lazy result.
Frequencies count trial rows; values are compared exactly, '' is a value and
NULL a group of its own.  Rankings order by count descending, then key
ascending in code-point order with NULL last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.functions.dates import completion_format, parse_partial_date
from trialscope.functions.text import split_conditions
from trialscope.operators.lookup import containing_pairs, exclude_containing, exclude_exact, keep_exact
from trialscope.operators.ranking import frequency, rank_order, top_k, top_k_per_group


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_studies(trials: DataFrame) -> DataFrame:
    """Number of distinct non-NULL study ids ('' counts as one value)."""
    return trials.agg(F.count_distinct("study_id").alias("n"))


def registry_row_count(trials: DataFrame) -> DataFrame:
    """Number of trial rows, repeated ids included."""
    return count_rows(trials)


def distinct_id_title_pairs(trials: DataFrame) -> DataFrame:
    """Number of distinct (study_id, title) pairs; NULL equals NULL."""
    return count_rows(trials.select("study_id", "title").distinct())


def type_frequencies(trials: DataFrame) -> DataFrame:
    """Trial rows per study type, most frequent first."""
    return frequency(trials, "study_type").orderBy(*rank_order(["study_type"]))


def study_conditions(trials: DataFrame) -> DataFrame:
    """One row per trial and condition piece (split at '|', kept as written).

    A trial with NULL conditions gives one row with NULL position and condition.
    """
    return trials.select(
        "file_name", "line_no",
        F.posexplode_outer(split_conditions(F.col("conditions"))).alias("position", "condition"),
        "study_id", "study_type", "sponsor", "completion_date",
    ).select("file_name", "line_no", "position", "study_id", "study_type",
             "condition", "sponsor", "completion_date")


def type_frequencies_by_condition(conditions_table: DataFrame) -> DataFrame:
    """Study-condition rows per study type (a trial counts once per condition)."""
    return frequency(conditions_table, "study_type")


def condition_pieces(trials: DataFrame, *keep: str) -> DataFrame:
    """Condition pieces of every trial; NULL conditions give none."""
    return trials.select(*keep, F.explode(split_conditions(F.col("conditions"))).alias("condition"))


def top_conditions(trials: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent single conditions."""
    return top_k(frequency(condition_pieces(trials), "condition"), k, ["condition"])


def sponsor_counts(trials: DataFrame) -> DataFrame:
    """Trial rows per sponsor: the pre-aggregate every sponsor ranking starts from.

    Aggregating before matching against the company list means a sponsor that
    holds a large share of all trials reaches the join as a single row.
    """
    return frequency(trials, "sponsor")


def top_non_pharma_sponsors(trials: DataFrame, parents: DataFrame, k: int = 10) -> DataFrame:
    """Top k sponsors that equal no parent company name (exact match)."""
    kept = exclude_exact(sponsor_counts(trials), "sponsor", parents, "parent_company")
    return top_k(kept, k, ["sponsor"])


def top_non_pharma_sponsors_contains(trials: DataFrame, parents: DataFrame, k: int = 10) -> DataFrame:
    """As ``top_non_pharma_sponsors``, also dropping sponsors containing a parent name."""
    kept = exclude_exact(sponsor_counts(trials), "sponsor", parents, "parent_company")
    kept = exclude_containing(kept, "sponsor", parents, "parent_company")
    return top_k(kept, k, ["sponsor"])


def top_pharma_sponsors(trials: DataFrame, parents: DataFrame, k: int = 10) -> DataFrame:
    """Top k sponsors that equal a parent company name exactly."""
    kept = keep_exact(sponsor_counts(trials), "sponsor", parents, "parent_company")
    return top_k(kept, k, ["sponsor"])


def pharma_share(trials: DataFrame, parents: DataFrame) -> DataFrame:
    """Share of trials sponsored by a listed parent company versus all others."""
    counts = sponsor_counts(trials)
    lookup = (parents.select(F.col("parent_company").alias("_name"))
              .where(F.col("_name").isNotNull()).distinct()
              .withColumn("_listed", F.lit(True)))
    flagged = counts.join(lookup, counts["sponsor"] == lookup["_name"], "left")
    classes = (flagged.groupBy(F.when(F.col("_listed"), F.lit("company"))
                               .otherwise(F.lit("other")).alias("sponsor_class"))
               .agg(F.sum("n").cast("bigint").alias("n")))
    total = F.sum("n").over(Window.partitionBy())
    return classes.select("sponsor_class", "n", (F.col("n") / total).cast("double").alias("share"))


def completions_in_year(trials: DataFrame, year: int) -> DataFrame:
    return trials.where(F.year("completion_date") == year)


def monthly_completions(trials: DataFrame, year: int = 2023) -> DataFrame:
    """Trial rows per month number of a year, months in calendar order."""
    counts = frequency(completions_in_year(trials, year),
                       F.month("completion_date").cast("int").alias("month"))
    return counts.orderBy("month")


def daily_completions(trials: DataFrame, year: int = 2023) -> DataFrame:
    """Trial rows per completion date within a year."""
    return frequency(completions_in_year(trials, year), F.col("completion_date").alias("day"))


def monthly_from_daily(daily: DataFrame) -> DataFrame:
    """Roll daily counts up into months by summing them (same answer as counting per month)."""
    return (daily.groupBy(F.month("day").cast("int").alias("month"))
            .agg(F.sum("n").cast("bigint").alias("n")).orderBy("month"))


def monthly_completions_ranked(trials: DataFrame, year: int = 2023) -> DataFrame:
    """Rows per 7-character year-month text key, busiest first; dates not validated."""
    kept = trials.where(F.col("completion_raw").startswith(f"{year:04d}"))
    counts = frequency(kept, F.substring("completion_raw", 1, 7).alias("year_month"))
    return counts.orderBy(*rank_order(["year_month"]))


def monthly_completions_labelled(trials: DataFrame, year: int = 2023) -> DataFrame:
    """Rows per unpadded 'yyyy-M' label of a year, quietest month first."""
    label = F.concat(F.year("completion_date").cast("string"), F.lit("-"),
                     F.month("completion_date").cast("string"))
    counts = frequency(completions_in_year(trials, year), label.alias("label"))
    return counts.orderBy(F.asc("n"), F.asc("label"))


def monthly_completions_series(spark: SparkSession, trials: DataFrame, year: int = 2023) -> DataFrame:
    """Twelve rows, months 1 to 12, with 0 for months without completions."""
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    counts = monthly_completions(trials, year)
    return (months.join(F.broadcast(counts), "month", "left")
            .select("month", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
            .orderBy("month"))


def yearly_completions(trials: DataFrame) -> DataFrame:
    """Trial rows per completion year, years ascending."""
    dated = trials.where(F.col("completion_date").isNotNull())
    return frequency(dated, F.year("completion_date").cast("int").alias("year")).orderBy("year")


def monthly_completions_all_years(trials: DataFrame) -> DataFrame:
    """Trial rows per completion (year, month)."""
    dated = trials.where(F.col("completion_date").isNotNull())
    return frequency(dated, F.year("completion_date").cast("int").alias("year"),
                     F.month("completion_date").cast("int").alias("month")).orderBy("year", "month")


def monthly_completions_by_type(trials: DataFrame, year: int = 2023) -> DataFrame:
    """Completions per (study_type, month) within a year."""
    counts = frequency(completions_in_year(trials, year), "study_type",
                       F.month("completion_date").cast("int").alias("month"))
    return counts.orderBy(F.asc_nulls_last("study_type"), "month")


def conditions_by_type_top(trials: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent conditions within each study type."""
    counts = frequency(condition_pieces(trials, "study_type"), "study_type", "condition")
    ranked = top_k_per_group(counts, ["study_type"], ["condition"], k)
    return ranked.select("study_type", F.col("rank").cast("int"), "condition", "n")


def top_conditions_per_year(trials: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent conditions among trials completing in each year."""
    dated = trials.where(F.col("completion_date").isNotNull()).withColumn(
        "year", F.year("completion_date").cast("int"))
    counts = frequency(condition_pieces(dated, "year"), "year", "condition")
    ranked = top_k_per_group(counts, ["year"], ["condition"], k)
    return ranked.select("year", F.col("rank").cast("int"), "condition", "n")


def sponsor_type_matrix(trials: DataFrame) -> DataFrame:
    """Trial rows per (sponsor, study_type) pair that occurs."""
    return frequency(trials, "sponsor", "study_type")


def distinct_condition_set(trials: DataFrame) -> DataFrame:
    """Per trial, its distinct non-blank condition pieces sorted in code-point order."""
    pieces = F.filter(split_conditions(F.col("conditions")), lambda x: x != "")
    return trials.select(F.array_sort(F.array_distinct(pieces)).alias("conds"))


def condition_pairs_top(trials: DataFrame, k: int = 20) -> DataFrame:
    """The k pairs of different conditions listed together on most trials.

    Pairs are formed inside each trial's own (bounded) condition list, never
    across trials, and counted with a partially aggregated ``groupBy``.
    """
    pairs = F.expr(
        "flatten(transform(conds, (a, i) -> "
        "transform(slice(conds, i + 2, size(conds)), b -> named_struct('a', a, 'b', b))))")
    exploded = (distinct_condition_set(trials)
                .where(F.size("conds") >= 2)
                .select(F.explode(pairs).alias("p"))
                .select(F.col("p.a").alias("condition_a"), F.col("p.b").alias("condition_b")))
    counts = frequency(exploded, "condition_a", "condition_b")
    return counts.orderBy(F.desc("n"), "condition_a", "condition_b").limit(k)


def conditions_per_study_histogram(trials: DataFrame) -> DataFrame:
    """Trial rows per number of non-blank condition pieces (repeats count)."""
    pieces = F.filter(split_conditions(F.col("conditions")), lambda x: x != "")
    count = F.when(F.col("conditions").isNull(), 0).otherwise(F.size(pieces)).cast("int")
    return frequency(trials, count.alias("conditions_count")).orderBy("conditions_count")


def duplicate_study_ids(trials: DataFrame) -> DataFrame:
    """Study ids on two or more trial rows, with their first and last place."""
    place = F.struct("file_name", "line_no")
    ids = trials.where(F.col("study_id").isNotNull() & (F.col("study_id") != ""))
    grouped = ids.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(place).alias("first"), F.max(place).alias("last"))
    return grouped.where(F.col("n") >= 2).select(
        "study_id", "n",
        F.col("first.file_name").alias("first_file"), F.col("first.line_no").alias("first_line"),
        F.col("last.file_name").alias("last_file"), F.col("last.line_no").alias("last_line"))


def fold_name(name):
    """Unicode lower case, runs of white space (no-break space included) as one space, trimmed."""
    spaced = F.regexp_replace(F.lower(name), r"(?U)\s+", " ")
    return F.btrim(spaced, F.lit(" "))


def sponsor_name_variants(trials: DataFrame) -> DataFrame:
    """Sponsor spellings that differ only in case or white space, grouped for review.

    Sponsors are counted first, so each group collects its distinct spellings
    (a handful), never its trial rows.
    """
    counts = sponsor_counts(trials.where(F.col("sponsor").isNotNull()))
    groups = counts.groupBy(fold_name(F.col("sponsor")).alias("folded")).agg(
        F.count(F.lit(1)).cast("int").alias("spellings"),
        F.array_sort(F.collect_list("sponsor")).alias("spelling_list"),
        F.sum("n").cast("bigint").alias("n"))
    return groups.where(F.col("spellings") >= 2)


def distinct_sponsors(trials: DataFrame) -> DataFrame:
    """Distinct sponsor values, compared exactly; NULL gives one row if present."""
    return trials.select("sponsor").distinct()


def field_value_frequencies(trials: DataFrame) -> DataFrame:
    """Counts per value of the coded fields status, study_type, funder_type and design."""
    profile = trials.selectExpr(
        "stack(4, 'status', status, 'study_type', study_type, "
        "'funder_type', funder_type, 'design', design) as (field, value)")
    return frequency(profile, "field", "value")


def completion_format_report(trials: DataFrame) -> DataFrame:
    """Trial rows per completion format: missing, blank, date, month or invalid."""
    return frequency(trials, completion_format(F.col("completion_raw")).alias("format"))


def sponsor_funder_profile(trials: DataFrame, parents: DataFrame) -> DataFrame:
    """Per sponsor: trials, trials by funder class, and whether it is a listed company.

    Lets a reviewer see sponsors that call themselves industry-funded but are
    not on the company list, and listed companies that report other funding.
    """
    industry = F.coalesce(F.col("funder_type") == "INDUSTRY", F.lit(False))
    per_sponsor = trials.where(F.col("sponsor").isNotNull()).groupBy("sponsor").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(industry).cast("bigint").alias("industry_n"),
        F.count_if(F.col("funder_type").isNull() | (F.col("funder_type") == "")).cast("bigint")
         .alias("unknown_funder_n"))
    listed = (parents.select(F.col("parent_company").alias("_p")).where(F.col("_p").isNotNull()).distinct()
              .withColumn("_listed", F.lit(True)))
    joined = per_sponsor.join(listed, per_sponsor["sponsor"] == listed["_p"], "left")
    return joined.select("sponsor", "n", "industry_n", "unknown_funder_n",
                         F.coalesce("_listed", F.lit(False)).alias("listed_company"))


def enrollment_by_type(trials: DataFrame) -> DataFrame:
    """Enrollment per study type: trials, trials with a number, total, mean and largest."""
    return trials.groupBy("study_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("enrollment").alias("with_enrollment"),
        F.sum("enrollment").cast("bigint").alias("total_enrollment"),
        F.avg("enrollment").cast("double").alias("mean_enrollment"),
        F.max("enrollment").alias("max_enrollment"))


def completion_delay_by_status(trials: DataFrame) -> DataFrame:
    """Per status: trials, trials with both dates, and calendar months from start to completion.

    Start and completion are read the same way (``yyyy-MM-dd``, or ``yyyy-MM``
    as day 1).  ``completion_before_start`` counts schedules that cannot be
    right and are worth a look.
    """
    start = parse_partial_date(F.col("start_raw"))
    end = F.col("completion_date")
    months = (F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))
    dated = trials.select("status", months.alias("months"))
    return dated.groupBy("status").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("months").alias("dated"),
        F.avg("months").cast("double").alias("mean_months"),
        F.min("months").cast("int").alias("min_months"),
        F.max("months").cast("int").alias("max_months"),
        F.count_if(F.col("months") < 0).cast("bigint").alias("completion_before_start"))


# ---------------------------------------------------------------- reference SQL
#
# The same questions written as plain SQL (DuckDB dialect) over the raw
# ``registry_lines`` and ``company_lines`` tables.  They state the expected
# answers independently of the DataFrame code and are compared with it in the
# test suite.

COMPANY_CTES = r"""
company_rows AS (
  SELECT DISTINCT file_name, line_no, line FROM company_lines
),
company_fields AS (
  SELECT file_name, line_no,
         regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM company_rows WHERE line <> ''
),
parents AS (
  SELECT DISTINCT NULLIF(replace(regexp_replace(raw[2], '^"(.*)"$', '\1', 's'), '""', '"'), '')
         AS parent_company
  FROM company_fields
  WHERE replace(regexp_replace(raw[1], '^"(.*)"$', '\1', 's'), '""', '"') IS DISTINCT FROM 'Company'
)
"""

COMPANY_PARENTS_SQL = "WITH " + COMPANY_CTES

TRIALS_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM registry_lines),
cleaned AS (SELECT file_name, line_no, trim(replace(line, '"', ''), ',') AS t FROM lines),
split AS (SELECT file_name, line_no, t, string_split(t, chr(9)) AS f FROM cleaned),
trials AS (
  SELECT file_name, line_no,
         f[1] AS study_id, f[2] AS title, f[3] AS acronym, f[4] AS status,
         f[5] AS conditions, f[6] AS interventions, f[7] AS sponsor,
         f[8] AS collaborators,
         CASE WHEN regexp_full_match(f[9], '[0-9]+') THEN TRY_CAST(f[9] AS BIGINT) END AS enrollment,
         f[10] AS funder_type, f[11] AS study_type, f[12] AS design,
         f[13] AS start_raw, f[14] AS completion_raw,
         CASE WHEN regexp_full_match(f[14], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(f[14], '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(f[14], '[0-9]{4}-[0-9]{2}')
                THEN CAST(try_strptime(f[14] || '-01', '%Y-%m-%d') AS DATE)
         END AS completion_date
  FROM split
  WHERE t <> '' AND f[1] <> 'Id'
)
""" + ",\n" + COMPANY_CTES

LOAD_REGISTRY_EXPORT_SQL = TRIALS_SQL + "SELECT * FROM trials"

STUDY_CONDITIONS_TABLE_SQL = TRIALS_SQL + """
SELECT file_name, line_no, CAST(pos - 1 AS INTEGER) AS position, study_id, study_type,
       condition, sponsor, completion_date
FROM (SELECT *, unnest(string_split(conditions, '|')) AS condition,
             unnest(range(1, len(string_split(conditions, '|')) + 1)) AS pos
      FROM trials WHERE conditions IS NOT NULL)
UNION ALL
SELECT file_name, line_no, CAST(NULL AS INTEGER), study_id, study_type, NULL, sponsor, completion_date
FROM trials WHERE conditions IS NULL
"""

DISTINCT_STUDIES_SQL = TRIALS_SQL + "SELECT COUNT(DISTINCT study_id) AS n FROM trials"

REGISTRY_ROW_COUNT_SQL = TRIALS_SQL + "SELECT COUNT(*) AS n FROM trials"

DISTINCT_ID_TITLE_PAIRS_SQL = TRIALS_SQL + (
    "SELECT COUNT(*) AS n FROM (SELECT DISTINCT study_id, title FROM trials)")

TYPE_FREQUENCIES_SQL = TRIALS_SQL + """
SELECT study_type, COUNT(*) AS n FROM trials GROUP BY study_type
ORDER BY n DESC, study_type ASC NULLS LAST
"""

CONDITION_ROWS_SQL = TRIALS_SQL + """,
conds AS (
  SELECT study_type, unnest(CASE WHEN conditions IS NULL THEN [NULL]
                                 ELSE string_split(conditions, '|') END) AS condition
  FROM trials
)
"""

TYPE_FREQUENCIES_BY_CONDITION_SQL = CONDITION_ROWS_SQL + (
    "SELECT study_type, COUNT(*) AS n FROM conds GROUP BY study_type")

TOP_CONDITIONS_SQL = TRIALS_SQL + """,
pieces AS (SELECT unnest(string_split(conditions, '|')) AS condition FROM trials
           WHERE conditions IS NOT NULL)
SELECT condition, COUNT(*) AS n FROM pieces GROUP BY condition
ORDER BY n DESC, condition ASC NULLS LAST LIMIT 5
"""

SPONSOR_COUNTS_SQL = TRIALS_SQL + """,
sponsor_counts AS (SELECT sponsor, COUNT(*) AS n FROM trials GROUP BY sponsor)
"""

TOP_NON_PHARMA_SPONSORS_SQL = SPONSOR_COUNTS_SQL + """
SELECT sponsor, n FROM sponsor_counts s
WHERE NOT EXISTS (SELECT 1 FROM parents p WHERE p.parent_company = s.sponsor)
ORDER BY n DESC, sponsor ASC NULLS LAST LIMIT 10
"""

TOP_NON_PHARMA_SPONSORS_CONTAINS_SQL = SPONSOR_COUNTS_SQL + """
SELECT sponsor, n FROM sponsor_counts s
WHERE NOT EXISTS (SELECT 1 FROM parents p WHERE p.parent_company = s.sponsor)
  AND NOT EXISTS (SELECT 1 FROM parents p WHERE p.parent_company <> ''
                  AND contains(s.sponsor, p.parent_company))
ORDER BY n DESC, sponsor ASC NULLS LAST LIMIT 10
"""

TOP_PHARMA_SPONSORS_SQL = SPONSOR_COUNTS_SQL + """
SELECT sponsor, n FROM sponsor_counts s
WHERE EXISTS (SELECT 1 FROM parents p WHERE p.parent_company = s.sponsor)
ORDER BY n DESC, sponsor ASC NULLS LAST LIMIT 10
"""

PHARMA_SHARE_SQL = TRIALS_SQL + """,
classed AS (
  SELECT CASE WHEN EXISTS (SELECT 1 FROM parents p WHERE p.parent_company = t.sponsor)
              THEN 'company' ELSE 'other' END AS sponsor_class
  FROM trials t
)
SELECT sponsor_class, COUNT(*) AS n,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share
FROM classed GROUP BY sponsor_class
"""

MONTHLY_COMPLETIONS_SQL = TRIALS_SQL + """
SELECT CAST(month(completion_date) AS INTEGER) AS month, COUNT(*) AS n
FROM trials WHERE year(completion_date) = 2023 GROUP BY 1 ORDER BY 1
"""

MONTHLY_COMPLETIONS_RANKED_SQL = TRIALS_SQL + """
SELECT left(completion_raw, 7) AS year_month, COUNT(*) AS n
FROM trials WHERE starts_with(completion_raw, '2023')
GROUP BY 1 ORDER BY n DESC, year_month
"""

MONTHLY_COMPLETIONS_LABELLED_SQL = TRIALS_SQL + """
SELECT CAST(year(completion_date) AS VARCHAR) || '-' || CAST(month(completion_date) AS VARCHAR)
       AS label, COUNT(*) AS n
FROM trials WHERE year(completion_date) = 2023 GROUP BY 1 ORDER BY n, label
"""

MONTHLY_COMPLETIONS_SERIES_SQL = TRIALS_SQL + """,
months AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13))
SELECT m.month, CAST(COUNT(t.completion_date) AS BIGINT) AS n
FROM months m LEFT JOIN trials t
  ON year(t.completion_date) = 2023 AND month(t.completion_date) = m.month
GROUP BY m.month ORDER BY m.month
"""

YEARLY_COMPLETIONS_SQL = TRIALS_SQL + """
SELECT CAST(year(completion_date) AS INTEGER) AS year, COUNT(*) AS n
FROM trials WHERE completion_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

MONTHLY_COMPLETIONS_ALL_YEARS_SQL = TRIALS_SQL + """
SELECT CAST(year(completion_date) AS INTEGER) AS year,
       CAST(month(completion_date) AS INTEGER) AS month, COUNT(*) AS n
FROM trials WHERE completion_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_COMPLETIONS_BY_TYPE_SQL = TRIALS_SQL + """
SELECT study_type, CAST(month(completion_date) AS INTEGER) AS month, COUNT(*) AS n
FROM trials WHERE year(completion_date) = 2023 GROUP BY 1, 2
"""

CONDITIONS_BY_TYPE_TOP_SQL = TRIALS_SQL + """,
pieces AS (SELECT study_type, unnest(string_split(conditions, '|')) AS condition
           FROM trials WHERE conditions IS NOT NULL),
counts AS (SELECT study_type, condition, COUNT(*) AS n FROM pieces GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY study_type
                   ORDER BY n DESC, condition ASC NULLS LAST) AS INTEGER) AS rank FROM counts)
SELECT study_type, rank, condition, n FROM ranked WHERE rank <= 5
"""

TOP_CONDITIONS_PER_YEAR_SQL = TRIALS_SQL + """,
pieces AS (SELECT CAST(year(completion_date) AS INTEGER) AS year,
                  unnest(string_split(conditions, '|')) AS condition
           FROM trials WHERE conditions IS NOT NULL AND completion_date IS NOT NULL),
counts AS (SELECT year, condition, COUNT(*) AS n FROM pieces GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY year
                   ORDER BY n DESC, condition ASC NULLS LAST) AS INTEGER) AS rank FROM counts)
SELECT year, rank, condition, n FROM ranked WHERE rank <= 5
"""

SPONSOR_TYPE_MATRIX_SQL = TRIALS_SQL + (
    "SELECT sponsor, study_type, COUNT(*) AS n FROM trials GROUP BY 1, 2")

CONDITION_PAIRS_TOP_SQL = TRIALS_SQL + """,
pieces AS (SELECT DISTINCT file_name, line_no, unnest(string_split(conditions, '|')) AS c
           FROM trials WHERE conditions IS NOT NULL),
kept AS (SELECT * FROM pieces WHERE c <> '')
SELECT a.c AS condition_a, b.c AS condition_b, COUNT(*) AS n
FROM kept a JOIN kept b ON a.file_name = b.file_name AND a.line_no = b.line_no AND a.c < b.c
GROUP BY 1, 2 ORDER BY n DESC, condition_a, condition_b LIMIT 20
"""

CONDITIONS_PER_STUDY_HISTOGRAM_SQL = TRIALS_SQL + """
SELECT CAST(coalesce(len(list_filter(string_split(conditions, '|'), lambda x: x <> '')), 0) AS INTEGER)
       AS conditions_count, COUNT(*) AS n
FROM trials GROUP BY 1 ORDER BY 1
"""

DUPLICATE_STUDY_IDS_SQL = TRIALS_SQL + """
SELECT study_id, COUNT(*) AS n,
       arg_min(file_name, (file_name, line_no)) AS first_file,
       arg_min(line_no, (file_name, line_no)) AS first_line,
       arg_max(file_name, (file_name, line_no)) AS last_file,
       arg_max(line_no, (file_name, line_no)) AS last_line
FROM trials WHERE study_id IS NOT NULL AND study_id <> ''
GROUP BY study_id HAVING COUNT(*) >= 2
"""

DISTINCT_SPONSORS_SQL = TRIALS_SQL + "SELECT DISTINCT sponsor FROM trials"

DISTINCT_PARENT_COMPANIES_SQL = TRIALS_SQL + (
    "SELECT parent_company FROM parents WHERE parent_company IS NOT NULL")

FIELD_VALUE_FREQUENCIES_SQL = TRIALS_SQL + """
SELECT field, value, COUNT(*) AS n FROM (
  SELECT 'status' AS field, status AS value FROM trials
  UNION ALL SELECT 'study_type', study_type FROM trials
  UNION ALL SELECT 'funder_type', funder_type FROM trials
  UNION ALL SELECT 'design', design FROM trials
) GROUP BY 1, 2
"""

COMPLETION_FORMAT_REPORT_SQL = TRIALS_SQL + """
SELECT CASE
         WHEN completion_raw IS NULL THEN 'missing'
         WHEN completion_raw = '' THEN 'blank'
         WHEN regexp_full_match(completion_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND try_strptime(completion_raw, '%Y-%m-%d') IS NOT NULL THEN 'date'
         WHEN regexp_full_match(completion_raw, '[0-9]{4}-[0-9]{2}')
              AND try_strptime(completion_raw || '-01', '%Y-%m-%d') IS NOT NULL THEN 'month'
         ELSE 'invalid' END AS format,
       COUNT(*) AS n
FROM trials GROUP BY 1
"""


def sponsors_containing_company(trials: DataFrame, parents: DataFrame) -> DataFrame:
    """Pairs of sponsor and parent name where the sponsor contains the name.

    Sponsors are counted first, so matching runs over distinct sponsor names.
    """
    counts = sponsor_counts(trials.where(F.col("sponsor").isNotNull()))
    pairs = containing_pairs(counts, "sponsor", parents, "parent_company")
    return (pairs.join(counts, pairs["value"] == counts["sponsor"])
            .select("sponsor", F.col("name").alias("parent_company"),
                    (F.col("sponsor") == F.col("name")).alias("exact"), "n"))


SPONSORS_CONTAINING_COMPANY_SQL = SPONSOR_COUNTS_SQL + """
SELECT s.sponsor, p.parent_company, s.sponsor = p.parent_company AS exact, s.n
FROM sponsor_counts s JOIN parents p
  ON p.parent_company IS NOT NULL AND p.parent_company <> '' AND contains(s.sponsor, p.parent_company)
WHERE s.sponsor IS NOT NULL
"""

SPONSOR_FUNDER_PROFILE_SQL = TRIALS_SQL + """
SELECT sponsor, COUNT(*) AS n, COUNT(CASE WHEN funder_type = 'INDUSTRY' THEN 1 END) AS industry_n,
       COUNT(CASE WHEN funder_type IS NULL OR funder_type = '' THEN 1 END) AS unknown_funder_n,
       EXISTS (SELECT 1 FROM parents p WHERE p.parent_company = t.sponsor) AS listed_company
FROM trials t WHERE sponsor IS NOT NULL GROUP BY sponsor
"""

ENROLLMENT_BY_TYPE_SQL = TRIALS_SQL + """
SELECT study_type, COUNT(*) AS n, COUNT(enrollment) AS with_enrollment,
       CAST(SUM(enrollment) AS BIGINT) AS total_enrollment, CAST(AVG(enrollment) AS DOUBLE) AS mean_enrollment,
       MAX(enrollment) AS max_enrollment
FROM trials GROUP BY study_type
"""

COMPLETION_DELAY_BY_STATUS_SQL = TRIALS_SQL + """,
dated AS (
  SELECT status,
         (year(completion_date) * 12 + month(completion_date))
         - (year(s) * 12 + month(s)) AS months
  FROM (SELECT status, completion_date,
               CASE WHEN regexp_full_match(start_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN CAST(try_strptime(start_raw, '%Y-%m-%d') AS DATE)
                    WHEN regexp_full_match(start_raw, '[0-9]{4}-[0-9]{2}')
                      THEN CAST(try_strptime(start_raw || '-01', '%Y-%m-%d') AS DATE) END AS s
        FROM trials)
)
SELECT status, COUNT(*) AS n, COUNT(months) AS dated, CAST(AVG(months) AS DOUBLE) AS mean_months,
       CAST(MIN(months) AS INTEGER) AS min_months, CAST(MAX(months) AS INTEGER) AS max_months,
       COUNT(CASE WHEN months < 0 THEN 1 END) AS completion_before_start
FROM dated GROUP BY status
"""
