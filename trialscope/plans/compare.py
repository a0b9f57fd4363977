"""Comparisons between the older and the current export.

Ids and sponsors are compared exactly.  Study types of the older export are
title case with spaces ('Expanded Access'); they are made comparable by
upper-casing and replacing each space with '_'.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.operators.latest import latest_per_key
from trialscope.operators.lookup import exclude_exact
from trialscope.operators.ranking import frequency, top_k
from trialscope.plans import current
from trialscope.plans.current import TRIALS_SQL
from trialscope.plans.legacy import LEGACY_SQL


def normalized_type(study_type: Column) -> Column:
    return F.upper(F.replace(study_type, F.lit(" "), F.lit("_")))


def present_ids(df: DataFrame) -> DataFrame:
    """Distinct study ids that are neither NULL nor ''."""
    return (df.select("study_id")
            .where(F.col("study_id").isNotNull() & (F.col("study_id") != ""))
            .distinct())


def studies_new_since_legacy(trials: DataFrame, legacy: DataFrame) -> DataFrame:
    """Current-export study ids that the older export does not contain."""
    return present_ids(trials).join(present_ids(legacy), "study_id", "left_anti")


def studies_missing_from_current(trials: DataFrame, legacy: DataFrame) -> DataFrame:
    """Older-export study ids that no longer appear in the current export."""
    return present_ids(legacy).join(present_ids(trials), "study_id", "left_anti")


def type_changes_between_exports(trials: DataFrame, legacy: DataFrame) -> DataFrame:
    """Studies whose study type differs between the exports, both types normalized.

    Each side is first reduced to the latest row per study, greatest
    ``(file_name, line_no)``; NULL differs from any value but not from NULL.
    """
    def latest(df: DataFrame) -> DataFrame:
        ids = df.where(F.col("study_id").isNotNull() & (F.col("study_id") != ""))
        return latest_per_key(ids, ["study_id"], ["file_name", "line_no"], ["study_type"])

    old = latest(legacy).select("study_id", normalized_type(F.col("study_type")).alias("legacy_type"))
    new = latest(trials).select("study_id", normalized_type(F.col("study_type")).alias("current_type"))
    both = old.join(new, "study_id")
    return both.where(~F.col("legacy_type").eqNullSafe(F.col("current_type")))


def _ranked_list(counts: DataFrame, k: int, rank: str) -> DataFrame:
    top = top_k(counts, k, ["sponsor"])
    window = Window.orderBy(F.desc("n"), F.asc_nulls_last("sponsor"))
    return top.select("sponsor", F.row_number().over(window).cast("int").alias(rank))


def sponsor_rank_comparison(trials: DataFrame, legacy: DataFrame, parents: DataFrame,
                            k: int = 10) -> DataFrame:
    """Top k non-company sponsors of both exports side by side, with ranks and counts.

    The rank windows run over the k rows of each top list only.
    """
    cur_counts = frequency(trials, "sponsor")
    old_counts = frequency(legacy, "sponsor")
    cur_list = _ranked_list(exclude_exact(cur_counts, "sponsor", parents, "parent_company"), k, "current_rank")
    old_list = _ranked_list(exclude_exact(old_counts, "sponsor", parents, "parent_company"), k, "legacy_rank")
    listed = cur_list.join(old_list, cur_list["sponsor"].eqNullSafe(old_list["sponsor"]), "full").select(
        F.coalesce(cur_list["sponsor"], old_list["sponsor"]).alias("sponsor"), "current_rank", "legacy_rank")
    with_cur = listed.join(cur_counts.withColumnRenamed("n", "current_n").withColumnRenamed("sponsor", "_s1"),
                           listed["sponsor"].eqNullSafe(F.col("_s1")), "left")
    with_old = with_cur.join(old_counts.withColumnRenamed("n", "legacy_n").withColumnRenamed("sponsor", "_s2"),
                             with_cur["sponsor"].eqNullSafe(F.col("_s2")), "left")
    return (with_old.select("sponsor", "current_rank", "legacy_rank",
                            F.coalesce("current_n", F.lit(0)).cast("bigint").alias("current_n"),
                            F.coalesce("legacy_n", F.lit(0)).cast("bigint").alias("legacy_n"))
            .orderBy(F.asc_nulls_last("current_rank"), F.asc_nulls_last("legacy_rank"),
                     F.asc_nulls_last("sponsor")))


def type_counts_by_export(trials: DataFrame, legacy: DataFrame) -> DataFrame:
    """Rows per normalized study type in each export, 0 where a type is absent.

    Both sides are aggregated before the outer join, which only sees one row
    per type and export.
    """
    cur = frequency(trials, normalized_type(F.col("study_type")).alias("t_cur")).withColumnRenamed("n", "current_n")
    old = frequency(legacy, normalized_type(F.col("study_type")).alias("t_old")).withColumnRenamed("n", "legacy_n")
    joined = cur.join(old, cur["t_cur"].eqNullSafe(old["t_old"]), "full")
    return joined.select(F.coalesce("t_cur", "t_old").alias("study_type"),
                         F.coalesce("current_n", F.lit(0)).cast("bigint").alias("current_n"),
                         F.coalesce("legacy_n", F.lit(0)).cast("bigint").alias("legacy_n"))


AUDITED_FIELDS = ("sponsor", "study_type", "status", "conditions", "completion_raw")


def archive_overlap_report(archived: DataFrame, trials: DataFrame, legacy: DataFrame) -> DataFrame:
    """Study ids of the zipped uploads against both exports, for auditing uploads.

    One row per non-blank study id found in the uploads: its row counts in each
    source, and which fields of its latest upload record differ from its latest
    current-export record (NULL when the id is not in the current export).
    Every side is reduced to one row per id before the joins.
    """
    def keyed(df: DataFrame) -> DataFrame:
        return df.where(F.col("study_id").isNotNull() & (F.col("study_id") != ""))

    def latest(df: DataFrame, order: list[str], prefix: str) -> DataFrame:
        counted = keyed(df).groupBy("study_id").agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.max_by(F.struct(*[F.col(c) for c in AUDITED_FIELDS]),
                     F.struct(*[F.col(c) for c in order])).alias(f"{prefix}_latest"))
        return counted

    up = latest(archived, ["archive_name", "member", "line_no"], "archive")
    cur = latest(trials, ["file_name", "line_no"], "current")
    old = keyed(legacy).groupBy("study_id").agg(F.count(F.lit(1)).alias("legacy_rows"))
    joined = up.join(cur, "study_id", "left").join(old, "study_id", "left")
    changed = F.filter(F.array(*[F.when(~F.col(f"archive_latest.{c}").eqNullSafe(F.col(f"current_latest.{c}")),
                                        F.lit(c)) for c in AUDITED_FIELDS]), lambda x: x.isNotNull())
    return joined.select(
        "study_id",
        F.col("archive_rows").cast("bigint"),
        F.coalesce("current_rows", F.lit(0)).cast("bigint").alias("current_rows"),
        F.coalesce("legacy_rows", F.lit(0)).cast("bigint").alias("legacy_rows"),
        F.when(F.col("current_latest").isNotNull(), changed).alias("changed_fields"))


# ---------------------------------------------------------------- reference SQL

BOTH_EXPORTS_SQL = TRIALS_SQL + "," + LEGACY_SQL.replace("WITH llines", "llines", 1)

STUDIES_NEW_SINCE_LEGACY_SQL = BOTH_EXPORTS_SQL + """
SELECT DISTINCT study_id FROM trials t
WHERE study_id IS NOT NULL AND study_id <> ''
  AND NOT EXISTS (SELECT 1 FROM legacy l WHERE l.study_id = t.study_id)
"""

STUDIES_MISSING_FROM_CURRENT_SQL = BOTH_EXPORTS_SQL + """
SELECT DISTINCT study_id FROM legacy l
WHERE study_id IS NOT NULL AND study_id <> ''
  AND NOT EXISTS (SELECT 1 FROM trials t WHERE t.study_id = l.study_id)
"""

TYPE_CHANGES_BETWEEN_EXPORTS_SQL = BOTH_EXPORTS_SQL + """,
lt AS (SELECT study_id, arg_max(study_type, (file_name, line_no)) AS t FROM legacy
       WHERE study_id IS NOT NULL AND study_id <> '' GROUP BY 1),
ct AS (SELECT study_id, arg_max(study_type, (file_name, line_no)) AS t FROM trials
       WHERE study_id IS NOT NULL AND study_id <> '' GROUP BY 1)
SELECT lt.study_id, upper(replace(lt.t, ' ', '_')) AS legacy_type,
       upper(replace(ct.t, ' ', '_')) AS current_type
FROM lt JOIN ct USING (study_id)
WHERE upper(replace(lt.t, ' ', '_')) IS DISTINCT FROM upper(replace(ct.t, ' ', '_'))
"""

TYPE_COUNTS_BY_EXPORT_SQL = BOTH_EXPORTS_SQL + """,
c AS (SELECT upper(replace(study_type, ' ', '_')) AS st, COUNT(*) AS n FROM trials GROUP BY 1),
o AS (SELECT upper(replace(study_type, ' ', '_')) AS st, COUNT(*) AS n FROM legacy GROUP BY 1)
SELECT coalesce(c.st, o.st) AS study_type, coalesce(c.n, 0) AS current_n, coalesce(o.n, 0) AS legacy_n
FROM c FULL JOIN o ON c.st IS NOT DISTINCT FROM o.st
"""

SPONSOR_RANK_COMPARISON_SQL = BOTH_EXPORTS_SQL + """,
cc AS (SELECT sponsor, COUNT(*) AS n FROM trials GROUP BY 1),
oc AS (SELECT sponsor, COUNT(*) AS n FROM legacy GROUP BY 1),
cl AS (SELECT sponsor, CAST(row_number() OVER (ORDER BY n DESC, sponsor ASC NULLS LAST) AS INTEGER) AS r
       FROM cc WHERE NOT EXISTS (SELECT 1 FROM parents p WHERE p.parent_company = cc.sponsor)
       ORDER BY n DESC, sponsor ASC NULLS LAST LIMIT 10),
ol AS (SELECT sponsor, CAST(row_number() OVER (ORDER BY n DESC, sponsor ASC NULLS LAST) AS INTEGER) AS r
       FROM oc WHERE NOT EXISTS (SELECT 1 FROM parents p WHERE p.parent_company = oc.sponsor)
       ORDER BY n DESC, sponsor ASC NULLS LAST LIMIT 10),
listed AS (SELECT coalesce(cl.sponsor, ol.sponsor) AS sponsor, cl.r AS current_rank, ol.r AS legacy_rank
           FROM cl FULL JOIN ol ON cl.sponsor IS NOT DISTINCT FROM ol.sponsor)
SELECT l.sponsor, l.current_rank, l.legacy_rank,
       coalesce(cc.n, 0) AS current_n, coalesce(oc.n, 0) AS legacy_n
FROM listed l
LEFT JOIN cc ON cc.sponsor IS NOT DISTINCT FROM l.sponsor
LEFT JOIN oc ON oc.sponsor IS NOT DISTINCT FROM l.sponsor
ORDER BY current_rank ASC NULLS LAST, legacy_rank ASC NULLS LAST, sponsor ASC NULLS LAST
"""


MERGED_FIELDS = ("sponsor", "study_type", "status", "conditions", "completion_raw", "completion_date")


def merge_exports(archived: DataFrame, trials: DataFrame, legacy: DataFrame,
                  fields: tuple[str, ...] = MERGED_FIELDS) -> DataFrame:
    """One current record per study id from zipped uploads, current and older export.

    The first source holding an id wins in the order archive, current, legacy;
    within the exports the greatest place wins, within the uploads the latest
    ``uploaded_at``, then the greatest place.  All three are unioned with a
    comparable rank and reduced with one ``max_by`` per id, combined map-side.
    ``fields`` are copied from the winning record, NULL where its export lacks them.
    """

    def ranked(df: DataFrame, source: str, priority: int, when: Column, a: str, b: Column) -> DataFrame:
        rank = F.struct(F.lit(priority).alias("p"), when.alias("t"), F.col(a).alias("a"), b.alias("b"), "line_no")
        copied = [F.col(f) if f in df.columns else F.lit(None).cast(trials.schema[f].dataType).alias(f) for f in fields]
        return df.select("study_id", F.lit(source).alias("source"), *copied, rank.alias("rank"))

    never = F.lit(None).cast("timestamp")
    union = (ranked(archived, "archive", 3, F.col("uploaded_at"), "archive_name", F.col("member"))
             .unionByName(ranked(trials, "current", 2, never, "file_name", F.lit("")))
             .unionByName(ranked(legacy, "legacy", 1, never, "file_name", F.lit(""))))
    keyed = union.where(F.col("study_id").isNotNull() & (F.col("study_id") != ""))
    return latest_per_key(keyed, ["study_id"], ["rank"], ["source", *fields])


def compare_approaches(trials: DataFrame, year: int = 2023) -> DataFrame:
    """Three questions, each measured in three ways: ``question, key, rdd_n, dataframe_n, sql_n, spread``.

    Studies are counted as distinct pairs of id and title, as rows, and as distinct
    ids.  Types are counted per trial, and per trial and condition.  Completions are
    counted by the first seven characters of the date as written, and by valid dates.
    ``spread`` is the largest difference between the ways.
    """
    def measured(question: str, way: str, counts: DataFrame, key: Column) -> DataFrame:
        return counts.select(F.lit(question).alias("question"), key.cast("string").alias("key"), F.lit(way).alias("way"), "n")

    no_key, of_type = F.lit(None), F.col("study_type")
    types = frequency(trials, "study_type")
    month = F.concat(F.lit(f"{year:04}-"), F.lpad(F.col("month").cast("string"), 2, "0"))
    dated = current.monthly_completions(trials, year)
    found = [
        measured("distinct_studies", "rdd_n", current.distinct_id_title_pairs(trials), no_key),
        measured("distinct_studies", "dataframe_n", current.registry_row_count(trials), no_key),
        measured("distinct_studies", "sql_n", current.distinct_studies(trials), no_key),
        measured("type_frequencies", "rdd_n", types, of_type),
        measured("type_frequencies", "dataframe_n", types, of_type),
        measured("type_frequencies", "sql_n", current.type_frequencies_by_condition(current.study_conditions(trials)), of_type),
        measured("monthly_completions", "rdd_n", current.monthly_completions_ranked(trials, year), F.col("year_month")),
        measured("monthly_completions", "dataframe_n", dated, month),
        measured("monthly_completions", "sql_n", dated, month),
    ]
    ways = ("rdd_n", "dataframe_n", "sql_n")
    side_by_side = reduce(DataFrame.unionByName, found).groupBy("question", "key").agg(
        *[F.coalesce(F.sum(F.when(F.col("way") == way, F.col("n"))), F.lit(0)).alias(way) for way in ways])
    return side_by_side.withColumn("spread", F.greatest(*ways) - F.least(*ways))


COMPARE_APPROACHES_SQL = TRIALS_SQL + """,
conds AS (SELECT study_type, unnest(coalesce(string_split(conditions, '|'), [NULL])) AS c FROM trials),
counts AS (
  SELECT 'distinct_studies' AS question, NULL AS key, 1 AS way, COUNT(*) AS n FROM (SELECT DISTINCT study_id, title FROM trials)
  UNION ALL SELECT 'distinct_studies', NULL, 2, COUNT(*) FROM trials
  UNION ALL SELECT 'distinct_studies', NULL, 3, COUNT(DISTINCT study_id) FROM trials
  UNION ALL SELECT 'type_frequencies', study_type, unnest([1, 2]), COUNT(*) FROM trials GROUP BY 2
  UNION ALL SELECT 'type_frequencies', study_type, 3, COUNT(*) FROM conds GROUP BY 2
  UNION ALL SELECT 'monthly_completions', left(completion_raw, 7), 1, COUNT(*) FROM trials WHERE starts_with(completion_raw, '2023') GROUP BY 2
  UNION ALL SELECT 'monthly_completions', strftime(completion_date, '%Y-%m'), unnest([2, 3]), COUNT(*) FROM trials
            WHERE year(completion_date) = 2023 GROUP BY 2
),
side AS (SELECT question, key, CAST(coalesce(SUM(n) FILTER (way = 1), 0) AS BIGINT) AS a, CAST(coalesce(SUM(n) FILTER (way = 2), 0) AS BIGINT) AS b,
                CAST(coalesce(SUM(n) FILTER (way = 3), 0) AS BIGINT) AS c FROM counts GROUP BY 1, 2)
SELECT question, key, a AS rdd_n, b AS dataframe_n, c AS sql_n, greatest(a, b, c) - least(a, b, c) AS spread FROM side
"""
