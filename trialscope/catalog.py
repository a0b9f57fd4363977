"""Named tables: storing, listing and querying them with Spark SQL.

Cleaned tables are stored once in the session's catalog, where SQL users find
them by name.  Trials can be stored in buckets of their study id: a later
aggregate or join by study then reads each bucket in one task, without moving a
row.  The analysis questions are answered from the stored tables with SQL text;
``NOT EXISTS`` excludes company sponsors, which Spark plans as an anti join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.operators.indexing import row_index
from trialscope.operators.lookup import exclude_values

DATABASE = "trialscope"
TRIALS_VIEW = "trials"
PARENTS_VIEW = "parent_companies"


def register_views(trials: DataFrame, parents: DataFrame, trials_view: str = TRIALS_VIEW,
                   parents_view: str = PARENTS_VIEW) -> None:
    """Name the trials and the company lookup for SQL in this session."""
    trials.createOrReplaceTempView(trials_view)
    parents.createOrReplaceTempView(parents_view)


def bucket_count(spark: SparkSession) -> int:
    """Buckets of a stored table: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def save_table(df: DataFrame, name: str, path: str, bucket_by: str | None = None) -> DataFrame:
    """Store ``df`` as a Parquet catalog table at ``path``, replacing an earlier one, and read it by its name.

    With ``bucket_by`` the rows are kept in as many buckets of that column as the
    session has shuffle partitions, each in one sorted file; rows that are already
    hash-partitioned like that aren't shuffled again.  A name may start with a
    database, which is created if it is missing.
    """
    spark = df.sparkSession
    database, _, _ = name.rpartition(".")
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    buckets = bucket_count(spark)
    writer = (df.repartition(buckets, bucket_by) if bucket_by else df).write.mode("overwrite").format("parquet").option("path", path)
    if bucket_by:
        writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    writer.saveAsTable(name)
    return spark.table(name)


def list_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """Registered tables and views among ``names`` (the session may hold others)."""
    return spark.sql("SHOW TABLES").where(F.col("tableName").isin(names))


def stored_tables(spark: SparkSession, names: list[str], database: str = DATABASE) -> DataFrame:
    """``table_name, n_columns, n_rows`` of those of the named tables that the database holds.

    Rows are counted from the footers of the table's files.
    """
    found = {row.tableName for row in spark.sql(f"SHOW TABLES IN {database}").collect()}
    empty = spark.createDataFrame([], "table_name string, n_columns int, n_rows bigint")
    tables = {name: spark.table(f"{database}.{name}") for name in names if name in found}
    return reduce(DataFrame.unionByName, [
        table.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), F.lit(len(table.columns)).alias("n_columns"), "n_rows")
        for name, table in tables.items()], empty)


NON_COMPANY_TRIALS = """
SELECT * FROM {trials} t
WHERE NOT EXISTS (SELECT 1 FROM {companies} c WHERE c.parent_company = t.sponsor)
"""


def non_company_trials(spark: SparkSession, trials: str, companies: str) -> DataFrame:
    """Stored trials whose sponsor equals no parent company; a missing sponsor equals none."""
    return spark.sql(NON_COMPANY_TRIALS.format(trials=trials, companies=companies))


DISTINCT_STUDIES = "SELECT COUNT(DISTINCT study_id) AS n FROM {trials}"

TYPE_FREQUENCIES = """
SELECT study_type, COUNT(*) AS n FROM {trials}
GROUP BY study_type ORDER BY n DESC, study_type ASC NULLS LAST
"""

TOP_CONDITIONS = """
SELECT condition, COUNT(*) AS n
FROM (SELECT explode(split(conditions, '[|]', -1)) AS condition FROM {trials})
GROUP BY condition ORDER BY n DESC, condition ASC NULLS LAST LIMIT {k}
"""

# Written as the join that NOT EXISTS becomes: Spark 4.1.2 cannot bind NOT EXISTS over a view that parses CSV text.
TOP_NON_PHARMA_SPONSORS = """
SELECT sponsor, COUNT(*) AS n FROM {trials} t
LEFT ANTI JOIN {parents} p ON p.parent_company = t.sponsor
GROUP BY sponsor ORDER BY n DESC, sponsor ASC NULLS LAST LIMIT {k}
"""

MONTHLY_COMPLETIONS = """
SELECT CAST(month(completion_date) AS INT) AS month, COUNT(*) AS n FROM {trials}
WHERE year(completion_date) = {year} GROUP BY 1 ORDER BY 1
"""


def sql_answers(spark: SparkSession, year: int = 2023, k_conditions: int = 5, k_sponsors: int = 10,
                trials_view: str = TRIALS_VIEW, parents_view: str = PARENTS_VIEW) -> dict[str, DataFrame]:
    """The five headline answers computed with SQL over the registered views."""
    names = {"trials": trials_view, "parents": parents_view}
    return {
        "distinct_studies": spark.sql(DISTINCT_STUDIES.format(**names)),
        "type_frequencies": spark.sql(TYPE_FREQUENCIES.format(**names)),
        "top_conditions": spark.sql(TOP_CONDITIONS.format(k=k_conditions, **names)),
        "top_non_pharma_sponsors": spark.sql(TOP_NON_PHARMA_SPONSORS.format(k=k_sponsors, **names)),
        "monthly_completions": spark.sql(MONTHLY_COMPLETIONS.format(year=year, **names)),
    }


STORED_ANSWERS = {
    "distinct_studies": "SELECT CAST(NULL AS STRING) AS key, COUNT(DISTINCT study_id) AS n FROM {trials}",
    "type_frequencies_by_condition": "SELECT study_type AS key, COUNT(*) AS n FROM {conditions} GROUP BY study_type",
    "top_conditions": """
        SELECT condition AS key, COUNT(*) AS n FROM {conditions} WHERE condition IS NOT NULL
        GROUP BY condition ORDER BY n DESC, key LIMIT {k_conditions}""",
    "top_non_pharma_sponsors": """
        SELECT sponsor AS key, COUNT(*) AS n FROM {sponsored} t
        WHERE NOT EXISTS (SELECT 1 FROM {companies} c WHERE c.parent_company = t.sponsor)
        GROUP BY sponsor ORDER BY n DESC, key ASC NULLS LAST LIMIT {k_sponsors}""",
    "monthly_completions_labelled": """
        SELECT concat(year(completion_date), '-', month(completion_date)) AS key, COUNT(*) AS n FROM {trials}
        WHERE completion_date >= DATE'{year}-01-01' AND completion_date <= DATE'{year}-12-31' GROUP BY 1""",
}
QUIETEST_FIRST = "monthly_completions_labelled"


def stored_answers(spark: SparkSession, trials: str, conditions: str, companies: str, year: int = 2023,
                   k_conditions: int = 5, k_sponsors: int = 10, exclude: tuple[str | None, ...] = ()) -> DataFrame:
    """The five questions answered with SQL from named tables: ``question, rank, key, n``.

    Types and conditions count the rows of the study-condition table, sponsors and
    completions the trials.  Sponsors listed in ``exclude`` are left out of the
    sponsors' answer; Spark skips them while it reads the table.
    """
    exclude_values(spark.table(trials), "sponsor", exclude).createOrReplaceTempView("sponsored_trials")
    names = {"trials": trials, "conditions": conditions, "companies": companies, "sponsored": "sponsored_trials",
             "year": f"{year:04}", "k_conditions": k_conditions, "k_sponsors": k_sponsors}

    def answer(question: str) -> DataFrame:
        found = spark.sql(STORED_ANSWERS[question].format(**names))
        order = [F.asc("n") if question == QUIETEST_FIRST else F.desc("n"), F.asc_nulls_last("key")]
        if question == "type_frequencies_by_condition":  # the only answer without a fixed number of rows
            ranked = row_index(found, order, "place").withColumn("rank", F.col("place") + 1)
        else:
            ranked = found.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        return ranked.select(F.lit(question).alias("question"), F.col("rank").cast("int").alias("rank"), "key", "n")

    return reduce(DataFrame.unionByName, map(answer, STORED_ANSWERS))
