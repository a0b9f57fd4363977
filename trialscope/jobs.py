"""Ready-to-run jobs: one function per question, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw export tables as Parquet
(``registry_lines``, ``legacy_lines``, ``company_lines``, ``export_archives``,
``record_updates``).  Each job reads what it needs, runs the analysis and
returns a lazy DataFrame.  Jobs that store a table write it under
``output_dir`` (default: the session's warehouse folder) and return the
stored table read back.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope import catalog, storage
from trialscope.plans import (approximate, compare, current, delivery, learning, legacy, lines, names, network, quality,
                              report, research, updates)
from trialscope.sources import archives, tables
from trialscope.sources.companies import load_companies, parent_names
from trialscope.sources.legacy import load_legacy
from trialscope.sources.registry import load_trials, trials_from_lines
from trialscope.sources.text_files import read_company_files, read_lines


# ---------------------------------------------------------------- inputs

def trials(spark: SparkSession, data_dir: str, dedupe: bool = True, study_partitions: int | None = None) -> DataFrame:
    """Typed trials of the current export (one row per record line)."""
    return load_trials(tables.spread_lines(spark, data_dir, "registry_lines"), dedupe=dedupe, study_partitions=study_partitions)


def legacy_trials(spark: SparkSession, data_dir: str, dedupe: bool = False) -> DataFrame:
    """Typed trials of the older pipe-layout export.

    The older-export table delivers each ``(file_name, line_no)`` once, so
    removing copies (a shuffle of the whole export) is off unless asked for.
    """
    return load_legacy(tables.spread_lines(spark, data_dir, "legacy_lines"), dedupe=dedupe)


def companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed company penalty list."""
    return load_companies(tables.company_lines(spark, data_dir))


def parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL parent company names."""
    return parent_names(companies(spark, data_dir))


# ---------------------------------------------------------------- loading

def load_registry_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the current export into the typed trials table and store it as Parquet."""
    path = storage.table_path(spark, "trials", output_dir)
    return storage.store(trials(spark, data_dir), path)


def load_legacy_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the older export into its typed table and store it as Parquet."""
    path = storage.table_path(spark, "legacy_trials", output_dir)
    return storage.store(legacy_trials(spark, data_dir), path)


def load_company_file(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the company penalty CSV into its typed table and store it as Parquet."""
    path = storage.table_path(spark, "companies", output_dir)
    return storage.store(companies(spark, data_dir), path)


def study_conditions_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the trials exploded to one row per trial and condition."""
    path = storage.table_path(spark, "study_conditions", output_dir)
    return storage.store(current.study_conditions(trials(spark, data_dir)), path)


# ---------------------------------------------------------------- current export

def distinct_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct non-NULL study ids ('' counts as one value)."""
    return current.distinct_studies(trials(spark, data_dir, dedupe=False))


def registry_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of trial rows, repeated ids included."""
    return current.registry_row_count(trials(spark, data_dir))


def distinct_id_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct (study_id, title) pairs; NULL equals NULL."""
    return current.distinct_id_title_pairs(trials(spark, data_dir, dedupe=False))


def type_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial rows per study type, most frequent first."""
    return current.type_frequencies(trials(spark, data_dir))


def type_frequencies_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study-condition rows per study type (a trial counts once per condition)."""
    return current.type_frequencies_by_condition(current.study_conditions(trials(spark, data_dir)))


def top_conditions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent single conditions."""
    return current.top_conditions(trials(spark, data_dir), k)


def top_non_pharma_sponsors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k sponsors that equal no parent company name (exact match)."""
    return current.top_non_pharma_sponsors(trials(spark, data_dir), parents(spark, data_dir), k)


def top_non_pharma_sponsors_contains(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """As ``top_non_pharma_sponsors``, also dropping sponsors containing a parent name."""
    return current.top_non_pharma_sponsors_contains(trials(spark, data_dir), parents(spark, data_dir), k)


def top_pharma_sponsors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k sponsors that equal a parent company name exactly."""
    return current.top_pharma_sponsors(trials(spark, data_dir), parents(spark, data_dir), k)


def pharma_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trials sponsored by a listed parent company versus all others."""
    return current.pharma_share(trials(spark, data_dir), parents(spark, data_dir))


def monthly_completions(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Trial rows per month number of a year, months in calendar order."""
    return current.monthly_completions(trials(spark, data_dir), year)


def monthly_completions_ranked(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Rows per 7-character year-month text key, busiest first; dates not validated."""
    return current.monthly_completions_ranked(trials(spark, data_dir), year)


def monthly_completions_labelled(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Rows per unpadded 'yyyy-M' label of a year, quietest month first."""
    return current.monthly_completions_labelled(trials(spark, data_dir), year)


def monthly_completions_series(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Twelve rows, months 1 to 12, with 0 for months without completions."""
    return current.monthly_completions_series(spark, trials(spark, data_dir), year)


def yearly_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial rows per completion year, years ascending."""
    return current.yearly_completions(trials(spark, data_dir))


def monthly_completions_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial rows per completion (year, month)."""
    return current.monthly_completions_all_years(trials(spark, data_dir))


def monthly_completions_by_type(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Completions per (study_type, month) within a year."""
    return current.monthly_completions_by_type(trials(spark, data_dir), year)


def conditions_by_type_top(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent conditions within each study type."""
    return current.conditions_by_type_top(trials(spark, data_dir), k)


def top_conditions_per_year(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent conditions among trials completing in each year."""
    return current.top_conditions_per_year(trials(spark, data_dir), k)


def sponsor_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial rows per (sponsor, study_type) pair that occurs."""
    return current.sponsor_type_matrix(trials(spark, data_dir))


def condition_pairs_top(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k pairs of different conditions listed together on most trials."""
    return current.condition_pairs_top(trials(spark, data_dir), k)


def conditions_per_study_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial rows per number of non-blank condition pieces (repeats count)."""
    return current.conditions_per_study_histogram(trials(spark, data_dir))


def duplicate_study_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study ids on two or more trial rows, with their first and last place."""
    return current.duplicate_study_ids(trials(spark, data_dir))


def sponsor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sponsor spellings that differ only in case or white space, grouped for review."""
    return current.sponsor_name_variants(trials(spark, data_dir))


def distinct_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sponsor values, compared exactly; NULL gives one row if present."""
    return current.distinct_sponsors(trials(spark, data_dir, dedupe=False))


def distinct_parent_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL parent names of the company list: the lookup for company sponsors."""
    return parents(spark, data_dir)


def field_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per value of the coded fields status, study_type, funder_type and design."""
    return current.field_value_frequencies(trials(spark, data_dir))


def completion_format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial rows per completion format: missing, blank, date, month or invalid."""
    return current.completion_format_report(trials(spark, data_dir))


def sponsor_funder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sponsor: trials, trials by funder class, and whether it is a listed company."""
    return current.sponsor_funder_profile(trials(spark, data_dir), parents(spark, data_dir))


def completion_delay_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status: calendar months from start to completion, and schedules ending before they start."""
    return current.completion_delay_by_status(trials(spark, data_dir))


def enrollment_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment per study type: trials, trials with a number, total, mean and largest."""
    return current.enrollment_by_type(trials(spark, data_dir))


# ---------------------------------------------------------------- older export

def legacy_top_types(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The k most frequent study types."""
    return legacy.legacy_top_types(legacy_trials(spark, data_dir), k)


def legacy_top_conditions(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """The k most frequent whole condition strings (lists left unsplit)."""
    return legacy.legacy_top_conditions(legacy_trials(spark, data_dir), k)


def legacy_top_non_pharma_sponsors(spark: SparkSession, data_dir: str, k: int = 10,
                                   exclude: tuple[str, ...] = ("Pharmaceuticals",)) -> DataFrame:
    """Top k sponsors equal to no parent name and containing none of ``exclude``."""
    return legacy.legacy_top_non_pharma_sponsors(legacy_trials(spark, data_dir), parents(spark, data_dir),
                                                 k, exclude)


def legacy_completions_by_date_text(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Rows per whole completion text whose characters 5 to 8 are the year."""
    return legacy.legacy_completions_by_date_text(legacy_trials(spark, data_dir), year)


def legacy_monthly_completions(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Rows per month of a year, from parsed ``MMM yyyy`` completion dates."""
    return legacy.legacy_monthly_completions(legacy_trials(spark, data_dir), year)


# ---------------------------------------------------------------- export comparisons

def studies_new_since_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-export study ids that the older export does not contain."""
    return compare.studies_new_since_legacy(trials(spark, data_dir, dedupe=False),
                                            legacy_trials(spark, data_dir))


def studies_missing_from_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older-export study ids that no longer appear in the current export."""
    return compare.studies_missing_from_current(trials(spark, data_dir, dedupe=False),
                                                legacy_trials(spark, data_dir))


def type_changes_between_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies whose (normalized) older type differs from the current type."""
    return compare.type_changes_between_exports(trials(spark, data_dir, dedupe=False),
                                                legacy_trials(spark, data_dir))


def sponsor_rank_comparison(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k non-company sponsors of both exports side by side, with ranks and counts."""
    return compare.sponsor_rank_comparison(trials(spark, data_dir), legacy_trials(spark, data_dir),
                                           parents(spark, data_dir), k)


def type_counts_by_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per normalized study type in each export, 0 where a type is absent."""
    return compare.type_counts_by_export(trials(spark, data_dir), legacy_trials(spark, data_dir))


# ---------------------------------------------------------------- research over time

def sponsor_activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials started per sponsor and year."""
    return research.sponsor_activity_by_year(trials(spark, data_dir))


def condition_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials per condition and start year, with the change from the year before."""
    return research.condition_trends(trials(spark, data_dir))


def trials_running_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials started, completed and running in each calendar month."""
    return research.trials_running_by_month(trials(spark, data_dir))


def treatments_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials per condition and treatment listed together."""
    return research.treatments_by_condition(trials(spark, data_dir))


def completion_slippage_by_sponsor(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how many months each sponsor's studies moved their completion between the exports."""
    return research.completion_slippage_by_sponsor(trials(spark, data_dir, dedupe=False), legacy_trials(spark, data_dir))


def company_trials_and_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parent company, its penalties and the trials that it and its subsidiaries sponsor."""
    return research.company_trials_and_penalties(trials(spark, data_dir), companies(spark, data_dir))


def _named(spark: SparkSession, database: str, output_dir: str | None) -> Callable[..., DataFrame]:
    """Stores a table under its name in ``database``, its files in a folder of that name."""
    root = storage.table_path(spark, f"tables/{database}", output_dir)
    return lambda name, df, bucket_by=None: catalog.save_table(df, f"{database}.{name}", f"{root}/{name}", bucket_by)


def sql_answers(spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2023, k_conditions: int = 5,
                k_sponsors: int = 10, exclude: tuple[str | None, ...] = (), database: str = catalog.DATABASE) -> DataFrame:
    """Store trials, their conditions and companies as named tables once, then answer the five questions from them in SQL.

    Sponsors in ``exclude`` are left out of the sponsors' answer.
    """
    publish = _named(spark, database, output_dir)
    by_study = trials(spark, data_dir, study_partitions=catalog.bucket_count(spark))
    publish("study_conditions", current.study_conditions(publish("trials", by_study, "study_id")))
    publish("companies", companies(spark, data_dir))
    stored = [f"{database}.{name}" for name in ("trials", "study_conditions", "companies")]
    return catalog.stored_answers(spark, *stored, year, k_conditions, k_sponsors, exclude)


PUBLISHED = ("trials", "study_conditions", "legacy_trials", "archived_trials", "companies", "non_company_trials")


def publish_registry_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            database: str = catalog.DATABASE) -> DataFrame:
    """Publish all cleaned exports, the company list and the non-company trials as named tables, and list them.

    Each raw line is read once; study conditions and non-company trials come from
    the stored tables.  Trials are kept in buckets of their study id.
    """
    publish = _named(spark, database, output_dir)
    stored = publish("trials", trials(spark, data_dir), "study_id")
    publish("study_conditions", current.study_conditions(stored))
    publish("legacy_trials", legacy_trials(spark, data_dir))
    publish("archived_trials", archived_trials(spark, data_dir))
    publish("companies", companies(spark, data_dir))
    publish("non_company_trials", catalog.non_company_trials(spark, f"{database}.trials", f"{database}.companies"))
    return catalog.stored_tables(spark, list(PUBLISHED), database)


def load_company_csv_files(spark: SparkSession, csv_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load a folder of company CSV files, columns in any order, into the stored company table."""
    return storage.store(read_company_files(spark, csv_dir), storage.table_path(spark, "companies_from_csv", output_dir))


# ---------------------------------------------------------------- one name for many spellings

def harmonize_conditions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Trials per condition, whatever the case, punctuation and word order; stores each spelling's condition."""
    spellings = storage.cut_lineage(names.condition_spellings(trials(spark, data_dir)))
    conditions = names.conditions_by_words(spellings)
    storage.write_parquet(spellings.join(conditions.select("words", "condition"), "words").select("spelling", "condition"),
                          storage.table_path(spark, "condition_names", output_dir))
    return conditions.select("condition", "spellings", "n")


def resolve_sponsors(spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10) -> DataFrame:
    """The organization behind each sponsor spelling; stores them and the ``k`` busiest that are no companies."""
    resolved = storage.store(names.resolve_sponsors(trials(spark, data_dir), companies(spark, data_dir)),
                             storage.table_path(spark, "sponsor_names", output_dir))
    storage.write_parquet(names.top_organizations(resolved, k), storage.table_path(spark, "top_organizations", output_dir))
    return resolved


def duplicate_registrations(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Groups of studies that one sponsor seems to have registered more than once, by the words of their titles."""
    return names.duplicate_registrations(trials(spark, data_dir, dedupe=False), threshold)


def compare_approaches(spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2023) -> DataFrame:
    """Studies, types and completions, each counted in three ways, and how far these differ."""
    stored = storage.store(trials(spark, data_dir), storage.table_path(spark, "compared_trials", output_dir))
    return compare.compare_approaches(stored, year)


def load_export_text_files(spark: SparkSession, text_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load a folder of raw export text files into the stored trials table; ``text_dir`` holds the files themselves."""
    return storage.store(load_trials(read_lines(spark, text_dir), dedupe=False),
                         storage.table_path(spark, "trials_from_text", output_dir))


# ---------------------------------------------------------------- validation

def quarantine_registry_rows(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split record lines into a quarantine table (with reasons) and the clean trials table.

    The raw lines are read once for each table, which costs less than keeping
    the whole export on the executors; few lines reach the quarantine.
    """
    lines = tables.spread_lines(spark, data_dir, "registry_lines")
    storage.write_parquet(quality.clean_trials(lines), storage.table_path(spark, "clean_trials", output_dir))
    return storage.store(quality.quarantine(lines), storage.table_path(spark, "quarantine", output_dir))


def validate_registry_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-file validation summary of the raw current export, stored as Parquet."""
    summary = quality.validate_registry_export(tables.spread_lines(spark, data_dir, "registry_lines"))
    return storage.store(summary, storage.table_path(spark, "registry_validation", output_dir))


def validate_legacy_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file validation summary of the older pipe-layout export."""
    return quality.validate_legacy_export(tables.spread_lines(spark, data_dir, "legacy_lines"))


def validate_company_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality summary of the company penalty list."""
    return quality.validate_company_file(tables.company_lines(spark, data_dir))


# ---------------------------------------------------------------- update feed

def dedupe_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct update_id (copies are identical)."""
    return updates.dedupe_updates(tables.record_updates(spark, data_dir))


def latest_update_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each study's update with the greatest (updated_at, update_id)."""
    return updates.latest_update_per_study(tables.record_updates(spark, data_dir))


def late_updates(spark: SparkSession, data_dir: str, max_delay_seconds: int = 24 * 3600) -> DataFrame:
    """Updates received more than ``max_delay_seconds`` after they were made."""
    return updates.late_updates(tables.record_updates(spark, data_dir), max_delay_seconds)


def daily_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates made per UTC day and operation."""
    return updates.daily_update_counts(tables.record_updates(spark, data_dir))


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often studies move from one status to another."""
    return updates.status_transition_counts(tables.record_updates(spark, data_dir))


def update_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 7 * 86_400) -> DataFrame:
    """Bursts of updates per study, split where the quiet gap exceeds ``gap_seconds``."""
    return updates.update_sessions(tables.record_updates(spark, data_dir), gap_seconds)


def apply_record_updates(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the update feed to the latest trial per study and store the current registry table."""
    current_table = updates.apply_record_updates(trials(spark, data_dir, dedupe=False),
                                                 tables.record_updates(spark, data_dir))
    return storage.store(current_table, storage.table_path(spark, "current_registry", output_dir))


def feed_delivery_report(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         max_delay_seconds: int = 24 * 3600) -> DataFrame:
    """How many updates arrived per day, month and year and source, how many of them again or late.

    The daily figures are stored, and a later run only adds days that they lack.
    Without ``output_dir`` each data folder has figures of its own.
    """
    feed = tables.record_updates(spark, data_dir)
    own = f"delivered_days/{sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}_{max_delay_seconds}"
    path = storage.table_path(spark, "delivered_days" if output_dir else own, output_dir)
    stored = storage.read_stored(spark, path, delivery.DAILY_SCHEMA)
    added = delivery.delivered_by_day(delivery.new_days(feed, stored), max_delay_seconds)
    added.write.mode("append").parquet(path)
    return delivery.delivery_report(storage.read_stored(spark, path, delivery.DAILY_SCHEMA))


def quarantine_record_updates(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Set faulty updates and those of unknown studies aside with their reasons, and store the others as the clean feed."""
    known = merged_exports(spark, data_dir, ()).select("study_id")
    checked = storage.cut_lineage(delivery.checked_updates(tables.record_updates(spark, data_dir), known))
    storage.write_parquet(checked.where(F.size("reasons") == 0).drop("reasons"), storage.table_path(spark, "clean_updates", output_dir))
    faulty = checked.select("update_id", F.explode("reasons").alias("reason"), "study_id", "op", "updated_at")
    return storage.store(faulty, storage.table_path(spark, "quarantined_updates", output_dir))


def study_status_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the periods during which each study had one status, so the registry can be read as of any moment."""
    history = updates.study_status_history(tables.record_updates(spark, data_dir))
    return storage.store(history, storage.table_path(spark, "study_status_history", output_dir))


# ---------------------------------------------------------------- zipped uploads

def unzip_registry_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every CSV member of the zipped uploads."""
    return archives.unzip_lines(tables.export_archives(spark, data_dir))


def archive_member_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of every uploaded archive with sizes and line counts."""
    return archives.archive_entries(tables.export_archives(spark, data_dir))


def archived_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trials of the zipped uploads, one row per record line of each CSV member."""
    lines = archives.unzip_lines(tables.export_archives(spark, data_dir))
    return trials_from_lines(lines, ("archive_name", "member", "line_no"), dedupe=False)


def load_archived_exports(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the zipped uploads into the typed trials form and store them as Parquet."""
    path = storage.table_path(spark, "archived_trials", output_dir)
    return storage.store(archived_trials(spark, data_dir), path)


def archive_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study ids of the zipped uploads with their rows in each export and fields changed against the current one."""
    return compare.archive_overlap_report(archived_trials(spark, data_dir), trials(spark, data_dir, dedupe=False),
                                          legacy_trials(spark, data_dir))


def merged_exports(spark: SparkSession, data_dir: str, fields: tuple[str, ...] = compare.MERGED_FIELDS) -> DataFrame:
    """Uploads, current and older export merged into one record per study."""
    uploads = tables.export_archives(spark, data_dir).select("archive_name", "uploaded_at")
    return compare.merge_exports(archived_trials(spark, data_dir).join(uploads, "archive_name"),
                                 trials(spark, data_dir, dedupe=False), legacy_trials(spark, data_dir), fields)


def merge_exports_current(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge uploads, current and older export into one record per study and store it."""
    return storage.store(merged_exports(spark, data_dir), storage.table_path(spark, "merged_registry", output_dir))


def registry_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2023,
                     k_conditions: int = 5, k_sponsors: int = 10) -> DataFrame:
    """Merge all exports, apply the update feed, store the current registry, and write the five answers from it."""
    root = storage.table_path(spark, "registry_refresh", output_dir)
    merged = merged_exports(spark, data_dir, (*compare.MERGED_FIELDS, "title", "enrollment"))
    stored = storage.store(updates.refreshed_registry(merged, tables.record_updates(spark, data_dir)), f"{root}/registry")
    answers = report.registry_report(stored, parents(spark, data_dir), year, k_conditions, k_sponsors)
    storage.write_parquet(answers, f"{root}/report")
    return stored


# ---------------------------------------------------------------- raw lines

def line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with a gap-free 0-based position in file and line order."""
    return lines.line_index(tables.registry_lines(spark, data_dir))


def preview_lines(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n distinct lines in file and line order."""
    return lines.preview_lines(tables.registry_lines(spark, data_dir), n)


def join_columns_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the record lines, split the trials into per-column lists and join them back."""
    numbered = lines.line_index(tables.registry_lines(spark, data_dir))
    typed = trials_from_lines(numbered, ("file_name", "line_no", "row_index"), dedupe=False)
    return lines.join_columns_by_index(
        typed, ["study_id", "study_type", "conditions", "sponsor", "completion_raw"])


def sponsors_containing_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of sponsor and parent name where the sponsor contains the name."""
    return current.sponsors_containing_company(trials(spark, data_dir), parents(spark, data_dir))


# ---------------------------------------------------------------- approximate answers

def approx_distinct_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct non-NULL study ids."""
    return approximate.approx_distinct_studies(trials(spark, data_dir, dedupe=False))


def approx_distinct_sponsors_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct non-NULL sponsors per study type."""
    return approximate.approx_distinct_sponsors_per_type(trials(spark, data_dir, dedupe=False))


def approx_median_completion_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median completion date per study type, with the exact number of dates."""
    return approximate.approx_median_completion_by_type(trials(spark, data_dir))


def approx_top_conditions(spark: SparkSession, data_dir: str, k: int = 5, eps: float = 0.001) -> DataFrame:
    """The k most frequent conditions with estimated counts, in one pass."""
    return approximate.approx_top_conditions(trials(spark, data_dir), k, eps)


def sample_registry_rows(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                         seed: int = 17) -> DataFrame:
    """A reproducible uniform sample of trial rows (sampled before copies are removed)."""
    raw = approximate.sample_rows(tables.registry_lines(spark, data_dir), fraction, seed,
                                  ["file_name", "line_no"])
    return load_trials(raw)


# ---------------------------------------------------------------- end-to-end report

def registry_report(spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2023,
                    k_conditions: int = 5, k_sponsors: int = 10) -> DataFrame:
    """Load and store the trials table, then write the five answers as one report.

    The answers read the stored Parquet table, so the raw text is parsed once
    and each question only scans the columns it needs.
    """
    run_root = storage.table_path(spark, "registry_report", output_dir)
    stored = storage.store(trials(spark, data_dir), f"{run_root}/trials")
    lookup = parents(spark, data_dir)
    answers = report.registry_report(stored, lookup, year, k_conditions, k_sponsors)
    return storage.store(answers, f"{run_root}/answers")


# ---------------------------------------------------------------- networks

def sponsor_collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each organization with its network (smallest member name) and the network's size."""
    return network.sponsor_collaboration_components(trials(spark, data_dir, dedupe=False))


# ---------------------------------------------------------------- learned predictions

def impute_study_type(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predicted study type for every trial whose type is blank or missing (model reused from model_dir)."""
    return learning.impute_study_type(trials(spark, data_dir), model_dir)


def study_type_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the imputation model on the held-out known-type trials."""
    return learning.study_type_holdout_accuracy(trials(spark, data_dir))


def classify_pharma_sponsor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sponsor: listed flag, learned company probability and a review flag."""
    return learning.classify_pharma_sponsor(trials(spark, data_dir), parents(spark, data_dir))
