"""Loader for the current export (tab layout).

A raw line is cleaned by deleting every double quote, stripping commas from
both ends and splitting on tab.  Field ``i`` is the i-th piece, NULL beyond the
end of a short row; pieces after the 14th are ignored.  Header lines (field 0
exactly ``Id``) and lines whose cleaned text is empty are dropped.  Nothing is
trimmed or case-folded.

The line is split once, and only the fields a query reads are cleaned (see
``clean_tab_piece``); the record test looks at the first field alone, so the
filter Spark pushes below the projection never splits the whole line.

Copies of one ``(file_name, line_no)`` are removed *after* the fields are
projected, so the de-duplicating shuffle only carries the columns a query
actually reads (Catalyst prunes the rest through the aggregate).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.functions.dates import parse_partial_date
from trialscope.functions.text import clean_tab_piece, digits_to_long, first_clean_piece

# Current-export fields by zero-based position.
TRIAL_FIELDS = (
    "study_id", "title", "acronym", "status", "conditions", "interventions",
    "sponsor", "collaborators", "enrollment", "funder_type", "study_type",
    "design", "start_raw", "completion_raw",
)
RECORD_WIDTH = len(TRIAL_FIELDS)
HEADER_FIRST_FIELD = "Id"

TRIAL_COLUMNS = ("file_name", "line_no") + TRIAL_FIELDS + ("completion_date",)


TAB = "\t"


def parsed_lines(lines: DataFrame, keys: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Every line with its raw tab-split ``fields``, ``first_field`` (cleaned) and ``empty`` flag."""
    first = first_clean_piece(F.col("line"))
    return lines.select(*keys, "line", F.split(F.col("line"), TAB, -1).alias("fields"),
                        first.alias("first_field"),
                        (~F.col("line").contains(TAB) & (first == "")).alias("empty"))


def is_record(empty: Column, first_field: Column) -> Column:
    """A line is a record unless it is empty after cleaning or a header."""
    return ~empty & (first_field != HEADER_FIRST_FIELD)


def typed_trial_columns(fields: Column) -> list[Column]:
    """The 14 cleaned trial fields plus the parsed completion date, from raw split fields."""
    cols = []
    for i, name in enumerate(TRIAL_FIELDS):
        value = clean_tab_piece(fields, i)
        if name == "enrollment":
            value = digits_to_long(value)
        cols.append(value.alias(name))
    cols.append(parse_partial_date(clean_tab_piece(fields, RECORD_WIDTH - 1)).alias("completion_date"))
    return cols


def record_lines(lines: DataFrame, keys: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Record lines as ``keys + (line, fields, first_field, empty)``, copies not yet removed."""
    parsed = parsed_lines(lines, keys)
    return parsed.where(is_record(F.col("empty"), F.col("first_field")))


def trials_from_lines(lines: DataFrame, keys: tuple[str, ...] = ("file_name", "line_no"),
                      dedupe: bool = True, study_partitions: int | None = None) -> DataFrame:
    """Typed trials from raw lines keyed by ``keys``.

    ``dedupe=False`` skips removing copies of one key; use it only where copies
    cannot change the answer (distinct values, existence tests).

    With ``study_partitions`` the trials come hash-partitioned by ``study_id``
    into so many partitions.  Raw lines are then shuffled and split afterwards:
    this is for jobs that keep every field, since a typed row takes more room
    than its line.
    """
    records = record_lines(lines, keys)
    if study_partitions:
        whole = records.select(*keys, "line", F.col("first_field").alias("study_id"))
        whole = whole.dropDuplicates(list(keys)) if dedupe else whole
        split = whole.repartition(study_partitions, "study_id").withColumn("fields", F.split("line", TAB, -1))
        return split.select(*keys, "study_id", *typed_trial_columns(F.col("fields"))[1:])
    typed = records.select(*keys, *typed_trial_columns(F.col("fields")))
    return typed.dropDuplicates(list(keys)) if dedupe else typed


def load_trials(lines: DataFrame, dedupe: bool = True, study_partitions: int | None = None) -> DataFrame:
    """Typed trials table, one row per distinct ``(file_name, line_no)`` record line."""
    return trials_from_lines(lines, ("file_name", "line_no"), dedupe, study_partitions)
