"""Loader for the older export (pipe layout).

Lines are split at every '|' and every tab; there is no quote or comma
cleaning.  Header lines (field 0 exactly ``Id``) and empty lines are dropped.
The completion date is read from English ``MMM yyyy`` text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.dates import parse_month_year
from trialscope.functions.text import field, split_any

# Older-export fields by zero-based position.
LEGACY_FIELDS = (
    "study_id", "sponsor", "status", "start_raw", "completion_raw",
    "study_type", "submission_raw", "conditions", "interventions",
)
LEGACY_WIDTH = len(LEGACY_FIELDS)
HEADER_FIRST_FIELD = "Id"


def legacy_parsed_lines(lines: DataFrame) -> DataFrame:
    """Every older-export line with its split fields."""
    return lines.select("file_name", "line_no", "line",
                        split_any(F.col("line"), "|\t").alias("fields"))


def load_legacy(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed older-export table, one row per distinct ``(file_name, line_no)`` record."""
    parsed = legacy_parsed_lines(lines).where(
        (F.col("line") != "") & (field(F.col("fields"), 0) != HEADER_FIRST_FIELD))
    cols = [field(F.col("fields"), i).alias(name) for i, name in enumerate(LEGACY_FIELDS)]
    typed = parsed.select(
        "file_name", "line_no", *cols,
        parse_month_year(field(F.col("fields"), 4)).alias("completion_date"))
    return typed.dropDuplicates(["file_name", "line_no"]) if dedupe else typed
