"""Column expressions shared by the loaders and analyses."""

from trialscope.functions.dates import (
    completion_format,
    parse_month_year,
    parse_partial_date,
)
from trialscope.functions.text import (
    clean_tab_line,
    digits_to_long,
    field,
    split_conditions,
    split_exact,
)

__all__ = [
    "clean_tab_line",
    "completion_format",
    "digits_to_long",
    "field",
    "parse_month_year",
    "parse_partial_date",
    "split_conditions",
    "split_exact",
]
