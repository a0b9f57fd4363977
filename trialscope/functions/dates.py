"""Date reading for the export layouts.

Dates are gated by an exact pattern before they are parsed, so text such as
'2023-1-5' or 'jan 2023' never slips through a lenient parser, and impossible
days such as '2023-02-30' become NULL instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# In these patterns \z is the very end; $ would also match before a final line break.
FULL_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_ONLY = r"^[0-9]{4}-[0-9]{2}\z"

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
MONTH_YEAR = "^(" + "|".join(MONTH_ABBREVIATIONS) + r") [0-9]{4}\z"


def parse_partial_date(text: Column) -> Column:
    """Read 'yyyy-MM-dd', or 'yyyy-MM' as the first day of the month.

    Anything else, impossible days included, gives NULL.
    """
    return (F.when(text.rlike(FULL_DATE), F.try_to_date(text, "yyyy-MM-dd"))
             .when(text.rlike(MONTH_ONLY), F.try_to_date(text, "yyyy-MM")))


def parse_month_year(text: Column) -> Column:
    """Read 'MMM yyyy' (e.g. 'Jan 2023') as the first day of that month.

    The abbreviation must be English with its first letter upper case; other
    text gives NULL.
    """
    month = (F.instr(F.lit("".join(MONTH_ABBREVIATIONS)), F.substring(text, 1, 3)) + 2) / 3
    iso = F.concat(F.substring(text, 5, 4), F.lit("-"),
                   F.lpad(month.cast("int").cast("string"), 2, "0"))
    return F.when(text.rlike(MONTH_YEAR), F.try_to_date(iso, "yyyy-MM"))


def is_month_year(text: Column) -> Column:
    """True when text is an English month abbreviation, a space and four digits."""
    return text.rlike(MONTH_YEAR)


def completion_format(text: Column) -> Column:
    """Class of a completion text: missing, blank, date, month or invalid."""
    return (F.when(text.isNull(), F.lit("missing"))
             .when(text == "", F.lit("blank"))
             .when(text.rlike(FULL_DATE) & F.try_to_date(text, "yyyy-MM-dd").isNotNull(), F.lit("date"))
             .when(text.rlike(MONTH_ONLY) & F.try_to_date(text, "yyyy-MM").isNotNull(), F.lit("month"))
             .otherwise(F.lit("invalid")))
