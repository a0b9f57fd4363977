"""Text cleaning and splitting expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_tab_line(line: Column) -> Column:
    """Cleaned text of a current-export line.

    Deletes every double quote first, then strips commas from both ends.  The
    order matters: a record wrapped in quotes and padded with commas only loses
    its padding once the quotes are gone.
    """
    return F.btrim(F.translate(line, '"', ""), F.lit(","))


def clean_tab_piece(pieces: Column, index: int) -> Column:
    """Field ``index`` of a raw tab-split line, cleaned as if the whole line had been.

    Deleting quotes and stripping commas at the line's ends never touches a
    tab, so they can be applied to each piece after splitting: quotes are
    deleted from the piece, leading commas stripped from the first piece and
    trailing commas from the last one.  Only the fields a query uses are
    cleaned.
    """
    piece = F.translate(F.get(pieces, index), '"', "")
    if index == 0:
        piece = F.ltrim(piece, F.lit(","))
    return F.when(F.size(pieces) == index + 1, F.rtrim(piece, F.lit(","))).otherwise(piece)


def first_clean_piece(line: Column) -> Column:
    """Cleaned first field of a tab-layout line, without splitting the whole line."""
    tab = "\t"
    first = F.ltrim(F.translate(F.substring_index(line, tab, 1), '"', ""), F.lit(","))
    return F.when(F.instr(line, tab) > 0, first).otherwise(F.rtrim(first, F.lit(",")))


def split_exact(text: Column, separator: str) -> Column:
    """Split at every occurrence of a literal separator, keeping empty pieces."""
    return F.split(text, re.escape(separator), -1)


def split_any(text: Column, separators: str) -> Column:
    """Split at any one of several literal separator characters."""
    pattern = "[" + "".join(re.escape(c) for c in separators) + "]"
    return F.split(text, pattern, -1)


def field(pieces: Column, index: int) -> Column:
    """Zero-based field of a split record, NULL beyond the end of a short row."""
    return F.get(pieces, index)


def split_conditions(conditions: Column) -> Column:
    """Condition pieces of a trial: split at '|' exactly as written."""
    return split_exact(conditions, "|")


def digits_to_long(text: Column) -> Column:
    """A bigint for text made only of ASCII digits, otherwise NULL."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
