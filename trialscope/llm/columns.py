"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a longest run of characters other than space, tab, newline, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
WORD_GAP = r"[\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` is called so (case ignored)."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with one more column, worked out exactly once per row.

    A plain projection may be merged into later filters and projections, which
    then repeat an expensive expression; a generated column is not.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    inner = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(inner != "", F.size(F.split(inner, WORD_GAP))).otherwise(0).cast("long")
