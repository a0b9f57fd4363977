"""Matching values against a lookup list of names.

Exact matching is an equi-join (``left_anti`` / ``left_semi``); adaptive query
execution measures the lookup at run time and broadcasts it only when it is
under the session's broadcast threshold.

Substring matching ("the sponsor contains a parent name") is not an
equi-join, so it is turned into one on character grams, whose work grows with
the values' lengths rather than with the number of names:

* names of at least ``gram`` characters are keyed by their first ``gram``
  characters; every value emits each of its ``gram``-long substrings, the two
  sides join on that key and ``contains`` confirms the match;
* shorter names are keyed by the whole name; every value emits each of its
  substrings shorter than ``gram``, which must equal the name.

Only values and names that share a key ever meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 4


def exclude_exact(df: DataFrame, column: str, names: DataFrame, name_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals no name; NULL names exclude nothing."""
    lookup = names.select(F.col(name_column).alias("_name")).where(F.col("_name").isNotNull())
    return df.join(lookup, df[column] == lookup["_name"], "left_anti")


def exclude_values(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose ``column`` equals none of a short literal list.

    NULL entries of the list are ignored (``NOT EXISTS`` semantics; a NULL in
    ``NOT IN`` would remove every row).  Rows with a NULL value are kept.
    For a lookup that is itself a table, use ``exclude_exact``.
    """
    listed = [v for v in values if v is not None]
    if not listed:
        return df
    return df.where(F.col(column).isNull() | ~F.col(column).isin(listed))


def keep_exact(df: DataFrame, column: str, names: DataFrame, name_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals some name."""
    lookup = names.select(F.col(name_column).alias("_name")).where(F.col("_name").isNotNull())
    return df.join(lookup, df[column] == lookup["_name"], "left_semi")


def _substrings(value: str, lengths) -> F.Column:
    """Every substring of ``value`` with a length in ``lengths`` (a Spark array)."""
    return F.expr(
        f"flatten(transform({lengths}, len -> transform(filter("
        f"sequence(1, greatest(char_length({value}), 1)), "
        f"pos -> pos + len - 1 <= char_length({value})), "
        f"pos -> substring({value}, pos, len))))")


def containing_pairs(values: DataFrame, column: str, names: DataFrame, name_column: str,
                     gram: int = GRAM) -> DataFrame:
    """Distinct ``(value, name)`` pairs where the value contains the name.

    ``values`` should already be distinct on ``column`` (aggregate first), so a
    value that covers many rows is matched once.  NULL and '' names are ignored.
    """
    vals = values.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    lookup = (names.select(F.col(name_column).alias("name"))
              .where(F.col("name").isNotNull() & (F.col("name") != "")).distinct())
    long_names = (lookup.where(F.char_length("name") >= gram)
                  .withColumn("key", F.substring("name", 1, gram)))
    short_names = lookup.where(F.char_length("name") < gram).withColumnRenamed("name", "key")
    grams = vals.select("value", F.explode(F.array_distinct(
        _substrings("value", f"array({gram})"))).alias("key"))
    short_subs = vals.select("value", F.explode(F.array_distinct(
        _substrings("value", f"sequence(1, {gram - 1})"))).alias("key"))
    long_pairs = (grams.join(long_names, "key")
                  .where(F.col("value").contains(F.col("name")))
                  .select("value", "name"))
    short_pairs = short_subs.join(short_names, "key").select("value", F.col("key").alias("name"))
    return long_pairs.unionByName(short_pairs).distinct()


def exclude_containing(df: DataFrame, column: str, names: DataFrame, name_column: str,
                       **options) -> DataFrame:
    """Rows of ``df`` whose ``column`` contains none of the names (case-sensitive)."""
    pairs = containing_pairs(df.select(column), column, names, name_column, **options)
    hits = pairs.select(F.col("value").alias("_hit")).distinct()
    return df.join(hits, df[column] == hits["_hit"], "left_anti")
