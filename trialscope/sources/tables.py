"""Reading the raw export tables of a data folder.

A data folder holds one Parquet table per input: ``registry_lines``,
``legacy_lines`` and ``company_lines`` (one raw line per row, with its file
name and 1-based line number), ``export_archives`` (zip archives as binary) and
``record_updates`` (the update feed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialscope.operators.partitioning import spread


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of raw lines for parsing, spread over all cores even if it is one small file."""
    return spread(read_table(spark, data_dir, name), ("file_name", "line_no"))


def registry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_lines")


def legacy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "legacy_lines")


def company_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_lines")


def export_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_archives")


def record_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_updates")
