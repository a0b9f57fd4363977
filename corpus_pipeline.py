"""From raw documents to token ids: quality, near copies, personal data, source mix, encoding.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that the
one before it kept.  ``run`` stores each stage's result as Parquet and reads it
again, so a stage that fails, or loses its executors, never repeats earlier ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm import bpe, mixing, pii, quality, queries, simhash
from trialscope.sources.tables import read_table
from trialscope.storage import store, table_path


def own_columns(docs: DataFrame) -> list[str]:
    """The names of the columns of ``docs``, quoted since some hold dots."""
    return [f"`{name}`" for name in docs.columns]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass all rules of the quality policy."""
    measured, entry = quality.measured(docs)
    return measured.where(quality.passes(entry)).select(*own_columns(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_copies(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with pseudonyms for personal values; ``n_chars``, if there, follows the new text."""
    hidden, _ = pii.pseudonymise(docs, queries.pseudonym_key())
    hidden = hidden.select(*own_columns(docs))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else hidden


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encoded(docs, queries.vocabulary())


STAGES = [
    ("quality_rules", keep_good),
    ("near_dedup", drop_copies),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder; each run stores its stages in a new folder."""
    docs, folder = read_table(spark, data_dir, "documents"), f"corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), table_path(spark, f"{folder}/{name}"))
    return docs
