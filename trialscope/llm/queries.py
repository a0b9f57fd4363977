"""Ready-to-run jobs on a folder with the tables ``documents``, ``labels``, ``embeddings`` and ``pages``.

Each takes ``(spark, data_dir)``, works on whole tables, and returns a DataFrame.
"""

from __future__ import annotations

import os
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm import (bpe, language, mixing, neighbours, pii, quality, sharding, simhash, token_files, toxicity, url_rules,
                            whitening)
from trialscope.sources.tables import read_table
from trialscope.storage import table_path

VOCABULARY = "word_bpe_49k.json"


def vocabulary(folder: str | None = None) -> str:
    """The tokenizer file of these jobs, from ``folder`` or else the one that TOKENIZER_DIR names."""
    return bpe.read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def pseudonym_key() -> str:
    """The secret of all pseudonyms, from PSEUDONYM_KEY.  Without it they are only good for trials."""
    if "PSEUDONYM_KEY" not in os.environ:
        warnings.warn("PSEUDONYM_KEY is not set: anyone can trace these pseudonyms back", stacklevel=2)
    return os.environ.get("PSEUDONYM_KEY", "no secret")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of its ids and of its decoded text."""
    return bpe.round_trip(read_table(spark, data_dir, "documents"), vocabulary())


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, and its offending sentences, learned from the labels of four folds in five."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.fit(docs, labels.where(language.remainder(F.col("doc_id"), 5) != 0))
    return toxicity.predict(docs, model).select(
        "doc_id", (language.remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "worst_sentence", "offending")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal values replaced by pseudonyms, and their number."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.pseudonymise(docs, pseudonym_key())[0]


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents to new compressed files, and lists what these hold."""
    path = table_path(spark, f"token_files/{uuid.uuid4().hex}")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), vocabulary(), path)
    return token_files.read_index(spark, path)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_rules.judge(read_table(spark, data_dir, "pages"))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document, whether it fails the base rules, and whether the full policy keeps it."""
    entries = quality.ledger(read_table(spark, data_dir, "documents"))
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          (~F.col("passes_base")).alias("base_failed"), F.col("passes_full").alias("kept"), "failures")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and the smallest document id of its group of near copies."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.mix(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two folds in three."""
    docs, held_out = read_table(spark, data_dir, "documents"), language.remainder(F.col("doc_id"), 3) == 1
    model = language.fit(docs.where(~held_out))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return whitening.whiten(vectors, whitening.fit(vectors))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal size.  The sizes decide, so a further shard would move any document."""
    found = sharding.shard(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
