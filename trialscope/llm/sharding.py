"""Balanced shards of documents by vector bin packing.

Every shard should get the same number of bytes, tokens and rows.  Documents with
equal texts form a group that stays together.  Groups are placed one by one,
largest first, where the dot product of their sizes with what the shard has left
is highest (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011): a group
with many bytes and few rows goes where bytes rather than rows are left.

The driver never sees all groups.  Those that fill a noticeable part of a shard
are placed on their own, and there can be only a few thousand of them.  All others
are gathered by length and a hash of their text into a fixed number of bundles, and
a bundle is placed like a group.  A group larger than a whole shard is split among
all shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.llm.columns import word_count
from trialscope.storage import cut_lineage

SHARDS = 16
#: Groups above this part of a shard are placed alone.
PARTS = 256
#: Bundles per shard for each length of text, as powers of two up to ``LONGEST``: short and long texts can make up for each other.
BUNDLES, LONGEST = 64, 15
SIZES = ("size", "tokens", "rows")


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item: ``sizes`` has one row per item and one column per kind of size.

    As long as there are shards with room for an item's first size, it goes to one of them.
    """
    capacity = np.maximum(sizes.sum(axis=0) / shards, 1e-9)
    needs, left = sizes / capacity, np.ones((shards, sizes.shape[1]))
    placed = np.zeros(len(sizes), np.int32)
    for item in np.argsort(-needs.max(axis=1), kind="stable"):
        need = needs[item]
        score = left @ need
        fits = left[:, 0] >= need[0]
        chosen = int((np.where(fits, score, -np.inf) if fits.any() else score).argmax())
        left[chosen] -= need
        placed[item] = chosen
    return placed


def shard(docs: DataFrame, shards: int = SHARDS, tokens: Column | None = None, doc_id: str = "doc_id",
          text: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every document.

    ``size`` is the text's length in UTF-8 bytes plus 1, and ``tokens`` its number of
    tokens (by default of words).  ``slot`` numbers the documents of a shard from 0
    without gaps.  A null text counts as an empty one.  Equal texts share a shard,
    unless together they exceed one; then all shards take a part of them, by their
    ids.  Rows that repeat an id are placed like any other.
    """
    words = word_count(F.col(text)) if tokens is None else tokens
    own = F.coalesce(F.col(text), F.lit(""))
    # One pass over the texts; all that follows moves a few numbers per document.
    rows = cut_lineage(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(own) + 1).cast("long").alias("size"), F.crc32(own.cast("binary")).alias("text_crc32"),
        F.coalesce(words, F.lit(0)).cast("long").alias("tokens"), F.xxhash64(own).alias("group"), F.spark_partition_id().alias("part")))
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    totals = rows.agg(*sums).first()
    shares = {name: (totals[name] or 0) / shards for name in SIZES}
    groups = rows.groupBy("group").agg(*sums)
    filled = F.greatest(*[F.col(name) / F.lit(max(shares[name], 1e-9)) for name in SIZES])
    # At most ``len(SIZES) * PARTS * shards`` groups fill that much.
    large = groups.where(filled > 1 / PARTS).select("group", F.when(filled > 1, shards).otherwise(1).alias("pieces"))
    piece = F.pmod(F.xxhash64("doc_id"), F.col("pieces"))
    length = F.least(F.floor(F.log2("size")), F.lit(LONGEST))
    items = rows.join(F.broadcast(large), "group", "left").select(
        "doc_id", "size", "text_crc32", "tokens", "part",
        F.when(F.col("pieces").isNull(), F.pmod("group", F.lit(BUNDLES * shards))).otherwise(F.col("group")).alias("item"),
        F.coalesce(piece, -1 - length).cast("int").alias("piece"))
    found = items.groupBy("item", "piece").agg(*sums).orderBy("item", "piece").toArrow()
    placed = place(np.stack([found[name].to_numpy() for name in SIZES], axis=1).astype(float), shards)
    places = docs.sparkSession.createDataFrame(pa.table({"item": found["item"], "piece": found["piece"], "shard": pa.array(placed)}))
    sharded = items.join(F.broadcast(places), ["item", "piece"])
    # Numbers run on from one part of the input to the next.
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sharded.groupBy("shard", "part").agg(F.count("*").alias("rows")).select(
        "shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return sharded.withColumn("number", number).join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("number") - 1).alias("slot"))
