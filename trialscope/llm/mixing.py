"""Mixing sources to target weights with whole blocks of words.

Each source gets a target number of words by its weight, at most ``repeats``
times what it has; what a capped source cannot use is shared again by weight.
The mix is counted in blocks of equal length.  Sainte-Lague apportionment
(highest quotients ``votes / (2k + 1)``) gives every source a whole number of
blocks, and then every shard of a source, so that the quotas add up exactly.
A shard holds documents of one source, as one ring of words in seeded order;
its quota is the run of blocks that begins at a seeded block.  What a quota
exceeds the shard's repeated words by goes to the source's other shards.

Only ids and word counts are shuffled.  A source has as many shards as its words
need.  Rows are dealt into cells, as many as all words need, and a shard is made
of whole cells: so no task holds many rows, and small sources have few shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.llm.columns import free_name, word_count
from trialscope.storage import cut_lineage

WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 128
SHARD_WORDS = 250_000
MAX_SHARDS = 4096
SOURCE = ["has_source", "source"]


def apportion(parties: DataFrame, group: Sequence[str], party: Sequence[str], votes: str, seats: str,
              out: str) -> DataFrame:
    """Sainte-Lague: shares the group's ``seats`` among its rows by ``votes``, in a new column ``out``.

    With N seats, V votes and S parties, a party surely holds the seats it
    would get at the divisor V / (N - S/2), and gets at most those at
    V / (N + S/2).  Only the quotients in between are ranked: about two per
    party, however many seats there are.  Ties go to the first by ``party``,
    whose columns must be unique in a group.
    """
    whole = Window.partitionBy(*group)
    share = F.coalesce(F.try_divide(F.col(votes), F.sum(votes).over(whole)), F.lit(0.0))
    slack = F.count("*").over(whole) / 2

    def rounded(total: Column) -> Column:
        return F.floor(F.greatest(total, F.lit(0.0)) * share + 0.5).cast("long")

    bounds = parties.withColumns({"least_": rounded(F.col(seats) - slack), "most_": rounded(F.col(seats) + slack)})
    bounds = bounds.withColumn("open_", F.col(seats) - F.sum("least_").over(whole))
    rivals = bounds.withColumn("k_", F.explode(F.sequence("least_", "most_")))
    by_quotient = whole.orderBy(F.desc(F.col(votes) / (2 * F.col("k_") + 1)), *party)
    rivals = rivals.withColumn("won_", (F.row_number().over(by_quotient) <= F.col("open_")) & (F.col(votes) > 0))
    seated = rivals.withColumn(out, F.col("least_") + F.count_if("won_").over(Window.partitionBy(*group, *party)))
    return seated.where("k_ = least_").drop("least_", "most_", "open_", "k_", "won_")


def source_targets(sources: DataFrame, share: float, weights: Sequence[float], repeats: float) -> DataFrame:
    """Adds each source's ``target``: its weighted part of ``share`` times all words, capped at ``repeats`` times its own.

    Resharing the excess again and again ends where every uncapped source gets
    the same number of words per weight.  Sources are sorted by how early they
    reach their cap, and that number is read off at the first one that does not.
    One row per source: this table is small whatever the input.
    """
    place = F.row_number().over(Window.orderBy(F.desc("has_source"), "source")) - 1
    df = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)))
    df = df.withColumns({"cap": F.col("source_size") * repeats, "full_at": F.col("source_size") * repeats / F.col("weight")})
    early = Window.orderBy("full_at", F.desc("has_source"), "source")
    before = F.coalesce(F.sum("cap").over(early.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(early.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    df = df.withColumn("level", (F.sum("source_size").over(every) * share - before) / left)
    level = F.min_by("level", F.when(F.col("level") <= F.col("full_at"), F.col("full_at"))).over(every)
    return df.withColumn("target", F.least("cap", F.coalesce(F.col("weight") * level, F.col("cap")))).drop(
        "weight", "cap", "full_at", "level")


def _overlap(start: Column, length: Column, since: Column, until: Column) -> Column:
    return F.greatest(F.lit(0), F.least(start + length, until) - F.greatest(start, since))


def mix(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = WEIGHTS, repeats: int = 2, seed: int = 42,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How many words of each document the mix takes: ``doc_id, size, source_size, target, taken``.

    One row per row of ``docs``.  ``share`` is the size of the mix relative to
    all words.  Sources take the ``weights`` in turn, in code point order, null
    last.  ``taken`` counts repeats; it is at most ``repeats * size``, and a whole
    multiple of ``size`` except for the documents at both ends of a shard's run.
    Documents without words are never taken.  Reruns take the same words.
    """
    sizes = cut_lineage(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).isNotNull().alias("has_source"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"), word_count(F.col(text)).alias("size")))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    most = min(MAX_SHARDS, total // SHARD_WORDS + 1)
    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = sizes.withColumns({"order": order, "cell": F.pmod(F.xxhash64(order), F.lit(most))})

    cells = cut_lineage(placed.groupBy(*SOURCE, "cell").agg(F.sum("size").alias("cell_size")))
    sources = source_targets(cells.groupBy(*SOURCE).agg(F.sum("cell_size").alias("source_size")),
                             share, weights, repeats)
    own_shards = F.least(F.lit(most), F.expr(f"source_size div {SHARD_WORDS} + 1"))
    in_shard = Window.partitionBy(*SOURCE, "shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.join(sources.select(*SOURCE, own_shards.alias("shards")), SOURCE).select(
        *SOURCE, "cell", "cell_size", F.pmod("cell", "shards").alias("shard"))
    cells = cells.withColumn("cell_start", F.sum("cell_size").over(in_shard) - F.col("cell_size"))
    shards = cells.groupBy(*SOURCE, "shard").agg(F.sum("cell_size").alias("shard_size"))
    sources = sources.withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS))
    sources = apportion(sources, [], SOURCE, "target", "blocks", "source_blocks").drop("blocks")
    quotas = apportion(shards.join(sources, SOURCE), SOURCE, ["shard"], "shard_size", "source_blocks", "quota")
    # Words beyond a shard's cap fill the room that the source's other shards have, one after the other.
    over = F.col("quota") * BLOCK_WORDS - F.col("shard_size") * repeats
    whole = Window.partitionBy(*SOURCE)
    before = whole.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    quotas = quotas.withColumns({"room": F.greatest(F.lit(0), -over), "excess": F.greatest(F.lit(0), over)})
    quotas = quotas.withColumn("left", F.sum("excess").over(whole) - F.coalesce(F.sum("room").over(before), F.lit(0)))
    words = (F.col("quota") * BLOCK_WORDS - F.col("excess") + F.least("room", F.greatest(F.lit(0), F.col("left"))))
    first = F.pmod(F.xxhash64(F.lit(seed), *SOURCE, "shard"), F.greatest(F.lit(1), F.expr(f"shard_size div {BLOCK_WORDS}")))
    quotas = cut_lineage(quotas.select(
        *SOURCE, "shard", "shard_size", "source_size", "target",
        F.coalesce(F.call_function("div", words, F.nullif("shard_size", F.lit(0))), F.lit(0)).alias("passes"),
        F.coalesce(F.try_mod(words, F.col("shard_size")), F.lit(0)).alias("rest"), (first * BLOCK_WORDS).alias("since")))

    quotas = quotas.join(cells.select(*SOURCE, "shard", "cell", "cell_start"), [*SOURCE, "shard"])
    in_cell = Window.partitionBy(*SOURCE, "cell").orderBy("order", "doc_id", "size")
    placed = placed.withColumn("inside", F.sum("size").over(in_cell.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    until = F.col("since") + F.col("rest")
    start, size, around = F.col("cell_start") + F.col("inside"), F.col("size"), F.col("shard_size")
    taken = size * F.col("passes") + _overlap(start, size, F.col("since"), until) + _overlap(
        start + around, size, F.col("since"), until)
    return placed.join(quotas, [*SOURCE, "cell"]).select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", **options: object) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes the document, to the nearest whole number.

    Texts are never cut.  Rows that share an id (null included) are repeated alike.
    """
    copies, key = free_name(docs, "copies"), free_name(docs, "key")
    plan = (mix(docs, doc_id=doc_id, **options).groupBy(F.col("doc_id").alias(key))
            .agg(F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias(copies)).where(f"`{copies}` > 0"))
    joined = docs.join(plan, F.col(f"`{doc_id}`").eqNullSafe(F.col(key)))
    repeated = joined.select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(F.sequence(F.lit(1), copies)))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
