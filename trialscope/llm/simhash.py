"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few differing bits are found by the general pigeonhole
principle (Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018).
The 64 bits are grouped into partitions, correlated bits together.  If the
partitions' own thresholds add up to the allowed distance less the number of
partitions, plus one, two fingerprints within that distance are within the
threshold of at least one partition.  Dynamic programming gives each partition
the threshold that keeps the estimated number of probes and candidates lowest;
the estimates steer only the work, never the result.

Texts are read once, without a shuffle.  Everything after that moves only
distinct fingerprints, so exact copies, however many, cost one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from trialscope.executors import send_package
from trialscope.llm.columns import free_name, with_value
from trialscope.operators.components import connected_components
from trialscope.storage import cut_lineage

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Shingles whose bits are counted at once, so that a very long text needs little memory.
COUNTED_AT_ONCE = 1 << 16
#: Fingerprints, at most, whose pairs show how often the bits of a partition differ together.  They only steer the work.
COMPARED = 2000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of its shingles' hashes.

    Words are separated by ASCII white space, A-Z count as a-z, and repeated
    shingles count each time.  A text of fewer words is one shingle; a text
    without words, or a null one, has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, COUNTED_AT_ONCE):
        some = hashes[at:at + COUNTED_AT_ONCE]
        counts += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (a long) for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(value.as_py(), shingle_words) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    send_package(docs.sparkSession)
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(run, f"doc_id {chosen.schema[0].dataType.simpleString()}, fingerprint long")


@dataclass(frozen=True)
class Partition:
    """Some of the 64 bits, and how many of them may differ in a probe (-1: the partition is not probed)."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))

    def flips(self) -> list[tuple[int, int]]:
        """Every change of 1 to ``threshold`` bits, with its highest bit."""
        return [(_signed(sum(1 << b for b in chosen)), _signed(1 << chosen[-1]))
                for size in range(1, self.threshold + 1) for chosen in combinations(sorted(self.bits), size)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def bit_pairs(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each two bits the number that have both set, over all of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy().astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            n += len(values)
        cells = np.append(both.ravel(), n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells.astype(np.int64))], ["cell", "n"])

    send_package(distinct.sparkSession)
    rows = distinct.select("fingerprint").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    cells = np.zeros(BITS * BITS + 1, np.int64)
    for cell, n in rows:
        cells[cell] = n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def compared_pairs(distinct: DataFrame) -> np.ndarray:
    """The differing bits of every two among ``COMPARED`` fingerprints, the same ones on every run."""
    some = distinct.select("fingerprint").orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(COMPARED).toArrow()
    values = some["fingerprint"].to_numpy().astype("<i8").view("<u8")
    one, other = np.triu_indices(len(values), 1)
    return values[one] ^ values[other]


def within(bits: tuple[int, ...], p: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Estimated shares of all fingerprint pairs that differ in at most 0, 1, ... of these bits.

    Bits that go together differ together, so ``pairs`` has more pairs with few
    differences than independent bits would give.  What is too rare to show there
    is estimated from ``p``, how often each bit is set.
    """
    alone = np.array([1.0])
    for b in bits:
        q = 2 * p[b] * (1 - p[b])
        alone = np.convolve(alone, [1 - q, q])
    mask = np.uint64(sum(1 << b for b in bits))
    seen = np.bincount(np.bitwise_count(pairs & mask), minlength=len(alone)) / max(len(pairs), 1)
    return np.maximum(np.cumsum(alone), np.cumsum(seen))


def correlated_groups(n: int, both: np.ndarray, groups: int) -> list[tuple[int, ...]]:
    """Splits the bits into groups of nearly equal size, each next bit joining the group it correlates with most."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    related = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    free, found = set(range(BITS)), []
    for g in range(groups):
        size = len(free) // (groups - g)
        group = [min(free, key=lambda b: (-related[b, sorted(free - {b})].max(initial=0), b))]
        free.remove(group[0])
        while len(group) < size:
            group.append(min(free, key=lambda b: (-related[b, group].sum(), b)))
            free.remove(group[-1])
        found.append(tuple(sorted(group)))
    return found


def allocate(n: int, both: np.ndarray, pairs: np.ndarray, distance: int = MAX_DISTANCE) -> list[Partition]:
    """Partitions and thresholds with the lowest estimated cost for ``n`` fingerprints.

    ``both`` comes from ``bit_pairs`` and ``pairs`` from ``compared_pairs``.

    The cost of a threshold is the number of probes it makes plus the number of
    fingerprint pairs it is expected to bring together.
    """
    n = max(n, 1)  # without any fingerprints, the plan with the fewest probes is still the best
    p = np.diag(both) / n
    best: tuple[float, list[Partition]] | None = None
    for groups in range(1, distance + 2):
        parts = correlated_groups(n, both, groups)
        budget = distance - groups + 1
        # table[s]: lowest cost so far with thresholds adding up to s, and these thresholds.
        table: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for bits in parts:
            shares = within(bits, p, pairs)
            costs, probes = {-1: 0.0}, 1.0
            for t in range(distance + 1):
                costs[t] = n * (probes + 1) + n * n / 2 * float(shares[t])
                probes += len(list(combinations(range(len(bits)), t + 1))) / 2
            table = _cheapest((s + t, cost + costs[t], chosen + (t,))
                              for s, (cost, chosen) in table.items() for t in costs)
        cost, thresholds = table[budget]
        if best is None or cost < best[0]:
            best = cost, [Partition(b, t) for b, t in zip(parts, thresholds)]
    return best[1]


def _cheapest(options: Iterator[tuple[int, float, tuple[int, ...]]]) -> dict[int, tuple[float, tuple[int, ...]]]:
    table: dict[int, tuple[float, tuple[int, ...]]] = {}
    for total, cost, chosen in options:
        if total not in table or cost < table[total][0]:
            table[total] = cost, chosen
    return table


def links(distinct: DataFrame, partitions: list[Partition], distance: int = MAX_DISTANCE) -> DataFrame:
    """``src, dst``: different fingerprints within ``distance`` bits, each pair at least once.

    Of two fingerprints that differ inside a partition, only the one with a 0 in
    the highest differing bit probes.
    """
    probed = [(i, p) for i, p in enumerate(partitions) if p.threshold >= 0]
    fp = F.col("fingerprint")

    def key(i: int, value: Column, changed: bool) -> Column:
        return F.struct(F.lit(i).alias("part"), value.alias("key"), F.lit(changed).alias("changed"))

    def probes(i: int, p: Partition) -> Column:
        own = fp.bitwiseAND(F.lit(p.mask))
        flips = p.flips()
        if not flips:
            return F.array(key(i, own, False))
        options = F.array(*[F.struct(F.lit(flip).alias("flip"), F.lit(high).alias("high")) for flip, high in flips])
        usable = F.filter(options, lambda o: fp.bitwiseAND(o["high"]) == 0)
        return F.concat(F.array(key(i, own, False)),
                        F.transform(usable, lambda o: key(i, own.bitwiseXOR(o["flip"]), True)))

    left = distinct.select(fp.alias("src"), F.inline(F.flatten(F.array(*[probes(i, p) for i, p in probed]))))
    right = distinct.select(fp.alias("dst"), F.inline(F.array(*[
        F.struct(F.lit(i).alias("part"), fp.bitwiseAND(F.lit(p.mask)).alias("key")) for i, p in probed])))
    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= distance
    return (left.join(right, ["part", "key"]).where(near & (F.col("changed") | (F.col("src") < F.col("dst"))))
            .select("src", "dst"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the smallest
    document id that can be reached over fingerprints at most ``distance`` bits
    apart; a document without near copies is its own.  Null ids are never the
    smallest.  Texts without words all have the fingerprint 0 and are linked.
    """
    prints, classes = _classes(docs, shingle_words, distance, doc_id, text)
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _classes(docs: DataFrame, shingle_words: int, distance: int, doc_id: str, text: str) -> tuple[DataFrame, DataFrame]:
    """``doc_id, fingerprint`` of every row, and ``fingerprint, component_id, kept`` of every fingerprint.

    ``kept`` is the fingerprint of the document that has the component's smallest id.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words, doc_id, text))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    partitions = allocate(*bit_pairs(distinct), compared_pairs(distinct), distance)
    edges = cut_lineage(links(distinct, partitions, distance).distinct())
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    linked = connected_components(nodes, edges).join(distinct, F.col("node") == F.col("fingerprint"))
    first = F.struct(F.col("first_id").isNull().alias("no_id"), "first_id", "fingerprint")
    smallest = linked.groupBy("component").agg(F.min(first).alias("smallest"))
    linked = linked.join(smallest, "component").select("node", "smallest")
    return prints, cut_lineage(distinct.join(linked, F.col("node") == F.col("fingerprint"), "left").select(
        "fingerprint", F.coalesce("smallest.first_id", "first_id").alias("component_id"),
        F.coalesce("smallest.fingerprint", "fingerprint").alias("kept")))


def _with_fingerprint(docs: DataFrame, name: str, text: str, shingle_words: int) -> DataFrame:
    """Whole rows with their fingerprint, a long, in a further column."""
    place = docs.columns.index(text)
    # Spark's Arrow functions can't take column names with dots.
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(value.as_py(), shingle_words) for value in batch.column(place)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "found"])

    return plain.mapInArrow(run, StructType([*plain.schema, StructField("found", LongType())])).toDF(*docs.columns, name)


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                   distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id, if any has an id.

    Only ids of removed and repeated documents are joined to the texts, once.
    Different texts that share an id, or have none, are told apart by their
    fingerprints; only theirs are computed again.
    """
    prints, classes = _classes(docs, shingle_words, distance, doc_id, text)
    stays = (F.col("fingerprint") == F.col("kept")) & (F.col("doc_id") == F.col("component_id"))
    groups = cut_lineage(prints.where(F.col("doc_id").isNotNull()).join(classes, "fingerprint").groupBy("doc_id").agg(
        F.coalesce(F.bool_or(stays), F.lit(False)).alias("stays"), F.count("*").alias("rows")).where("rows > 1 or not stays"))
    own, other, state, found, kept = F.col(f"`{doc_id}`"), *(free_name(docs, name) for name in ("other_id", "state", "found", "kept"))
    joined = docs.join(groups.select(F.col("doc_id").alias(other), F.when(F.col("stays"), "unclear").otherwise("goes").alias(kept)),
                       own == F.col(other), "left")
    # A generated column keeps Spark from filtering below the join, so both uses share it.
    judged = with_value(joined, state, F.when(own.isNull(), "unclear").otherwise(F.coalesce(kept, F.lit("stays")))).drop(other, kept)
    unclear = _with_fingerprint(judged.where(F.col(state) == "unclear").drop(state), found, text, shingle_words)
    winners = classes.where("fingerprint = kept").select(F.col("component_id").alias(other), F.col("kept").alias(kept))
    once = unclear.join(winners, (F.col(found) == F.col(kept)) & own.eqNullSafe(F.col(other)), "left_semi")
    return judged.where(F.col(state) == "stays").drop(state).unionByName(once.dropDuplicates([doc_id, found]).drop(found))
