"""Token ids of a corpus in compressed files that can be read at any place.

Documents are sorted by id over the whole corpus, and each block of them is
compressed by a grammar (Re-Pair: Larsson and Moffat, "Off-line dictionary-based
compression", DCC 1999): frequent pairs of neighbouring ids are replaced by new
symbols until none is left.  A block stores its rules and the length of each rule's
expansion, so that any range of ids is decoded without expanding the rest.

Blocks are rows of Parquet files, which Spark writes and commits task by task;
a lost executor costs only its unfinished blocks.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trialscope.executors import send_package
from trialscope.llm.bpe import lowers
from trialscope.llm.word_memory import WordMemory

END_ID = 2
#: A block ends with the document that brings it to this many ids.
BLOCK_IDS = 1 << 21
#: A pair is replaced if it occurs this often in its block.
FREQUENT = 16
#: Rounds over a whole block; they do most of the replacing.
WHOLE_ROUNDS = 2
_SLOTS = 20
_UNUSED = np.int32(1 << 30)


class Grammar:
    """A sequence of ids as ``symbols`` and ``rules``.

    Symbols from ``first_rule`` on stand for the two symbols in their row of
    ``rules``.  ``rounds`` holds the first symbol of each round: a rule refers only
    to ids and to rules of earlier rounds.  ``lengths`` has each rule's number of ids.
    """

    def __init__(self, symbols: np.ndarray, first_rule: int, rounds: np.ndarray, rules: np.ndarray, lengths: np.ndarray):
        self.symbols, self.first_rule, self.rounds, self.rules, self.lengths = symbols, first_rule, rounds, rules, lengths

    @classmethod
    def of(cls, ids: np.ndarray, frequent: int = FREQUENT) -> Grammar:
        """Replaces frequent pairs in rounds, each all that do not overlap, until no pair is frequent."""
        symbols = ids.astype(np.int32)
        first = free = int(symbols.max(initial=-1)) + 1
        rounds = []
        for _ in range(WHOLE_ROUNDS):
            at, rank = _replaceable(symbols, frequent)
            if not len(at):
                break
            new, pairs = _numbered(rank, symbols[at], symbols[at + 1])
            symbols[at] = free + new
            symbols = np.delete(symbols, at + 1)
            rounds.append(pairs)
            free += len(pairs)
        symbols, later = _later_rounds(symbols, free, frequent)
        rounds += later
        lengths = np.ones(first, np.int32)
        for pairs in rounds:
            lengths = np.append(lengths, lengths[pairs].sum(axis=1, dtype=np.int32))
        starts = first + np.cumsum([0, *map(len, rounds)])[:-1]
        return cls(symbols, first, starts.astype(np.int32), np.concatenate([np.empty((0, 2), np.int32), *rounds]), lengths[first:])

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        for start in self.rounds[::-1]:
            rule = symbols >= start
            if not rule.any():
                continue
            wide = np.repeat(symbols, rule + 1)
            at = np.flatnonzero(rule) + np.arange(int(rule.sum()))
            pairs = self.rules[symbols[rule] - self.first_rule]
            wide[at], wide[at + 1] = pairs[:, 0], pairs[:, 1]
            symbols = wide
        return symbols

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only the symbols that cover them are expanded."""
        if start == 0 and stop is None:
            return self._expand(self.symbols)
        sizes = np.ones(len(self.symbols), np.int64)
        rule = self.symbols >= self.first_rule
        sizes[rule] = self.lengths[self.symbols[rule] - self.first_rule]
        ends = np.cumsum(sizes)
        stop = int(ends[-1]) if stop is None else stop
        low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        skipped = int(ends[low - 1]) if low else 0
        return self._expand(self.symbols[low:high])[start - skipped:stop - skipped]


def _numbered(rank: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers the ranks that occur from 0, and gives the pair of each number."""
    used, new = np.unique(rank, return_inverse=True)
    where = np.empty(len(used), np.int64)
    where[new] = np.arange(len(rank))
    return new, np.stack([left[where], right[where]], axis=1)


def _chosen(rank: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Which of some places, in order, are replaced; given the ranks of their pairs and of the pairs before and after.

    Of overlapping pairs the more frequent one is taken; in a run of one pair, every other.
    """
    again, place = rank == before, np.arange(len(rank), dtype=np.int32)
    odd = (place - np.maximum.accumulate(np.where(again, 0, place))) & 1
    chosen = (rank != _UNUSED) & (odd == 0) & (again | (rank < before)) & (rank <= after)
    pays = np.bincount(rank[chosen]) >= 4  # others do not pay for their rule
    chosen[chosen] = pays[rank[chosen]]
    return chosen


def _by_frequency(counts: np.ndarray, frequent: int) -> np.ndarray:
    """Ranks from 0 for the highest count; ``_UNUSED`` for counts that are not frequent."""
    often = np.flatnonzero(counts >= frequent)
    ranks = np.full(len(counts), _UNUSED, np.int32)
    ranks[often[np.argsort(-counts[often], kind="stable")]] = np.arange(len(often), dtype=np.int32)
    return ranks


def _replaceable(symbols: np.ndarray, frequent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of frequent pairs that do not overlap, and the frequency rank of the pair at each place.

    Pairs are counted in hashed slots; a slot counts one of its pairs exactly and
    leaves the others to a later round.
    """
    pair = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:].astype(np.uint64)
    slot = (pair * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOTS)).astype(np.int32)
    owner = np.zeros(1 << _SLOTS, np.uint64)
    owner[slot] = pair
    slot[owner[slot] != pair] = 0
    count = np.bincount(slot, minlength=1 << _SLOTS)
    count[0] = 0
    rank = _by_frequency(count, frequent)[slot]
    at = np.flatnonzero(_chosen(rank, np.append(_UNUSED, rank[:-1]), np.append(rank[1:], _UNUSED)))
    return at, rank[at]


def _later_rounds(symbols: np.ndarray, free: int, frequent: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Further rounds over only those places whose pair may be frequent; gives the symbols and each round's rules.

    A replacement never makes a pair of older symbols more frequent.  So after one
    look at all pairs, the next round can only find frequent pairs beside the new
    symbols and among those that this round found but left.
    """
    size, rounds = len(symbols), []
    # Symbols stay where they are, linked to their neighbours; the one behind the last belongs to no pair.
    after, before = np.arange(1, size + 2, dtype=np.int32), np.arange(-1, size, dtype=np.int32)
    symbols = np.append(symbols, np.int32(-1))
    ranks = np.full(size + 2, _UNUSED, np.int32)
    pair = symbols[:-2].astype(np.uint64) << np.uint64(32) | symbols[1:-1].astype(np.uint64)
    slot = (pair * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOTS)).astype(np.int32)
    places = np.flatnonzero(np.bincount(slot, minlength=1 << _SLOTS)[slot] >= frequent)
    while len(places):
        _, own, counts = np.unique(symbols[places].astype(np.int64) << 32 | symbols[after[places]], return_inverse=True, return_counts=True)
        rank = _by_frequency(counts, frequent)[own]
        places, rank = places[rank != _UNUSED], rank[rank != _UNUSED]
        ranks[places] = rank
        chosen = _chosen(rank, ranks[before[places]], ranks[after[places]])
        ranks[places] = _UNUSED
        at, gone = places[chosen], after[places[chosen]]
        if not len(at):
            break
        new, pairs = _numbered(rank[chosen], symbols[at], symbols[gone])
        symbols[at], symbols[gone] = free + new, -1
        after[at] = after[gone]
        before[after[at]] = at
        rounds.append(pairs)
        free += len(pairs)
        near = np.unique(np.concatenate([at, before[at], places[~chosen]]))
        near = near[near >= 0]
        places = near[(symbols[near] >= 0) & (after[near] < size)]
    return symbols[symbols >= 0], rounds


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordMemory:
    """The worker's encoder for a file of the ``tokenizers`` library; its memory lasts from task to task.

    A token never spans a space or a newline, so words can be encoded on their own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode_words(words: list[str]) -> list[list[int]]:
        return [found.ids for found in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    return WordMemory(encode_words, lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
                      [token.content for token in tokenizer.get_added_tokens_decoder().values()],
                      lowers(json.loads(definition)))


def _blocks(documents: Iterator[tuple[object, np.ndarray]]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Documents in order, cut into blocks of about ``BLOCK_IDS`` ids; no document is split."""
    names, parts, size = [], [], 0
    for name, ids in documents:
        names.append(name)
        parts.append(ids)
        size += len(ids)
        if size >= BLOCK_IDS:
            yield names, parts
            names, parts, size = [], [], 0
    if names:
        yield names, parts


def write_token_files(docs: DataFrame, definition: str, path: str, doc_id: str = "doc_id", text: str = "text",
                      end_id: int = END_ID) -> None:
    """Encodes every text, appends ``end_id``, and writes the ids to a new folder in ascending ``doc_id`` order.

    Null ids come first; rows that share an id are written one after the other.
    The texts are shuffled once, by ranges of ids; blocks are compressed where they lie.
    """
    send_package(docs.sparkSession)
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = chosen.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def documents() -> Iterator[tuple[object, np.ndarray]]:
            for batch in batches:
                for name, ids in zip(batch.column(0).to_pylist(), encoder(definition).encode(batch.column(1))):
                    yield name, np.append(ids, np.int32(end_id))

        for number, (names, parts) in enumerate(_blocks(documents())):
            starts = np.cumsum([0, *map(len, parts)], dtype=np.int64)
            grammar = Grammar.of(np.concatenate(parts))
            yield pa.RecordBatch.from_pylist([{
                "part": part, "block": number, "n_ids": int(starts[-1]), "doc_ids": names,
                "doc_starts": starts.tobytes(), "symbols": grammar.symbols.tobytes(), "first_rule": grammar.first_rule,
                "rounds": grammar.rounds.tobytes(), "rules": grammar.rules.tobytes(),
                "rule_lengths": grammar.lengths.tobytes()}], schema=pa.schema([
                    ("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()),
                    ("doc_ids", pa.list_(batch_type)), ("doc_starts", pa.binary()), ("symbols", pa.binary()),
                    ("first_rule", pa.int32()), ("rounds", pa.binary()), ("rules", pa.binary()),
                    ("rule_lengths", pa.binary())]))

    batch_type = to_arrow_type(chosen.schema[0].dataType)
    by_id = chosen.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    by_id.mapInArrow(run, f"part int, block int, n_ids long, doc_ids array<{id_type}>, doc_starts binary, "
                          "symbols binary, first_rule int, rounds binary, rules binary, rule_lengths binary"
                     ).write.option("compression", "zstd").parquet(path)


def _grammar(row: dict) -> Grammar:
    def array(name: str) -> np.ndarray:
        return np.frombuffer(row[name], np.int32)

    return Grammar(array("symbols"), row["first_rule"], array("rounds"), array("rules").reshape(-1, 2),
                   array("rule_lengths"))


def read_ids(spark: SparkSession, path: str, doc_id: object) -> list[list[int]]:
    """The ids of one document (of each, if several share the id), decoded without the rest of their blocks."""
    found = []
    for row in spark.read.parquet(path).where(F.array_contains("doc_ids", doc_id)).toLocalIterator():
        starts, grammar = np.frombuffer(row["doc_starts"], np.int64), _grammar(row.asDict())
        found += [grammar.ids(starts[i], starts[i + 1]).tolist() for i, d in enumerate(row["doc_ids"]) if d == doc_id]
    return found


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Decodes all token files of a folder: ``doc_id, start, n_tokens, ids_crc32``, one row per document.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of the document's ids as little-endian unsigned 32-bit integers.
    """
    send_package(spark)
    blocks = spark.read.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                starts = np.frombuffer(row["doc_starts"], np.int64)
                ids = memoryview(_grammar(row).ids().astype("<i4", copy=False)).cast("B")
                sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(sums), pa.int32()), pa.array([row["block"]] * len(sums), pa.int32()),
                     batch.column("doc_ids")[i].values, pa.array(starts[:-1]), pa.array(np.diff(starts)),
                     pa.array(sums, pa.int64())], ["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32"])

    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    documents = blocks.mapInArrow(run, f"part int, block int, doc_id {id_type}, inside long, n_tokens long, ids_crc32 long")
    # Offsets: over the parts (one row per writing task), then over the blocks of each part.
    sizes = blocks.select("part", "block", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    inner = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    offsets = sizes.withColumn("inner", inner).join(parts, "part").select(
        "part", "block", (F.col("part_start") + F.col("inner")).alias("offset"))
    return documents.join(offsets, ["part", "block"]).select(
        "doc_id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
