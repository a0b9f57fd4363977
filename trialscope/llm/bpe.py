"""Byte-pair encoding of whole texts with the vocabulary of a public tokenizer file.

A piece of text starts as a doubly linked list of single-character symbols.  A
priority queue holds the merge rank of every neighbouring pair; the best pair is
joined, its new neighbours are queued, and queue entries whose symbols have
changed meanwhile are skipped.  Decoding concatenates vocabulary strings in the
way of the tokenizer file.

Texts are encoded where they lie, batch by batch: no shuffle.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.executors import send_package
from trialscope.llm.word_memory import WordMemory

#: Pieces of words whose ids a worker remembers, about 200 bytes each; beyond it the older half is forgotten.
REMEMBERED_PIECES = 60_000


class Recent(dict):
    """A bounded memory of a function's results: unknown keys are computed, the older half is dropped when full."""

    def __init__(self, compute, limit: int = REMEMBERED_PIECES):
        super().__init__()
        self._compute, self._limit, self._older = compute, limit // 2, {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


def lowers(spec: dict) -> bool:
    """Whether a tokenizer file puts all texts in lower case."""
    normalizer = spec.get("normalizer") or {}
    return "Lowercase" in [step["type"] for step in normalizer.get("normalizers", [normalizer]) if step]


def _ascii_split(spec: dict):
    """The file's own splitting rule for lower-cased printable ASCII words, or None if it does more than that.

    On such words a byte-level alphabet changes nothing, nor does Unicode
    normalisation, so the library need not be asked about each of them.
    """
    steps = (spec.get("normalizer") or {}).get("normalizers", [])
    rules = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if not (sorted(s["type"] for s in steps) == ["Lowercase", "NFC", "Replace"]
            and all(s["pattern"] == {"Regex": r"\s+"} for s in steps if s["type"] == "Replace")
            and [r["type"] for r in rules] == ["Split", "ByteLevel"]
            and rules[0]["behavior"] == "Removed" and rules[0]["invert"] and "Regex" in rules[0]["pattern"]
            and not rules[1]["add_prefix_space"] and not rules[1]["use_regex"]):
        return None
    return regex.compile(rules[0]["pattern"]["Regex"]).findall


class BpeCodec:
    """Encodes and decodes texts by a tokenizer file of the ``tokenizers`` library with a BPE model.

    Normalising and splitting are the file's own; merging is done here.
    """

    def __init__(self, definition: str, remembered: int = 1_000_000, at_once: int = 1 << 22):
        from tokenizers import Tokenizer

        spec, tokenizer = json.loads(definition), Tokenizer.from_str(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("dropout") or model.get("ignore_merges"):
            raise ValueError("only plain BPE vocabularies can be used")
        self._normalizer, self._splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self._decoder, self._ascii_pieces = tokenizer.decoder, _ascii_split(spec)
        vocab, self._end = model["vocab"], model.get("end_of_word_suffix") or ""
        self._vocab = vocab
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.strings = {**{i: s for s, i in vocab.items()}, **{i: s for s, i in self.special.items()}}
        # Whole numbers sort and hash faster than tuples: (left, right) -> (rank, joined), 32 bits each.
        self._merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._merges[vocab[left] << 32 | vocab[right]] = rank << 32 | vocab[left + right]
        self._pieces = Recent(self._merge)
        # No piece spans white space, so words can be encoded one by one.
        self._memory = WordMemory(lambda words: list(map(self._encode_word, words)), self._encode_text, self.special,
                                  lowers(spec), remembered, at_once)

    def _merge(self, piece: str) -> list[int]:
        """Ids of one piece."""
        vocab, merges = self._vocab, self._merges
        symbols = [vocab[c] for c in piece[:-1] if c in vocab]
        if (last := piece[-1:] + self._end) in vocab:
            symbols.append(vocab[last])
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [merges[pair] << 32 | i for i in range(n - 1) if (pair := symbols[i] << 32 | symbols[i + 1]) in merges]
        heapify(queue)
        while queue:
            best = heappop(queue)
            i, merge, new = best & 0xFFFFFFFF, best >> 32, best >> 32 & 0xFFFFFFFF
            j = after[i]
            if j >= n or symbols[i] < 0 or merges.get(symbols[i] << 32 | symbols[j]) != merge:
                continue  # a stale entry: one of its symbols has been joined to another
            symbols[i], symbols[j] = new, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (found := merges.get(new << 32 | symbols[k])) is not None:
                    heappush(queue, found << 32 | i)
            h = before[i]
            if h >= 0 and (found := merges.get(symbols[h] << 32 | new)) is not None:
                heappush(queue, found << 32 | h)
        return [s for s in symbols if s >= 0]

    def _encode_word(self, word: str) -> list[int]:
        if self._ascii_pieces and word.isascii() and word.isprintable():
            pieces = self._ascii_pieces(word.lower())
        else:
            normal = self._normalizer.normalize_str(word) if self._normalizer else word
            pieces = [p for p, _ in self._splitter.pre_tokenize_str(normal)] if self._splitter else [normal]
        if len(pieces) == 1:
            return self._pieces[pieces[0]]
        return [i for piece in pieces if piece for i in self._pieces[piece]]

    def _encode_text(self, text: str) -> list[int]:
        """Ids of a text in which special tokens stand for themselves."""
        out, at = [], 0
        for found in self._special.finditer(text):
            out += self._encode_word(text[at:found.start()])
            out.append(self.special[found.group()])
            at = found.end()
        return out + self._encode_word(text[at:])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text; a null text counts as an empty one."""
        return self._memory.encode(texts)

    def decode(self, ids: np.ndarray) -> str:
        """The text of encoded ids, special tokens included."""
        strings = map(self.strings.__getitem__, ids.tolist())
        return self._decoder.decode(list(strings)) if self._decoder else " ".join(strings)


@lru_cache(maxsize=2)
def codec(definition: str) -> BpeCodec:
    """The worker's codec for a tokenizer file; its memory lasts from task to task."""
    return BpeCodec(definition)


def read_definition(path: str) -> str:
    """The text of a tokenizer file, read where the job is started; tasks get it with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded(docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each text as an array.  One row per row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = list(codec(definition).encode(batch.column(1)))
            ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*parts, np.empty(0, np.int32)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    send_package(docs.sparkSession)
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(run, f"doc_id {chosen.schema[0].dataType.simpleString()}, ids array<int>")


def round_trip(docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes each text, decodes its ids, and returns digests of both.

    ``doc_id, n_tokens, ids_sha256, decoded_sha256``: SHA-256 of the ids as
    little-endian unsigned 32-bit integers, and of the decoded text in UTF-8.
    One row per row of ``docs``; a null text counts as an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(definition)
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for ids in bpe.encode(batch.column(1)):
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(ids.astype("<u4", copy=False)).hexdigest())
                text_digests.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()),
                 pa.array(text_digests, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    send_package(docs.sparkSession)
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(run, f"doc_id {chosen.schema[0].dataType.simpleString()}, n_tokens long, "
                                  "ids_sha256 string, decoded_sha256 string")
