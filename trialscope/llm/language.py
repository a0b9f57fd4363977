"""Language identification with string kernels.

Two texts are similar if they share character n-grams: the kernel counts the
n-grams of one to three characters present in both, divided by the geometric
mean of what each has.  Nystroem's method expresses it by the similarity to a few
landmark texts, and kernel ridge regression learns one language against the
rest.  All of it is linear in the n-grams that a text has, so a batch of texts is
scored with one matrix product.

The model is fitted on a bounded number of labelled texts per language, whose
n-gram sets are made where the texts lie.  Scoring is a narrow pass over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.executors import send_package

UNKNOWN = "und"
LONGEST = 3
#: N-grams are told apart by hashed slots.
SLOT_BITS = 15
SLOTS = 1 << SLOT_BITS
#: Labelled texts per language that the model is fitted on, about; landmarks are taken from them in turn.
FIT_TEXTS, LANDMARKS = 600, 256
RIDGE = 1e-2


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def present(text: str | None) -> np.ndarray | None:
    """Slots of the n-grams in a text, each once; None if it has no letter.

    Case is ignored, and anything between letters counts as one space.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letters = _letters()[points]
    if not letters.any():
        return None
    kept = letters | np.append(True, letters[:-1])
    points = np.where(letters, points, 32)[kept].astype(np.uint32)
    found, code = np.zeros(SLOTS, bool), np.zeros(len(points), np.uint32)
    for n in range(LONGEST):
        code = (code[:len(points) - n] * np.uint32(0x01000193)) ^ points[n:]
        found[(code + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(32 - SLOT_BITS)] = True
    return np.flatnonzero(found)


@dataclass(frozen=True)
class Model:
    """``weights`` has a column per language, to be summed over a text's slots and divided by the root of their number."""

    languages: tuple[str, ...]
    weights: np.ndarray
    constant: np.ndarray

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        sets = np.zeros((len(texts), SLOTS), np.float32)
        for row, slots in zip(sets, texts):
            row[slots] = 1
        return sets @ self.weights / np.sqrt(np.maximum(sets.sum(axis=1, keepdims=True), 1)) + self.constant


def _unit_sets(packed: np.ndarray) -> np.ndarray:
    sets = np.unpackbits(packed, axis=1).astype(np.float32)
    return sets / np.sqrt(np.maximum(sets.sum(axis=1, keepdims=True), 1))


def fit_model(languages: list[str], packed: np.ndarray, seed: int = 42) -> Model:
    """Fits the model to one row of slots per labelled text, a bit for each; few rows are unpacked at once."""
    names = tuple(sorted(set(languages)))
    if not names:
        return Model((), np.zeros((SLOTS, 0), np.float32), np.zeros(0, np.float32))
    labels = np.array([names.index(language) for language in languages])
    order = np.random.default_rng(seed).permutation(len(labels))
    turn = np.zeros(len(labels), int)
    for language in range(len(names)):
        own = order[labels[order] == language]
        turn[own] = np.arange(len(own))
    chosen = np.argsort(turn, kind="stable")[:LANDMARKS]
    landmarks = _unit_sets(packed[chosen])
    kernel = np.concatenate([_unit_sets(packed[at:at + 256]) @ landmarks.T for at in range(0, len(packed), 256)])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    large = values > 1e-6 * values.max()
    root = vectors[:, large] / np.sqrt(values[large])
    features = np.column_stack([kernel @ root, np.ones(len(kernel))])
    # Every language weighs the same, however many texts it has.
    weight = 1 / np.bincount(labels)[labels][:, None]
    target = np.eye(len(names))[labels]
    penalty = np.eye(features.shape[1]) * RIDGE / 10
    penalty[-1, -1] = 1e-9
    solved = np.linalg.solve(features.T @ (features * weight) + penalty, features.T @ (target * weight))
    return Model(names, (landmarks.T @ root @ solved[:-1]).astype(np.float32), solved[-1].astype(np.float32))


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", seed: int = 42) -> Model:
    """Fits a model to rows with a text and a language: all of a rare language, about ``FIT_TEXTS`` of others.

    Copies of a text within a language count once.
    """
    send_package(docs.sparkSession)
    rows = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where(
        F.col("text").isNotNull() & F.col("lang").isNotNull())
    hashed = F.xxhash64(F.lit(seed), "text")
    counts = dict(map(tuple, rows.select("lang", hashed.alias("hash")).distinct().groupBy("lang").count().collect()))
    if not counts:
        return fit_model([], np.empty((0, SLOTS // 8), np.uint8))
    shares = F.create_map(*[F.lit(v) for name, n in counts.items() for v in (name, -(-n // FIT_TEXTS))])
    some = rows.where(F.pmod(hashed, shares[F.col("lang")]) == 0).dropDuplicates(["lang", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, language in zip(batch.column(0), batch.column(1)):
                if (slots := present(value.as_py())) is not None:
                    bits = np.zeros(SLOTS, bool)
                    bits[slots] = True
                    yield pa.RecordBatch.from_arrays([pa.array([language.as_py()]), pa.array([np.packbits(bits).tobytes()])],
                                                     ["lang", "bits"])

    table = some.mapInArrow(run, "lang string, bits binary").toArrow().to_pylist()
    table.sort(key=lambda row: (row["lang"], row["bits"]))
    packed = np.frombuffer(b"".join(row["bits"] for row in table), np.uint8).reshape(-1, SLOTS // 8)
    return fit_model([row["lang"] for row in table], packed, seed)


def predict(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; a null text or one without letters is ``und`` with score 0."""
    send_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                sets = [present(value.as_py()) for value in batch.column(1)]
                names, scores = [UNKNOWN] * len(sets), np.zeros(len(sets))
                known = [i for i, slots in enumerate(sets) if slots is not None and model.languages]
                if known:
                    found = model.scores([sets[i] for i in known])
                    scores[known] = np.clip(found.max(axis=1), 0, 1)
                    for i, best in zip(known, found.argmax(axis=1)):
                        names[i] = model.languages[best]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(scores)],
                                                 ["doc_id", "lang_pred", "score"])

    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(run, f"doc_id {chosen.schema[0].dataType.simpleString()}, lang_pred string, score double")


def remainder(doc_id: Column, parts: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of parts."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts
