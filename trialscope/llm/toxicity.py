"""Toxic documents and sentences, learned from labels of whole documents.

A document is toxic if at least one of its sentences is, but only documents are
labelled.  So each sentence gets a probability, the document's is their noisy-or
(one minus the product of the complements), and the weights are fitted to the
document labels through it (multiple-instance learning).  What the model learns
thus also points out the offending sentences.  Sentences without any telling word
take no part, and one base rate per document stands for all that the words don't
explain: a harmless text stays harmless however long it is.

Words are known by themselves and by their beginning with their length, which
carries over to inflected forms.  Only features that toxic documents have clearly
more often get a weight.  The model is fitted on a bounded number of labelled
documents; scoring is a narrow pass over all texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.executors import send_package
from trialscope.llm.bpe import Recent
from trialscope.storage import cut_lineage

#: Labelled documents that the model is fitted on, at most about this many.
FIT_DOCUMENTS = 20_000
SLOTS = 1 << 20
MAX_FEATURES = 20_000
#: How clearly toxic documents must have a feature more often, in standard errors.
MIN_SURPLUS = 4.0
#: A sentence is reported as offending from this probability on.  It is low because one offending sentence is enough
#: to explain a document's label: insults that seldom stand alone get little of the credit, harmless words still less.
SENTENCE_PROBABILITY = 0.02
#: Features of lower weight tell nothing about a sentence.
LEAST_WEIGHT = 0.5
PREFIX = 5
WORDS = re.compile(r"[^\W\d_]+")
SENTENCE_END = re.compile(r"[.!?\n]+")


def features(word: str) -> tuple[int, ...]:
    """Slots of a lower-case word."""
    own = zlib.crc32(word.encode("utf-8", "surrogatepass")) % SLOTS
    if len(word) <= PREFIX:
        return (own,)
    start = f"{word[:PREFIX]} {len(word)}"
    return own, zlib.crc32(start.encode("utf-8", "surrogatepass")) % SLOTS


def sentences(text: str) -> list[str]:
    return [part for part in SENTENCE_END.split(text) if part and not part.isspace()]


@dataclass
class Model:
    """``weights`` by slot, the ``bias`` of every sentence that has any, and the ``base`` of every document."""

    weights: dict[int, float]
    bias: float
    base: float
    _known: Recent | None = field(default=None, repr=False)

    def __getstate__(self) -> tuple:
        return self.weights, self.bias, self.base

    def __setstate__(self, state: tuple) -> None:
        self.weights, self.bias, self.base = state
        self._known = None

    def _weighted(self, word: str) -> tuple[int, ...]:
        return tuple(slot for slot in features(word) if slot in self.weights)

    def hits(self, text: str | None) -> tuple[int, list[tuple[int, tuple[int, ...]]]]:
        """Number of sentences, and the place and weighted slots of those that have any."""
        if self._known is None:
            self._known = Recent(self._weighted, 200_000)
        known, text = self._known, (text or "").lower()
        parts = sentences(text)
        if not any(map(known.__getitem__, set(WORDS.findall(text)))):
            return len(parts), []
        slots = [sorted({slot for word in WORDS.findall(part) for slot in known[word]}) for part in parts]
        return len(parts), [(i, tuple(s)) for i, s in enumerate(slots) if s]

    def score(self, text: str | None, least: float = SENTENCE_PROBABILITY) -> tuple[float, int | None, list[tuple[int, float]]]:
        """Probability that a text is toxic, its worst sentence, and all sentences of probability ``least`` or more.

        The worst sentence is a place, or None if no sentence has a weighted word;
        the others are places with their probabilities, in the order of the text.
        Sentences without a weighted word have the probability 0.
        """
        n, found = self.hits(text)
        values = np.full(n, -np.inf)
        for place, slots in found:
            values[place] = self.bias + sum(self.weights[s] for s in slots)
        chances = np.exp(-np.logaddexp(0, -values))
        offending = [(int(place), float(chances[place])) for place in np.flatnonzero(chances >= least)]
        worst = max((place for place, _ in found), key=values.__getitem__, default=None)
        return float(-np.expm1(-np.logaddexp(0, np.append(values, self.base)).sum())), worst, offending


def fit_weights(toxic: np.ndarray, documents: np.ndarray, sentence: np.ndarray, slot: np.ndarray, slots: int,
                rounds: int = 400, rate: float = 0.1, penalty: float = 2e-4) -> tuple[np.ndarray, float, float]:
    """Fits slot weights, bias and base to document labels through the noisy-or of their sentences, by Adam.

    Sentence ``i`` with weighted slots belongs to ``documents[i]``; the pairs
    (``sentence``, ``slot``) say which slots it has.
    """
    values = np.concatenate([np.full(slots, 1.0), [-7.0, -7.0]])
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        *_, bias, base = values
        z = np.bincount(sentence, values[slot], minlength=len(documents)) + bias
        hazard = np.bincount(documents, np.logaddexp(0, z), minlength=len(toxic)) + np.logaddexp(0, base)
        # Loss: hazard for a clean document, -log(1 - exp(-hazard)) for a toxic one.
        slope = np.where(toxic, -1 / np.expm1(np.clip(hazard, 1e-9, 50)), 1.0) / len(toxic)
        by_sentence = slope[documents] / (1 + np.exp(-z))
        gradient = np.concatenate([np.bincount(slot, by_sentence[sentence], minlength=slots) + penalty * values[:-2] / 10,
                                   [by_sentence.sum(), slope.sum() / (1 + np.exp(-base))]])
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        values -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
    return values[:-2], float(values[-2]), float(values[-1])


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
        seed: int = 42) -> Model:
    """Fits a model to documents and their labels (1 is toxic), of which it takes at most about ``FIT_DOCUMENTS``."""
    send_package(docs.sparkSession)
    known = labels.select(F.col(doc_id).alias("label_id"), (F.col(toxic) == 1).alias("toxic")).where(
        F.col("toxic").isNotNull() & F.col("label_id").isNotNull())
    every = max(1, -(-known.count() // FIT_DOCUMENTS))
    known = known.where(F.pmod(F.xxhash64(F.lit(seed), "label_id"), F.lit(every)) == 0)
    # The bounded sample goes to the texts, so that they are not shuffled.
    texts = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    rows = cut_lineage(texts.join(F.broadcast(known), F.col("doc_id") == F.col("label_id")).select("toxic", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, documents = np.zeros((2, SLOTS), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for label, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                slots = {s for word in set(WORDS.findall((value.as_py() or "").lower())) for s in features(word)}
                seen[int(label), list(slots)] += 1
                documents[int(label)] += 1
        slots = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array([*slots, -1]), pa.array([*seen[1, slots], documents[1]]),
                                          pa.array([*seen[0, slots], documents[0]])], ["slot", "toxic", "clean"])

    seen = cut_lineage(rows.mapInArrow(count, "slot long, toxic long, clean long").groupBy("slot").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    total = seen.where("slot = -1").first()
    if total is None or not total["toxic"] or not total["clean"]:
        return Model({}, -20.0, -20.0)
    in_toxic, in_clean = F.col("toxic") / total["toxic"], F.col("clean") / total["clean"]
    share = (F.col("toxic") + F.col("clean")) / (total["toxic"] + total["clean"])
    surplus = (in_toxic - in_clean) / F.sqrt(share * (1 - share) * (1 / total["toxic"] + 1 / total["clean"]) + 1e-12)
    chosen = (seen.where("slot >= 0 and toxic >= 3").select("slot", surplus.alias("surplus"))
              .where(F.col("surplus") > MIN_SURPLUS).orderBy(F.desc("surplus"), "slot").limit(MAX_FEATURES).collect())
    slots = sorted(row["slot"] for row in chosen)
    finder = Model(dict.fromkeys(slots, 1.0), 0.0, 0.0)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [finder.hits(value.as_py()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([[i for i, own in hits for _ in own] for _, hits in found], pa.list_(pa.int32())),
                pa.array([[s for _, own in hits for s in own] for _, hits in found], pa.list_(pa.int32()))],
                ["toxic", "places", "slots"])

    table = rows.mapInArrow(find, "toxic boolean, places array<int>, slots array<int>").toArrow()
    places, found = table["places"].combine_chunks(), table["slots"].combine_chunks()
    owner = places.value_parent_indices().to_numpy().astype(np.int64)
    # Each sentence with weighted slots gets a number.
    keys, number = np.unique(owner << 32 | places.flatten().to_numpy(), return_inverse=True)
    weights, bias, base = fit_weights(table["toxic"].to_numpy(), keys >> 32, number,
                                      np.searchsorted(slots, found.flatten().to_numpy()), len(slots))
    return Model({slot: float(w) for slot, w in zip(slots, weights) if w >= LEAST_WEIGHT}, bias, base)


def predict(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text",
            least: float = SENTENCE_PROBABILITY) -> DataFrame:
    """``doc_id, score, worst_sentence, offending`` for every row of ``docs``.

    ``score`` is the probability that the text is toxic.  ``worst_sentence`` is the
    place, from 0, of the sentence that contributes most, however little, or null if
    no sentence has a word with a weight.  ``offending`` has the place and the
    probability of every sentence that is toxic with probability ``least`` or more.
    A null text counts as an empty one.
    """
    send_package(docs.sparkSession)
    places = pa.list_(pa.struct([("sentence", pa.int32()), ("probability", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(value.as_py(), least) for value in batch.column(1)]
            offending = [[{"sentence": i, "probability": p} for i, p in own] for _, _, own in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s for s, _, _ in found], pa.float64()),
                                              pa.array([w for _, w, _ in found], pa.int32()), pa.array(offending, places)],
                                             ["doc_id", "score", "worst_sentence", "offending"])

    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(run, f"doc_id {chosen.schema[0].dataType.simpleString()}, score double, worst_sentence int, "
                                  "offending array<struct<sentence: int, probability: double>>")
