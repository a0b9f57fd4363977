"""Allow and block lists for web addresses, kept as a sorted array of digests.

A rule is a host and the start of a path, such as ``example.com/en/``.  It fits
that host and all its subdomains, for addresses whose path starts with the
rule's; of several fitting rules the longest decides.

The list is one file: 64-bit hashes of the rules in ascending order, then the
rules themselves.  Spark hands the file to every executor, where tasks map it
into memory, so all workers of a machine share its pages.  A batch of addresses
is looked up with one vectorised binary search; a hit counts only if the stored
rule is equal, so hash collisions never decide.  The pages are neither shuffled
nor collected.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator, Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.executors import send_package

ALLOW, BLOCK = "allow", "block"
#: Ways through the whole web, and the parts of it that are shut: the list used unless another is given.
DEFAULT_RULES = {"com/": ALLOW, "example.com/en/": BLOCK, "www.example.com/en/": ALLOW, "net/es/": BLOCK, "net/fr/": BLOCK}
#: Applications and lists that Spark has been given the file of.
_sent: set[tuple[str, str]] = set()
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path of an address; both empty for a null one or one without ``://``."""
    rest = (url or "").partition("://")[2]
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def write_rules(rules: Mapping[str, str], path: str | Path) -> None:
    """Write a list as a digest file: numbers of rules and path lengths, hashes, lengths, ends, verdicts, rules."""
    keyed = sorted((xxhash.xxh64_intdigest(rule), rule.encode(), verdict) for rule, verdict in rules.items())
    lengths = sorted({len(rule) - len(rule.partition("/")[0]) for rule in rules})
    with open(path, "wb") as file:
        file.write(np.array([len(keyed), len(lengths)], "<u8").tobytes())
        file.write(np.array([key for key, _, _ in keyed], "<u8").tobytes())
        file.write(np.array(lengths, "<u8").tobytes())
        file.write(np.cumsum([0, *(len(rule) for _, rule, _ in keyed)], dtype="<u8").tobytes())
        file.write(bytes(verdict == BLOCK for _, _, verdict in keyed))
        file.write(b"".join(rule for _, rule, _ in keyed))


class DigestArray:
    """A digest file mapped into memory."""

    def __init__(self, path: str):
        self._bytes = np.memmap(path, np.uint8, "r")
        n, lengths = (int(v) for v in self._bytes[:16].view("<u8"))
        cuts = np.cumsum([16, 8 * n, 8 * lengths, 8 * (n + 1), n])
        self.keys, self.path_lengths, self._ends = (self._bytes[a:b].view("<u8") for a, b in zip(cuts, cuts[1:4]))
        self._blocked, self._text = self._bytes[cuts[3]:cuts[4]], self._bytes[cuts[4]:]

    def find(self, candidates: list[str]) -> np.ndarray:
        """Place of each candidate in the list, -1 if it is not there."""
        found = np.full(len(candidates), -1)
        keys = np.fromiter(map(xxhash.xxh64_intdigest, candidates), "<u8", len(candidates))
        place = np.searchsorted(self.keys, keys)
        # Rules with equal hashes are neighbours; usually there is only one.
        open_ = np.arange(len(candidates))
        while len(open_ := open_[place[open_] < len(self.keys)]):
            open_ = open_[self.keys[place[open_]] == keys[open_]]
            same = np.array([self.rule(place[i]) == candidates[i] for i in open_], bool)
            found[open_[same]] = place[open_[same]]
            open_ = open_[~same]
            place[open_] += 1
        return found

    def rule(self, place: int) -> str:
        return self._text[int(self._ends[place]):int(self._ends[place + 1])].tobytes().decode()

    def verdict(self, place: int) -> str:
        return BLOCK if self._blocked[place] else ALLOW


@lru_cache(maxsize=2)
def opened(name: str) -> DigestArray:
    """The worker's view of a list that Spark has handed to its executor."""
    return DigestArray(SparkFiles.get(name))


def judge(pages: DataFrame, rules: Mapping[str, str] = DEFAULT_RULES, otherwise: str = ALLOW,
          page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rule`` is the longest fitting rule, null if none fits; the verdict is then
    ``otherwise``.  Of two equally long rules the one with the longer host decides.
    """
    if wrong := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"a rule can only {ALLOW} or {BLOCK}, not {sorted(wrong)}")
    send_package(pages.sparkSession)
    digest = hashlib.sha256(repr(sorted(rules.items())).encode()).hexdigest()[:16]
    context, name = pages.sparkSession.sparkContext, f"url-rules-{digest}.bin"
    if (context.applicationId, name) not in _sent:
        file = Path(tempfile.mkdtemp(prefix="url-rules-")) / name
        write_rules(rules, file)
        context.addFile(str(file))
        _sent.add((context.applicationId, name))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = opened(name)
        lengths = array.path_lengths.tolist()
        for batch in batches:
            parts = [split_url(value.as_py()) for value in batch.column(1)]
            candidates, owners = [], []
            for owner, (host, path) in enumerate(parts):
                labels = host.split(".")
                for first in range(len(labels) if host else 0):
                    domain = ".".join(labels[first:])
                    fitting = [domain + path[:length] for length in lengths if length <= len(path)]
                    candidates += fitting
                    owners += [owner] * len(fitting)
            best: list[tuple[int, int, int] | None] = [None] * len(parts)
            found = array.find(candidates)
            for i in np.flatnonzero(found >= 0):
                rank = len(candidates[i]), len(candidates[i].partition("/")[0]), int(found[i])
                best[owners[i]] = max(best[owners[i]] or rank, rank)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([h for h, _ in parts], pa.string()), pa.array([p for _, p in parts], pa.string()),
                 pa.array([b and array.rule(b[2]) for b in best], pa.string()),
                 pa.array([array.verdict(b[2]) if b else otherwise for b in best], pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    chosen = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    return chosen.mapInArrow(run, f"page_id {chosen.schema[0].dataType.simpleString()}, host string, path string, "
                                  "rule string, verdict string")
