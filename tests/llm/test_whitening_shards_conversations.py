"""Whitening against a plain eigen-decomposition, shards by their sizes, repairs by trying all edits."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
from pyspark.sql import functions as F

from trialscope.llm import conversations, sharding, whitening


def test_jacobi_on_cholesky_factor():
    random_ = np.random.default_rng(3)
    for rows, columns in ((50, 7), (50, 8), (5, 9), (1, 4)):
        data = random_.standard_normal((rows, columns)) * 10.0 ** -np.arange(columns)
        covariance = data.T @ data / rows
        factor = whitening.pivoted_cholesky(covariance)
        assert factor.shape[1] <= min(rows, columns) and np.allclose(factor @ factor.T, covariance, atol=1e-14)
        found = np.sort((whitening.orthogonal_columns(factor) ** 2).sum(axis=0))[::-1]
        assert np.allclose(found, np.linalg.eigvalsh(covariance)[::-1][:len(found)], rtol=1e-9, atol=1e-14)


def test_whitening(spark):
    random_ = np.random.default_rng(5)
    vectors = random_.standard_normal((300, 6)) * [3, 2, 1, .5, .25, .1]
    odd = [None, [], [1.0] * 5, [float("nan")] * 6, [None] + [1.0] * 5, [float("inf")] * 6]
    rows = [(i, v.tolist(), 1, 1) for i, v in enumerate(vectors)] + [(i, vectors[7].tolist(), 1, 1) for i in (7, 400, None)]
    docs = spark.createDataFrame(rows + [(500 + i, v, 1, 1) for i, v in enumerate(odd)], "vec_id long, embedding array<double>, grid int, n int")
    model = whitening.fit(docs, 4)
    found = whitening.whiten(docs, model).collect()
    grid = np.floor(vectors * 64)
    n = len(np.unique(grid, axis=0))
    values, axes = np.linalg.eigh(np.cov(grid.T, bias=True))
    assert len(found) == 303 * 4 and {r.n for r in found} == {n} and model.identity_error < 1e-9
    by_row = defaultdict(dict)
    for r in found:
        by_row[r.vec_id][r.component] = r
    assert by_row[400][1].whitened == by_row[7][1].whitened == by_row[None][1].whitened
    expected = (grid - grid.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    sums = [int(s) for s in grid.sum(axis=0)]
    for i in range(300):
        assert by_row[i][1].deviation == sum((n * int(x) - s) ** 2 for x, s in zip(grid[i], sums))
        assert np.allclose([abs(by_row[i][c].whitened) for c in range(1, 5)], np.abs(expected[i, :4]), atol=1e-8)
    assert np.allclose([by_row[0][c].explained for c in range(1, 5)], values[::-1][:4] / values.sum())


def test_whitening_of_few_vectors(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(one, whitening.fit(one)).count() == 0
    assert whitening.whiten(one, whitening.fit(one.where("1 = 0"))).count() == 0
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 6.0]), (3, [2.0, 4.0])], "vec_id long, embedding array<float>")
    assert {r.component for r in whitening.whiten(line, whitening.fit(line)).collect()} == {1}
    # Sums of squares that no long can hold are null.
    far = spark.createDataFrame([(1, [1e12, 2.0]), (2, [3.0, 6.0])], "vec_id long, embedding array<double>")
    assert {r.deviation for r in whitening.whiten(far, whitening.fit(far)).collect()} == {None}


def test_shards(spark, odd_docs, no_docs):
    random_ = random.Random(11)
    texts = ["word " * random_.randrange(1, 60) + str(i) for i in range(3000)] + ["copied text"] * 40 + ["long " * 400] * 5
    # A third of all rows hold one text, which no single shard can take.
    texts += ["everywhere"] * 1500
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in sharding.shard(docs, 8).collect()}
    assert len(found) == len(texts)
    sizes, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text.encode()))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        places[text].add(r.shard)
    assert max(sizes.values()) < 1.01 * min(sizes.values()) and set(sizes) == set(range(8))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) <= 1.02 * min(map(len, slots.values()))
    assert {text for text, own in places.items() if len(own) > 1} == {"everywhere"}
    odd = sharding.shard(odd_docs, 4).collect()
    assert len(odd) == odd_docs.count() and {r.size for r in odd if r.doc_id == 0} == {1}
    assert sharding.shard(no_docs).count() == 0
    assert {r.shard for r in sharding.shard(docs.limit(3), tokens=F.lit(None)).collect()} <= set(range(16))


def all_edits(symbols: str, best: int) -> list[tuple[int, str]]:
    """Cost and edits of every repair that costs at most ``best``, by trying all of them."""
    found = []

    def go(place: int, roles: str, cost: int, edits: str) -> None:
        if cost > best or not re.fullmatch("s?(ua)*u?", roles):
            return
        if place == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, edits))
        for role in "ua":
            go(place, roles + role, cost + 2, edits + "I")
        if place < len(symbols):
            symbol, extra = symbols[place], int(symbols[place].isupper())
            go(place + 1, roles, cost + 3, edits + "D")
            if symbol != "-":
                go(place + 1, roles + symbol.lower(), cost + extra, edits + "K")
                for role in "ua":
                    go(place + 1, roles + role, cost + 2 + extra, edits + "R")

    go(0, "", 0, "")
    return found


def test_cheapest_edits():
    random_ = random.Random(2)
    for _ in range(400):
        symbols = "".join(random_.choices("suaxUA-", (1, 4, 4, 1, 1, 1, 2), k=random_.randrange(6)))
        cost, edits = conversations.cheapest_edits([(s, len(list(own))) for s, own in groupby(symbols)])
        assert (cost, edits) == min(all_edits(symbols, cost)), symbols


def test_long_runs():
    for symbol, cost, edits in (("u", 1999, "KI" * 999 + "KI"), ("-", 2997, "D" * 999), ("a", 1998, "IK" * 999)):
        found = conversations.cheapest_edits([(symbol, 999)])
        assert found[1].count("I") * 2 + found[1].count("R") * 2 + found[1].count("D") * 3 == found[0] <= cost
        # One turn after the other gives the same.
        assert found == conversations.cheapest_edits([(symbol, 1)] * 999)


def test_conversations(spark):
    # Made-up chat turns.
    turns = [(1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi."), (1, 3, "assistant", "Hi."), (1, 4, "user", " \t"), (1, 5, "user", "Bye"),
             (2, None, "system", "Be nice."), (2, 7, "user", "Why?"), (2, 9, "tool", "Because!"), (3, None, None, None),
             (None, 1, "assistant", "Nobody asked.")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("digest", F.lit(1))
    audits = conversations.audit(rows).cache()
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found == {1: (1, 1, 1, 1, 2, 9, "KKDDD"), 2: (1, 0, 0, 0, 1, 2, "KKR"), 3: (0, 1, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 2, "IK")}
    repaired = conversations.repaired(rows, audits)
    texts = defaultdict(list)
    for r in repaired.collect():
        texts[r.conv_id].append((r.place, f"{r.role}:{r.text}"))
    assert texts == {1: [(0, "user:Hello there."), (1, "assistant:Hi.")],
                     2: [(0, "system:Be nice."), (1, "user:Why?"), (2, "assistant:Because!")], None: [(0, "user:"), (1, "assistant:Nobody asked.")]}
    expected = {i: hashlib.sha256("\n".join(line for _, line in own).encode()).hexdigest() for i, own in texts.items()}
    assert {r.conv_id: r.sha256 for r in conversations.digests(repaired).collect()} == expected
    assert conversations.audit(rows.where("1 = 0")).count() == 0
