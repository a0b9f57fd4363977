"""Near copies against all pairs, and the source mix against plain apportionment."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from trialscope.llm import mixing, simhash


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest id of each row's component, from all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 3 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_near_duplicates(spark):
    chance = random.Random(5)
    base = [" ".join(chance.choice(["ab", "cd", "ef", "gh", "ij"]) + str(chance.randrange(30)) for _ in range(200)) for _ in range(12)]
    texts = [None, "", "\n"] + base + [t.replace(" ", "  ").upper() for t in base[:4]]
    for text in base[:6]:
        words = text.split()
        for cut in (3, 90, 150):
            texts.append(" ".join(words[:cut] + ["changed"] + words[cut + 1:]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in rows.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    expected = components(prints)
    assert {i: r.component_id for i, r in rows.items()} == expected
    assert {r.doc_id for r in simhash.without_copies(docs).collect()} == set(expected.values())


def test_one_document_per_group_whatever_its_id(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(80)) for c in "xyz")
    rows = [(1, one), (2, one), (2, two), (3, two), (5, three), (5, one), (None, three), (None, "no id"), (None, "no id"), (7, "p q"), (7, "r s t u")]
    kept = simhash.without_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [
        (1, one), (2, two), (5, three), (None, "no id"), (7, "p q"), (7, "r s t u")]))


def test_texts_are_moved_once_and_most_read_without_python(spark, scratch):
    rows = [(i, " ".join(f"w{i * j % 97}" for j in range(60)), i) for i in range(200)] + [(3, "another text", 0), (None, "no id", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, extra int").write.mode("overwrite").parquet(f"{scratch}/plain_docs")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = simhash.without_copies(spark.read.parquet(f"{scratch}/plain_docs"))
        kept.collect()
        plan = kept._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = [line for line in plan.splitlines() if " Exchange hashpartitioning(doc_id" in line]
    assert plan.count("ReusedExchange") >= 1 and plan.count("FileScan parquet") == 1, plan
    assert len(moved) <= 3 and "BatchEvalPython" not in plan


def test_links_are_complete_for_any_partitioning(spark):
    chance = np.random.default_rng(3)
    values = [int(v) for v in chance.integers(-2**63, 2**63 - 1, 60)]
    for value in values[:20]:
        for flips in (1, 2, 3, 4):
            mask = sum(1 << int(b) for b in chance.choice(63, flips, replace=False))
            values.append(value ^ mask)
    table = spark.createDataFrame([(v,) for v in sorted(set(values))], "fingerprint long")
    expected = {frozenset((a, b)) for a in set(values) for b in set(values)
                if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    n, both = simhash.bit_pairs(table)
    assert n == len(set(values))
    for size in (1, 2, 3, 4):
        bits = [tuple(range(64))[i::size] for i in range(size)]
        thresholds = {1: [3], 2: [2, 0], 3: [-1, 1, 1], 4: [0, 0, 0, 0]}[size]
        if size > 1:
            parts = [simhash.Partition(b, t) for b, t in zip(bits, thresholds)]
            found = {frozenset(r) for r in simhash.links(table, parts).collect()}
            assert found == expected, size
    assert {frozenset(r) for r in simhash.links(table, simhash.allocate(10**7, both, simhash.compared_pairs(table))).collect()} == expected
    assert sum(len(p.flips()) for p in simhash.allocate(0, 0 * both, np.empty(0, np.uint64)) if p.threshold > 0) < 100


def test_pairs_with_few_differences_are_estimated_from_bits_that_go_together(spark):
    chance = np.random.default_rng(5)
    low = np.where(chance.random(3000) < 0.5, 0xFFFF, 0) ^ (1 << chance.integers(0, 16, 3000))  # 16 bits that mostly agree
    values = np.unique((chance.integers(0, 1 << 47, 3000) << 16 | low).astype(np.int64))
    table = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    n, both = simhash.bit_pairs(table)
    found = simhash.within(tuple(range(16)), np.diag(both) / n, simhash.compared_pairs(table))
    one, other = np.triu_indices(n, 1)
    differing = np.bitwise_count((values[one] ^ values[other]) & 0xFFFF)
    for most in (0, 1, 2):
        assert found[most] == pytest.approx((differing <= most).mean(), rel=0.1, abs=1e-3)


def test_odd_documents_in_both(odd_docs, no_docs):
    assert simhash.near_duplicates(odd_docs).count() == odd_docs.count()
    kept = simhash.without_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert max(ids.values()) == 1 and None in ids and 14 not in ids
    assert simhash.without_copies(no_docs).count() == 0
    mixed = mixing.mix(odd_docs).collect()
    assert len(mixed) == odd_docs.count() and all(0 <= r.taken <= 2 * r["size"] for r in mixed)
    assert mixing.mixed_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mix(no_docs).count() == 0 and mixing.mixed_documents(no_docs).count() == 0


def highest_quotients(votes, seats):
    won = Counter()
    for _ in range(seats):
        best = min((v for v in votes if votes[v] > 0), key=lambda p: (-votes[p] / (2 * won[p] + 1), p))
        won[best] += 1
    return {p: won[p] for p in votes}


def test_apportionment(spark):
    chance = random.Random(2)
    for seats in (0, 1, 7, 100):
        votes = {f"p{i:02}": float(chance.choice([0, 1, 5, 5, 40, 900])) for i in range(15)}
        table = spark.createDataFrame([(p, v, seats) for p, v in votes.items()], "party string, votes double, seats long")
        found = mixing.apportion(table, [], ["party"], "votes", "seats", "won").collect()
        assert {r.party: r.won for r in found} == highest_quotients(votes, seats)


def test_sources_reach_their_targets(spark):
    chance = random.Random(4)
    docs = [(i, "w " * chance.randrange(1, 400), chance.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    first, again = (sorted(map(tuple, mixing.mix(table).collect())) for _ in range(2))
    assert first == again
    source, taken, target = {i: s for i, _, s in docs}, defaultdict(int), {}
    for doc_id, size, _, goal, words in first:
        assert words <= 2 * size
        taken[source[doc_id]] += words
        target[source[doc_id]] = goal
    total = sum(size for _, size, *_ in first)
    assert abs(sum(target.values()) - 1.5 * total) < 1
    for name, goal in target.items():
        assert abs(taken[name] - goal) <= 2 * mixing.BLOCK_WORDS, name


def test_small_sources_reach_their_targets_beside_large_ones(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 2000)
    chance = random.Random(6)
    docs = [(i, "w " * chance.randrange(20, 61), "small") for i in range(500)]
    docs += [(i, "w " * chance.randrange(200, 400), "large") for i in range(500, 1500)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    taken, target, small = Counter(), {}, 0
    for r in mixing.mix(table, weights=(1, 5)).collect():
        source = docs[r.doc_id][2]
        assert 0 <= r.taken <= 2 * r["size"]
        taken[source] += r.taken
        target[source] = r.target
        small += r["size"] * (source == "small")
    assert small > 5 * mixing.SHARD_WORDS and target["small"] == 2 * small
    for name, goal in target.items():
        assert abs(taken[name] - goal) <= mixing.BLOCK_WORDS, name
