"""Classifiers by held-out accuracy, searches by brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialscope.llm import language, neighbours, toxicity, url_rules


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts in two invented languages; a third of them hold a made-up insult."""
    chance = random.Random(7)
    sounds = {"xx": ["ba", "lo", "mi", "ra"], "yy": ["sch", "ung", "ker", "tz"]}
    rows = []
    for i in range(600):
        lang, bad = chance.choice(["xx", "yy"]), chance.random() < 0.33
        words = ["".join(chance.choices(sounds[lang], k=chance.randrange(1, 4))) for _ in range(chance.randrange(20, 80))]
        if bad:
            words[chance.randrange(len(words))] = chance.choice(["vilefoo", "vilebar"])
        for at in range(9, len(words), 10):
            words[at] += "."
        rows.append((i, " ".join(words), lang, int(bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").cache()


def test_toxicity(labelled, odd_docs, no_docs):
    held_out = language.remainder(F.col("doc_id"), 5) == 0
    texts = labelled.drop("toxic").withColumn("label_id", F.lit(0))
    model = toxicity.fit(texts, labelled.where(~held_out).select("doc_id", "toxic"))
    rows = toxicity.predict(labelled.where(held_out), model).join(labelled, "doc_id").collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in rows) >= 0.97 * len(rows)
    worst = [toxicity.sentences(r.text.lower())[r.worst_sentence] for r in rows if r.toxic and r.score >= 0.5]
    assert all("vile" in sentence for sentence in worst)
    # Made-up documents with several insults, one and none.
    several = labelled.sparkSession.createDataFrame(
        [(1, "Balo mi. Vilefoo ra. Lomi. Ba vilebar lo! Vilefoo."), (2, "Mi ra\nlo vilebar"), (3, "Balo mi. Ra.")], "doc_id long, text string")
    found = {r.doc_id: r.offending for r in toxicity.predict(several, model).collect()}
    assert {i: [s.sentence for s in own] for i, own in found.items()} == {1: [1, 3, 4], 2: [1], 3: []}
    assert all(toxicity.SENTENCE_PROBABILITY <= s.probability <= 1 for own in found.values() for s in own)
    assert [len(r.offending) for r in toxicity.predict(several, model, least=0.0).orderBy("doc_id").collect()] == [5, 2, 2]
    odd = toxicity.predict(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    empty = toxicity.fit(no_docs, labelled.where("1 = 0"))
    assert all(r.score < 0.5 for r in toxicity.predict(odd_docs, empty).collect())


def test_long_clean_texts_are_not_toxic(labelled):
    model = toxicity.fit(labelled.drop("toxic"), labelled.select("doc_id", "toxic"))
    clean = "Balo mi ra. " * 20_000
    assert model.score(clean)[0] < 0.5 < model.score(clean + "Vilefoo lo.")[0]
    # The score is one minus the chance that no sentence is toxic, nor the document for another reason.
    for row in labelled.limit(50).collect():
        harmless = 1 - 1 / (1 + np.exp(-model.base))
        for part in toxicity.sentences(row.text.lower()):
            slots = {s for word in toxicity.WORDS.findall(part) for s in toxicity.features(word) if s in model.weights}
            if slots:
                harmless *= 1 - 1 / (1 + np.exp(-model.bias - sum(model.weights[s] for s in slots)))
        assert model.score(row.text)[0] == pytest.approx(1 - harmless, abs=1e-9)


def test_languages_of_many_copies_are_learned(spark):
    # Made-up languages, each with a single text that comes 700 times.
    names = [f"l{i:02}" for i in range(12)]
    rows = spark.createDataFrame([(name, chr(97 + i) * 3 + " " + chr(98 + i) * 2) for i, name in enumerate(names)], "lang string, text string")
    model = language.fit(rows.crossJoin(spark.range(700)))
    assert model.languages == tuple(names)


def test_language(labelled, odd_docs, no_docs):
    held_out = language.remainder(F.col("doc_id"), 3) == 1
    model = language.fit(labelled.where(~held_out))
    rows = language.predict(labelled.where(held_out), model).join(labelled, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.98 * len(rows)
    odd = {r.doc_id: r for r in language.predict(odd_docs, model).collect()}
    assert [odd[i].lang_pred for i in range(4)] == [language.UNKNOWN] * 4 and odd[9].lang_pred in ("xx", "yy")
    assert all(0 <= r.score <= 1 for r in odd.values())
    none = language.predict(odd_docs, language.fit(no_docs))
    assert {r.lang_pred for r in none.collect()} == {language.UNKNOWN}


def brute_force(rows, queries, k):
    found = []
    for q in queries:
        own = np.array(dict(rows)[q])
        scores = [(-float((own * v).sum() / np.sqrt((own * own).sum()) / np.sqrt((v * v).sum())), i)
                  for i, v in ((i, np.array(v)) for i, v in rows) if i != q]
        found += [(q, rank, i) for rank, (_, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_rows_in_reach_of_a_query_grow_slower_than_the_table():
    chance = np.random.default_rng(8)
    topics = chance.standard_normal((400, 16))
    seen = []
    for n in (2_000, 32_000):
        rows = topics[chance.integers(0, 400, n)] + 0.05 * chance.standard_normal((n, 16))
        rows = (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)
        centres = neighbours.fit_centres(rows, int(n ** 0.5), 1)
        own = (rows @ centres.T).argmax(axis=1)
        radii = np.full(len(centres), -np.inf)
        np.maximum.at(radii, own, np.linalg.norm(rows - centres[own], axis=1))
        queries = rows[:50]
        exact = ((queries[:, None] - rows) ** 2).sum(axis=2)
        limits = np.partition(exact, 5, axis=1)[:, 5]
        near = neighbours.reachable(np.linalg.norm(queries[:, None] - centres, axis=2), radii, limits)
        # No row within the limit is in a list that is skipped.
        assert all(near[q, own[exact[q] <= limits[q]]].all() for q in range(50))
        seen.append((near @ np.bincount(own, minlength=len(centres))).mean())
        query, row = neighbours.scan(queries, rows, np.full(50, 6), limits)
        assert (exact[query, row] <= limits[query]).sum() >= 5.8 * 50
    assert seen[1] < 8 * seen[0]  # 16 times as many rows


@pytest.mark.parametrize("few_left", [0.0, 0.1, 1.0])
def test_a_scan_finds_what_each_query_wants(monkeypatch, few_left):
    monkeypatch.setattr(neighbours, "FEW_LEFT", few_left)
    chance = np.random.default_rng(3)
    rows = chance.standard_normal((700, 40)).astype(np.float32)
    rows[600:] = rows[0]  # a popular vector
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    queries, wanted = rows[:90], np.where(np.arange(90) % 2, 3, 8)
    exact = ((queries[:, None] - rows) ** 2).sum(axis=2)
    limits = np.where(np.arange(90) % 3, 4.0, 1.2)
    query, row = neighbours.scan(queries, rows, wanted, limits)
    farthest = np.minimum(np.sort(exact, axis=1)[np.arange(90), wanted - 1], limits)
    expected = {(q, r) for q, r in zip(*np.nonzero(exact <= farthest[:, None] - 1e-4))}
    found = set(zip(query.tolist(), row.tolist()))
    assert len(found) == len(query) and len(found & expected) >= 0.98 * len(expected)
    assert {(0, r) for r in range(600, 700)} <= found  # equal ones all count, since their ids decide later
    assert (exact[query, row] <= limits[query] + 1e-4).all()


def test_nearest_neighbours(spark):
    chance = np.random.default_rng(1)
    rows = [(i, chance.standard_normal(12).tolist()) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 380)]  # one popular vector
    odd = [(900, None), (950, [0.0] * 12), (1000, [float("nan")] * 12), (1050, [1.0]), (1100, [float("inf")] + [0.0] * 11), (None, rows[1][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("list", F.lit(1))
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0)
    expected = brute_force(rows, range(0, 380, 50), 5)
    hits = set(expected) & {(r.query_id, r["rank"], r.vec_id) for r in found.collect()}
    assert len(hits) >= 0.9 * len(expected)
    assert [i for q, _, i in expected if q == 0] == [r.vec_id for r in found.where("query_id = 0").orderBy("rank").collect()]
    assert neighbours.nearest(table.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0).count() == 2
    assert neighbours.nearest(table.where("1 = 0"), F.lit(True)).count() == 0


def test_url_rules(spark):
    rules = {"com/": "allow", "a.com/en/": "block", "b.a.com/": "allow", "org": "block", "org/x": "allow"}
    urls = {None: (None, "allow"), "": (None, "allow"), "no scheme": (None, "allow"), "http://X.A.com/en/1?q#f": ("a.com/en/", "block"),
            "http://b.a.com/en/": ("a.com/en/", "block"), "http://b.a.com/de": ("b.a.com/", "allow"), "ftp://za.com/en/": ("com/", "allow"),
            "http://c.com": (None, "allow"), "http://c.org": ("org", "block"), "http://c.org/xy": ("org/x", "allow"), "http://?": (None, "allow")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    found = [(r.rule, r.verdict) for r in url_rules.judge(pages, rules).orderBy("page_id").collect()]
    assert found == list(urls.values())
    assert url_rules.judge(pages.where("1 = 0"), rules).count() == 0 and url_rules.judge(pages, {}).count() == len(urls)
    assert url_rules.split_url("http://A.b:80/P/Q?x#y") == ("a.b:80", "/P/Q")


def test_equal_digests_do_not_decide(tmp_path, monkeypatch):
    monkeypatch.setattr(url_rules.xxhash, "xxh64_intdigest", lambda text: 7)
    url_rules.write_rules({"a/": "allow", "b/": "block", "c/": "allow"}, tmp_path / "rules")
    array = url_rules.DigestArray(str(tmp_path / "rules"))
    assert [array.rule(i) if i >= 0 else None for i in array.find(["b/", "x/", "c/", "a/"])] == ["b/", None, "c/", "a/"]
