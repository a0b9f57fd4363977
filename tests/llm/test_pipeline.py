"""Every stage from raw documents to token ids, on whole tables, odd ones and none."""

import random

import pytest

import corpus_pipeline
from trialscope.sources.tables import read_table

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up prose with made-up contact data, a near copy of each tenth text, and junk."""
    chance = random.Random(3)
    words = "river stone letter window garden winter summer market paper silver morning evening".split()
    texts = [" ".join(chance.choice(words) + str(chance.randrange(90)) for _ in range(150)) for _ in range(60)]
    rows = [(i, f"{t}\nWrite to person{i}@mail.example now.", "en", "ab"[i % 2], 0) for i, t in enumerate(texts)]
    rows += [(100 + i, rows[i][1].replace(" ", "  "), "en", "a", 0) for i in range(0, 60, 10)]
    rows += [(200, "too short", "en", "a", 0), (201, "same same same " * 100, "en", "b", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")


def test_stages_keep_their_part(spark, documents):
    good = STAGES["quality_rules"](spark, documents, "")
    assert {r.doc_id for r in good.collect()} == {*range(60), *range(100, 160, 10)}
    single = STAGES["near_dedup"](spark, good, "")
    assert {r.doc_id for r in single.collect()} == set(range(60))
    hidden = STAGES["personal_data"](spark, single, "")
    rows = hidden.collect()
    assert len(rows) == 60 and all(r.n_chars == len(r.text) and "mail.example" not in r.text and ".invalid now." in r.text for r in rows)
    mixed = STAGES["source_mix"](spark, hidden, "")
    taken = [r.doc_id for r in mixed.collect()]
    assert set(taken) <= set(range(60)) and max(map(taken.count, taken)) <= 2
    for kept in (good, single, hidden, mixed):
        assert kept.dtypes == documents.dtypes


@pytest.mark.parametrize("name", STAGES)
def test_odd_documents(spark, odd_docs, no_docs, name):
    odd = odd_docs.withColumnRenamed("other_id", "other.id")
    assert "n_chars" not in odd.columns
    found = STAGES[name](spark, odd, "")
    n = found.count()
    assert 0 <= n <= 2 * odd.count()
    if name != "encoding":
        assert found.columns == odd.columns
    assert STAGES[name](spark, no_docs, "").count() == 0


def test_whole_run(spark, documents, scratch):
    documents.write.mode("overwrite").parquet(f"{scratch}/corpus/documents.parquet")
    found = corpus_pipeline.run(spark, f"{scratch}/corpus")
    ids = {r.doc_id for r in found.collect()}
    assert ids and ids <= set(range(60)) and read_table(spark, f"{scratch}/corpus", "documents").count() == documents.count()
