"""Quality measurements against a plain count, and pseudonyms by hand-made values."""

import re
from collections import Counter

from pyspark.sql import functions as F

from trialscope.llm import pii, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in quality.SYMBOLS),
            len(lines) - len(set(lines)), len(covered))


def test_ledger(odd_docs, no_docs):
    rows = quality.ledger(odd_docs).collect()
    found = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows]
    assert sorted(map(repr, found)) == sorted(repr((r.doc_id, *measures(r.text))) for r in odd_docs.collect())
    assert quality.ledger(no_docs).count() == 0


def test_policies_and_ablation(spark):
    good = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, good), (2, good.upper()), (3, "too short"), (4, good.replace(" ", "** ")), (5, "AB CD " * 60)],
                                 "doc_id long, text string")
    entries = quality.ledger(docs)
    assert {r.doc_id for r in entries.where("passes_full").collect()} == {1}
    assert {r.doc_id for r in entries.where("passes_base").collect()} == {1, 2, 4}
    found = {r.rule: (r.failing, r.only_this) for r in quality.ablation(entries).collect()}
    assert found["too_short"] == (1, 1) and found["mostly_capitals"] == (2, 1) and found["repeated_windows"] == (1, 0)


def test_measured_keeps_all_columns(odd_docs):
    df, entry = quality.measured(odd_docs)
    assert entry not in odd_docs.columns and df.columns == [*odd_docs.columns, entry]
    assert df.where(quality.passes(entry)).select(*odd_docs.columns).count() == 0


def pseudonyms(spark, texts, key="k"):
    df, count = pii.pseudonymise(spark.createDataFrame([(t,) for t in texts], "text string"), key)
    return [(r.text, r[count]) for r in df.collect()]


def test_valid_values_change_and_keep_their_format(spark):
    # Made-up values in valid formats.
    shapes = {"4111111111111111": r"\d{16}", "4111 1111 1111 1111": r"\d{4}( \d{4}){3}", "123-45-6789": r"\d{3}-\d{2}-\d{4}",
              "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}", "10.1.2.3": r"\d+(\.\d+){3}", "1980-02-29": r"\d{4}-\d\d-\d\d",
              "José.9@mail.example.com": r"u[0-9a-f]{12}@d[0-9a-f]{8}\.invalid"}
    for value, (text, n) in zip(shapes, pseudonyms(spark, [f"see {v}, then {v}!!" for v in shapes])):
        first, second = re.fullmatch(r"see (.*), then (.*)!!", text).groups()
        assert n == 2 and first == second != value and re.fullmatch(shapes[value], first), (value, text)


def test_dates_and_phone_numbers_of_many_countries(spark):
    # Made-up values in valid formats.
    shapes = {"12/03/1984": r"\d\d/\d\d/\d{4}", "12.03.1984": r"\d\d\.\d\d\.\d{4}", "3.4.1984": r"\d\d?\.\d\d?\.\d{4}",
              "03/25/1984": r"(0\d|1[0-2])/(1[3-9]|[23]\d)/\d{4}", "1984/03/12": r"\d{4}/\d\d/\d\d",
              "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}", "+44 (0)20 7946 0958": r"\+44 \(0\)\d\d \d{4} \d{4}",
              "+33 1 23 45 67 89": r"\+33 \d( \d\d){4}", "+4930123456": r"\+49\d{8}", "+49 (30) 123-456": r"\+49 \(\d\d\) \d{3}-\d{3}"}
    found = dict(zip(shapes, pseudonyms(spark, [f"({v}), {v}." for v in shapes])))
    for value, (text, n) in found.items():
        first, second = re.fullmatch(r"\((.*)\), (.*)\.", text).groups()
        assert n == 2 and first == second != value and re.fullmatch(shapes[value], first), (value, text)
    (iso, n), (path, none) = pseudonyms(spark, ["1984-03-12T10:00", "a/2012/03/12/b 31/02/1984 13/13/1984 +44 12"])
    assert n == 1 and re.fullmatch(r"\d{4}-\d\d-\d\dT10:00", iso) and not iso.startswith("1984-03-12")
    assert none == 0 and path == "a/2012/03/12/b 31/02/1984 13/13/1984 +44 12"
    day, month, year = found["12/03/1984"][0][1:11].split("/")
    assert iso[:10] == f"{year}-{month}-{day}"


def test_month_first_dates_are_permuted_among_themselves(spark):
    days = spark.sql("select explode(sequence(date'1700-01-01', date'2099-12-31')) as d").where("day(d) > 12")
    new = days.select(F.date_format("d", "MM/dd/yyyy").alias("old")).repartition(4).select(
        "old", pii.pseudonym(F.col("old"), "k").alias("new"))
    assert new.count() == pii.LATE_DATES == new.select("new").distinct().join(new.select(F.col("old").alias("new")), "new").count()


def test_look_alikes_stay(spark):
    texts = ["4111111111111112", "300.1.1.1", "666-12-1234", "1981-02-29", "version 4.0.", "1.2.3.4.5", None, "", "no digits",
             "12345678901234567890123", 'token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"']
    assert pseudonyms(spark, texts) == [(t, 0) for t in texts]


def test_equal_values_stay_linked_and_the_key_matters(spark):
    (one, _), (two, _) = pseudonyms(spark, ["card 4111111111111111", "my 4111-1111-1111-1111 card"])
    assert one[5:] == two[3:-5].replace("-", "")
    assert pseudonyms(spark, ["card 4111111111111111"], "other")[0][0] != one


def test_permutation_is_one_to_one(spark):
    values = spark.range(27 * 53).select(pii.permute(F.col("id"), 27, 53, "k", "test").alias("v"))
    assert sorted(r.v for r in values.collect()) == list(range(27 * 53))


def test_odd_documents(odd_docs, no_docs):
    df, count = pii.pseudonymise(odd_docs, "k")
    assert df.columns == [*odd_docs.columns, count]
    assert sorted(repr(r.text) for r in df.collect()) == sorted(repr(r.text) for r in odd_docs.collect())
    assert pii.pseudonymise(no_docs, "k")[0].count() == 0


def test_pseudonyms_of_social_security_numbers_are_assigned_numbers(spark):
    # Made-up numbers from all over the range, its ends included.
    ends = ["001-01-0001", "899-99-9999", "665-99-9999", "667-01-0001"]
    numbers = ends + [f"{a:03}-{g:02}-{s:04}" for a, g, s in zip([*range(1, 666), *range(667, 900)] * 3, [*range(1, 100)] * 28, range(1, 9999, 4))]
    docs = spark.createDataFrame([(n,) for n in dict.fromkeys(numbers)], "text string")
    found = [r.text for r in pii.pseudonymise(docs, "k")[0].collect()]
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}", n) for n in found)
    assert len(set(found)) == len(found) > 2000 and sum(a == b for a, b in zip(found, dict.fromkeys(numbers))) < 5
    # Pseudonyms are personal values themselves, so they get pseudonyms again.
    assert {r.n_replaced for r in pii.pseudonymise(pii.pseudonymise(docs, "k")[0].select("text"), "k")[0].collect()} == {1}


def test_the_key_is_in_no_plan(spark):
    docs = spark.createDataFrame([("mail a@b.org",)], "text string")
    hidden = pii.pseudonymise(docs, "a-made-up-secret")[0]
    assert "a@b.org" not in hidden.first().text
    shown = hidden._jdf.queryExecution().toString() + hidden._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "a-made-up-secret" not in shown
