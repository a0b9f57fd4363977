"""Loader properties on generated exports.

Lines are generated here: random fields (tabs, quotes, commas, pipes, blanks),
random widths (short and long rows), repeated lines and headers.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import lines_df
from trialscope.plans import current
from trialscope.sources.registry import load_trials

field = st.text(alphabet='ab|, "-0123', max_size=6)
record = st.lists(field, min_size=1, max_size=16).map(lambda fs: '"' + "\t".join(fs) + '",,')
header = st.just('"Id\tTitle",,,')
export = st.lists(st.one_of(record, header, st.just("")), min_size=1, max_size=30)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=export)
def test_invariants(spark, lines):
    raw = lines_df(spark, lines)
    trials = load_trials(raw).cache()
    n = current.registry_row_count(trials).first().n
    assert sum(r.n for r in current.type_frequencies(trials).collect()) == n
    assert sum(r.n for r in current.completion_format_report(trials).collect()) == n
    spread = load_trials(raw.repartition(5))
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, trials.collect()))
    expected_records = sum(1 for t in lines if t.replace('"', "").strip(",") != ""
                           and t.replace('"', "").strip(",").split("\t")[0] != "Id")
    assert n == expected_records


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=export, short=st.lists(field, min_size=1, max_size=5))
def test_a_short_row_never_changes_another_row(spark, lines, short):
    base = load_trials(lines_df(spark, lines)).collect()
    with_short = lines + ['"' + "\t".join(short) + '"']
    grown = {r.line_no: r for r in load_trials(lines_df(spark, with_short)).collect()}
    for r in base:
        assert grown[r.line_no] == r


def test_kept_and_excluded_sponsors_cover_every_trial(spark, sf001):
    from trialscope import jobs
    trials = jobs.trials(spark, sf001)
    parents = jobs.parents(spark, sf001)
    n = current.registry_row_count(trials).first().n
    kept = current.top_non_pharma_sponsors(trials, parents, k=1_000_000)
    excluded = current.top_pharma_sponsors(trials, parents, k=1_000_000)
    assert sum(r.n for r in kept.collect()) + sum(r.n for r in excluded.collect()) == n


raw_line = st.text(alphabet='a,"\t |', max_size=25)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=st.lists(raw_line, min_size=1, max_size=40))
def test_cleaning_pieces_equals_cleaning_the_line(spark, lines):
    from pyspark.sql import functions as F

    from trialscope.functions.text import clean_tab_line, clean_tab_piece, first_clean_piece, split_exact
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    width = 16
    whole = split_exact(clean_tab_line(F.col("line")), "\t")
    pieces = F.split(F.col("line"), "\t", -1)
    out = df.select(
        clean_tab_line(F.col("line")).alias("cleaned"),
        first_clean_piece(F.col("line")).alias("first"),
        F.array(*[F.get(whole, i) for i in range(width)]).alias("expected"),
        F.array(*[clean_tab_piece(pieces, i) for i in range(width)]).alias("got")).collect()
    for r in out:
        if r.cleaned != "":
            assert r.got == r.expected
            assert r.first == r.expected[0]
        else:
            assert r.first == ""
