"""Small hand-written exports with known answers.

The rows below are made up for the tests: a company list with a duplicate, an
embedded comma, doubled quotes and a blank parent; a tab-layout export with a
repeated id, month-only and impossible dates, blanks, inner quotes and uneven
comma padding; and a pipe-layout export.
"""

import pytest
from pyspark.sql import functions as F

from helpers import lines_df
from trialscope.plans import current, legacy
from trialscope.sources.companies import load_companies, parent_names
from trialscope.sources.legacy import load_legacy
from trialscope.sources.registry import load_trials

T = "\t"

COMPANY_LINES = [
    '"Company","Parent_Company"',
    '"Acme Labs","Acme"',
    '"Acme ""East"", Ltd","Acme"',
    '"Globex Bio","Globex, Inc."',
    '"Orphan",""',
]


def tab(*fields):
    return T.join(fields)


HEADER = '"' + tab("Id", "Title", "c2", "c3", "Conditions", "c5", "Sponsor", "c7", "c8", "c9", "Type",
                   "c11", "c12", "Completion") + '",,,'
TRIAL_LINES = [
    HEADER,
    '"' + tab("T01", "Alpha", "", "", "Healthy|Obesity", "", "City Hospital", "", "", "", "INTERVENTIONAL",
              "", "", "2023-01-15") + '",,,',
    '"' + tab("T02", "Beta", "", "", "Healthy", "", "City Hospital", "", "", "", "OBSERVATIONAL",
              "", "", "2023-12") + '",,,',
    '"' + tab("T03", "Gamma", "", "", "Stroke|Healthy|Obesity", "", "Acme", "", "", "", "INTERVENTIONAL",
              "", "", "2023-12-31") + '",,,',
    '"' + tab("T04", "Delta", "", "", "Diabetes") + '","' + tab(" Type 2", "", "Acme Pharmaceuticals", "", "", "",
                                                                "INTERVENTIONAL", "", "", "2022-06-30") + '",,',
    '"' + tab("T05", "Epsilon", "", "", "", "", "State University", "", "", "", "", "", "", "") + '",,,',
    '"' + tab("T01", "Alpha v2", "", "", "Healthy", "", "City Hospital", "", "", "", "INTERVENTIONAL",
              "", "", "2023-02-01") + '",,,',
    '"' + tab("T06", "Zeta", "", "", "Asthma", "", "Globex, Inc.", "", "", "", "OBSERVATIONAL",
              "", "", "2023-12-05") + '"',
]
DIRTY_EXTRA = [
    HEADER,
    '"' + tab("T07", "Eta", "", "", "Stroke", "", "State University") + '",,,',
    '"' + tab("T08", "Theta", "", "", "Asthma|Asthma", "", "acme", "", "", "", "OBSERVATIONAL",
              "", "", "2023-02-30") + '",,,',
]
PIPE_LINES = [
    "Id|Sponsor|c2|c3|Completion|Type|c6|Conditions",
    "L1|City Hospital|||Jan 2023|Interventional||Asthma",
    "L2|City Hospital|||Jan 2023|Interventional||Asthma,Obesity",
    "L3|Acme|||Dec 2023|Observational||Asthma",
    "L4|Acme Pharmaceuticals|||Mar 2020|Interventional||",
    "L5|State University||||Expanded Access||",
]


@pytest.fixture(scope="module")
def parents(spark):
    return parent_names(load_companies(lines_df(spark, COMPANY_LINES, "companies.csv")))


@pytest.fixture(scope="module")
def trials(spark):
    return load_trials(lines_df(spark, TRIAL_LINES)).cache()


@pytest.fixture(scope="module")
def dirty(spark):
    lines = TRIAL_LINES[:3] + DIRTY_EXTRA + TRIAL_LINES[3:]
    return load_trials(lines_df(spark, lines)).cache()


def pairs(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_company_lookup(spark, parents):
    companies = load_companies(lines_df(spark, COMPANY_LINES, "companies.csv"))
    assert companies.count() == 4
    assert sorted(r.company for r in companies.collect()) == ['Acme "East", Ltd', "Acme Labs", "Globex Bio", "Orphan"]
    assert sorted(r.parent_company for r in parents.collect()) == ["Acme", "Globex, Inc."]


def test_counts(trials):
    assert current.distinct_studies(trials).first().n == 6
    assert current.distinct_id_title_pairs(trials).first().n == 7
    assert current.registry_row_count(trials).first().n == 7
    assert current.study_conditions(trials).count() == 10


def test_type_frequencies(trials):
    assert pairs(current.type_frequencies(trials), "study_type", "n") == [
        ("INTERVENTIONAL", 4), ("OBSERVATIONAL", 2), ("", 1)]
    by_condition = pairs(current.type_frequencies_by_condition(current.study_conditions(trials)), "study_type", "n")
    assert sorted(by_condition) == [("", 1), ("INTERVENTIONAL", 7), ("OBSERVATIONAL", 2)]


def test_top_conditions(trials):
    assert pairs(current.top_conditions(trials), "condition", "n") == [
        ("Healthy", 4), ("Obesity", 2), ("", 1), ("Asthma", 1), ("Diabetes, Type 2", 1)]


def test_sponsor_rankings(trials, parents):
    assert pairs(current.top_non_pharma_sponsors(trials, parents), "sponsor", "n") == [
        ("City Hospital", 3), ("Acme Pharmaceuticals", 1), ("State University", 1)]
    assert pairs(current.top_non_pharma_sponsors_contains(trials, parents), "sponsor", "n") == [
        ("City Hospital", 3), ("State University", 1)]


def test_monthly_variants(spark, trials):
    assert pairs(current.monthly_completions(trials), "month", "n") == [(1, 1), (2, 1), (12, 3)]
    assert pairs(current.monthly_completions_ranked(trials), "year_month", "n") == [
        ("2023-12", 3), ("2023-01", 1), ("2023-02", 1)]
    assert pairs(current.monthly_completions_labelled(trials), "label", "n") == [
        ("2023-1", 1), ("2023-2", 1), ("2023-12", 3)]
    assert [r.n for r in current.monthly_completions_series(spark, trials).collect()] == [
        1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 3]


def test_dirty_export(trials, dirty, parents):
    assert dirty.count() == 9
    original = {r.line_no: r for r in trials.collect()}
    assert len(original) == 7
    t07 = dirty.where(F.col("study_id") == "T07").first()
    assert t07.study_type is None and t07.completion_raw is None and t07.completion_date is None
    t08 = dirty.where(F.col("study_id") == "T08").first()
    assert t08.completion_date is None
    assert dict(pairs(current.top_conditions(dirty, 10), "condition", "n"))["Asthma"] == 3
    assert "acme" in dict(pairs(current.top_non_pharma_sponsors(dirty, parents), "sponsor", "n"))
    assert pairs(current.monthly_completions(dirty), "month", "n") == [(1, 1), (2, 1), (12, 3)]
    assert dict(pairs(current.monthly_completions_ranked(dirty), "year_month", "n"))["2023-02"] == 2


def test_pipe_layout(spark, parents):
    older = load_legacy(lines_df(spark, PIPE_LINES, "older.csv"))
    assert pairs(legacy.legacy_top_types(older), "study_type", "n") == [
        ("Interventional", 3), ("Expanded Access", 1), ("Observational", 1)]
    assert pairs(legacy.legacy_top_conditions(older), "conditions", "n") == [
        ("", 2), ("Asthma", 2), ("Asthma,Obesity", 1)]
    assert pairs(legacy.legacy_top_non_pharma_sponsors(older, parents, exclude=["Acme Pharmaceuticals"]),
                 "sponsor", "n") == [("City Hospital", 2), ("State University", 1)]
    assert pairs(legacy.legacy_completions_by_date_text(older), "completion_raw", "n") == [
        ("Jan 2023", 2), ("Dec 2023", 1)]
    assert pairs(legacy.legacy_monthly_completions(older), "month", "n") == [(1, 2), (12, 1)]


def test_copies_of_a_line_count_once(spark):
    doubled = lines_df(spark, TRIAL_LINES).unionByName(lines_df(spark, TRIAL_LINES))
    assert load_trials(doubled).count() == 7
