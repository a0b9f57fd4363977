"""Analyses over time and of company trials, on hand-made rows with hand-counted answers."""

import datetime

import pytest

from helpers import rows
from trialscope import jobs
from trialscope.plans import research

D = datetime.date


@pytest.fixture(scope="module")
def trials(spark):
    data = [
        ("f", 1, "A", "flu|flu|", "DRUG: x|plain|DRUG: x", "acme", "2020-01-15", "2020-03", D(2020, 3, 1)),
        ("f", 2, "B", "flu", "DRUG: x", "acme sub", "2020-02", "2020-02-20", D(2020, 2, 20)),
        ("f", 3, "C", None, "DRUG: y", None, "2022-05-01", "2021-01", D(2021, 1, 1)),
        ("f", 4, "D", "cold", None, "acme", "2021-02-30", "", None),
        ("f", 5, "A", "cold", "", "acme", "2022-12", "2020-06", D(2020, 6, 1)),
    ]
    return spark.createDataFrame(data, "file_name string, line_no long, study_id string, conditions string, interventions string, "
                                       "sponsor string, start_raw string, completion_raw string, completion_date date")


def test_sponsor_activity(trials):
    found = set(rows(research.sponsor_activity_by_year(trials)))
    assert found == {("acme", 2020, 1), ("acme sub", 2020, 1), (None, 2022, 1), ("acme", 2022, 1)}


def test_condition_trends(trials):
    found = set(rows(research.condition_trends(trials)))
    assert found == {("flu", 2020, 2, 2), ("flu", 2021, 0, -2), ("", 2020, 1, 1), ("", 2021, 0, -1), ("cold", 2022, 1, 1)}


def test_running_trials(trials):
    assert rows(research.trials_running_by_month(trials)) == [
        (D(2020, 1, 1), 1, 0, 1), (D(2020, 2, 1), 1, 1, 2), (D(2020, 3, 1), 0, 1, 1)]


def test_treatments(trials):
    assert set(rows(research.treatments_by_condition(trials))) == {("flu", "DRUG", "x", 2), ("flu", None, "plain", 1)}


def test_completion_slippage(spark, trials):
    legacy = spark.createDataFrame([("o", 1, "A", D(2020, 1, 1)), ("o", 2, "B", D(2020, 2, 1)), ("o", 3, "C", D(2021, 3, 1))],
                                   "file_name string, line_no long, study_id string, completion_date date")
    assert set(rows(research.completion_slippage_by_sponsor(trials, legacy))) == {
        ("acme", 1, 1, 0, 5.0, 5), ("acme sub", 1, 0, 0, 0.0, 0), (None, 1, 0, 1, -2.0, -2)}


def test_company_trials_and_penalties(spark, trials):
    # Made-up penalties; the first is listed twice.
    listed = [("p", 1, "acme sub", "acme", 10, 3, 2001), ("p", 2, "acme sub", "acme", 10, 3, 2001),
              ("p", 3, "acme", "acme", None, None, None), ("p", 4, "x", "other", 5, None, 1999), ("p", 5, "x", None, 5, None, 1999)]
    companies = spark.createDataFrame(listed, "file_name string, line_no long, company string, parent_company string, "
                                              "penalty_amount long, subtraction_from_penalty long, penalty_year int")
    assert set(rows(research.company_trials_and_penalties(trials, companies))) == {
        ("acme", 2, 7, 2001, 3, 1), ("other", 1, 5, 1999, 0, 0)}


def test_stored_answers_equal_the_single_jobs(spark, sf001, scratch):
    found = rows(jobs.sql_answers(spark, sf001, output_dir=f"{scratch}/answers"))

    def part(question):
        return [(key, n) for q, _, key, n in sorted(r for r in found if r[0] == question)]

    assert part("distinct_studies") == [(None, jobs.distinct_studies(spark, sf001).first()[0])]
    assert part("top_conditions") == rows(jobs.top_conditions(spark, sf001))
    assert part("top_non_pharma_sponsors") == rows(jobs.top_non_pharma_sponsors(spark, sf001))
    assert part("monthly_completions_labelled") == rows(jobs.monthly_completions_labelled(spark, sf001))
    assert set(part("type_frequencies_by_condition")) == set(rows(jobs.type_frequencies_by_condition(spark, sf001)))
