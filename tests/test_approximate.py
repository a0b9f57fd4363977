"""Approximate answers stay within their stated bounds of the exact ones."""

import math

from pyspark.sql import functions as F

from trialscope import jobs
from trialscope.plans import current
from trialscope.plans.approximate import frequent_values


def test_distinct_counts(spark, sf001):
    exact = current.distinct_studies(jobs.trials(spark, sf001)).first().n
    estimate = jobs.approx_distinct_studies(spark, sf001).first().n
    assert abs(estimate - exact) <= 0.02 * exact
    trials = jobs.trials(spark, sf001)
    exact_per_type = {r.study_type: r.s for r in trials.groupBy("study_type").agg(
        F.count_distinct("sponsor").alias("s")).collect()}
    for r in jobs.approx_distinct_sponsors_per_type(spark, sf001).collect():
        e = exact_per_type[r.study_type]
        assert abs(r.sponsors - e) <= (1 if e < 20 else 0.05 * e)


def test_median_dates(spark, sf001):
    trials = jobs.trials(spark, sf001).where(F.col("completion_date").isNotNull())
    dates = {}
    for r in trials.select("study_type", "completion_date").collect():
        dates.setdefault(r.study_type, []).append(r.completion_date)
    for r in jobs.approx_median_completion_by_type(spark, sf001).collect():
        ordered = sorted(dates[r.study_type])
        n = len(ordered)
        assert r.n == n
        ranks = [i + 1 for i, d in enumerate(ordered) if d == r.median_date]
        assert any(abs(rank - n / 2) <= 0.01 * n + 1 for rank in ranks)


def test_top_conditions(spark, sf001):
    trials = jobs.trials(spark, sf001)
    exact = {r.condition: r.n for r in current.frequency(current.condition_pieces(trials), "condition").collect()}
    total = sum(exact.values())
    eps, k = 0.001, 5
    kth = sorted(exact.values(), reverse=True)[k - 1]
    got = jobs.approx_top_conditions(spark, sf001, k, eps).collect()
    assert len(got) == k
    for r in got:
        assert abs(r.n - exact[r.condition]) <= eps * total
        assert exact[r.condition] >= kth - 2 * eps * total


def test_sample_size_and_reproducibility(spark, sf001):
    n = current.registry_row_count(jobs.trials(spark, sf001)).first().n
    fraction = 0.1
    first = jobs.sample_registry_rows(spark, sf001, fraction, seed=5)
    again = jobs.sample_registry_rows(spark, sf001, fraction, seed=5)
    keys = sorted((r.file_name, r.line_no) for r in first.collect())
    assert keys == sorted((r.file_name, r.line_no) for r in again.collect())
    assert len(keys) == len(set(keys))
    bound = 5 * math.sqrt(n * fraction * (1 - fraction)) + 1
    assert abs(len(keys) - fraction * n) <= bound
    other = {(r.file_name, r.line_no) for r in jobs.sample_registry_rows(spark, sf001, fraction, seed=6).collect()}
    assert other != set(keys)


def test_frequent_values_among_many_rare_ones(spark):
    # A third of all rows hold one value, and more values occur once than the sketch can follow.
    values = ["hot"] * 30_000 + [f"warm{i % 7}" for i in range(14_000)] + [f"rare{i}" for i in range(50_000)]
    df = spark.createDataFrame([(v,) for v in values], "value string").repartition(9)
    eps, k = 0.001, 8
    found = frequent_values(df, "value", k, eps).collect()
    assert [r.value for r in found][0] == "hot" and {r.value for r in found} == {"hot", *(f"warm{i}" for i in range(7))}
    assert all(abs(r.n - (30_000 if r.value == "hot" else 2_000)) <= eps * len(values) for r in found)
    assert [r.value for r in frequent_values(df.where("value = 'hot'"), "value", k, eps).collect()] == ["hot"]
    assert frequent_values(df.where("1 = 0"), "value", k, eps).count() == 0
