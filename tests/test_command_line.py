"""The command-line runner runs a job with parameters and stores its result."""

from trialscope import jobs
from trialscope.__main__ import job_names, main

from helpers import rows


def test_job_names_cover_the_questions():
    names = job_names()
    assert "top_conditions" in names and "monthly_completions" in names and "registry_report" in names


def test_runs_and_writes(spark, sf001, scratch):
    out = f"{scratch}/cli_monthly"
    main(["monthly_completions", sf001, "--param", "year=2022", "--write", out])
    assert sorted(rows(spark.read.parquet(out))) == sorted(rows(jobs.monthly_completions(spark, sf001, year=2022)))
