"""Physical plans: pushdown, pruning, no Python in the hot path, bounded shuffles."""

from trialscope import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_loaders_stay_in_the_jvm(spark, sf001):
    for job in (jobs.type_frequencies, jobs.top_conditions, jobs.top_non_pharma_sponsors, jobs.monthly_completions,
                jobs.legacy_top_types, jobs.update_sessions, jobs.validate_registry_export):
        text = plan(job(spark, sf001)) if job is not jobs.validate_registry_export else plan(
            __import__("trialscope.plans.quality", fromlist=["x"]).validate_registry_export(
                spark.read.parquet(f"{sf001}/registry_lines.parquet")))
        assert "Python" not in text and "ArrowEval" not in text, job.__name__


def test_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan(jobs.top_conditions(spark, sf001))
    assert "TakeOrderedAndProject" in plan(jobs.top_non_pharma_sponsors(spark, sf001))


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(jobs.dedupe_updates(spark, sf001).select("update_id"))
    assert "ReadSchema: struct<update_id:bigint>" in text
    text = plan(jobs.late_updates(spark, sf001))
    assert "ReadSchema: struct<update_id:bigint,study_id:string,updated_at:timestamp,received_at:timestamp>" in text


def test_company_lookup_is_broadcast_not_shuffled_by_sponsor(spark, sf001):
    text = plan(jobs.top_non_pharma_sponsors(spark, sf001))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text
    assert "hashpartitioning(sponsor" not in text.split("BroadcastHashJoin")[1].split("BroadcastExchange")[0]


def test_per_group_top_k_limits_before_the_window_shuffle(spark, sf001):
    text = plan(jobs.conditions_by_type_top(spark, sf001))
    assert "WindowGroupLimit" in text


def test_loading_without_copy_removal_does_not_shuffle(spark, sf001):
    from trialscope.sources.legacy import load_legacy
    from trialscope.sources.registry import load_trials
    lines = spark.read.parquet(f"{sf001}/registry_lines.parquet").repartition(16)
    older = spark.read.parquet(f"{sf001}/legacy_lines.parquet").repartition(16)
    for df in (load_trials(lines, dedupe=False), load_legacy(older, dedupe=False)):
        after_input = plan(df).split("Exchange RoundRobinPartitioning")[0]
        assert "Exchange" not in after_input


def test_row_numbering_counts_and_numbers_the_same_checkpointed_rows(spark, sf001):
    text = plan(jobs.line_index(spark, sf001))
    assert text.count("Scan ExistingRDD") == 2
    assert "rangepartitioning" not in text
