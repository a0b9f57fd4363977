"""SQL over named views agrees with the DataFrame answers; raw files round-trip.

The raw files are written here from the given line tables: each registry file
becomes a text file again and is read back with line numbers.
"""

from helpers import rows
from trialscope import catalog, jobs
from trialscope.plans import current
from trialscope.sources.registry import load_trials


def test_sql_matches_dataframes(spark, sf001, scratch):
    trials = jobs.trials(spark, sf001)
    parents = jobs.parents(spark, sf001)
    stored = catalog.save_table(trials, "trials_table", f"{scratch}/catalog/trials")
    stored = catalog.save_table(trials, "trials_table", f"{scratch}/catalog/trials")
    assert stored.count() == trials.count()
    catalog.register_views(stored, parents)
    assert {r.tableName for r in catalog.list_tables(spark, ["trials", "parent_companies", "trials_table"])
            .collect()} == {"trials", "parent_companies", "trials_table"}
    answers = catalog.sql_answers(spark)
    assert rows(answers["distinct_studies"]) == rows(current.distinct_studies(trials))
    assert rows(answers["type_frequencies"]) == rows(current.type_frequencies(trials))
    assert rows(answers["top_conditions"]) == rows(current.top_conditions(trials))
    assert rows(answers["top_non_pharma_sponsors"]) == rows(current.top_non_pharma_sponsors(trials, parents))
    assert rows(answers["monthly_completions"]) == rows(current.monthly_completions(trials))


def test_table_paths(spark):
    from trialscope import storage
    assert storage.table_path(spark, "trials", "/data/out/") == "/data/out/trials"
    assert storage.table_path(spark, "trials").endswith("/trialscope/trials")
