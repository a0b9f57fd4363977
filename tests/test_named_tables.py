"""Tables stored by name: buckets, listing, and answers in SQL."""

from pyspark.sql import functions as F

from helpers import rows, same_bag
from trialscope import catalog, jobs
from trialscope.plans import current
from trialscope.sources.registry import load_trials


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_published_tables(spark, sf001, scratch):
    first = rows(jobs.publish_registry_tables(spark, sf001, f"{scratch}/named", "published"))
    listed = {name: (columns, n) for name, columns, n in rows(jobs.publish_registry_tables(spark, sf001, f"{scratch}/named", "published"))}
    assert same_bag(first, [(name, *found) for name, found in listed.items()]) and sorted(listed) == sorted(jobs.PUBLISHED)
    trials, parents = jobs.trials(spark, sf001), jobs.parents(spark, sf001)
    assert listed["trials"] == (len(trials.columns), trials.count())
    assert listed["study_conditions"][1] == current.study_conditions(trials).count()
    names = {r.parent_company for r in parents.collect()}
    assert listed["non_company_trials"][1] == sum(r.sponsor is None or r.sponsor not in names for r in trials.select("sponsor").collect())
    stored = spark.table("published.trials")
    assert same_bag(rows(stored.select("file_name", "line_no", "study_id")), rows(trials.select("file_name", "line_no", "study_id")))
    # Counting by study moves no rows of the stored table.
    assert "Exchange" not in plan(stored.groupBy("study_id").count())
    assert "Exchange" in plan(trials.groupBy("study_id").count())


def test_trials_by_study_shuffle_raw_lines(spark, sf001):
    buckets = catalog.bucket_count(spark)
    by_study = jobs.trials(spark, sf001, study_partitions=buckets)
    stored = by_study.repartition(buckets, "study_id")  # as a table in buckets is written
    assert same_bag(rows(stored), rows(jobs.trials(spark, sf001))) and stored.columns == jobs.trials(spark, sf001).columns
    shuffles = [line for line in plan(stored).split("Initial Plan")[0].splitlines() if "Exchange hashpartitioning" in line]
    assert sum("hashpartitioning(study_id" in line for line in shuffles) == 1
    cleaned = plan(stored).split("Initial Plan")[0].partition("Exchange hashpartitioning")[0]
    assert "AS title" in cleaned and "AS title" not in plan(stored).split("Initial Plan")[0].partition("Exchange hashpartitioning")[2]


def test_trials_by_study_keep_odd_lines(spark):
    # Made up for the test: quotes and commas around ids, short and empty lines, copies, and keys that are missing.
    texts = ['"NCT1"\tA title', ",,NCT2,\tB,", ",NCT3,,", '",",', "", None, "Id\tTitle", "\tno id", 'NCT4\t"C"' + "\t" * 13 + "2023-01,,"]
    lines = [("a", i, text) for i, text in enumerate(texts)] * 2 + [("a", None, "NCT5\tD"), ("a", None, "NCT6\tE"), (None, 1, "NCT7")]
    made_up = spark.createDataFrame(lines, "file_name string, line_no bigint, line string").coalesce(1)
    for dedupe in (True, False):
        expected = rows(load_trials(made_up, dedupe))
        assert expected and same_bag(rows(load_trials(made_up, dedupe, study_partitions=3)), expected)


def test_unknown_tables_are_not_listed(spark, scratch):
    catalog.save_table(spark.range(3), "few_tables.three", f"{scratch}/few/three")
    catalog.save_table(spark.range(0), "few_tables.none", f"{scratch}/few/none")
    catalog.save_table(spark.range(5), "few_tables.other", f"{scratch}/few/other")
    assert sorted(rows(catalog.stored_tables(spark, ["three", "none", "missing"], "few_tables"))) == [("none", 1, 0), ("three", 1, 3)]
    assert rows(catalog.stored_tables(spark, [], "few_tables")) == []


def test_sql_not_exists_keeps_missing_sponsors(spark, scratch):
    made_up = spark.createDataFrame([("a", "Acme"), ("b", "acme"), ("c", None), ("d", "Bolt "), ("e", "Bolt")], "study_id string, sponsor string")
    listed = spark.createDataFrame([("Acme",), ("Acme",), (None,), ("Bolt",)], "parent_company string")
    catalog.save_table(made_up, "few_tables.made_up", f"{scratch}/few/made_up", "study_id")
    catalog.save_table(listed, "few_tables.listed", f"{scratch}/few/listed")
    assert sorted(r.study_id for r in catalog.non_company_trials(spark, "few_tables.made_up", "few_tables.listed").collect()) == ["b", "c", "d"]


def test_answers_leave_out_listed_sponsors(spark, sf001, scratch):
    def sponsors(exclude):
        answers = jobs.sql_answers(spark, sf001, f"{scratch}/excluded", exclude=exclude, database="excluded")
        assert "registry_lines" not in "".join(answers.inputFiles())
        return [r.key for r in answers.where("question = 'top_non_pharma_sponsors'").orderBy("rank").collect()]

    every = sponsors((None,))
    assert len(every) == 10 and sponsors((every[0], None))[:9] == every[1:]
    read = plan(spark.table("sponsored_trials").select("sponsor"))
    assert "PushedFilters: [Or(IsNull(sponsor),Not(EqualTo(sponsor" in read or "PushedFilters: [Or(IsNull(sponsor),Not(In(sponsor" in read


def test_company_files_by_header(spark, scratch):
    # Made-up company files.
    folder = f"{scratch}/company_files"
    import os
    os.makedirs(f"{folder}/older")
    with open(f"{folder}/one.csv", "w", newline="") as out:
        out.write('"parent_company","company","notes","extra","penalty_date","penalty_amount"\n'
                  '"P, Inc.","C ""x"" \\ y","first,\nsecond\r\n third ","?","20200229","12"\n"","D","","","20210229","x"\n"","D","","","20210229","x"\n')
    with open(f"{folder}/older/one.csv", "w", newline="") as out:
        out.write("company,parent_company\n E ,company\ncompany,parent_company\n")
    found = jobs.load_company_csv_files(spark, folder, f"{scratch}/company_tables")
    got = rows(found.select("file_name", "company", "parent_company", "notes", F.col("penalty_date").cast("string"), "penalty_amount"))
    assert same_bag(got, [("one.csv", 'C "x" \\ y', "P, Inc.", "first,\nsecond\r\n third ", "2020-02-29", 12), ("one.csv", "D", None, None, None, None),
                          ("one.csv", "D", None, None, None, None), ("one.csv", " E ", "company", None, None, None),
                          ("one.csv", "company", "parent_company", None, None, None)])
