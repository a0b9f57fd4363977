"""Merging exports, the quarantine split and small operators against brute force."""

from helpers import lines_df, rows, same_bag
from trialscope import jobs
from trialscope.operators.indexing import drop_first_row, row_index
from trialscope.operators.lookup import exclude_values
from trialscope.plans import current, quality


def test_merge_prefers_archive_then_current_then_legacy(spark, sf001):
    got = {r.study_id: r for r in jobs.merge_exports_current(spark, sf001).collect()}
    arch = jobs.archived_trials(spark, sf001).collect()
    cur = jobs.trials(spark, sf001).collect()
    old = jobs.legacy_trials(spark, sf001).collect()
    uploaded = dict(map(tuple, spark.read.parquet(f"{sf001}/export_archives.parquet").select("archive_name", "uploaded_at").collect()))
    expected = {}
    for source, recs, place in (("legacy", old, lambda r: (r.file_name, "", r.line_no)),
                                ("current", cur, lambda r: (r.file_name, "", r.line_no)),
                                ("archive", arch, lambda r: (uploaded[r.archive_name], r.archive_name, r.member, r.line_no))):
        best = {}
        for r in recs:
            if r.study_id and (r.study_id not in best or place(r) > place(best[r.study_id])):
                best[r.study_id] = r
        for sid, r in best.items():
            expected[sid] = (source, r.sponsor, r.study_type, r.status, r.conditions, r.completion_raw,
                             r.completion_date)
    assert {sid: (r.source, r.sponsor, r.study_type, r.status, r.conditions, r.completion_raw,
                  r.completion_date) for sid, r in got.items()} == expected
    assert {r.source for r in got.values()} == {"archive", "current", "legacy"}


def test_quarantine_and_clean_split_the_records(spark, odd):
    lines = spark.read.parquet(f"{odd}/registry_lines.parquet")
    bad = {(r.file_name, r.line_no) for r in quality.quarantine(lines).collect()}
    passing = quality.clean_trials(lines).collect()
    clean = {(r.file_name, r.line_no) for r in passing}
    trials = jobs.trials(spark, odd).collect()
    records = {(r.file_name, r.line_no) for r in trials}
    assert not bad & clean
    assert bad | clean == records
    assert len(passing) == len(clean)
    assert set(passing) == {t for t in trials if (t.file_name, t.line_no) in clean}


def test_exclude_values_ignores_null_entries(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "s string")
    assert sorted(map(repr, rows(exclude_values(df, "s", ["a", None])))) == sorted(map(repr, [("b",), (None,)]))
    assert exclude_values(df, "s", [None]).count() == 3


def test_drop_first_row(spark):
    lines = lines_df(spark, ["header", "one", "two"])
    kept = drop_first_row(row_index(lines, ["file_name", "line_no"]))
    assert [r.line for r in kept.orderBy("row_index").collect()] == ["one", "two"]


def test_monthly_from_daily_equals_monthly(spark, sf001):
    trials = jobs.trials(spark, sf001)
    assert rows(current.monthly_from_daily(current.daily_completions(trials, 2023))) == \
        rows(current.monthly_completions(trials, 2023))


def test_columns_joined_by_index_rebuild_the_trials(spark, sf001):
    rebuilt = {r.row_index: r for r in jobs.join_columns_by_index(spark, sf001).collect()}
    numbered = {(r.file_name, r.line_no): r.row_index for r in jobs.line_index(spark, sf001).collect()}
    trials = jobs.trials(spark, sf001).collect()
    assert len(rebuilt) == len(trials)
    for t in trials:
        r = rebuilt[numbered[(t.file_name, t.line_no)]]
        assert (r.study_id, r.study_type, r.conditions, r.sponsor, r.completion_raw) == \
            (t.study_id, t.study_type, t.conditions, t.sponsor, t.completion_raw)


def test_sponsor_name_variants_brute_force(spark, sf001):
    import re
    counts = {}
    for t in jobs.trials(spark, sf001).collect():
        if t.sponsor is not None:
            counts[t.sponsor] = counts.get(t.sponsor, 0) + 1
    groups = {}
    for name, n in counts.items():
        folded = re.sub(r"\s+", " ", name.lower()).strip(" ")
        groups.setdefault(folded, []).append((name, n))
    expected = {f: (len(v), sorted(s for s, _ in v), sum(n for _, n in v)) for f, v in groups.items() if len(v) >= 2}
    got = {r.folded: (r.spellings, list(r.spelling_list), r.n) for r in jobs.sponsor_name_variants(spark, sf001).collect()}
    assert got == expected


def test_archive_overlap_report_brute_force(spark, sf001):
    fields = ("sponsor", "study_type", "status", "conditions", "completion_raw")
    arch = [r for r in jobs.archived_trials(spark, sf001).collect() if r.study_id]
    cur = [r for r in jobs.trials(spark, sf001, dedupe=False).collect() if r.study_id]
    old = [r for r in jobs.legacy_trials(spark, sf001).collect() if r.study_id]

    def latest(rows_, place):
        best = {}
        for r in rows_:
            if r.study_id not in best or place(r) > place(best[r.study_id]):
                best[r.study_id] = r
        return best

    def count(rows_):
        out = {}
        for r in rows_:
            out[r.study_id] = out.get(r.study_id, 0) + 1
        return out

    a_last = latest(arch, lambda r: (uploaded[r.archive_name], r.archive_name, r.member, r.line_no))
    c_last = latest(cur, lambda r: (r.file_name, r.line_no))
    a_n, c_n, o_n = count(arch), count(cur), count(old)
    expected = {}
    for sid, r in a_last.items():
        changed = None
        if sid in c_last:
            changed = [f for f in fields if getattr(r, f) != getattr(c_last[sid], f)]
        expected[sid] = (a_n[sid], c_n.get(sid, 0), o_n.get(sid, 0), changed)
    got = {r.study_id: (r.archive_rows, r.current_rows, r.legacy_rows,
                        None if r.changed_fields is None else list(r.changed_fields))
           for r in jobs.archive_overlap_report(spark, sf001).collect()}
    assert got == expected


def test_archive_overlap_changed_fields(spark):
    from trialscope.plans.compare import archive_overlap_report
    # made-up records: S1 changed sponsor and status in its latest upload, S2 is only uploaded
    cols = "study_id string, sponsor string, study_type string, status string, conditions string, completion_raw string"
    archived = spark.createDataFrame([
        ("u1.zip", "a.csv", 2, "S1", "Org", "INTERVENTIONAL", "COMPLETED", "X", "2023-01"),
        ("u0.zip", "a.csv", 9, "S1", "Old", "INTERVENTIONAL", "RECRUITING", "X", "2023-01"),
        ("u1.zip", "a.csv", 3, "S2", "Org", None, None, None, None)],
        "archive_name string, member string, line_no bigint, " + cols)
    trials = spark.createDataFrame([("f.csv", 5, "S1", "Old", "INTERVENTIONAL", "RECRUITING", "X", "2023-01")],
                                   "file_name string, line_no bigint, " + cols)
    legacy = spark.createDataFrame([("g.csv", 1, "S1", "Old", "Interventional", "Recruiting", "X", "Jan 2023")],
                                   "file_name string, line_no bigint, " + cols)
    got = {r.study_id: (r.archive_rows, r.current_rows, r.legacy_rows,
                        None if r.changed_fields is None else list(r.changed_fields))
           for r in archive_overlap_report(archived, trials, legacy).collect()}
    assert got == {"S1": (2, 1, 1, ["sponsor", "status"]), "S2": (1, 0, 0, None)}
