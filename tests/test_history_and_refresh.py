"""Status periods and the full refresh, against hand-made answers and a row-by-row replay."""

import datetime

from helpers import rows
from trialscope import jobs
from trialscope.functions.dates import parse_partial_date
from trialscope.plans.updates import study_status_history

SCHEMA = "update_id long, study_id string, op string, status string, updated_at timestamp"


def day(n):
    return datetime.datetime(2023, 1, 1) + datetime.timedelta(days=n)


def test_status_periods(spark):
    # Made-up updates, out of order; one is delivered twice.
    feed = [(4, "A", "upsert", "DONE", day(70)), (1, "A", "upsert", "OPEN", day(0)), (1, "A", "upsert", "OPEN", day(0)),
            (2, "A", "upsert", None, day(1)), (3, "A", "upsert", "OPEN", day(40)),
            (5, "B", "upsert", "OPEN", day(1)), (6, "B", "upsert", "", day(1)), (7, "B", "delete", None, day(2)),
            (8, "B", "upsert", None, day(3)), (9, "B", "upsert", "", day(4)),
            (10, "C", "delete", None, day(0)), (11, "D", "upsert", "OPEN", day(5)), (12, "D", "delete", None, day(5))]
    found = rows(study_status_history(spark.createDataFrame(feed, SCHEMA)))
    assert set(found) == {("A", "DONE", day(70), None), ("A", "OPEN", day(0), day(70)), ("B", "", day(1), day(2)),
                          ("B", "", day(4), None)}


def replayed(merged, updates):
    state = {r["study_id"]: r | {"study_type": r["study_type"] and r["study_type"].upper().replace(" ", "_"), "last": None}
             for r in merged}
    for u in sorted({u["update_id"]: u for u in updates}.values(), key=lambda u: (u["updated_at"], u["update_id"])):
        if u["op"] == "delete":
            state.pop(u["study_id"], None)
            continue
        study = state.setdefault(u["study_id"], {"source": "update"})
        study |= {k: u[k] for k in ("status", "enrollment", "sponsor") if u[k] is not None} | {"last": u["update_id"]}
        if u["completion"] is not None:
            study |= {"completion_raw": u["completion"], "completion_date": ("read", u["completion"])}
    return state


def test_refresh_equals_a_replay(spark, sf001, scratch):
    wanted = ("sponsor", "study_type", "status", "conditions", "completion_raw", "completion_date", "title", "enrollment")
    merged = [r.asDict() for r in jobs.merged_exports(spark, sf001, wanted).collect()]
    feed = spark.read.parquet(f"{sf001}/record_updates.parquet")
    texts = feed.select("completion", parse_partial_date(feed["completion"]).alias("day")).distinct().collect()
    dates = {("read", r.completion): r.day for r in texts}
    expected = replayed(merged, [r.asDict() for r in feed.collect()])
    stored = jobs.registry_refresh(spark, sf001, output_dir=f"{scratch}/refresh")
    found = {r.study_id: r for r in stored.collect()}
    assert found.keys() == expected.keys() and {r.source for r in found.values()} == {"archive", "current", "legacy", "update"}
    for study_id, study in expected.items():
        row, date = found[study_id], study.get("completion_date")
        assert (row.source, row.last_update_id) == (study["source"], study.get("last"))
        assert row.completion_date == (dates[date] if isinstance(date, tuple) else date)
        assert all(row[k] == study.get(k) for k in wanted if k != "completion_date")
    report = spark.read.parquet(f"{scratch}/refresh/registry_refresh/report").collect()
    answers = {(r.question, r["rank"]): (r.key, r.n) for r in report}
    assert answers["distinct_studies", 1] == (None, len(expected))
    types = [s.get("study_type") for s in expected.values()]
    assert answers["type_frequencies", 1] == (max(set(types), key=types.count), max(map(types.count, set(types))))
