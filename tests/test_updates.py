"""The update feed: replaying updates one by one gives the same tables.

Feeds here are made up for the tests; they include a redelivered copy, a
delete followed by a re-creating upsert, equal timestamps and a study whose
updates span many time buckets.
"""

import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import lines_df
from trialscope import jobs
from trialscope.plans import current
from trialscope.plans.updates import apply_record_updates, status_transition_counts, update_sessions
from trialscope.sources.registry import load_trials

SCHEMA = ("update_id bigint, study_id string, op string, status string, completion string, enrollment bigint, "
          "sponsor string, source string, updated_at timestamp, received_at timestamp")


def ts(day, hour=0):
    return datetime.datetime(2023, 1, 1) + datetime.timedelta(days=day, hours=hour)


def feed(spark):
    data = [
        (1, "A", "upsert", "RECRUITING", None, None, None, "api", ts(0), ts(0, 1)),
        (2, "A", "upsert", "COMPLETED", "2023-05", 10, None, "api", ts(3), ts(3, 1)),
        (2, "A", "upsert", "COMPLETED", "2023-05", 10, None, "api", ts(3), ts(3, 1)),
        (3, "B", "upsert", "RECRUITING", None, None, "Org", "bulk", ts(1), ts(40)),
        (4, "B", "delete", None, None, None, None, "bulk", ts(2), ts(2)),
        (5, "B", "upsert", None, "2024-02-30", None, None, "api", ts(5), ts(5)),
        (6, "C", "delete", None, None, None, None, "api", ts(1), ts(1)),
        (7, "D", "upsert", "ACTIVE", None, None, None, "api", ts(2), ts(2)),
        (8, "D", "upsert", "ACTIVE", None, None, None, "api", ts(2), ts(2)),
    ]
    for i in range(40):
        data.append((100 + i, "H", "upsert", ["RECRUITING", "ACTIVE", "COMPLETED"][i % 3], None, None, None,
                     "api", ts(i * 2 + (20 if i == 20 else 0)), ts(i * 2 + (20 if i == 20 else 0), 1)))
    return spark.createDataFrame(data, SCHEMA)


def replay(base_rows, updates):
    state = {}
    for r in sorted(base_rows, key=lambda r: (r["file_name"], r["line_no"])):
        if r["study_id"]:
            state[r["study_id"]] = {k: r[k] for k in ("title", "study_type", "status", "completion_raw",
                                                       "enrollment", "sponsor")} | {"last": None}
    seen = set()
    for u in sorted(updates, key=lambda u: (u["updated_at"], u["update_id"])):
        if u["update_id"] in seen:
            continue
        seen.add(u["update_id"])
        if u["op"] == "delete":
            state.pop(u["study_id"], None)
            continue
        cur = state.setdefault(u["study_id"], dict(title=None, study_type=None, status=None, completion_raw=None,
                                                   enrollment=None, sponsor=None, last=None))
        for key, col in (("status", "status"), ("completion_raw", "completion"), ("enrollment", "enrollment"),
                         ("sponsor", "sponsor")):
            if u[col] is not None:
                cur[key] = u[col]
        cur["last"] = u["update_id"]
    return {(sid, v["title"], v["study_type"], v["status"], v["completion_raw"], v["enrollment"], v["sponsor"],
             v["last"]) for sid, v in state.items()}


def current_table(df):
    return {(r.study_id, r.title, r.study_type, r.status, r.completion_raw, r.enrollment, r.sponsor,
             r.last_update_id) for r in df.collect()}


def test_apply_made_up_feed(spark):
    base_lines = ['"Id\tT"', '"A\tAlpha\t\tOLD\t\t\tS\t\t5\t\tINTERVENTIONAL\t\t\t2020-01"',
                  '"B\tBeta\t\tOLD\t\t\tS2\t\t\t\tOBSERVATIONAL\t\t\t"']
    trials = load_trials(lines_df(spark, base_lines))
    updates = feed(spark)
    expected = replay([r.asDict() for r in trials.collect()], [r.asDict() for r in updates.collect()])
    got = current_table(apply_record_updates(trials, updates))
    assert got == expected
    b = [row for row in got if row[0] == "B"][0]
    assert b[1] is None and b[2] is None and b[4] == "2024-02-30"


def test_apply_given_feed(spark, sf001):
    trials = jobs.trials(spark, sf001)
    updates = spark.read.parquet(f"{sf001}/record_updates.parquet")
    expected = replay([r.asDict() for r in trials.collect()], [r.asDict() for r in updates.collect()])
    assert current_table(apply_record_updates(trials, updates)) == expected


def test_rerun_is_idempotent(spark, sf001, scratch):
    first = current_table(jobs.apply_record_updates(spark, sf001, output_dir=f"{scratch}/apply"))
    second = current_table(jobs.apply_record_updates(spark, sf001, output_dir=f"{scratch}/apply"))
    assert first == second


def _sql_sessions_and_transitions(updates_rows):
    con = duckdb.connect()
    con.execute("CREATE TABLE record_updates (update_id BIGINT, study_id VARCHAR, op VARCHAR, status VARCHAR, "
                "completion VARCHAR, enrollment BIGINT, sponsor VARCHAR, source VARCHAR, updated_at TIMESTAMPTZ, "
                "received_at TIMESTAMPTZ)")
    con.execute("SET TimeZone='UTC'")
    con.executemany("INSERT INTO record_updates VALUES (?,?,?,?,?,?,?,?,?,?)",
                    [tuple(r) for r in updates_rows])
    from trialscope.plans.updates import STATUS_TRANSITION_COUNTS_SQL, UPDATE_SESSIONS_SQL
    return (sorted(con.execute(UPDATE_SESSIONS_SQL).fetchall()),
            sorted(con.execute(STATUS_TRANSITION_COUNTS_SQL).fetchall()))


@pytest.mark.parametrize("bucket_days", [1, 3, 365])
def test_bucketed_sequences_do_not_depend_on_bucket_size(spark, bucket_days):
    updates = feed(spark)
    sessions_sql, transitions_sql = _sql_sessions_and_transitions(updates.collect())
    sessions = sorted((r.study_id, r.session_start.replace(tzinfo=datetime.timezone.utc),
                       r.session_end.replace(tzinfo=datetime.timezone.utc), r.updates)
                      for r in update_sessions(updates, bucket_days=bucket_days).collect())
    assert [(s, a.replace(tzinfo=None), b.replace(tzinfo=None), n) for s, a, b, n in sessions] == \
        [(s, a.astimezone(datetime.timezone.utc).replace(tzinfo=None),
          b.astimezone(datetime.timezone.utc).replace(tzinfo=None), n) for s, a, b, n in sessions_sql]
    transitions = sorted(tuple(r) for r in status_transition_counts(updates, bucket_days=bucket_days).collect())
    assert transitions == transitions_sql
    assert sum(n for *_, n in transitions) > 30


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

update = st.tuples(st.sampled_from(["A", "B", "C"]), st.sampled_from(["upsert", "upsert", "delete"]),
                   st.sampled_from([None, "RECRUITING", "COMPLETED"]), st.sampled_from([None, "2023-05", "2024-02-30"]),
                   st.sampled_from([None, 5, 7]), st.sampled_from([None, "Org", "org"]), st.integers(0, 6))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=st.lists(update, max_size=25), redeliver=st.lists(st.integers(0, 24), max_size=3))
def test_apply_random_feeds_equals_replay(spark, events, redeliver):
    rows_ = []
    for i, (sid, op, status, comp, enr, sponsor, day) in enumerate(events):
        if op == "delete":
            status = comp = enr = sponsor = None
        rows_.append((i + 1, sid, op, status, comp, enr, sponsor, "api", ts(day), ts(day, 1)))
    rows_ += [rows_[i] for i in redeliver if i < len(rows_)]
    updates = spark.createDataFrame(rows_, SCHEMA)
    base_lines = ['"Id\tT"', '"A\tAlpha\t\tOLD\t\t\tS\t\t5\t\tINTERVENTIONAL\t\t\t2020-01"']
    trials = load_trials(lines_df(spark, base_lines))
    expected = replay([r.asDict() for r in trials.collect()], [r.asDict() for r in updates.collect()])
    assert current_table(apply_record_updates(trials, updates)) == expected
