"""Streams over arriving files end equal to the batch answers, across a restart.

The export here is split into three made-up files (by line number of the
given sf0.01 export) that arrive in two deliveries; the job is stopped after
the first and restarted from its checkpoint.  One file carries copies of its
own lines.
"""

import datetime
import os
import re

import pytest
from pyspark.sql import functions as F

from helpers import rows, same_bag
from trialscope.plans import current
from trialscope.sources.registry import load_trials
from trialscope.streaming import registry_stream, updates_stream


@pytest.fixture(scope="module")
def export_files(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/registry_lines.parquet")
    named = lines.withColumn("file_name", F.concat(F.lit("part_"), (F.col("line_no") % 3).cast("string"), F.lit(".csv")))
    with_copies = named.unionByName(named.where(F.col("file_name") == "part_1.csv").limit(50))
    return with_copies


def _deliver(files, incoming, names, first):
    for i, name in enumerate(names, start=first):
        files.where(F.col("file_name") == name).coalesce(1).write.parquet(f"{incoming}/{i:04d}")


def _two_deliveries(spark, files, root, start):
    """part_0, then part_1 and part_2, then part_0 delivered again as a new file (a copy)."""
    incoming, checkpoint = f"{root}/incoming", f"{root}/checkpoint"
    _deliver(files, incoming, ["part_0.csv"], 0)
    start(f"{incoming}/*", checkpoint).awaitTermination()
    _deliver(files, incoming, ["part_1.csv", "part_2.csv"], 1)
    start(f"{incoming}/*", checkpoint).awaitTermination()
    _deliver(files, incoming, ["part_0.csv"], 3)
    start(f"{incoming}/*", checkpoint).awaitTermination()


def test_running_counts_and_ingest(spark, export_files, scratch):
    root = f"{scratch}/stream_counts"
    _two_deliveries(spark, export_files, root,
                    lambda src, ck: registry_stream.start_condition_counts(spark, src, f"{root}/state", ck))
    trials = load_trials(export_files)
    assert rows(registry_stream.read_top_conditions(spark, f"{root}/state", 5)) == rows(current.top_conditions(trials))

    root = f"{scratch}/stream_ingest"
    _two_deliveries(spark, export_files, root,
                    lambda src, ck: registry_stream.start_ingest(spark, src, f"{root}/trials", ck))
    assert same_bag(rows(registry_stream.read_ingested(spark, f"{root}/trials")), rows(trials))


def test_stored_line_keys_are_not_broadcast(spark, export_files, scratch):
    root, first = f"{scratch}/stream_keys", F.col("line_no") % 2 == 0
    registry_stream.unseen_trials(export_files.where(first), root, 0)
    fresh = registry_stream.unseen_trials(export_files, root, 1)
    assert same_bag(rows(fresh), rows(load_trials(export_files.where(~first))))
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_arriving_lines_are_read_for_their_keys_and_for_their_trials_only(spark, export_files, scratch):
    root, context = f"{scratch}/stream_reads", spark.sparkContext
    lines, read = export_files.limit(300).collect(), context.accumulator(0)

    def counted(line):
        read.add(1)
        return line

    for batch_id in range(2):
        batch = spark.createDataFrame(context.parallelize(lines, 2).map(counted), export_files.schema)
        fresh = rows(registry_stream.unseen_trials(batch, root, batch_id))
        assert same_bag(fresh, [] if batch_id else rows(load_trials(spark.createDataFrame(lines, export_files.schema))))
    assert read.value == 2 * 2 * len(lines)


def test_keys_of_other_parts_of_a_file_are_not_read(spark, export_files, scratch):
    root, middle = f"{scratch}/stream_parts", export_files.agg(F.max("line_no")).first()[0] // 2
    halves = [export_files.where(F.col("line_no") <= middle), export_files.where(F.col("line_no") > middle)]
    for batch_id, (part, joined) in enumerate([(halves[0], False), (halves[1], False), (halves[1], True)]):
        fresh = registry_stream.unseen_trials(part, root, batch_id)
        assert same_bag(rows(fresh), [] if joined else rows(load_trials(part)))
        plan = fresh._jdf.queryExecution().executedPlan().toString()
        assert set(re.findall(r"PartitionFilters: .*?batch_id#\d+L? (.*?)\)", plan)) == ({"= 1"} if joined else set())


def test_batches_recorded_without_line_ranges_are_read(spark, export_files, scratch):
    root = f"{scratch}/stream_names_only"
    registry_stream.unseen_trials(export_files, root, 0)
    export_files.select("file_name").distinct().write.mode("overwrite").parquet(f"{root}/_files/batch_id=0")
    assert rows(registry_stream.unseen_trials(export_files, root, 1)) == []


def test_odd_lines_count_as_seen(spark, scratch):
    # Made up for the test: lines without a text, a number or a file name, and one that is empty at first.
    record = "NCT1\tA title"
    batches = [[("a", 1, None), ("a", 2, ""), ("a", None, record), (None, 3, record), ("a", 4, record), ("a", 4, record)],
               [("a", 1, record), ("a", 2, record), ("a", None, record), (None, 3, record), ("a", 4, record), ("b", 4, record)]]
    found = [rows(registry_stream.unseen_trials(spark.createDataFrame(lines, registry_stream.LINES_SCHEMA), f"{scratch}/stream_odd", i)
                  .select("file_name", "line_no")) for i, lines in enumerate(batches)]
    assert same_bag(found[0], [("a", None), (None, 3), ("a", 4)])
    assert same_bag(found[1], [("a", None), (None, 3), ("b", 4)])


def test_snapshots_give_the_same_answers(spark, export_files, scratch, monkeypatch):
    from trialscope.streaming import batches
    monkeypatch.setattr(batches, "SNAPSHOT_EVERY", 1)
    root = f"{scratch}/stream_snapshots"
    _two_deliveries(spark, export_files, root,
                    lambda src, ck: registry_stream.start_condition_counts(spark, src, f"{root}/state", ck))
    snaps = spark.read.parquet(f"{root}/state/_snapshots").select("upto").distinct().count()
    assert snaps >= 1
    trials = load_trials(export_files)
    assert rows(registry_stream.read_top_conditions(spark, f"{root}/state", 50)) == \
        rows(current.top_conditions(trials, 50))


def test_distinct_studies_and_months(spark, export_files, scratch):
    root = f"{scratch}/stream_ids"
    _two_deliveries(spark, export_files, root,
                    lambda src, ck: registry_stream.start_distinct_studies(spark, src, f"{root}/state", ck))
    trials = load_trials(export_files)
    assert registry_stream.read_distinct_studies(spark, f"{root}/state").first().n == \
        current.distinct_studies(trials).first().n

    root = f"{scratch}/stream_months"
    _two_deliveries(spark, export_files, root,
                    lambda src, ck: registry_stream.start_monthly_completions(spark, src, f"{root}/state", ck, 2023))
    assert rows(registry_stream.read_monthly_completions(spark, f"{root}/state")) == \
        rows(current.monthly_completions(trials, 2023))


def test_update_streams(spark, sf001, scratch, monkeypatch):
    from trialscope.streaming import batches
    monkeypatch.setattr(batches, "SNAPSHOT_EVERY", 1)
    updates = spark.read.parquet(f"{sf001}/record_updates.parquet")
    ordered = sorted(r.update_id for r in updates.select("update_id").distinct().collect())
    cuts = [ordered[0], ordered[len(ordered) // 3], ordered[2 * len(ordered) // 3], ordered[-1] + 1]
    root = f"{scratch}/stream_updates"
    incoming = f"{root}/incoming"
    for i in range(3):
        updates.where((F.col("update_id") >= cuts[i]) & (F.col("update_id") < cuts[i + 1])) \
            .coalesce(1).write.parquet(f"{incoming}/{i:04d}")
        updates_stream.start_hourly_counts(spark, f"{incoming}/*", f"{root}/hours", f"{root}/ck_hours") \
            .awaitTermination()
        updates_stream.start_latest_status(spark, f"{incoming}/*", f"{root}/status", f"{root}/ck_status") \
            .awaitTermination()
    once = updates.dropDuplicates(["update_id"]).collect()
    expected = {}
    for r in once:
        if (r.received_at - r.updated_at) <= datetime.timedelta(hours=6):
            hour = r.updated_at.replace(minute=0, second=0, microsecond=0)
            expected[hour] = expected.get(hour, 0) + 1
    got = {r.window_start: r.n for r in updates_stream.read_hourly_counts(spark, f"{root}/hours").collect()}
    assert got == expected

    status, deleted = {}, {}
    for r in sorted(once, key=lambda r: (r.updated_at, r.update_id)):
        if r.op == "delete":
            status.pop(r.study_id, None)
        elif r.status is not None:
            status[r.study_id] = (r.status, r.updated_at)
    got = {r.study_id: (r.status, r.status_at) for r in
           updates_stream.read_latest_status(spark, f"{root}/status").collect()}
    assert got == status
