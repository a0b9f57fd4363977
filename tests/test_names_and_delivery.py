"""Names brought together and deliveries counted, against plain versions of both."""

import datetime
import random
import re
import unicodedata

from helpers import duck, rows, same_bag, sql_rows
from trialscope import jobs, storage
from trialscope.plans import compare, delivery


def word_list(text):
    """Runs of letters, marks and decimal digits in lower case."""
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text.lower())
    return kept.split()


def fold(name):
    return re.sub(r"\s+", " ", name.lower()).strip(" ")


def test_delivery_in_parts(spark, sf001, scratch):
    feed = spark.read.parquet(f"{sf001}/record_updates.parquet")
    expected = sql_rows(duck(sf001), delivery.FEED_DELIVERY_REPORT_SQL)
    for part, until in enumerate(("2023-07-01", "2024-02-11", "2030-01-01")):
        folder = f"{scratch}/feed_{part}"
        feed.where(f"received_at < '{until}'").write.parquet(f"{folder}/record_updates.parquet")
        report = jobs.feed_delivery_report(spark, folder, f"{scratch}/delivered")
    assert same_bag(rows(report), expected)
    # Days that are stored are not counted again.
    again = rows(jobs.feed_delivery_report(spark, f"{scratch}/feed_2", f"{scratch}/delivered"))
    assert same_bag(again, expected)
    assert same_bag(rows(jobs.feed_delivery_report(spark, sf001)), expected)


def test_faulty_updates(spark, sf001, scratch):
    # Made-up updates with every fault.
    day = datetime.datetime(2023, 5, 1, tzinfo=datetime.timezone.utc)
    made_up = [(1, "NCT00000001", "upsert", "2023-02-30", 5), (1, "NCT00000001", "upsert", "2023-02-30", 5), (2, "NCT0000001", "Delete", None, None),
               (3, "NCT00000001", "delete", "", 0), (4, "NCT00000001", "upsert", "2023-02", -1), (5, "NCT00000002", "upsert", None, None)]
    feed = spark.createDataFrame([(i, s, o, "S", c, e, None, "api", day, day) for i, s, o, c, e in made_up],
                                 "update_id long, study_id string, op string, status string, completion string, enrollment long, sponsor string, "
                                 "source string, updated_at timestamp, received_at timestamp")
    checked = delivery.checked_updates(feed, spark.createDataFrame([("NCT00000001",), ("NCT00000009",)], "study_id string"))
    assert {r.update_id: r.reasons for r in checked.collect()} == {
        1: ["bad_completion"], 2: ["bad_op", "bad_id", "unknown_study"], 3: [], 4: ["bad_enrollment"], 5: ["unknown_study"]}
    faulty = jobs.quarantine_record_updates(spark, sf001, f"{scratch}/feed")
    clean = spark.read.parquet(f"{scratch}/feed/clean_updates")
    given = spark.read.parquet(f"{sf001}/record_updates.parquet")
    assert clean.columns == given.columns and faulty.select("update_id").distinct().count() + clean.count() == given.select("update_id").distinct().count()
    known = {r.study_id for r in jobs.merged_exports(spark, sf001).collect()}
    assert all((r.reason == "unknown_study") <= (r.study_id not in known) for r in faulty.collect())
    assert {r.study_id for r in clean.collect()} <= known


def test_compared_approaches(spark, sf001, scratch):
    assert same_bag(rows(jobs.compare_approaches(spark, sf001, f"{scratch}/compared")), sql_rows(duck(sf001), compare.COMPARE_APPROACHES_SQL))


def test_nothing_is_stored_yet(spark, scratch):
    assert storage.read_stored(spark, f"{scratch}/nowhere", "a int").count() == 0
