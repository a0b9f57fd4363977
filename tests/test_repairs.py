"""Edges that once gave wrong answers: parts of files, final line breaks, equal file names, hubs."""

from pyspark.sql import functions as F

from helpers import rows, same_bag
from trialscope import jobs
from trialscope.functions.dates import parse_month_year, parse_partial_date
from trialscope.functions.text import digits_to_long
from trialscope.operators.components import connected_components, with_lowest
from trialscope.plans import current
from trialscope.sources.registry import load_trials
from trialscope.streaming import registry_stream


def test_an_export_in_parts_is_ingested_whole(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/registry_lines.parquet")
    root = f"{scratch}/parts"
    for delivery, part in enumerate([0, 1, 2, 1]):  # the second part comes again
        lines.where(F.col("line_no") % 3 == part).coalesce(1).write.parquet(f"{root}/incoming/{delivery}")
        registry_stream.start_ingest(spark, f"{root}/incoming/*", f"{root}/trials", f"{root}/ck").awaitTermination()
        registry_stream.start_non_pharma_sponsor_counts(
            spark, f"{root}/incoming/*", jobs.parents(spark, sf001), f"{root}/sponsors", f"{root}/ck2").awaitTermination()
    assert same_bag(rows(registry_stream.read_ingested(spark, f"{root}/trials")), rows(load_trials(lines)))
    assert rows(registry_stream.read_top_non_pharma_sponsors(spark, f"{root}/sponsors")) == rows(
        jobs.top_non_pharma_sponsors(spark, sf001))


def test_a_final_line_break_is_no_part_of_a_value(spark):
    df = spark.createDataFrame([("123\r", "Jan 2023\r", "2023-01\n")], "n string, m string, d string")
    found = df.select(digits_to_long(F.col("n")), parse_month_year(F.col("m")), parse_partial_date(F.col("d")))
    assert tuple(found.first()) == (None, None, None)


def test_missing_conditions_count_zero_without_ansi_mode(spark):
    trials = spark.createDataFrame([(None,), ("",), ("a|b",)], "conditions string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert rows(current.conditions_per_study_histogram(trials)) == [(0, 2), (2, 1)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_text_files_of_one_name_stay_apart(spark, tmp_path, scratch):
    record = "\t".join(["NCT0000000{}", *["x"] * 13])
    for folder in ("a", "b"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "export.csv").write_bytes(f"Id\tTitle\r\n{record.format(1)}\r\n\n{record.format(2)}".encode())
    found = jobs.load_export_text_files(spark, str(tmp_path), f"{scratch}/texts").select("file_name", "line_no", "study_id", "completion_raw")
    assert sorted(rows(found)) == [(f"{folder}/export.csv", n, f"NCT0000000{i}", "x") for folder in "ab" for n, i in ((2, 1), (4, 2))]


def test_a_hub_is_spread_over_tasks(spark):
    star = spark.range(1, 30_001).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in with_lowest(star).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(sizes) < 0.5 * 30_000
    nodes = spark.range(0, 30_002).select(F.col("id").alias("node"))
    found = connected_components(nodes, star).groupBy("component").count().collect()
    assert {tuple(r) for r in found} == {(0, 30_001), (30_001, 1)}
