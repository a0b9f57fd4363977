"""Operators against brute-force versions on generated inputs."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trialscope.operators.components import connected_components
from trialscope.operators.indexing import row_index
from trialscope.operators.lookup import containing_pairs
from trialscope.plans.approximate import frequent_values

FAST = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def test_row_index_is_gap_free_over_many_partitions(spark):
    keys = [(f"file_{f:02d}.csv", n) for f in range(7) for n in range(1, 301)]
    random.Random(3).shuffle(keys)
    df = spark.createDataFrame(keys, "file_name string, line_no bigint").repartition(13)
    got = sorted((r.row_index, r.file_name, r.line_no) for r in row_index(df, ["file_name", "line_no"]).collect())
    assert [i for i, _, _ in got] == list(range(len(keys)))
    assert [(f, n) for _, f, n in got] == sorted(keys)


names = st.text(alphabet="abAB é", min_size=0, max_size=7)


@FAST
@given(values=st.lists(names, max_size=25), lookup=st.lists(names, max_size=10))
def test_containing_pairs_both_paths_are_exact(spark, values, lookup):
    vals = spark.createDataFrame([(v,) for v in values] + [(None,)], "sponsor string")
    looks = spark.createDataFrame([(v,) for v in lookup] + [(None,)], "parent_company string")
    expected = {(v, p) for v in set(values) for p in set(lookup) if p and p in v}
    broadcast = {tuple(r) for r in containing_pairs(vals, "sponsor", looks, "parent_company").collect()}
    grams = {tuple(r) for r in containing_pairs(vals, "sponsor", looks, "parent_company",
                                                 gram=3).collect()}
    assert broadcast == expected
    assert grams == expected


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(edges=st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40))
def test_components_match_union_find(spark, edges):
    nodes = sorted({f"n{a:02d}" for e in edges for a in e} | {"n99"})
    pairs = [(f"n{a:02d}", f"n{b:02d}") for a, b in edges]
    expected = _union_find(nodes, pairs)
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(pairs, "src string, dst string"))
    assert {r.node: r.component for r in got.collect()} == expected


def test_frequent_values_error_bound(spark):
    rng = random.Random(7)
    values = [f"v{min(int(rng.paretovariate(1.2)), 400)}" for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "value string").repartition(6)
    eps, k = 0.01, 100
    estimates = {r.value: r.n for r in frequent_values(df, "value", k, eps).collect()}
    exact = {}
    for v in values:
        exact[v] = exact.get(v, 0) + 1
    for value, n in estimates.items():
        assert abs(exact[value] - n) <= eps * len(values)
    for value, n in exact.items():
        if n > eps * len(values):
            assert value in estimates


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 40 * 24), st.booleans()),
                       min_size=1, max_size=40, unique_by=lambda e: (e[0], e[1])),
       bucket_days=st.integers(1, 5))
def test_bucketed_sequences_match_a_plain_pass(spark, events, bucket_days):
    import datetime
    from trialscope.operators.sequence import running_last, time_bucket, with_previous
    start = datetime.datetime(2023, 1, 1)
    rows_ = [(key, start + datetime.timedelta(hours=h), h, h if flag else None) for key, h, flag in events]
    df = spark.createDataFrame(rows_, "key string, ts timestamp, h bigint, mark bigint") \
        .withColumn("bucket", time_bucket(F.col("ts"), bucket_days))
    prev = {(r.key, r.h): r.prev_h for r in with_previous(df, "key", ["ts"], "bucket", ["h"]).collect()}
    last = {(r.key, r.h): r.last_mark for r in running_last(df, "key", ["ts"], "bucket", "mark", "last_mark").collect()}
    by_key = {}
    for key, _, h, mark in rows_:
        by_key.setdefault(key, []).append((h, mark))
    for key, seq in by_key.items():
        seq.sort()
        seen_mark = None
        for i, (h, mark) in enumerate(seq):
            assert prev[(key, h)] == (seq[i - 1][0] if i else None)
            if mark is not None:
                seen_mark = mark if seen_mark is None else max(seen_mark, mark)
            assert last[(key, h)] == seen_mark


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.text(alphabet="abc", max_size=3))),
                       min_size=1, max_size=60, unique_by=lambda v: v[1]))
def test_row_index_with_descending_order(spark, values):
    df = spark.createDataFrame(values, "n long, key string").repartition(5)
    got = {r.key: r.i for r in row_index(df, [F.desc("n"), F.asc_nulls_last("key")], "i").collect()}
    ordered = sorted(values, key=lambda v: (-v[0], v[1] is None, v[1] or ""))
    assert got == {key: i for i, (_, key) in enumerate(ordered)}
