"""Distributed ordered scans equal their sequential definitions."""

import datetime as dt
from unittest import mock

from hypothesis import given, settings
from hypothesis import strategies as st

from eventkit.operators import enrich, scan

pairs = st.lists(st.tuples(st.integers(0, 40), st.integers(-1000, 1000)), min_size=0, max_size=60)


@settings(max_examples=15, deadline=None)
@given(rows=pairs, width=st.integers(1, 50), block=st.integers(1, 5))
def test_prior_max_is_strictly_earlier_maximum(spark, rows, width, block):
    df = spark.createDataFrame([*rows, (None, 5000)], "k int, v int")
    with mock.patch.object(scan, "SLOTS_PER_BLOCK", block):
        got = scan.with_prior_max(df, "k", "v", width).collect()
    expected = [(k, v, max((vv for kk, vv in rows if kk < k), default=None)) for k, v in rows]
    assert sorted(map(tuple, got), key=repr) == sorted([*expected, (None, 5000, None)], key=repr)


@settings(max_examples=15, deadline=None)
@given(rows=pairs, width=st.integers(1, 50), block=st.integers(1, 5))
def test_numbers_in_slots_are_dense_and_ordered(spark, rows, width, block):
    df = spark.createDataFrame([(*r, "x") for r in rows], "k int, v int, payload string")
    with mock.patch.object(scan, "SLOTS_PER_BLOCK", block):
        got = sorted(scan.number_in_slots(df, ["k", "v"], width).collect())
    assert [tuple(r) for r in got] == [(*r, "x", i) for i, r in enumerate(sorted(set(rows)), 1)]


@settings(max_examples=15, deadline=None)
@given(rows=pairs, width=st.integers(1, 50))
def test_rows_without_copies_are_numbered_alike(spark, rows, width):
    df = spark.createDataFrame(sorted(set(rows)), "k int, v int")
    got = sorted(scan.number_in_slots(df, ["k", "v"], width, copies=False).collect())
    assert [tuple(r) for r in got] == [(*r, i) for i, r in enumerate(sorted(set(rows)), 1)]


@settings(max_examples=15, deadline=None)
@given(keys=st.sets(st.integers(-500, 500), max_size=60), parts=st.integers(1, 6))
def test_number_rows_is_dense_and_ordered(spark, keys, parts):
    rows = [(k,) for k in keys]
    df = spark.createDataFrame(rows, "k int")
    got = sorted(scan.number_rows(df, ["k"], partitions=parts).collect()) if rows else []
    assert [tuple(r) for r in got] == [(k, i + 1) for i, k in enumerate(sorted(keys))]


@settings(max_examples=15, deadline=None)
@given(rows=st.dictionaries(st.integers(-300, 300), st.integers(0, 50), max_size=60), width=st.integers(1, 200))
def test_running_total_sums_everything_up_to_each_row(spark, rows, width):
    df = spark.createDataFrame(sorted(rows.items()), "k int, v int")
    got = dict((r.k, r.total) for r in scan.running_total(df, "k", "v", width, out="total").collect()) if rows else {}
    assert got == {k: sum(v for kk, v in rows.items() if kk <= k) for k in rows}


def test_numbering_reads_its_rows_twice_at_most(spark, tmp_path):
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(minutes=n // 3), 0, n) for n in range(9000)]
    spark.createDataFrame(rows, "timestamp timestamp, partition int, offset long").write.parquet(f"{tmp_path}/rows")
    numbered = enrich.running_count(spark.read.parquet(f"{tmp_path}/rows"))
    assert sorted((r["offset"], r["count"]) for r in numbered.collect()) == [(n, n + 1) for n in range(9000)]
    plan = numbered._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") <= 2
