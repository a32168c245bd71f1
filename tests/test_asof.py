"""As-of enrichment over per-key time buckets equals its definition.

One key holds most messages, which are dealt to several groups; times are
drawn from a small range so ties between updates and messages are common.
"""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventkit.operators import enrich

T0 = dt.datetime(2024, 1, 1)  # naive UTC: the test process runs with TZ=UTC
KEYS = ["hot", "hot", "hot", "hot", "a", "b", None]

messages = st.lists(st.tuples(st.sampled_from(KEYS), st.integers(0, 120)), min_size=0, max_size=40)
updates = st.lists(st.tuples(st.sampled_from(["hot", "a", "c"]), st.integers(0, 120), st.text("xyz", max_size=2)),
                   min_size=0, max_size=15)


def expected(msgs, upds):
    out = {}
    for offset, (key, m) in enumerate(msgs):
        seen = [(t, p, o, v) for p, o, (k, t, v) in [(1, i, u) for i, u in enumerate(upds)] if k == key and t <= m]
        out[offset] = (max(seen)[3], T0 + dt.timedelta(minutes=max(seen)[0])) if seen else (None, None)
    return out


@settings(max_examples=12, deadline=None)
@given(msgs=messages, upds=updates, copies=st.integers(0, 3))
def test_asof_matches_definition(spark, msgs, upds, copies):
    rows = [(0, i, T0 + dt.timedelta(minutes=m), k) for i, (k, m) in enumerate(msgs)]
    rows += rows[:copies]  # exported copies of the first records
    m_df = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, key string")
    u_df = spark.createDataFrame(
        [(k, v, T0 + dt.timedelta(minutes=t), 1, i) for i, (k, t, v) in enumerate(upds)],
        "key string, value string, timestamp timestamp, partition int, offset long",
    )
    got = enrich.asof_enrich(m_df, u_df, bucket_micros=30 * 60_000_000, groups=3).collect()
    assert len(got) == len(msgs)
    assert {r.offset: (r.value, r.updated_at) for r in got} == expected(msgs, upds)


def test_a_burst_of_one_key_is_spread(spark):
    # 5,000 messages within one second, dealt to the tasks that their window runs in.
    messages = spark.range(5000).selectExpr("0 as partition", "id as offset", "timestamp'2024-01-01' + make_interval(0, 0, 0, 0, 0, 0, id / 5000) as timestamp", "'hot' as key", "'' as task")
    updates = spark.createDataFrame([("hot", "v", T0, 1, 0)], "key string, value string, timestamp timestamp, partition int, offset long")
    settings_before = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        found = enrich.asof_enrich(messages, updates, groups=64).withColumn("task", F.spark_partition_id())
        sizes = [r["count"] for r in found.groupBy("task", "value").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", settings_before)
    assert sum(sizes) == 5000 and max(sizes) < 2500


def test_splitting_hot_keys_does_not_change_the_result(spark):
    rows = [(0, i, T0 + dt.timedelta(minutes=i % 90), "hot" if i % 5 else "cold") for i in range(60)]
    m_df = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, key string")
    u_df = spark.createDataFrame(
        [("hot", f"v{i}", T0 + dt.timedelta(minutes=7 * i), 1, i) for i in range(12)] + [("cold", "c", T0, 1, 99)],
        "key string, value string, timestamp timestamp, partition int, offset long",
    )
    split = enrich.asof_enrich(m_df, u_df, bucket_micros=30 * 60_000_000, groups=5)
    whole = enrich.asof_enrich(m_df, u_df, bucket_micros=30 * 60_000_000, groups=1)
    assert sorted(split.collect()) == sorted(whole.collect())
