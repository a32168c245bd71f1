"""Writing to the changelog and to the store, on made-up rows."""

import datetime as dt

from eventkit.plans import enrichment
from eventkit.schemas import TOPIC_RECORDS
from tests.compare import spark_rows

T0 = dt.datetime(2026, 2, 25)  # naive UTC: the test process runs with TZ=UTC


def tables(spark, folder):
    log = [(0, 0, "a:1"), (0, 1, "b:1"), (0, 2, "b:2"), (2, 7, "c:x:y"), (2, 8, "none"), (2, 8, "none"), (2, 5, "gone:1")]
    rows = [("updates", p, o, T0 + dt.timedelta(seconds=o), bytearray(v.encode())) for p, o, v in log]
    spark.createDataFrame(rows, TOPIC_RECORDS).write.parquet(f"{folder}/update_records.parquet")
    store = [("a", "1"), ("b", "1"), ("c", "z"), ("d:", "1"), ("e", ""), ("é", "ü"), *((f"n{k}", "v") for k in range(40))]
    spark.createDataFrame(store, "key string, value string").write.parquet(f"{folder}/kv_snapshot.parquet")
    return rows, dict(store)


def test_repair_appends_what_the_changelog_lacks(spark, tmp_path):
    folder = str(tmp_path)
    rows, store = tables(spark, folder)
    added = enrichment.changelog_repair(spark, folder, append=True, quarantine_output=f"{folder}/aside").collect()
    assert {r.key: r.payload for r in added} == {k: f"{k}:{v}" for k, v in store.items() if k not in ("a", "d:", "e")}
    assert {r.key: r.partition for r in added if r.key in "bc"} == {"b": 0, "c": 2}
    for partition, last in ((0, 2), (2, 8)):
        offsets = sorted(r.offset for r in added if r.partition == partition)
        assert offsets == list(range(last + 1, last + 1 + len(offsets)))
    assert all(r.timestamp > max(row[3] for row in rows) for r in added)
    assert sorted(r.key for r in spark.read.parquet(f"{folder}/aside").collect()) == ["d:", "e"]
    latest = {r.key: r.value for r in enrichment.latest_values(spark, folder).collect()}
    assert latest == {k: v for k, v in store.items() if k not in ("d:", "e")} | {"gone": "1"}
    assert enrichment.changelog_repair(spark, folder, append=True).collect() == []
    assert spark.read.parquet(f"{folder}/update_records.parquet").count() == len(rows) + len(added)


def test_the_store_is_updated_in_place(spark, tmp_path):
    folder = str(tmp_path)
    tables(spark, folder)
    expected = spark_rows(enrichment.kv_table_upsert(spark, folder))
    for _ in range(2):
        assert spark_rows(enrichment.kv_table_upsert(spark, folder, output=f"{folder}/kv_snapshot.parquet")) == expected
        assert spark_rows(spark.read.parquet(f"{folder}/kv_snapshot.parquet").select("key", "value")) == expected
