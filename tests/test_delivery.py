"""Streams into archives, text files and a caller's own store, on made-up records."""

import datetime as dt
import math

from eventkit.schemas import RIDE_EVENTS, TOPIC_RECORDS
from eventkit.sources import sinks, tables
from eventkit.streaming import archive, delivery, files

T0 = dt.datetime(2024, 1, 1, 23, 59, 59, 123456)  # naive UTC: the test process runs with TZ=UTC
NEXT_DAY = T0 + dt.timedelta(seconds=1)


def write_slice(spark, folder, number, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/slice_{number}")


def test_archive_keeps_each_record_once(spark, tmp_path):
    src, root, ck = (f"{tmp_path}/{n}" for n in ("src", "root", "ck"))
    first = [("test", 0, 5, T0, b"a"), ("test", 0, 5, T0, b"a"), ("test", 0, 1, T0, b"early"), ("updates", 0, 5, T0, None)]
    second = [("test", 0, 5, T0, b"a"), ("test", 1, 0, T0, b"\xff"), ("updates", 0, 6, NEXT_DAY, b"")]
    for number, rows in enumerate((first, second)):
        write_slice(spark, src, number, rows, TOPIC_RECORDS)
        query, kept = archive.start_archive(files.stream_records(spark, f"{src}/*", None), root, ck, {("test", 0): 2})
        query.awaitTermination()
    expected = {
        ("test", 0, 5, T0, b"a", T0.date()),
        ("test", 1, 0, T0, b"\xff", T0.date()),
        ("updates", 0, 5, T0, None, T0.date()),
        ("updates", 0, 6, NEXT_DAY, b"", NEXT_DAY.date()),
    }

    def found():
        return [(*r[:4], None if r.value is None else bytes(r.value), r.day) for r in kept.result(spark).collect()]

    assert sorted(found(), key=str) == sorted(expected, key=str)
    kept(spark.createDataFrame(second, TOPIC_RECORDS), 1)  # as a retry of the second batch
    assert sorted(found(), key=str) == sorted(expected, key=str)


def test_archive_searches_only_offsets_of_the_batch(spark, tmp_path):
    kept = archive.TopicArchive(f"{tmp_path}/root")
    kept(spark.createDataFrame([("test", 0, k, T0, b"a") for k in range(100)] + [("updates", 0, 95, T0, b"u")], TOPIC_RECORDS), 0)
    new = spark.createDataFrame([("test", 0, 98, T0, b"a"), ("test", 0, 120, T0, b"b"), ("updates", 0, 3, T0, b"v")], TOPIC_RECORDS)
    found = kept._repeatable(new.withColumn("day", new["timestamp"].cast("date")), 1)
    assert sorted((r.topic, r.offset) for r in found.collect()) == [("test", 98), ("test", 99)]
    kept(new, 1)
    assert kept.result(spark).count() == 103


def test_ride_lines_read_back_unchanged(spark, tmp_path):
    src, out, ck = (f"{tmp_path}/{n}" for n in ("src", "out", "ck"))
    rows = [
        (1, True, T0, -73.98765, 40.1, math.inf, -math.inf, 1, 2, 3, NEXT_DAY),
        (1, True, T0, -73.98765, 40.1, math.inf, -math.inf, 1, 2, 3, NEXT_DAY),
        (2, None, None, math.nan, None, 0.1, -0.0, None, None, None, None),
        (None,) * 11,
    ]
    write_slice(spark, src, 0, rows, RIDE_EVENTS)
    sinks.stream_ride_lines(files.stream_rides(spark, f"{src}/*", None), out, ck, available_now=True).awaitTermination()
    expected = sorted(map(str, spark.read.parquet(f"{src}/*").collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert sorted(map(str, tables.read_rides(spark, out, "csv").collect())) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_points_are_numbered_on_and_replaced_when_retried(spark, tmp_path):
    store = {}

    def write(lines, batch_id):
        store[batch_id] = sorted((r["count"], r.line) for r in lines.collect())

    schema = "partition int, offset long, timestamp timestamp, key string, value string"
    ms = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    first = spark.createDataFrame([(0, 1, T0, "b", None), (0, 0, T0, "a", '"b\\')], schema)
    second = spark.createDataFrame([(0, 2, NEXT_DAY, "c", "x\ny")], schema)
    deliver = delivery.PointDelivery(spark, f"{tmp_path}/root", write)
    deliver(first, 0)
    deliver(first, 0)
    # Another process goes on from what the first one kept.
    delivery.PointDelivery(spark, f"{tmp_path}/root", write)(second, 1)
    assert store == {
        0: [(1, f'record count=1i,value="(a,\\"b\\\\)" {ms}'), (2, f'record count=2i,value="(b,null)" {ms}')],
        1: [(3, f'record count=3i,value="(c,x\ny)" {ms + 1000}')],
    }


def test_rows_of_a_delivered_batch_are_shuffled_once(spark, tmp_path):
    plans = []
    schema = "partition int, offset long, timestamp timestamp, key string, value string"
    deliver = delivery.PointDelivery(spark, f"{tmp_path}/root", lambda lines, _: plans.append(lines._jdf.queryExecution().optimizedPlan().toString()))
    deliver(spark.createDataFrame([(0, 0, T0, "a", "1")], schema), 0)
    # Rows are ranked within their minute; the counts of earlier minutes come without ranks.
    assert plans[0].count("row_number()") == 1 and "dense_rank(" not in plans[0]
