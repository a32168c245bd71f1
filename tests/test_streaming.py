"""Stream jobs on small made-up replays: late data, restarts and retries."""

import datetime as dt

from pyspark.sql import functions as F

from eventkit.operators import patterns
from eventkit.schemas import RIDE_EVENTS, TOPIC_RECORDS
from eventkit.streaming import enrichment as stream_enrich
from eventkit.streaming import changelog, eventtime, files, sequences

T0 = dt.datetime(2024, 1, 1)  # naive UTC: the test process runs with TZ=UTC


def at(**kw):
    return T0 + dt.timedelta(**kw)


def ride(ride_id, is_start, when, arrival, lon=-74.0, lat=40.75):
    return (ride_id, is_start, when, lon, lat, lon, lat, 1, 7, 9, arrival)


def write_batches(spark, folder, batches, schema, start=0):
    for i, rows in enumerate(batches, start):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/slice_{i:05d}")


def test_popular_places_stream_drops_late_rows_per_event(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "state")
    a, b = (-74.0, 40.75), (-73.9, 40.8)
    batches = [
        [ride(1, True, at(minutes=1), at(minutes=1), *a)],
        [ride(2, True, at(minutes=12), at(minutes=12), *b)],
        # Arrives after the event at 12 min: watermark 11 min closes its windows ending at 5 and 10.
        [ride(3, True, at(minutes=2), at(minutes=13), *a)],
    ]
    write_batches(spark, src, batches, RIDE_EVENTS)
    job = eventtime.PopularPlacesStream(spark, root, threshold=0)
    eventtime.start(files.stream_rides(spark, f"{src}/*"), job, str(tmp_path / "ck")).awaitTermination()
    job.close_input()
    files.append_to_table(job.popular(), str(tmp_path / "out"), str(tmp_path / "follow")).awaitTermination()
    base = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    got = sorted(
        ((r.window_end_ms - base) // 60_000, r.cnt) for r in spark.read.parquet(str(tmp_path / "out")).where(F.col("lon") < -73.95).collect()
    )
    assert got == [(5, 1), (10, 1), (15, 2)]


def test_long_ride_alerts_stream_resumes_and_ignores_late_ends(spark, tmp_path):
    src, root, ck = str(tmp_path / "src"), str(tmp_path / "state"), str(tmp_path / "ck")
    first = [
        [ride(1, True, at(), at()), ride(2, True, at(), at()), ride(3, True, at(), at())],
        [ride(1, False, at(minutes=10), at(minutes=10))],
    ]
    second = [
        [ride(9, True, at(hours=5), at(hours=5))],
        # Ride 3's END arrives after an event at 5 h: late, so ride 3 alerts.
        [ride(3, False, at(hours=1), at(hours=5, minutes=1))],
        [ride(9, False, at(hours=5, minutes=5), at(hours=5, minutes=6))],
    ]
    job, out = eventtime.OnTimeEvents(spark, root), str(tmp_path / "out")

    def watch():
        sequences.start(sequences.long_ride_alerts(job.stream()), out, str(tmp_path / "follow")).awaitTermination()
        return sorted(r.ride_id for r in spark.read.parquet(out).collect())

    write_batches(spark, src, first, RIDE_EVENTS)
    eventtime.start(files.stream_rides(spark, f"{src}/*"), job, ck).awaitTermination()
    assert watch() == []
    write_batches(spark, src, second, RIDE_EVENTS, start=len(first))
    eventtime.start(files.stream_rides(spark, f"{src}/*"), job, ck).awaitTermination()
    assert watch() == [2, 3]  # before the input ends
    job.close_input(patterns.TIMEOUT_MICROS)
    assert watch() == [2, 3]


def test_changelog_points_survive_a_retried_batch(spark, tmp_path):
    src, root, ck = str(tmp_path / "src"), str(tmp_path / "state"), str(tmp_path / "ck")

    def rec(topic, offset, second, text):
        return (topic, 0, offset, at(seconds=second), bytearray(text.encode()))

    batches = [
        [rec("updates", 0, 2, "foo:1"), rec("test", 0, 1, "foo"), rec("test", 1, 3, "foo")],
        [rec("test", 2, 4, "bar"), rec("test", 3, 5, "foo"), rec("updates", 1, 6, "foo:2"), rec("test", 4, 7, "foo")],
    ]
    write_batches(spark, src, batches, TOPIC_RECORDS)
    query, enricher = changelog.start_table(files.stream_records(spark, f"{src}/*"), root, ck)
    query.awaitTermination()
    # A retried batch hands the same enriched rows to the writer again.
    last = enricher.tables.committed()[-1]
    enricher.batch_rows(last).write.parquet(str(tmp_path / "retry"))
    enricher(spark.read.parquet(str(tmp_path / "retry")), last)
    points = sorted((r["count"], r["value"]) for r in enricher.points().collect())
    assert points == [(1, "(foo,null)"), (2, "(foo,1)"), (3, "(bar,null)"), (4, "(foo,1)"), (5, "(foo,2)")]


def test_changelog_stream_keeps_the_latest_update_per_key_across_batches(spark, tmp_path):
    src, root, ck = str(tmp_path / "src"), str(tmp_path / "state"), str(tmp_path / "ck")

    def rec(topic, offset, second, value):
        return (topic, 0, offset, at(seconds=second), None if value is None else bytearray(value.encode()))

    batches = [
        [rec("updates", 0, 10, "k:new"), rec("test", 0, 11, "k")],
        # An older update arriving later keeps the newer one; a message before the
        # stored update's time does not see it; a keyless message passes through.
        [rec("updates", 1, 5, "k:old"), rec("test", 1, 6, "k"), rec("test", 2, 12, "k"), rec("test", 3, 13, None)],
    ]
    write_batches(spark, src, batches[:1], TOPIC_RECORDS)
    query, enricher = changelog.start_table(files.stream_records(spark, f"{src}/*"), root, ck)
    query.awaitTermination()
    # Resume from the checkpoint with the second batch.
    write_batches(spark, src, batches[1:], TOPIC_RECORDS, start=1)
    query, enricher = changelog.start_table(files.stream_records(spark, f"{src}/*"), root, ck)
    query.awaitTermination()
    got = sorted((r.offset, r.value) for r in enricher.enriched().collect())
    assert got == [(0, "new"), (1, "old"), (2, "new"), (3, None)]
    assert sorted(r["count"] for r in enricher.points().collect()) == [1, 2, 3, 4]


def test_a_message_gets_its_value_whatever_batch_the_update_comes_in(spark, tmp_path):
    def rec(topic, offset, second, value):
        return (topic, 0, offset, at(seconds=second), bytearray(value.encode()))

    a, b = rec("updates", 0, 1, "k:a"), rec("updates", 1, 10, "k:b")
    early, late = rec("test", 0, 5, "k"), rec("test", 1, 12, "k")
    for n, batches in enumerate([[[a, b], [early, late]], [[late, early], [b], [a, early]], [[early, b], [late], [a, b]]]):
        src = str(tmp_path / f"src{n}")
        write_batches(spark, src, batches, TOPIC_RECORDS)
        query, enricher = changelog.start_table(
            files.stream_records(spark, f"{src}/*"), str(tmp_path / f"state{n}"), str(tmp_path / f"ck{n}")
        )
        query.awaitTermination()
        assert sorted(r.value for r in enricher.points().collect()) == ["(k,a)", "(k,b)"]
        assert sorted((r.offset, r.value) for r in enricher.enriched().collect()) == [(0, "a"), (1, "b")]


def test_cleansing_stream_appends_each_row_once_across_a_restart(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    rows = [ride(i, True, at(minutes=i), at(minutes=i)) for i in range(6)] + [
        ride(9, True, at(), at(), lon=0.0, lat=0.0)
    ]
    write_batches(spark, src, [rows[:3], rows[:3]], RIDE_EVENTS)
    files.append_to_table(files.cleanse_stream(files.stream_rides(spark, f"{src}/*")), out, ck).awaitTermination()
    write_batches(spark, src, [rows[3:]], RIDE_EVENTS, start=2)
    files.append_to_table(files.cleanse_stream(files.stream_rides(spark, f"{src}/*")), out, ck).awaitTermination()
    got = sorted(r.ride_id for r in spark.read.parquet(out).collect())
    assert got == [0, 0, 1, 1, 2, 2, 3, 4, 5]


def test_latest_values_stream_keeps_the_newest_update(spark, tmp_path):
    src, root, ck = str(tmp_path / "src"), str(tmp_path / "state"), str(tmp_path / "ck")

    def rec(offset, second, text):
        return ("updates", 0, offset, at(seconds=second), bytearray(text.encode()))

    # The second batch carries an update older than the one already held.
    write_batches(spark, src, [[rec(0, 10, "a:new"), rec(1, 1, "b:1")], [rec(2, 5, "a:old"), rec(3, 6, "c")]], TOPIC_RECORDS)
    query, writer = stream_enrich.start_latest_values(files.stream_records(spark, f"{src}/*"), root, ck)
    query.awaitTermination()
    assert sorted((r.key, r.value) for r in writer.result().collect()) == [("a", "new"), ("b", "1")]


def test_lines_keep_every_row_and_print_a_stream(spark, tmp_path):
    from eventkit.sources import sinks

    df = spark.createDataFrame([(1, "a", None), (2, None, 2.5)], "id int, s string, x double")
    out = str(tmp_path / "lines")
    sinks.write_lines(df, out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["(1,a,null)", "(2,null,2.5)"]

    src = str(tmp_path / "src")
    write_batches(spark, src, [[ride(1, True, at(), at())] * 30], RIDE_EVENTS)
    lines = str(tmp_path / "stream")
    q = sinks.stream_lines(files.stream_rides(spark, f"{src}/*").select("ride_id", "is_start"), lines, str(tmp_path / "ck"), available_now=True)
    q.awaitTermination()
    assert [r.value for r in spark.read.text(lines).collect()] == ["(1,true)"] * 30
