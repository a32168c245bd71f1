"""Edge cases of the operators on small hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventkit.functions import geo
from eventkit.functions.shapes import java_double_text
from eventkit.operators import enrich, patterns, rides, shapes, topics, windows
from eventkit.schemas import RIDE_EVENTS, SHAPES, TOPIC_RECORDS

T0 = dt.datetime(2024, 1, 1)  # naive UTC: the test process runs with TZ=UTC


def at(**kw):
    return T0 + dt.timedelta(**kw)


def ride(ride_id, is_start, when, slon=-74.0, slat=40.75, elon=-73.9, elat=40.7, arrival=None):
    return (ride_id, is_start, when, slon, slat, elon, elat, 1, 7, 9, arrival or when)


def rides_df(spark, rows):
    return spark.createDataFrame(rows, RIDE_EVENTS)


# --- box and grid -----------------------------------------------------------

@pytest.mark.parametrize(
    "lon,lat,cell,centre",
    [
        (-74.25, 40.5, 0, (-74.24951171875, 40.50048828125)),
        (-74.0, 40.75, 164096, (-73.99951171875, 40.75048828125)),
        (-73.625, 41.0, 327679, (-73.62548828125, 40.99951171875)),
        (0.0, 0.0, None, None),
        (None, 40.75, None, None),
    ],
)
def test_grid_cells_and_centres(spark, lon, lat, cell, centre):
    df = spark.createDataFrame([(lon, lat)], "lon float, lat float")
    row = df.select(geo.cell_id("lon", "lat").alias("c")).select(
        "c", geo.cell_lon("c").alias("x"), geo.cell_lat("c").alias("y")
    ).first()
    assert row.c == cell
    assert (None if row.c is None else (row.x, row.y)) == centre


def test_cleansing_tests_both_points_and_rejects_say_why(spark):
    rows = [
        ride(1, True, at(minutes=0)),
        ride(2, True, at(minutes=0), slon=0.0, slat=0.0),
        ride(3, False, at(minutes=0), elat=42.0),
        ride(4, True, at(minutes=0), slon=0.0, elat=42.0),
        ride(5, None, None, slon=None),
        ride(6, True, at(minutes=0), slon=-74.25, slat=41.0, elon=-73.625, elat=40.5),
        ride(6, True, at(minutes=0), slon=-74.25, slat=41.0, elon=-73.625, elat=40.5),
    ]
    df = rides_df(spark, rows)
    kept = sorted(r.ride_id for r in rides.cleanse_rides(df).collect())
    assert kept == [1, 6, 6]
    reasons = {r.ride_id: r.reason for r in rides.box_rejects(df).collect()}
    assert reasons == {2: "start_outside", 3: "end_outside", 4: "both_outside", 5: "null_point"}


# --- windows and threshold --------------------------------------------------

def _popular(spark, events):
    return sorted((r.window_end_ms, r.cnt) for r in windows.popular_places(rides_df(spark, events)).collect())


def test_threshold_is_strict_and_windows_are_half_open(spark):
    ms = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    five = 300_000
    assert _popular(spark, [ride(i, True, at(minutes=1)) for i in range(21)]) == [
        (ms + five, 21), (ms + 2 * five, 21), (ms + 3 * five, 21)
    ]
    assert _popular(spark, [ride(i, True, at(minutes=1)) for i in range(20)]) == []
    assert _popular(spark, [ride(i, True, at(minutes=5)) for i in range(21)]) == [
        (ms + 2 * five, 21), (ms + 3 * five, 21), (ms + 4 * five, 21)
    ]
    mixed = [ride(i, True, at(minutes=1)) for i in range(11)] + [
        ride(100 + i, False, at(minutes=1), elon=-74.0, elat=40.75) for i in range(11)
    ]
    assert _popular(spark, mixed) == []


def test_sliding_counts_sum_to_three_per_event(spark):
    events = rides_df(spark, [ride(i, i % 2 == 0, at(minutes=i * 7)) for i in range(40)])
    cells = rides.with_cell(rides.usable_events(events))
    total = windows.sliding_counts(cells).agg(F.sum("cnt")).first()[0]
    assert total == 3 * 40


def test_late_events_follow_the_arrival_order_watermark(spark):
    rows = [
        ride(1, True, at(minutes=1), arrival=at(minutes=1)),
        ride(2, True, at(minutes=30), arrival=at(minutes=30)),
        # Arrives after an event at 30 min: its windows ending at 5 and 10 min
        # are closed (watermark 29 min), the one at 15 min too.
        ride(3, True, at(minutes=2), arrival=at(minutes=31)),
        # Equal arrival time: it does not see ride 5, so it is not late.
        ride(4, True, at(minutes=29, seconds=30), arrival=at(minutes=40)),
        ride(5, True, at(hours=2), arrival=at(minutes=40)),
    ]
    out = {r.ride_id: (r.closed_windows, r.lateness_ms) for r in windows.late_events(rides_df(spark, rows)).collect()}
    assert out == {3: (3, 28 * 60_000)}


# --- long rides -------------------------------------------------------------

LONG_RIDES = [
    ride(1, True, at()), ride(1, False, at(minutes=10)),
    ride(2, True, at()), ride(2, False, at(hours=2) - dt.timedelta(milliseconds=1)),
    ride(3, True, at()), ride(3, False, at(hours=2)),
    ride(4, True, at()), ride(4, False, at(hours=3)),
    ride(5, True, at()),
    ride(6, False, at(seconds=30)), ride(6, True, at()),
    ride(7, False, at(seconds=30)),
    ride(8, True, at()), ride(8, True, at(minutes=30)),
    ride(9, True, at()), ride(9, False, at(minutes=10)), ride(9, False, at(minutes=20)),
    ride(10, True, at()), ride(10, False, at()),
    ride(10, True, at()),
]


def test_long_ride_alerts(spark):
    got = sorted((r.ride_id, r.start_time) for r in patterns.long_ride_alerts(rides_df(spark, LONG_RIDES)).collect())
    assert got == [(3, at()), (4, at()), (5, at()), (8, at()), (8, at(minutes=30))]


def test_sequence_status(spark):
    got = {
        (r.ride_id, r.start_time): r.status
        for r in patterns.sequence_status(rides_df(spark, LONG_RIDES)).collect()
    }
    assert got == {
        (1, at()): "matched", (2, at()): "matched", (3, at()): "timed_out", (4, at()): "timed_out",
        (5, at()): "timed_out", (6, at()): "matched", (8, at()): "broken", (8, at(minutes=30)): "timed_out",
        (9, at()): "matched", (10, at()): "matched",
    }
    matches = {r.ride_id: r.duration_ms for r in patterns.sequence_matches(rides_df(spark, LONG_RIDES)).collect()}
    assert matches[10] == 0 and matches[2] == 7_199_999


def test_alerts_and_timeouts_differ_only_on_repeated_starts(spark):
    got = sorted((r.ride_id, r.side) for r in patterns.alerts_vs_timeouts(rides_df(spark, LONG_RIDES)).collect())
    assert got == [(8, "alert_only")]


def test_ride_durations_take_first_end_at_or_after_first_start(spark):
    rows = [ride(1, False, at(minutes=-5)), ride(1, True, at()), ride(1, False, at(minutes=7)),
            ride(1, False, at(minutes=9)), ride(2, True, at())]
    got = {r.ride_id: (r.duration_ms, r.n_starts, r.n_ends) for r in rides.ride_durations(rides_df(spark, rows)).collect()}
    assert got == {1: (420_000, 1, 3), 2: (None, 1, 0)}


# --- changelog --------------------------------------------------------------

def records(spark, topic, values, start=None):
    start = start or T0
    rows = [
        (topic, 0, i, start + dt.timedelta(seconds=i), None if v is None else bytearray(v.encode() if isinstance(v, str) else v))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, TOPIC_RECORDS)


def test_parse_changelog_cases(spark):
    payloads = ["a:b", "a:b:c", ":b", "a::c", "a", "a:", "a::", ":", "", None]
    parsed = topics.parse_changelog(topics.replay_from(records(spark, "updates", payloads))).orderBy("offset").collect()
    got = [(r.key, r.value, r.is_valid) for r in parsed]
    assert got == [
        ("a", "b", True), ("a", "b", True), ("", "b", True), ("a", "", True),
        (None, None, False), (None, None, False), (None, None, False), (None, None, False),
        (None, None, False), (None, None, False),
    ]


def test_decoding_replaces_invalid_utf8_and_keeps_text_exact(spark):
    # Made-up byte strings for the test: an invalid byte, a cut sequence, padding.
    values = [b"ab\xffc", b"\xe2\x82", " home\t", "HOME", "café", "café"]
    keys = [r.key for r in topics.decode_messages(records(spark, "test", values)).orderBy("offset").collect()]
    assert keys == [v.decode("utf-8", "replace") if isinstance(v, bytes) else v for v in values]


def test_replay_from_starting_offsets(spark):
    recs = records(spark, "updates", ["a:1", "b:2", "c:3"]).unionByName(
        records(spark, "updates", ["d:4", "e:5"]).withColumn("partition", F.lit(1))
    )
    got = sorted((r.partition, r.offset) for r in topics.replay_from(recs, {0: 1}).collect())
    assert got == [(0, 1), (0, 2), (1, 0), (1, 1)]


def test_enrichment_lookup_asof_and_points(spark):
    # Updates foo:1 at second 2 and foo:2 at second 6; messages at 1, 3, 4 (bar), 5, 7.
    upd = records(spark, "updates", [None, None, "foo:1", None, None, None, "foo:2"]).where(F.col("value").isNotNull())
    msg_values = {1: "foo", 3: "foo", 4: "bar", 5: "foo", 7: "foo"}
    msgs = spark.createDataFrame(
        [("test", 0, s, at(seconds=s), bytearray(k.encode())) for s, k in msg_values.items()], TOPIC_RECORDS
    )
    decoded = topics.decode_messages(msgs)
    updates = enrich.valid_updates(topics.parse_changelog(topics.replay_from(upd)))
    store = enrich.latest_values(updates).select("key", "value")
    asof = enrich.asof_enrich(decoded, updates)
    lookup = {r.offset: r.value for r in enrich.lookup(decoded, store).collect()}
    assert lookup == {1: "2", 3: "2", 4: None, 5: "2", 7: "2"}
    points = enrich.to_points(enrich.running_count(asof)).orderBy("count").collect()
    assert [(p["value"], p["count"]) for p in points] == [
        ("(foo,null)", 1), ("(foo,1)", 2), ("(bar,null)", 3), ("(foo,1)", 4), ("(foo,2)", 5)
    ]


def test_asof_update_wins_a_tie_and_carries_across_buckets(spark):
    upd = spark.createDataFrame(
        [("k", "v1", at(hours=0), 0, 1), ("k", "v2", at(hours=5), 0, 2), ("k", "v3", at(hours=5), 1, 0)],
        "key string, value string, timestamp timestamp, partition int, offset long",
    )
    msgs = spark.createDataFrame(
        [(0, 10, at(hours=0), "k"), (0, 11, at(hours=3), "k"), (0, 12, at(hours=5), "k"), (0, 13, None, None)],
        "partition int, offset long, timestamp timestamp, key string",
    )
    got = {r.offset: r.value for r in enrich.asof_enrich(msgs, upd, bucket_micros=3_600_000_000).collect()}
    assert got == {10: "v1", 11: "v1", 12: "v3", 13: None}


def test_asof_keeps_later_updates_of_the_same_bucket_out_and_drops_copies(spark):
    upd = spark.createDataFrame(
        [("k", "v1", at(hours=0), 0, 1), ("k", "v2", at(hours=5, minutes=20), 0, 2), ("j", "w", at(hours=5), 0, 3)],
        "key string, value string, timestamp timestamp, partition int, offset long",
    )
    # Offset 20 is exported twice (identical rows): one row comes out.
    msgs = spark.createDataFrame(
        [(0, 20, at(hours=5, minutes=10), "k"), (0, 20, at(hours=5, minutes=10), "k"), (0, 21, at(hours=5, minutes=30), "k"),
         (0, 22, at(hours=9), "k"), (0, 23, at(hours=4), "j")],
        "partition int, offset long, timestamp timestamp, key string",
    )
    got = sorted((r.offset, r.value) for r in enrich.asof_enrich(msgs, upd, bucket_micros=3_600_000_000).collect())
    assert got == [(20, "v1"), (21, "v2"), (22, "v2"), (23, None)]


def test_lookup_keeps_every_message(spark):
    table = spark.createDataFrame([(f"k{i}", "x") for i in range(3)], "key string, value string")
    msgs = spark.createDataFrame([(0, i, f"k{i % 5}") for i in range(20)], "partition int, offset long, key string")
    found = enrich.lookup(msgs, table).collect()
    assert len(found) == 20 and sum(r.value is None for r in found) == 8


def test_published_rows_read_back_and_are_added_once(spark, tmp_path):
    from eventkit.plans import enrichment

    table = spark.createDataFrame([("a", "b"), ("é", "ü"), ("c", "d:e")], "key string, value string")
    table.write.parquet(str(tmp_path / "kv_snapshot.parquet"))
    log, aside = str(tmp_path / "changelog"), str(tmp_path / "aside")
    for _ in range(2):
        enrichment.publish_updates(spark, str(tmp_path), log, aside)
    parsed = topics.parse_changelog(topics.replay_from(spark.read.parquet(log))).collect()
    assert sorted((r.key, r.value, r.is_valid) for r in parsed) == [("a", "b", True), ("é", "ü", True)]
    assert [r.key for r in spark.read.parquet(aside).collect()] == ["c"]


def test_kafka_offsets_name_every_partition():
    from eventkit.sources.topics import kafka_starting_offsets

    assert kafka_starting_offsets("updates", {1: 7}, 3) == '{"updates": {"0": -2, "1": 7, "2": -2}}'


def test_publish_round_trip_rule(spark):
    table = spark.createDataFrame([("a", "b"), ("a:x", "b"), ("c", "d:e"), ("f", ""), ("", "g")], "key string, value string")
    assert sorted(r.key for r in enrich.publishable(table).collect()) == ["", "a"]
    assert sorted(r.key for r in enrich.unpublishable(table).collect()) == ["a:x", "c", "f"]


def test_merge_updates_is_idempotent(spark):
    table = spark.createDataFrame([("a", "1"), ("b", "2")], "key string, value string")
    upd = spark.createDataFrame(
        [("b", "3", at(days=60), 0, 1), ("c", "4", at(days=60), 0, 2), ("a", "old", at(days=-1), 0, 0)],
        "key string, value string, timestamp timestamp, partition int, offset long",
    )
    since = at(days=1)
    once = enrich.merge_updates(table, upd, since)
    twice = enrich.merge_updates(once, upd, since)
    assert sorted(once.collect()) == sorted(twice.collect()) == [("a", "1"), ("b", "3"), ("c", "4")]


# --- shapes -----------------------------------------------------------------

@pytest.mark.parametrize(
    "value,text",
    [(25.0, "25.0"), (7.5, "7.5"), (28.274333882308138, "28.274333882308138"), (1e8, "1.0E8"),
     (1e7, "1.0E7"), (9999999.0, "9999999.0"), (1e23, "1.0E23"), (0.001, "0.001"), (1e-4, "1.0E-4"),
     (2.5e7, "2.5E7"), (-3.0, "-3.0")],
)
def test_java_double_text(value, text):
    assert java_double_text(value) == text


def test_shape_labels_and_matches(spark):
    rows = [
        (1, "Square", "BLUE", 5.0, None, None),
        (2, "Square", "RED", 2.0, None, None),
        (3, "Circle", "BLUE", None, None, 3.0),
        (4, "Triangle", "GREEN", 3.0, 5.0, None),
        (5, "Square", None, 1.0, None, None),
        (6, "Square", "BLUE", 10000.0, None, None),
        (7, "Square", "blue", 5.0, None, None),
        (8, "Square", "BLUE", None, None, None),
    ]
    df = spark.createDataFrame(rows, SHAPES)
    labels = dict(shapes.shape_labels(df).collect())
    assert labels == {
        1: "BLUE Square (25.0)", 2: "RED Square (4.0)", 3: "BLUE Circle (28.274333882308138)",
        4: "GREEN Triangle (7.5)", 5: "null Square (1.0)", 6: "BLUE Square (1.0E8)", 7: "blue Square (25.0)",
    }
    lines = dict(shapes.match_events(df).collect())
    assert lines == {1: ">> [BLUE Square (25.0)] <<", 6: ">> [BLUE Square (1.0E8)] <<"}
