"""The text feed and the two-step sequence as streams, on made-up lines and events."""

import datetime as dt
import gzip
import random
import struct

from pyspark.sql import functions as F

from eventkit.operators import patterns
from eventkit.streaming import feeds, sequences

T0 = dt.datetime(2024, 1, 1)  # naive UTC: the test process runs with TZ=UTC


def test_feed_sets_broken_lines_aside(spark, tmp_path):
    good = ["1,true,2024-01-01T00:00:00.000001Z,-73.98765,40.1,Infinity,-0.0,1,2,3,2024-01-01 00:00:01", ",,,,,,,,,,", "2,false,2024-01-01T02:00:00+02:00,,,,,,,,"]
    broken = ["", "1,true,2024-01", "x,true,,,,,,,,,", ",,,,,,,,,,,", "3,maybe,,,,,,,,,", "4,true,yesterday,,,,,,,,"]
    for number, lines in enumerate(([good[0], *broken[:3], good[0]], [*good[1:], *broken[3:]])):
        (tmp_path / "feed").mkdir(exist_ok=True)
        (tmp_path / "feed" / f"{number}.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
        query, feed = feeds.start_feed(feeds.stream_lines(spark, f"{tmp_path}/feed"), f"{tmp_path}/tables", f"{tmp_path}/ck")
        query.awaitTermination()
    lon, lat = (struct.unpack("f", struct.pack("f", x))[0] for x in (-73.98765, 40.1))
    first = (1, True, T0 + dt.timedelta(microseconds=1), lon, lat, float("inf"), -0.0, 1, 2, 3, T0 + dt.timedelta(seconds=1))
    expected = [first, first, (None,) * 11, (2, False, T0, *(None,) * 8)]
    assert sorted((tuple(r) for r in feed.rides().collect()), key=str) == sorted(expected, key=str)
    aside = [(r.line, r.file.rsplit("/", 1)[1]) for r in feed.broken().collect()]
    assert sorted(aside) == sorted([(line, "0.csv.gz") for line in broken[:3]] + [(line, "1.csv.gz") for line in broken[3:]])


def test_a_line_of_the_feed_is_split_once(spark):
    lines = spark.createDataFrame([("1,true,2024-01-01T02:00:00+0200,,,,,,,,",)], "line string")
    read = feeds.with_rides(lines)
    assert read._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert tuple(read.first().ride) == (1, True, T0, *(None,) * 8)


def test_follow_ups_equal_the_batch_result_however_batches_are_cut(spark, tmp_path):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), T0 + dt.timedelta(minutes=rng.randrange(0, 3000, 7)), rng.randrange(3)) for _ in range(250)]
    rows = sorted(rows + rows[:20], key=lambda r: r[1])
    close = [("a", T0 + dt.timedelta(days=9), 9)]  # passes every deadline
    first, second, timeout = F.col("what") == 0, F.col("what") == 1, 30 * 60_000_000
    schema = "who string, at timestamp, what int"
    for number, part in enumerate((rows[:90], rows[90:100], rows[100:], close)):
        rng.shuffle(part)
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{tmp_path}/src/{number}")
        events = spark.readStream.schema(schema).parquet(f"{tmp_path}/src/*")
        found = sequences.follow_ups(events, first, second, "who", "at", F.col("what"), timeout, disorder="1 minute")
        sequences.start(found.drop("carried"), f"{tmp_path}/out", f"{tmp_path}/ck").awaitTermination()
        if number == 2:
            assert spark.read.parquet(f"{tmp_path}/out").count() > 50  # they don't wait for the end
    seen = [tuple(r) for r in spark.read.parquet(f"{tmp_path}/out").collect()]
    batch = patterns.follow_ups(spark.createDataFrame(rows, schema), first, second, "who", "at", ["what"], timeout)
    in_time = F.when(F.col("status") != "timed_out", F.unix_micros("next_time"))
    assert sorted(seen, key=str) == sorted(map(tuple, batch.select("who", F.unix_micros("at"), "what", "status", in_time).collect()), key=str)
