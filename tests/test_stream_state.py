"""Where keyed streams keep what they remember, and how much of it, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from eventkit.schemas import TOPIC_RECORDS
from eventkit.streaming import changelog, enrichment, files, sequences
from eventkit.streaming.state import packed_by_group, unpacked

T0 = dt.datetime(2024, 1, 1)  # naive UTC: the test process runs with TZ=UTC


def state_of(query):
    query.awaitTermination()
    return query.recentProgress[0].stateOperators[0]


def write_records(spark, folder, records):
    rows = [(topic, 0, offset, T0, bytearray(text.encode())) for topic, offset, text in records]
    spark.createDataFrame(rows, TOPIC_RECORDS).coalesce(1).write.parquet(f"{folder}/0")


def test_keys_of_a_sequence_share_states(spark, tmp_path):
    schema = "who long, at timestamp"
    spark.createDataFrame([(k, T0) for k in range(300)], schema).coalesce(1).write.parquet(f"{tmp_path}/src/0")
    events = spark.readStream.schema(schema).parquet(f"{tmp_path}/src/*")
    found = sequences.follow_ups(events, F.lit(True), F.lit(True), "who", "at", F.lit(0), groups=3)
    state = state_of(sequences.start(found, f"{tmp_path}/out", f"{tmp_path}/ck"))
    assert 0 < state.numRowsTotal <= 9  # events and timers of three groups, not of 300 keys


def test_a_group_of_a_sequence_is_one_row_of_state(spark, tmp_path):
    schema = "who long, at timestamp"
    spark.createDataFrame([(k, T0) for k in range(300)], schema).coalesce(1).write.parquet(f"{tmp_path}/src/0")
    events = spark.readStream.schema(schema).parquet(f"{tmp_path}/src/*")
    found = sequences.follow_ups(events, F.lit(True), F.lit(True), "who", "at", F.lit(0), groups=3)
    assert state_of(sequences.start(found, f"{tmp_path}/out", f"{tmp_path}/ck")).numRowsTotal <= 3


def test_partitions_of_a_state_follow_the_cores(spark, tmp_path):
    schema = "who long, at timestamp"
    spark.createDataFrame([(k, T0) for k in range(300)], schema).coalesce(1).write.parquet(f"{tmp_path}/src/0")
    once = spark.readStream.schema(schema).parquet(f"{tmp_path}/src/*").dropDuplicates(["who"])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        state = state_of(files.append_to_table(once, f"{tmp_path}/out", f"{tmp_path}/ck"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert state.numShufflePartitions == max(spark.sparkContext.defaultParallelism, 8)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 300


def test_keys_of_the_changelog_share_states(spark, tmp_path):
    write_records(spark, f"{tmp_path}/src", [("test", k, f"k{k}") for k in range(300)] + [("updates", k, f"k{k}:{k}") for k in range(300)])
    found = []
    stream = changelog.enriched_stream(files.stream_records(spark, f"{tmp_path}/src/*"), groups=3)
    query = changelog.start(stream, lambda batch, _: found.extend(batch.select("key", "value").collect()), f"{tmp_path}/ck")
    assert 0 < state_of(query).numRowsTotal <= 9
    assert sorted(map(tuple, found)) == sorted((f"k{k}", str(k)) for k in range(300))


def test_seen_records_are_kept_on_disk(spark, tmp_path):
    write_records(spark, f"{tmp_path}/src", [("test", 0, "a"), ("test", 0, "a"), ("test", 1, "b")])
    spark.createDataFrame([("a", "1")], "key string, value string").write.parquet(f"{tmp_path}/store")
    records = files.stream_records(spark, f"{tmp_path}/src/*")
    upper = files.append_to_table(files.uppercase_stream(records), f"{tmp_path}/upper", f"{tmp_path}/ck1")
    looked_up, _ = enrichment.start_lookup_enrichment(records, f"{tmp_path}/store", f"{tmp_path}/tables", f"{tmp_path}/ck2")
    for query in (upper, looked_up):
        assert "rocksdbPutCount" in state_of(query).customMetrics


def test_a_stateful_processor_gets_many_rows_in_one_value(spark):
    rows = spark.range(0, 5000, 1, 2).selectExpr("id % 3 as `group`", "id", "if(id % 2 = 0, null, string(id)) as text")
    packs = packed_by_group(rows).collect()
    assert len(packs) <= 6  # of three groups, from two tasks
    found = sorted((p.group, r.id, r.text) for p in packs for r in unpacked((p.rows,)).itertuples())
    assert [(g, i) for g, i, _ in found] == sorted((i % 3, i) for i in range(5000))
    assert all(text == str(i) if i % 2 else text is None for _, i, text in found)
