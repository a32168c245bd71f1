"""Live points from both topics, on made-up records in any order."""

import datetime as dt
import random


from eventkit.schemas import TOPIC_RECORDS
from eventkit.streaming import changelog, files

T0 = dt.datetime(2024, 1, 1)  # naive UTC: the test process runs with TZ=UTC


def made_up_records(rng):
    """Times tie, repeat and lie hours apart; some keys have no update, some no message."""
    when = lambda: T0 + dt.timedelta(minutes=rng.randrange(0, 600, 5))
    keys = ["home", "home", "a", "b", "é", "", None]
    messages = [("test", k % 2, k // 2, when(), rng.choice(keys)) for k in range(300)]
    updates = [("updates", k % 2, k // 2, when(), f"{rng.choice(keys[:5] + ['c'])}:{k}") for k in range(60)]
    return [(*r[:4], None if r[4] is None else bytearray(r[4].encode())) for r in messages + updates + [("updates", 0, 99, T0, "none")]]


def expected_values(records):
    updates = sorted((r[3], r[1], r[2], *r[4].decode().split(":")) for r in records if r[0] == "updates" and b":" in r[4])
    found = {}
    for _, partition, offset, at, value in (r for r in records if r[0] == "test"):
        key = None if value is None else value.decode()
        held = [u[4] for u in updates if u[3] == key and u[0] <= at] or ["null"]
        found[partition, offset] = f"({'null' if key is None else key},{held[-1]})"
    return found


def test_live_points_are_right_in_any_order_and_keep_their_count(spark, tmp_path):
    rng = random.Random(5)
    records = made_up_records(rng)
    shuffled = records + rng.sample(records, 60)  # exported copies
    rng.shuffle(shuffled)
    store: dict = {}

    def write(points, batch_id):
        for p in points.collect():
            held = store.setdefault((p.partition, p.offset), {})
            assert p["count"] is None or held.get("count", p["count"]) == p["count"]
            held.update({"value": p.value} | ({} if p["count"] is None else {"count": p["count"]}))

    for number in range(3):  # a restart between the batches
        spark.createDataFrame(shuffled[number::3], TOPIC_RECORDS).coalesce(1).write.parquet(f"{tmp_path}/src/{number}")
        source = files.stream_records(spark, f"{tmp_path}/src/*")
        query, deliver = changelog.start_points(source, f"{tmp_path}/state", f"{tmp_path}/ck", write)
        query.awaitTermination()
    assert {record: point["value"] for record, point in store.items()} == expected_values(records)
    assert sorted(point["count"] for point in store.values()) == list(range(1, 301))

    # A repeated delivery has the same counts, though later batches have been numbered.
    again = spark.createDataFrame([("k", 0, 0, T0, None, True), ("k", 0, 1, T0, None, False)], changelog._ENRICHED)
    seen = []
    deliver.write = lambda points, batch_id: seen.extend(tuple(r) for r in points.orderBy("offset").select("offset", "value", "count").collect())
    deliver(again, 0)
    assert seen == [(0, "(k,null)", 1), (1, "(k,null)", None)]
