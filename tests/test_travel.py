"""Travel times: learned only from ended rides, and better than the mean where
distance matters."""

import math

from pyspark.sql import functions as F

from eventkit.plans import rides
from eventkit.sources.tables import read_table


def _errors(rows):
    known = [r for r in rows if r.actual_s is not None]
    return math.sqrt(sum((r.predicted_s - r.actual_s) ** 2 for r in known) / len(known))


def _mean_error(spark, folder, rows):
    ended = rides.ride_durations(spark, folder).where("end_time < timestamp'2026-02-23 00:00:00'")
    mean = ended.agg(F.avg(F.unix_micros("end_time") - F.unix_micros("start_time"))).first()[0] / 1e6
    known = [r.actual_s for r in rows if r.actual_s is not None]
    return math.sqrt(sum((mean - s) ** 2 for s in known) / len(known))


def test_close_to_the_best_constant(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    rows = rides.travel_time_prediction(spark, folder).collect()
    assert rows and all(r.predicted_s is not None and 0 <= r.predicted_s < math.inf for r in rows)
    assert _errors(rows) <= 1.05 * _mean_error(spark, folder, rows)


def test_learns_the_distance_and_ignores_later_ends(spark, data_dir, tmp_path):
    """Durations are made up: proportional to the distance in degrees."""
    events = read_table(spark, str(data_dir / "sf0.01"), "ride_events").where("is_start and event_time is not null")
    starts = events.dropDuplicates(["ride_id"])
    far = F.sqrt(F.pow(F.col("end_lon") - F.col("start_lon"), 2) + F.pow(F.col("end_lat") - F.col("start_lat"), 2))
    late = F.timestamp_micros(F.unix_micros("event_time") + (far * 2e10).cast("long"))
    ends = starts.where(far.isNotNull()).withColumn("event_time", late).withColumn("is_start", F.lit(False))
    starts.unionByName(ends).write.parquet(f"{tmp_path}/all/ride_events.parquet")
    starts.unionByName(ends.where("event_time < timestamp'2026-02-23 00:00:00'")).write.parquet(f"{tmp_path}/cut/ride_events.parquet")
    rows = rides.travel_time_prediction(spark, f"{tmp_path}/all").collect()
    assert _errors(rows) <= 0.5 * _mean_error(spark, f"{tmp_path}/all", rows)
    cut = {r.ride_id: r.predicted_s for r in rides.travel_time_prediction(spark, f"{tmp_path}/cut").collect()}
    assert cut.keys() == {r.ride_id for r in rows}
    assert all(math.isclose(cut[r.ride_id], r.predicted_s, rel_tol=1e-9) for r in rows)


def test_nothing_to_learn_from(spark, data_dir, tmp_path):
    events = read_table(spark, str(data_dir / "odd"), "ride_events").where("event_time >= timestamp'2026-02-24 00:00:00'")
    events.write.parquet(f"{tmp_path}/ride_events.parquet")
    rows = rides.travel_time_prediction(spark, str(tmp_path)).collect()
    assert rows and all(r.predicted_s == 0 for r in rows)
