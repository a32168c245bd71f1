"""Ride jobs over ``<base_dir>/ride_events.parquet``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.operators import patterns, rides, travel, windows
from eventkit.sources.tables import read_table, write_table


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ride_events")


def _written(spark: SparkSession, df: DataFrame, output: str | None) -> DataFrame:
    if output is None:
        return df
    write_table(df, output)
    return spark.read.schema(df.schema).parquet(output)


def ride_events_load(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Every ride event, read with the declared schema, unchanged."""
    return _written(spark, rides.project_rides(_events(spark, base_dir)), output)


def ride_cleansing(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Events whose pickup and drop-off points are both inside the city box."""
    return _written(spark, rides.cleanse_rides(_events(spark, base_dir)), output)


def ride_box_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events cleansing drops, with the failing endpoint."""
    return rides.box_rejects(_events(spark, base_dir))


def ride_event_rejects(
    spark: SparkSession, base_dir: str, accepted_output: str | None = None, quarantine_output: str | None = None
) -> DataFrame:
    """Validate events on load: accepted rows go to the ride table, rejected rows
    with their reason to a quarantine table; returns the rejected rows."""
    events = _events(spark, base_dir)
    if accepted_output is not None:
        write_table(events.where(rides.reject_reason().isNull()), accepted_output)
    return _written(spark, rides.event_rejects(events), quarantine_output)


def ride_quality_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.quality_daily(_events(spark, base_dir))


def arrival_lateness_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.lateness_hourly(_events(spark, base_dir))


def dedup_ride_events(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    return _written(spark, rides.dedup_events(_events(spark, base_dir)), output)


def repeated_ride_starts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.repeated_starts(_events(spark, base_dir))


def orphan_ride_ends(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.orphan_ends(_events(spark, base_dir))


def ride_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.ride_durations(_events(spark, base_dir))


def ride_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.ride_cells(_events(spark, base_dir))


def cell_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.cell_centres(rides.ride_cells(_events(spark, base_dir)))


def cell_flow_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.cell_flow_balance(_events(spark, base_dir))


def sliding_cell_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    cells = rides.with_cell(rides.usable_events(_events(spark, base_dir)))
    return windows.flatten_windows(windows.sliding_counts(cells))


def popular_places(spark: SparkSession, base_dir: str, threshold: int = windows.THRESHOLD) -> DataFrame:
    """Cells with more than ``threshold`` pickups or drop-offs per sliding window."""
    return windows.popular_places(_events(spark, base_dir), threshold)


def popular_places_approx(spark: SparkSession, base_dir: str, threshold: int = windows.THRESHOLD) -> DataFrame:
    """Popular places with the count as a double. A count per group already takes
    constant memory per cell and window and is combined map-side, so the exact
    count is the bounded-memory answer."""
    return popular_places(spark, base_dir, threshold).withColumn("cnt", F.col("cnt").cast("double"))


def distinct_drivers_per_cell_approx(spark: SparkSession, base_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct drivers picking up per cell and UTC day, with a
    mergeable HLL sketch (exact for small counts, about 0.8% error otherwise)."""
    from eventkit.functions import times

    pickups = rides.with_cell(rides.usable_events(_events(spark, base_dir)).where(F.col("is_start")))
    return pickups.groupBy("cell_id", times.utc_day("event_time").alias("day")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", lg_config_k)), F.lit(0))
        .cast("double")
        .alias("n_drivers")
    )


def late_ride_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.late_events(_events(spark, base_dir))


def long_ride_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """STARTs of rides with no END within two hours."""
    return patterns.long_ride_alerts(_events(spark, base_dir))


def long_ride_timeouts(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns.sequence_timeouts(_events(spark, base_dir))


def ride_sequence_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns.sequence_status(_events(spark, base_dir))


def ride_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns.sequence_matches(_events(spark, base_dir))


def alerts_vs_timeouts(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns.alerts_vs_timeouts(_events(spark, base_dir))


def driver_shift_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per driver and day: rides, first pickup and last drop-off."""
    return rides.driver_shifts(_events(spark, base_dir))


def cell_dwell_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pickup cell and hour: completed rides and their average duration."""
    return rides.cell_dwell_times(_events(spark, base_dir))


def taxi_idle_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per taxi and UTC day: how long it stood idle between a drop-off and the next
    pickup, to spot under-used cabs."""
    return patterns.idle_gaps(_events(spark, base_dir))


def busiest_routes_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most travelled routes of each week."""
    return rides.busiest_routes(_events(spark, base_dir))


def rides_under_way_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak and average number of rides under way in each hour, to plan how many cabs
    are needed."""
    return rides.under_way_hourly(rides.ride_durations(_events(spark, base_dir)))


def travel_time_prediction(spark: SparkSession, base_dir: str, split: dt.datetime = travel.SPLIT) -> DataFrame:
    """For every ride picked up at or after ``split``, how long it will take, learned
    from the rides that had ended by then, and how long it took."""
    trips = travel.trips(_events(spark, base_dir))
    model = travel.fit(trips.where(F.col("end_time") < F.lit(split)))
    return trips.where(F.col("start_time") >= F.lit(split)).select(
        "ride_id", "start_time", travel.seconds().alias("actual_s"), model.predicted().alias("predicted_s")
    )
