"""Ride event cleansing, validation, grid cells and per-ride summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventkit.functions import geo, times
from eventkit.schemas import RIDE_COLUMNS, RIDE_EVENTS

ALL_COLUMNS = [f.name for f in RIDE_EVENTS.fields]
LATE_AFTER_MICROS = 60 * times.MICROS_PER_SECOND


def project_rides(events: DataFrame) -> DataFrame:
    """The seven ride fields, every row unchanged."""
    return events.select(*RIDE_COLUMNS)


def cleanse_rides(events: DataFrame, grid: geo.Grid = geo.NYC) -> DataFrame:
    """Keep events whose pickup and drop-off points are both inside the box.

    STARTs and ENDs are tested alike, on both points; a null coordinate fails.
    """
    return events.where(geo.ride_in_box(grid)).select(*RIDE_COLUMNS)


def box_rejects(events: DataFrame, grid: geo.Grid = geo.NYC) -> DataFrame:
    """The events cleansing drops, with the endpoint that failed the box test."""
    coords = ["start_lon", "start_lat", "end_lon", "end_lat"]
    any_null = F.greatest(*[F.col(c).isNull() for c in coords])
    start_in = geo.in_box("start_lon", "start_lat", grid)
    end_in = geo.in_box("end_lon", "end_lat", grid)
    reason = (
        F.when(any_null, "null_point")
        .when(~start_in & ~end_in, "both_outside")
        .when(~start_in, "start_outside")
        .otherwise("end_outside")
    )
    return events.where(~geo.ride_in_box(grid)).select("ride_id", "is_start", "event_time", reason.alias("reason"))


def typed_events(events: DataFrame) -> DataFrame:
    """Events that every ride job can use: known type and known time."""
    return events.where(F.col("is_start").isNotNull() & F.col("event_time").isNotNull())


def usable_events(events: DataFrame, grid: geo.Grid = geo.NYC) -> DataFrame:
    """Typed events that pass the box test."""
    return typed_events(events).where(geo.ride_in_box(grid))


def with_cell(events: DataFrame, grid: geo.Grid = geo.NYC) -> DataFrame:
    """Add ``cell_id``: the cell of the pickup point of a START or the drop-off
    point of an END (null outside the box)."""
    return events.withColumn("cell_id", geo.cell_id(geo.event_lon(), geo.event_lat(), grid))


def ride_cells(events: DataFrame, grid: geo.Grid = geo.NYC) -> DataFrame:
    """Every typed event with the grid cell of its own point."""
    return with_cell(events.where(F.col("is_start").isNotNull()), grid).select(
        "ride_id", "cell_id", "is_start", "event_time"
    )


def cell_centres(cells: DataFrame, grid: geo.Grid = geo.NYC) -> DataFrame:
    """Centre of every cell that holds at least one event, with its event count."""
    return (
        cells.where(F.col("cell_id").isNotNull())
        .groupBy("cell_id")
        .agg(F.count(F.lit(1)).alias("n_events"))
        .select("cell_id", geo.cell_lon("cell_id", grid).alias("lon"), geo.cell_lat("cell_id", grid).alias("lat"), "n_events")
    )


def cell_flow_balance(events: DataFrame, grid: geo.Grid = geo.NYC) -> DataFrame:
    """Hourly pickups, drop-offs and their difference per cell, for cleansed rides."""
    starts = F.sum(F.col("is_start").cast("long"))
    ends = F.sum((~F.col("is_start")).cast("long"))
    return (
        with_cell(usable_events(events, grid), grid)
        .groupBy("cell_id", times.utc_hour("event_time").alias("hour"))
        .agg(starts.alias("pickups"), ends.alias("dropoffs"))
        .withColumn("net", F.col("pickups") - F.col("dropoffs"))
    )


def reject_reason() -> F.Column:
    return F.when(F.col("is_start").isNull(), "no_type").when(F.col("event_time").isNull(), "no_time")


def event_rejects(events: DataFrame) -> DataFrame:
    """Rows no ride job can use, with all their columns and the reason."""
    return events.select(*ALL_COLUMNS, reject_reason().alias("reason")).where(F.col("reason").isNotNull())


def _delay_micros() -> F.Column:
    return times.micros("arrival_time") - times.micros("event_time")


def is_late() -> F.Column:
    """Received more than 60 seconds after its event time."""
    return F.coalesce(_delay_micros() > LATE_AFTER_MICROS, F.lit(False))


def quality_daily(events: DataFrame, grid: geo.Grid = geo.NYC) -> DataFrame:
    """Daily defect counts of the feed, by UTC day of arrival.

    Identical rows are first grouped (map-side combined), so repeats are counted
    without comparing rows pairwise; identical rows share their arrival day.
    """
    groups = events.groupBy(*ALL_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))

    def rows_where(cond):
        return F.sum(F.when(cond, F.col("_n")).otherwise(0)).cast("long")

    return groups.groupBy(times.utc_day("arrival_time").alias("day")).agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.sum(F.col("_n") - 1).cast("long").alias("n_repeats"),
        rows_where(F.col("is_start").isNull()).alias("n_no_type"),
        rows_where(F.col("event_time").isNull()).alias("n_no_time"),
        rows_where(~geo.ride_in_box(grid)).alias("n_outside"),
        rows_where(is_late()).alias("n_late"),
    )


def lateness_hourly(events: DataFrame) -> DataFrame:
    """Per arrival hour: rows, late rows and the greatest delay in milliseconds."""
    delay_ms = F.when(F.col("event_time").isNotNull(), times.millis_between("arrival_time", "event_time"))
    return events.groupBy(times.utc_hour("arrival_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(is_late().cast("long")).alias("n_late"),
        F.max(delay_ms).alias("max_delay_ms"),
    )


def dedup_events(events: DataFrame) -> DataFrame:
    """One copy of each distinct row (all columns compared, nulls equal)."""
    return events.select(*ALL_COLUMNS).distinct()


def repeated_starts(events: DataFrame) -> DataFrame:
    """Rides that report more than one distinct pickup time."""
    starts = events.where(F.col("is_start") & F.col("event_time").isNotNull())
    return (
        starts.groupBy("ride_id")
        .agg(
            F.count_distinct("event_time").alias("n_starts"),
            F.min("event_time").alias("first_start_time"),
            F.max("event_time").alias("last_start_time"),
        )
        .where(F.col("n_starts") >= 2)
    )


def orphan_ends(events: DataFrame) -> DataFrame:
    """Rides with drop-off events but no pickup event at all."""
    is_end = ~F.col("is_start")
    return (
        typed_events(events)
        .groupBy("ride_id")
        .agg(
            F.sum(is_end.cast("long")).alias("n_end_rows"),
            F.sum(F.col("is_start").cast("long")).alias("_n_start_rows"),
            F.min(F.when(is_end, F.col("event_time"))).alias("first_end_time"),
            F.max(F.when(is_end, F.col("event_time"))).alias("last_end_time"),
        )
        .where((F.col("n_end_rows") > 0) & (F.col("_n_start_rows") == 0))
        .drop("_n_start_rows")
    )


def ride_durations(events: DataFrame, bucket_micros: int = 2 * times.MICROS_PER_HOUR) -> DataFrame:
    """Per ride: first pickup, first drop-off at or after it, the duration, and
    the numbers of distinct pickup and drop-off times.

    Nothing is keyed on the ride alone except one-row-per-ride summaries, so a
    ride id holding a large share of all rows is spread over its time buckets:
    the first drop-off is the earliest of (a) the drop-offs in the first
    pickup's bucket at or after it, joined on (ride_id, bucket), and (b) the
    earliest drop-off of every later bucket, from a per-(ride, bucket) summary.
    """
    b = times.bucket_index("event_time", bucket_micros)
    distinct = typed_events(events).select("ride_id", b.alias("_b"), "is_start", "event_time").distinct()
    per_ride = (
        distinct.groupBy("ride_id")
        .agg(
            F.min(F.when(F.col("is_start"), F.col("event_time"))).alias("start_time"),
            F.sum(F.col("is_start").cast("long")).alias("n_starts"),
            F.sum((~F.col("is_start")).cast("long")).alias("n_ends"),
        )
        .where(F.col("start_time").isNotNull())
    )
    first = per_ride.select("ride_id", times.bucket_index("start_time", bucket_micros).alias("_b"), "start_time")
    ends = distinct.where(~F.col("is_start"))
    in_first_bucket = (
        ends.join(first, ["ride_id", "_b"]).where(F.col("event_time") >= F.col("start_time")).select("ride_id", "event_time")
    )
    later_buckets = (
        ends.groupBy("ride_id", "_b")
        .agg(F.min("event_time").alias("event_time"))
        .join(first.select("ride_id", F.col("_b").alias("_b0")), "ride_id")
        .where(F.col("_b") > F.col("_b0"))
        .select("ride_id", "event_time")
    )
    first_end = in_first_bucket.unionByName(later_buckets).groupBy("ride_id").agg(F.min("event_time").alias("end_time"))
    return per_ride.join(first_end, "ride_id", "left").select(
        "ride_id",
        "start_time",
        "end_time",
        times.millis_between("end_time", "start_time").alias("duration_ms"),
        "n_starts",
        "n_ends",
    )


def driver_shifts(events: DataFrame) -> DataFrame:
    """Per driver and UTC day of the event time: rides picked up, rides dropped
    off, the first pickup and the last drop-off.

    The placeholder id for unassigned trips, and a null id, are groups like any
    other. Every aggregate is combined map-side (the distinct ride counts group
    by (driver, day, ride) first), so a driver holding a large share of all rows
    costs a few rows per task before the shuffle.
    """
    is_start = F.col("is_start")
    return (
        typed_events(events)
        .groupBy("driver_id", times.utc_day("event_time").alias("day"))
        .agg(
            F.count_distinct(F.when(is_start, F.col("ride_id"))).alias("n_rides"),
            F.count_distinct(F.when(~is_start, F.col("ride_id"))).alias("n_dropoffs"),
            F.min(F.when(is_start, F.col("event_time"))).alias("first_pickup"),
            F.max(F.when(~is_start, F.col("event_time"))).alias("last_dropoff"),
        )
    )


def pickup_cells(events: DataFrame, grid: geo.Grid = geo.NYC) -> DataFrame:
    """One row per (ride_id, START time) whose pickup point is inside the box,
    with its cell (the smallest, when the START's rows disagree)."""
    return (
        typed_events(events)
        .where(F.col("is_start"))
        .select("ride_id", F.col("event_time").alias("start_time"), geo.cell_id("start_lon", "start_lat", grid).alias("cell_id"))
        .where(F.col("cell_id").isNotNull())
        .groupBy("ride_id", "start_time")
        .agg(F.min("cell_id").alias("cell_id"))
    )


def cell_dwell_times(events: DataFrame, grid: geo.Grid = geo.NYC) -> DataFrame:
    """Per pickup cell and UTC hour of the first pickup: completed rides, their
    average and longest duration (first pickup to first drop-off at or after it).

    Both sides of the join hold one row per ride, so no ride id can skew it.
    """
    durations = ride_durations(events).where(F.col("end_time").isNotNull())
    return (
        durations.join(pickup_cells(events, grid), ["ride_id", "start_time"])
        .groupBy("cell_id", times.utc_hour("start_time").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n_rides"),
            F.avg("duration_ms").alias("avg_duration_ms"),
            F.max("duration_ms").alias("max_duration_ms"),
        )
    )


def busiest_routes(events: DataFrame, most: int = 10, grid: geo.Grid = geo.NYC) -> DataFrame:
    """The ``most`` travelled routes (pickup cell to drop-off cell) of each week, which
    begins on Monday, by distinct rides. Ties go to the lower cells. Each task passes on
    only its own first routes of a week."""
    week = F.trunc(times.utc_day("event_time"), "week").cast("date").alias("week")
    routes = (
        usable_events(events, grid)
        .where("is_start")
        .groupBy(week, geo.cell_id("start_lon", "start_lat", grid).alias("start_cell"), geo.cell_id("end_lon", "end_lat", grid).alias("end_cell"))
        .agg(F.count_distinct("ride_id").alias("n_rides"))
    )
    order = Window.partitionBy("week").orderBy(F.col("n_rides").desc(), "start_cell", "end_cell")
    ranked = routes.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("week", "rank", "start_cell", "end_cell", "n_rides")


def under_way_hourly(durations: DataFrame) -> DataFrame:
    """Per UTC hour, the greatest and the average number of rides under way at once,
    from one row per ride with ``start_time`` and ``end_time`` (exclusive).

    A pickup adds one ride and a drop-off takes one away. These changes are summed per
    moment, minute and hour. What an hour starts with is carried over the hours, what a
    minute starts with over its hour, and each minute's moments are counted on their own.
    """
    one = F.lit(1).cast("long")
    ended = durations.where("end_time > start_time")
    changes = ended.select(F.unix_micros("start_time").alias("us"), one.alias("n")).unionByName(
        ended.select(F.unix_micros("end_time").alias("us"), (-one).alias("n"))
    )

    def unit(micros):
        return F.floor(F.col("us") / F.lit(micros))

    moments = changes.groupBy("us").agg(F.sum("n").alias("n"))
    minutes = moments.groupBy(unit(times.MICROS_PER_MINUTE).alias("minute")).agg(F.sum("n").alias("n"))
    hour_of_minute = F.floor(F.col("minute") / 60)
    earlier = (Window.unboundedPreceding, -1)

    # One row per hour with changes, so the calendar bounds this window.
    by_hour = Window.orderBy("hour")
    hours = (
        minutes.groupBy(hour_of_minute.alias("hour")).agg(F.sum("n").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(by_hour.rowsBetween(*earlier)), F.lit(0)))
        .withColumn("next", F.lead("hour").over(by_hour))
    )
    # Hours without changes, in which the same rides go on.
    quiet = (
        hours.where((F.col("before") + F.col("n") > 0) & (F.col("next") > F.col("hour") + 1))
        .select(F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), (F.col("before") + F.col("n")).alias("peak"))
        .withColumn("ride_us", F.col("peak") * F.lit(times.MICROS_PER_HOUR))
    )

    in_hour = Window.partitionBy("hour").orderBy("minute")
    starts = (
        # Minute 0 is there also without changes: the hour begins with it.
        minutes.unionByName(hours.select((F.col("hour") * 60).alias("minute"), F.lit(0).cast("long").alias("n")))
        .groupBy("minute").agg(F.sum("n").alias("n"))
        .withColumn("hour", hour_of_minute)
        .withColumn("before", F.coalesce(F.sum("n").over(in_hour.rowsBetween(*earlier)), F.lit(0)))
        .withColumn("until", F.coalesce(F.lead("minute").over(in_hour), (F.col("hour") + 1) * 60) * F.lit(times.MICROS_PER_MINUTE))
        .join(hours.select("hour", F.col("before").alias("_hour_before")), "hour")
        .select("hour", "minute", "until", (F.col("before") + F.col("_hour_before")).alias("before"))
    )
    # Every minute begins with what it starts with, then come its moments.
    first = starts.select("minute", (F.col("minute") * F.lit(times.MICROS_PER_MINUTE)).alias("us"), F.col("before").alias("n"))
    in_minute = Window.partitionBy("minute").orderBy("us")
    counts = (
        moments.select(unit(times.MICROS_PER_MINUTE).alias("minute"), "us", "n").unionByName(first)
        .groupBy("minute", "us").agg(F.sum("n").alias("n"))
        .withColumn("rides", F.sum("n").over(in_minute.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_next", F.lead("us").over(in_minute))
        .join(starts.select("minute", "hour", "until"), "minute")
    )
    lasted = F.coalesce("_next", "until") - F.col("us")
    busy = counts.groupBy("hour").agg(F.max("rides").alias("peak"), F.sum(F.col("rides") * lasted).alias("ride_us"))
    return busy.unionByName(quiet).where("peak > 0").select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour"),
        F.col("peak").alias("peak_rides"),
        (F.col("ride_us") / F.lit(times.MICROS_PER_HOUR)).alias("avg_rides"),
    )
