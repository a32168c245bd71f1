"""Sliding event-time windows over grid cells: counts, popularity and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkit.functions import geo, times
from eventkit.operators import rides, scan

THRESHOLD = 20
WINDOW_MICROS = 15 * times.MICROS_PER_MINUTE
SLIDE_MICROS = 5 * times.MICROS_PER_MINUTE
DISORDER_MICROS = 60 * times.MICROS_PER_SECOND


def sliding_counts(cells: DataFrame, window_micros: int = WINDOW_MICROS, slide_micros: int = SLIDE_MICROS) -> DataFrame:
    """Count events per (cell, is_start) in every epoch-aligned, half-open window of
    ``window_micros`` sliding by ``slide_micros``, which divides it.

    Events are counted per slide first, combined map-side; only these counts are
    added to the windows that hold them."""
    slot = F.floor(times.micros("event_time") / F.lit(slide_micros))
    slots = cells.groupBy("cell_id", "is_start", slot.alias("_slot")).agg(F.count(F.lit(1)).alias("_n")).where("_slot is not null")
    first = F.explode(F.sequence(F.col("_slot") - (window_micros // slide_micros - 1), F.col("_slot"))).alias("_first")
    start = F.col("_first") * slide_micros
    window = F.struct(F.timestamp_micros(start).alias("start"), F.timestamp_micros(start + window_micros).alias("end"))
    return slots.select("cell_id", "is_start", first, "_n").groupBy("cell_id", "is_start", "_first").agg(F.sum("_n").alias("cnt")).select("cell_id", "is_start", window.alias("window"), "cnt")


def flatten_windows(counts: DataFrame) -> DataFrame:
    return counts.select(
        "cell_id", "is_start", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "cnt"
    )


def above_threshold(counts: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Groups whose count is strictly above ``threshold``."""
    return counts.where(F.col("cnt") > threshold)


def locate_cells(counts: DataFrame, grid: geo.Grid = geo.NYC) -> DataFrame:
    """Replace the cell with its centre and the window with its end in epoch ms."""
    return counts.select(
        geo.cell_lon("cell_id", grid).alias("lon"),
        geo.cell_lat("cell_id", grid).alias("lat"),
        F.unix_millis(F.col("window.end")).alias("window_end_ms"),
        "is_start",
        "cnt",
    )


def popular_places(
    events: DataFrame,
    threshold: int = THRESHOLD,
    window_micros: int = WINDOW_MICROS,
    slide_micros: int = SLIDE_MICROS,
    grid: geo.Grid = geo.NYC,
) -> DataFrame:
    """Cells with more than ``threshold`` pickups, or drop-offs, in a window."""
    cells = rides.with_cell(rides.usable_events(events, grid), grid)
    return locate_cells(above_threshold(sliding_counts(cells, window_micros, slide_micros), threshold), grid)


def with_watermark_before(events: DataFrame, disorder_micros: int = DISORDER_MICROS) -> DataFrame:
    """Add ``_wm_us``: the watermark each row sees when rows arrive in
    ``arrival_time`` order, that is the greatest event time among rows with a
    strictly smaller arrival time, less the allowed disorder (null if none)."""
    timed = events.withColumn("_event_us", times.micros("event_time"))
    prior = scan.with_prior_max(timed, "arrival_time", "_event_us", out="_prior_us").drop("_event_us")
    return prior.withColumn("_wm_us", F.col("_prior_us") - F.lit(disorder_micros))


def closed_windows(event_us: F.Column, watermark_us: F.Column) -> F.Column:
    """How many of an event's three windows already closed (end <= watermark)."""
    first_end = event_us - F.pmod(event_us, F.lit(SLIDE_MICROS)) + F.lit(SLIDE_MICROS)
    n = F.floor((watermark_us - first_end) / F.lit(SLIDE_MICROS)) + 1
    per_event = WINDOW_MICROS // SLIDE_MICROS
    return F.when(watermark_us >= first_end, F.least(n, F.lit(per_event))).otherwise(F.lit(0)).cast("int")


def late_events(events: DataFrame, grid: geo.Grid = geo.NYC) -> DataFrame:
    """Usable events that a 60-second watermark, advanced in arrival order, would
    drop from at least one closed popularity window."""
    usable = rides.usable_events(events, grid)
    marked = with_watermark_before(usable)
    event_us = times.micros("event_time")
    return (
        marked.withColumn("closed_windows", closed_windows(event_us, F.col("_wm_us")))
        .where(F.col("closed_windows") >= 1)
        .select(
            "ride_id",
            "is_start",
            "event_time",
            "arrival_time",
            "closed_windows",
            ((F.col("_prior_us") - event_us) / 1000).cast("long").alias("lateness_ms"),
        )
    )
