"""Long rides: timer alerts and the START-then-END sequence pattern.

Both look at one ride's events in time order. A ride's events are cut into
time buckets as wide as the timeout, and every shuffle is keyed on (ride_id,
bucket), so even a ride id holding a large share of all rows is spread over as
many tasks as it has buckets. What one bucket needs from the next comes from
small per-(ride, bucket) summaries, which are aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkit.functions import times
from eventkit.operators.neighbours import with_neighbour
from eventkit.operators.rides import typed_events

TIMEOUT_MICROS = 2 * times.MICROS_PER_HOUR
COORDINATES = ["start_lon", "start_lat", "end_lon", "end_lat"]


def time_bucket(width_micros: int, ts: str = "event_time") -> F.Column:
    """The epoch-aligned bucket of ``width_micros`` an event's time falls in."""
    return times.bucket_index(ts, width_micros)


def distinct_starts(typed: DataFrame, width_micros: int) -> DataFrame:
    """One row per (ride_id, START time) with its bucket and the four coordinates
    of one of its rows: the row with the most complete, then smallest,
    coordinates (the same whatever the row order). Copies combine map-side."""
    rank = F.struct(*[x for c in COORDINATES for x in (F.col(c).isNull(), F.col(c))])
    return (
        typed.where(F.col("is_start"))
        .groupBy("ride_id", time_bucket(width_micros).alias("_b"), "event_time")
        .agg(F.min_by(F.struct(*COORDINATES), rank).alias("_coords"))
    )


def _event_code() -> F.Column:
    """An event as one number in ride order: 2 * micros + 1 for an END, so at
    equal times a START sorts before an END (and aggregates stay hash-based)."""
    return times.micros("event_time") * F.lit(2) + (~F.col("is_start")).cast("long")


def bucket_summary(typed: DataFrame, width_micros: int) -> DataFrame:
    """Per (ride_id, bucket), from the ride's events in order (time, STARTs first
    at equal times): the latest END of the bucket, the earliest END of the next
    bucket, and the bucket's last and the next bucket's first event (as
    :func:`_event_code` numbers). Each event feeds two rows, combined map-side."""
    b = time_bucket(width_micros)
    none_t = F.lit(None).cast("timestamp")
    none_e = F.lit(None).cast("long")
    end_time = F.when(~F.col("is_start"), F.col("event_time"))
    own = typed.select("ride_id", b.alias("_b"), end_time.alias("_cur"), none_t.alias("_nxt"),
                       _event_code().alias("_cur_e"), none_e.alias("_nxt_e"))
    before = typed.select("ride_id", (b - 1).alias("_b"), none_t.alias("_cur"), end_time.alias("_nxt"),
                          none_e.alias("_cur_e"), _event_code().alias("_nxt_e"))
    return own.unionByName(before).groupBy("ride_id", "_b").agg(
        F.max("_cur").alias("_last_end"),
        F.min("_nxt").alias("_next_first_end"),
        F.max("_cur_e").alias("_last_event"),
        F.min("_nxt_e").alias("_next_first_event"),
    )


def _alert_flag(width_micros: int) -> F.Column:
    """No END in [start, start + width): none in the START's own bucket at or
    after it, and none in the next bucket before the deadline. An END in [start,
    start + width) lies in one of those two buckets, as the bucket is the width."""
    same_bucket = F.coalesce(F.col("_last_end") >= F.col("event_time"), F.lit(False))
    next_bucket = F.coalesce(
        times.micros("_next_first_end") < times.micros("event_time") + F.lit(width_micros), F.lit(False)
    )
    return ~same_bucket & ~next_bucket


def _timeout_flag(width_micros: int) -> F.Column:
    """The START's next event is missing or at or after the deadline: no event
    follows it in its own bucket (any that did would be before the deadline),
    and the next bucket's first event, which is then the next event, is not
    before the deadline."""
    me = times.micros("event_time") * F.lit(2)
    same_bucket = F.coalesce(F.col("_last_event") > me, F.lit(False))
    next_time = F.floor(F.col("_next_first_event") / F.lit(2))
    next_bucket = F.coalesce(next_time < times.micros("event_time") + F.lit(width_micros), F.lit(False))
    return ~same_bucket & ~next_bucket


def _decided_starts(typed: DataFrame, timeout_micros: int, keep_coordinates: bool = True) -> DataFrame:
    """Distinct STARTs with both decisions: ``_alert`` and ``_timeout``."""
    starts = (
        distinct_starts(typed, timeout_micros)
        if keep_coordinates
        else typed.where(F.col("is_start")).select("ride_id", time_bucket(timeout_micros).alias("_b"), "event_time").distinct()
    )
    return (
        starts.join(bucket_summary(typed, timeout_micros), ["ride_id", "_b"], "left")
        .withColumn("_alert", _alert_flag(timeout_micros))
        .withColumn("_timeout", _timeout_flag(timeout_micros))
    )


def long_ride_alerts(events: DataFrame, timeout_micros: int = TIMEOUT_MICROS) -> DataFrame:
    """STARTs with no END of the same ride in [start, start + timeout).

    A ride of exactly the timeout alerts, as does one that never ends; each
    distinct START time is decided on its own; ENDs without a START give nothing.
    """
    decided = _decided_starts(typed_events(events), timeout_micros)
    return decided.where(F.col("_alert")).select(
        "ride_id", F.col("event_time").alias("start_time"), *[F.col(f"_coords.{c}").alias(c) for c in COORDINATES]
    )


def _kinds(events: DataFrame) -> DataFrame:
    """Typed events with ``_is_end``, by which a START sorts before an END."""
    return events.withColumn("_is_end", ~F.col("is_start"))


def follow_ups(
    events: DataFrame,
    first: Column,
    second: Column,
    key: str,
    time: str,
    kinds: Sequence[str],
    timeout_micros: int = TIMEOUT_MICROS,
) -> DataFrame:
    """Two-step sequences: what follows each event that meets ``first``.

    The events of one ``key`` are ordered by ``time`` and, at equal times, by the
    columns ``kinds``; rows equal in all of these are one event. ``first`` and
    ``second`` are conditions on those columns (null counts as false), and one event
    may meet both. Returns the key, the time and the kinds of every event that meets
    ``first``, with ``next_time``, the time of the key's next event of any kind, and
    ``status``: 'matched' if that event meets ``second`` before the timeout, 'broken'
    if it doesn't, and 'timed_out' if there is none before the timeout.
    """
    order = [time, *kinds]
    no = F.lit(False)
    distinct = events.select(key, *order, F.coalesce(first, no).alias("_first"), F.coalesce(second, no).alias("_second")).distinct()
    followed = with_neighbour(distinct, key, order, ["_second"], timeout_micros, "_next").where("_first")
    next_time = F.col("_next").getField(time)
    in_time = F.coalesce(times.micros(next_time) < times.micros(time) + F.lit(timeout_micros), no)
    status = F.when(~in_time, "timed_out").when(F.col("_next._second"), "matched").otherwise("broken")
    return followed.select(key, *order, status.alias("status"), next_time.alias("next_time"))


def sequence_status(events: DataFrame, timeout_micros: int = TIMEOUT_MICROS) -> DataFrame:
    """Every START with its status under START-then-END-within-timeout: 'matched'
    (next event is an END before the deadline), 'timed_out' (no next event, or it
    is at or after the deadline) or 'broken' (a START before the deadline)."""
    is_end = F.col("_is_end")
    found = follow_ups(_kinds(typed_events(events)), ~is_end, is_end, "ride_id", "event_time", ["_is_end"], timeout_micros)
    return found.select("ride_id", F.col("event_time").alias("start_time"), "status", "next_time")


def sequence_timeouts(events: DataFrame, timeout_micros: int = TIMEOUT_MICROS) -> DataFrame:
    """The first event of every partial match that expired: the STARTs whose
    next event is missing or at or after the deadline. Needs only per-bucket
    summaries, not the next event itself."""
    decided = _decided_starts(typed_events(events), timeout_micros, keep_coordinates=False)
    return decided.where(F.col("_timeout")).select("ride_id", F.col("event_time").alias("start_time"))


def sequence_matches(events: DataFrame, timeout_micros: int = TIMEOUT_MICROS) -> DataFrame:
    """Completed matches with the drop-off time and the duration."""
    return (
        sequence_status(events, timeout_micros)
        .where(F.col("status") == "matched")
        .select(
            "ride_id",
            "start_time",
            F.col("next_time").alias("end_time"),
            times.millis_between("next_time", "start_time").alias("duration_ms"),
        )
    )


def alerts_vs_timeouts(events: DataFrame, timeout_micros: int = TIMEOUT_MICROS) -> DataFrame:
    """STARTs on which the timer alerts and the sequence timeouts disagree; both
    decisions come from one join of the STARTs with the per-bucket summaries."""
    decided = _decided_starts(typed_events(events), timeout_micros, keep_coordinates=False)
    return decided.where(F.col("_alert") != F.col("_timeout")).select(
        "ride_id",
        F.col("event_time").alias("start_time"),
        F.when(F.col("_alert"), "alert_only").otherwise("timeout_only").alias("side"),
    )


def idle_gaps(events: DataFrame) -> DataFrame:
    """Per taxi and UTC day, the gaps that begin there: from a drop-off to the taxi's
    next event, if that is a pickup. Number, average and greatest length in seconds."""
    order = ["event_time", "_is_end"]
    by_taxi = _kinds(typed_events(events)).where(F.col("taxi_id").isNotNull()).select("taxi_id", *order).distinct()
    followed = with_neighbour(by_taxi, "taxi_id", order, [], times.MICROS_PER_DAY, "_next")
    gaps = followed.where(F.col("_is_end") & ~F.col("_next._is_end"))
    idle = (times.micros("_next.event_time") - times.micros("event_time")) / F.lit(1e6)
    return gaps.groupBy("taxi_id", times.utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_gaps"), F.avg(idle).alias("avg_idle_s"), F.max(idle).alias("max_idle_s")
    )
