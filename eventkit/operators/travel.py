"""Travel times, predicted at pickup from the distance to the drop-off point."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkit.functions import geo, times
from eventkit.operators import patterns, rides

SPLIT = dt.datetime(2026, 2, 23, tzinfo=dt.timezone.utc)
# A line is fitted to at least so many rides.
LEAST_RIDES = 30


def trips(events: DataFrame, grid: geo.Grid = geo.NYC) -> DataFrame:
    """One row per ride: first pickup, first drop-off at or after it, ``distance`` in
    degrees of latitude between the points that the pickup names (null if one is
    missing), and whether both lie ``inside`` the city box."""
    starts = patterns.distinct_starts(rides.typed_events(events), patterns.TIMEOUT_MICROS).select(
        "ride_id", F.col("event_time").alias("start_time"), "_coords.*"
    )
    lon = [F.col(c).cast("double") for c in ("start_lon", "end_lon")]
    lat = [F.col(c).cast("double") for c in ("start_lat", "end_lat")]
    east = (lon[1] - lon[0]) * F.cos(F.radians((lat[0] + lat[1]) / 2))
    distance = F.sqrt(east * east + F.pow(lat[1] - lat[0], F.lit(2)))
    known = F.when(~F.isnan(distance) & (distance < float("inf")), distance)
    return (
        rides.ride_durations(events)
        .select("ride_id", "start_time", "end_time")
        .join(starts, ["ride_id", "start_time"])
        .select("ride_id", "start_time", "end_time", known.alias("distance"), geo.ride_in_box(grid).alias("inside"))
    )


def seconds() -> Column:
    """How long a trip took, null if it has no drop-off."""
    return (times.micros("end_time") - times.micros("start_time")) / F.lit(1e6)


@dataclass(frozen=True)
class TravelTimes:
    """Lines over the distance, for trips inside the city box and for others: mistaken
    points must not bend the line of the rest. Trips without a line get the mean."""

    mean: float
    longest: float
    lines: dict[bool, tuple[float, float]]

    def predicted(self) -> Column:
        """Seconds, within the range of the durations learned from."""
        found = F.lit(None).cast("double")
        for inside, (slope, intercept) in self.lines.items():
            found = F.when(F.col("inside") == inside, F.lit(slope) * F.col("distance") + F.lit(intercept)).otherwise(found)
        return F.least(F.greatest(F.coalesce(found, F.lit(self.mean)), F.lit(0.0)), F.lit(self.longest))


def fit(learned: DataFrame) -> TravelTimes:
    """Least squares over all ``learned`` trips; three rows of sums come back."""
    known = learned.select("inside", "distance", seconds().alias("s"))
    sums = known.groupBy("inside", F.col("distance").isNotNull().alias("known")).agg(
        F.count("s").alias("n"),
        F.avg("s").alias("mean"),
        F.max("s").alias("longest"),
        F.regr_slope("s", "distance").alias("slope"),
        F.regr_intercept("s", "distance").alias("intercept"),
    ).collect()
    n = sum(r.n for r in sums)
    return TravelTimes(
        mean=sum(r.n * r.mean for r in sums) / n if n else 0.0,
        longest=max((r.longest for r in sums), default=0.0),
        lines={r.inside: (r.slope, r.intercept) for r in sums if r.known and r.n >= LEAST_RIDES and r.slope is not None},
    )
