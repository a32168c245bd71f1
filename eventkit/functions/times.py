"""Time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts) -> Column:
    return F.unix_micros(_c(ts))


def truncate(ts, unit_micros: int) -> Column:
    """The timestamp floored to a multiple of ``unit_micros`` since the epoch (UTC)."""
    us = micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_micros)))


def utc_hour(ts) -> Column:
    return truncate(ts, MICROS_PER_HOUR)


def utc_minute(ts) -> Column:
    return truncate(ts, MICROS_PER_MINUTE)


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    us = micros(ts)
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def millis_between(later, earlier) -> Column:
    """``later - earlier`` in whole milliseconds, truncated toward zero.

    Exact for any difference below 2**53 microseconds: the quotient is correctly
    rounded, so it never crosses a whole millisecond.
    """
    return ((micros(later) - micros(earlier)) / 1000).cast("long")


def bucket_index(ts, width_micros: int) -> Column:
    """Index of the ``width_micros``-wide, epoch-aligned bucket a time falls in."""
    return F.floor(micros(ts) / F.lit(width_micros))
