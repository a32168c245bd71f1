"""Ride patterns over time buckets equal their per-ride definitions.

One ride holds most events and spans many buckets (a small timeout makes the
buckets small), with repeated rows, equal times and ENDs before STARTs.
"""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from eventkit.operators import patterns, rides
from eventkit.schemas import RIDE_EVENTS

T0 = dt.datetime(2024, 1, 1)  # naive UTC: the test process runs with TZ=UTC
TIMEOUT_MINUTES = 10

events = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 1, 2, 3]), st.booleans(), st.integers(0, 90)), min_size=0, max_size=50
)


def frame(spark, rows):
    data = [
        (rid, start, T0 + dt.timedelta(minutes=m), -74.0, 40.75, -73.9, 40.7, 1, 7, 9, T0) for rid, start, m in rows
    ]
    return spark.createDataFrame(data, RIDE_EVENTS)


def ordered(rows, rid):
    # Distinct events of a ride in time order, STARTs first at equal times.
    return sorted({(m, s) for r, s, m in rows if r == rid}, key=lambda e: (e[0], not e[1]))


def expected_alerts(rows):
    out = set()
    for rid, s, m in set(rows):
        if s and not any(r == rid and not e and m <= mm < m + TIMEOUT_MINUTES for r, e, mm in rows):
            out.add((rid, m))
    return out


def expected_status(rows):
    out = {}
    for rid in {r for r, _, _ in rows}:
        evs = ordered(rows, rid)
        for i, (m, s) in enumerate(evs):
            if not s:
                continue
            nxt = evs[i + 1] if i + 1 < len(evs) else None
            if nxt is None or nxt[0] >= m + TIMEOUT_MINUTES:
                status = "timed_out"
            else:
                status = "matched" if not nxt[1] else "broken"
            out[(rid, m)] = (status, None if nxt is None else nxt[0])
    return out


def expected_durations(rows):
    out = {}
    for rid in {r for r, _, _ in rows}:
        starts = sorted({m for r, s, m in rows if r == rid and s})
        ends = sorted({m for r, s, m in rows if r == rid and not s})
        if starts:
            after = [e for e in ends if e >= starts[0]]
            out[rid] = (starts[0], after[0] if after else None, len(starts), len(ends))
    return out


def minutes(ts):
    return None if ts is None else int((ts - T0).total_seconds() // 60)


@settings(max_examples=12, deadline=None)
@given(rows=events)
def test_patterns_match_per_ride_definitions(spark, rows):
    df = frame(spark, rows)
    timeout = TIMEOUT_MINUTES * 60_000_000
    alerts = {(r.ride_id, minutes(r.start_time)) for r in patterns.long_ride_alerts(df, timeout).collect()}
    assert alerts == expected_alerts(rows)
    status = {
        (r.ride_id, minutes(r.start_time)): (r.status, minutes(r.next_time))
        for r in patterns.sequence_status(df, timeout).collect()
    }
    assert status == expected_status(rows)
    timeouts = {(r.ride_id, minutes(r.start_time)) for r in patterns.sequence_timeouts(df, timeout).collect()}
    assert timeouts == {k for k, (st, _) in expected_status(rows).items() if st == "timed_out"}
    sides = {(r.ride_id, minutes(r.start_time)): r.side for r in patterns.alerts_vs_timeouts(df, timeout).collect()}
    alerted, timed_out = expected_alerts(rows), set(timeouts)
    assert sides == {**{k: "alert_only" for k in alerted - timed_out}, **{k: "timeout_only" for k in timed_out - alerted}}
    durations = {
        r.ride_id: (minutes(r.start_time), minutes(r.end_time), r.n_starts, r.n_ends)
        for r in rides.ride_durations(df, bucket_micros=timeout).collect()
    }
    assert durations == expected_durations(rows)
