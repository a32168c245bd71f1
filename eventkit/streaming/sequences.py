"""What follows an event of one kind, watched live: two-step sequences on a stream.

The stream form of :func:`eventkit.operators.patterns.follow_ups`. Spark's state store
holds the events that may still matter: those after the watermark, and those that wait
for a follow-up. Keys share a state in groups, whose events are worked out together. A
group's timer fires when its next deadline has passed, so a timeout comes out then, not
at the end of the stream.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventkit.functions import times
from eventkit.operators.patterns import COORDINATES, TIMEOUT_MICROS
from eventkit.streaming import files
from eventkit.streaming.eventtime import OnTimeEvents
from eventkit.streaming.state import GROUPS, group_of, packed, unpacked

_NO_KIND = -(2**40)  # sorts a missing kind first


class FollowUps:
    """Decides each event that meets the first condition as soon as no earlier event of
    its key can arrive between it and the one that follows. ``numbers`` names the columns
    of carried numbers; bit k of ``gaps`` is set if the k-th is null. A group's state comes
    and goes with its rows, so a task makes no call for it."""

    def __init__(self, timeout_micros: int, adjacent: bool, numbers: Sequence[str]):
        self.timeout, self.adjacent, self.numbers = timeout_micros, adjacent, list(numbers)

    def _in_order(self, events: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
        """The distinct events by key, time and kind, and a number for each one's key. Of
        a repeated event's rows, the one with the most complete, then smallest, numbers."""
        keys = pd.factorize(events["key"])[0]
        gaps = events["gaps"].to_numpy()
        numbers = [x for k, c in enumerate(self.numbers) for x in (gaps >> k & 1, events[c].to_numpy())]
        order = np.lexsort([*reversed(numbers), events["kind"].to_numpy(), events["at"].to_numpy(), keys])
        events, keys = events.iloc[order], keys[order]
        event = np.stack([keys, events["at"].to_numpy(), events["kind"].to_numpy()])
        once = np.flatnonzero(np.append(True, (event[:, 1:] != event[:, :-1]).any(axis=0)))
        decided = np.logical_or.reduceat(events["decided"].to_numpy(dtype=bool), once)
        return events.iloc[once].assign(decided=decided), keys[once]

    def _followed(self, keys: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether an event has a next one, or a next one that meets the second condition,
        and its place."""
        end = len(keys)
        places = np.where(second | self.adjacent, np.arange(end), end)
        after = np.append(np.minimum.accumulate(places[::-1])[::-1][1:], end)
        place = np.minimum(after, end - 1)
        return (after < end) & (keys[place] == keys), place

    def _decide(self, events: pd.DataFrame, state: GroupState) -> Iterator[pd.DataFrame]:
        """Rows for the events that are settled: none can arrive any more between them
        and what follows, or before their deadline. Keeps what may still matter."""
        watermark = state.getCurrentWatermarkMs() * 1000
        events, keys = self._in_order(events)
        at, first, second, decided = (events[c].to_numpy() for c in ("at", "first", "second", "decided"))
        followed, after = self._followed(keys, second.astype(bool))
        in_time = followed & (at[after] < at + self.timeout)
        settled = np.where(in_time, at[after], at + self.timeout)
        open_ = first.astype(bool) & ~decided
        found = open_ & (settled < watermark)
        pending = open_ & ~found
        kept = pending | (at >= watermark)
        if kept.any():
            state.update(packed(events.assign(decided=decided | found)[kept]))
            state.setTimeoutTimestamp(int(settled[pending].min() if pending.any() else at[kept].max()) // 1000 + 1)
        elif state.exists:
            state.remove()
        if found.any():
            status = np.select([~in_time, second[after].astype(bool)], ["timed_out", "matched"], "broken")
            yield events.assign(status=status, next_at=at[after])[found][["key", "at", "kind", "status", "next_at", "gaps", *self.numbers]]

    def __call__(self, key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = [unpacked(state.get)] if state.exists else []
        arrived = [] if state.hasTimedOut else [r.drop(columns=["group", "time"]).assign(decided=False) for r in rows]
        yield from self._decide(pd.concat([*held, *arrived]), state)


def follow_ups(
    events: DataFrame,
    first: Column,
    second: Column,
    key: str,
    time: str,
    kind: Column,
    timeout_micros: int = TIMEOUT_MICROS,
    disorder: str = "60 seconds",
    adjacent: bool = True,
    carried: Sequence[str] = (),
    groups: int = GROUPS,
) -> DataFrame:
    """For each event of a stream that meets ``first``: ``key`` (as text), ``at`` and
    ``kind``, with ``status`` and ``next_at`` as the batch form has them, and the numbers
    in the columns ``carried``; times are in microseconds.

    A key's events are ordered by ``time`` and, at equal times, by the whole number
    ``kind``; events equal in both are one. Events may come out of order by less than
    ``disorder``; later ones are left out. Unless the follow-up must be ``adjacent``,
    events that don't meet ``second`` may lie in between, and none is 'broken'.
    """
    no = F.lit(False)
    # Where a number is null is kept beside it: a task can't tell it from NaN.
    numbers = [f"number{k}" for k in range(len(carried))]
    gaps = sum([F.col(c).isNull().cast("long") * 2**k for k, c in enumerate(carried)], F.lit(0).cast("long"))
    rows = events.where(F.col(key).isNotNull() & F.col(time).isNotNull()).withWatermark(time, disorder)
    rows = rows.select(
        group_of(F.col(key).cast("string"), groups=groups).alias("group"),
        F.col(key).cast("string").alias("key"),
        F.col(time).alias("time"),
        times.micros(time).alias("at"),
        F.coalesce(kind.cast("int").cast("long"), F.lit(_NO_KIND)).alias("kind"),
        F.coalesce(first, no).alias("first"),
        F.coalesce(second, no).alias("second"),
        gaps.alias("gaps"),
        *[F.col(c).cast("double").alias(n) for c, n in zip(carried, numbers)],
    )
    schema = "key string, at bigint, kind bigint, status string, next_at bigint, gaps bigint" + "".join(f", {n} double" for n in numbers)
    found = rows.groupBy("group").applyInPandasWithState(FollowUps(timeout_micros, adjacent, numbers), schema, "rows binary", "append", GroupStateTimeout.EventTimeTimeout)
    return found.select(
        "key",
        "at",
        F.when(F.col("kind") != _NO_KIND, F.col("kind")).cast("int").alias("kind"),
        "status",
        F.when(F.col("status") != "timed_out", F.col("next_at")).alias("next_at"),
        F.array(*[F.when(F.col("gaps").bitwiseAND(2**k) == 0, F.coalesce(n, F.lit(float("nan")))) for k, n in enumerate(numbers)]).cast("array<double>").alias("carried"),
    )


def _unfinished(events: DataFrame, timeout_micros: int, adjacent: bool, carried: Sequence[str] = ()) -> DataFrame:
    is_end = ~F.col("is_start")
    found = follow_ups(events, F.col("is_start"), is_end, "ride_id", "event_time", is_end, timeout_micros, OnTimeEvents.DISORDER, adjacent, carried)
    of = [F.get("carried", F.lit(k)).cast("float").alias(c) for k, c in enumerate(carried)]
    return found.where("status = 'timed_out'").select(F.col("key").cast("long").alias("ride_id"), F.timestamp_micros("at").alias("start_time"), *of)


def long_ride_alerts(events: DataFrame, timeout_micros: int = TIMEOUT_MICROS) -> DataFrame:
    """The STARTs of a stream of on-time events that no END of their ride follows before
    the timeout, as :func:`eventkit.operators.patterns.long_ride_alerts` has them."""
    return _unfinished(events, timeout_micros, adjacent=False, carried=COORDINATES)


def long_ride_timeouts(events: DataFrame, timeout_micros: int = TIMEOUT_MICROS) -> DataFrame:
    """The STARTs of a stream of on-time events that no event of their ride follows
    before the timeout."""
    return _unfinished(events, timeout_micros, adjacent=True)


def start(found: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends the rows of a stream with keyed state to a Parquet table, each once."""
    return files.append_to_table(found, output, checkpoint, available_now)
