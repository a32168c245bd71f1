"""Changelog enrichment as one stream over both topics, with the keys' histories as state.

A message gets the value of its key's latest update at or before its time, as soon as it
arrives. If such an update arrives later, the message comes out once more with the new
value. So the last row of every message is right, whatever the order, the batches and
the repeats in which records arrive. Spark keeps the history in its state store: a stopped
stream resumes with it, and a batch only touches the groups of keys and the days of its
records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from eventkit.functions import text, times
from eventkit.operators import enrich, topics
from eventkit.streaming.batches import BatchTables
from eventkit.streaming.state import GROUPS, group_of, keyed_state, packed, packed_by_group, unpacked

# The messages of a key are dealt to so many groups, which keep its updates each. So a
# key with a large share of all messages doesn't keep a single task busy.
GROUPS_PER_KEY = 4
# Messages without a key have no history: so many of consecutive offsets are a group.
KEYLESS_OFFSETS = 4096

_ENRICHED = "key string, partition int, offset bigint, timestamp timestamp, value string, is_new boolean"
_RECORD = ["key", "at", "partition", "offset"]


def _latest_updates(messages: pd.DataFrame, updates: pd.DataFrame) -> np.ndarray:
    """For each message, the place of its key's latest update at or before its time, or -1."""
    keys = pd.factorize(pd.concat([updates["key"], messages["key"]]))[0]
    at, partition, offset = (np.concatenate([updates[c].to_numpy(), messages[c].to_numpy()]) for c in _RECORD[1:])
    is_message = np.arange(len(keys)) >= len(updates)
    order = np.lexsort([offset, partition, is_message, at, keys])
    last = np.maximum.accumulate(np.where(is_message[order], -1, np.arange(len(order))))
    found = np.where((last >= 0) & (keys[order[last]] == keys[order]), order[last], -1)
    place = np.empty(len(order), dtype=np.int64)
    place[order] = found
    return place[len(updates) :]


class KeyHistory(StatefulProcessor):
    """Enriches the messages of a group of keys from their updates. Messages are kept by
    the day: only the days that records arrive for, or that a new update reaches, are
    read, and only those with new messages are written."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getValueState("days", "days array<bigint>")
        self.messages = handle.getMapState("messages", "day bigint", "rows binary")
        self.updates = handle.getValueState("updates", "rows binary")

    def _all_updates(self, arrived: pd.DataFrame) -> pd.DataFrame:
        """The group's updates by key and time, with ``fresh`` for those that are new."""
        held = [unpacked(self.updates.get()).assign(fresh=False)] if self.updates.exists() else []
        if held and not len(arrived):
            return held[0]  # kept in this order, each once
        updates = pd.concat([*held, arrived.assign(fresh=True)])
        return updates.drop_duplicates([*_RECORD, "value"]).sort_values(_RECORD, ignore_index=True)

    def _reached(self, updates: pd.DataFrame, days: list[int]) -> set[int]:
        """The days from a new update to the next one of its key."""
        at, key, fresh = (updates[c].to_numpy() for c in ("at", "key", "fresh"))
        if not fresh.any():
            return set()
        until = np.append(np.where(key[1:] == key[:-1], at[1:], np.iinfo(np.int64).max), np.iinfo(np.int64).max)[: len(at)]
        first, last = (x[fresh.astype(bool)] // times.MICROS_PER_DAY for x in (at, until))
        return {day for day in days if ((first <= day) & (day <= last)).any()}

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        arrived = pd.concat([unpacked((value,)) for part in rows for value in part["rows"]], ignore_index=True)
        is_update = arrived["is_update"].to_numpy(dtype=bool)
        updates = self._all_updates(arrived.loc[is_update, [*_RECORD, "value"]])
        days = list(self.days.get()[0]) if self.days.exists() else []
        new = arrived.loc[~is_update, _RECORD].assign(is_new=True)
        wanted = self._reached(updates, days) | (set((new["at"] // times.MICROS_PER_DAY).unique()) & set(days))
        held = [unpacked(self.messages.getValue((int(day),))).assign(is_new=False) for day in sorted(wanted)]
        messages = pd.concat([*held, new]).drop_duplicates(_RECORD[1:], ignore_index=True)  # copies share the key
        is_new = messages["is_new"].to_numpy(dtype=bool)
        place = _latest_updates(messages, updates)

        fresh = np.append(updates["fresh"].to_numpy(dtype=bool), False)
        if fresh.any():
            self.updates.update(packed(updates[[*_RECORD, "value"]]))
        if is_new.any():
            day = (messages["at"] // times.MICROS_PER_DAY).to_numpy()
            changed = np.unique(day[is_new])
            for number in changed:
                self.messages.updateValue((int(number),), packed(messages.loc[day == number, _RECORD]))
            self.days.update((sorted({*days, *map(int, changed)}),))
        values = np.append(updates["value"].to_numpy(dtype=object), None)
        yield messages.assign(value=values[place])[is_new | fresh[place]]


def enriched_stream(
    records: DataFrame,
    messages_topic: str = "test",
    updates_topic: str = "updates",
    starting_offsets: Mapping[int, int] | None = None,
    groups_per_key: int = GROUPS_PER_KEY,
    groups: int = GROUPS,
) -> DataFrame:
    """The messages of a stream of records of both topics, with ``value`` from the
    changelog and ``is_new``, which is false if the message came out before.

    The changelog counts from ``starting_offsets`` on. Exported copies of a record change
    nothing. ``groups_per_key`` tasks share the messages of one key. The stream needs a
    state store that keeps maps, such as RocksDB; :func:`start` sees to that.
    """
    row = ["partition", "offset", times.micros("timestamp").alias("at")]
    part = F.when(F.col("key").isNull(), F.floor(F.col("offset") / KEYLESS_OFFSETS)).otherwise(F.pmod(F.col("offset"), F.lit(groups_per_key)))
    messages = topics.decode_records(records.where(F.col("topic") == messages_topic))
    messages = messages.select("key", group_of("key", part, groups=groups).alias("group"), *row, F.lit(None).cast("string").alias("value"), F.lit(False).alias("is_update"))
    log = topics.from_offsets(records.where(F.col("topic") == updates_topic), starting_offsets)
    updates = enrich.valid_updates(topics.parse_changelog(log.withColumn("payload", text.decode_utf8("value"))))
    every = F.array_distinct(F.array(*[group_of("key", F.lit(p).cast("long"), groups=groups) for p in range(groups_per_key)]))
    updates = updates.select("key", F.explode(every).alias("group"), *row, "value", F.lit(True).alias("is_update"))
    found = packed_by_group(messages.unionByName(updates)).groupBy("group").transformWithStateInPandas(
        KeyHistory(), "key string, partition int, offset bigint, at bigint, value string, is_new boolean", "Update", "None"
    )
    return found.select("key", "partition", "offset", F.timestamp_micros("at").alias("timestamp"), "value", "is_new")


class EnrichedTable:
    """Keeps the rows of every batch. Of a message's rows, that of the last batch counts;
    a batch that is written again replaces its rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = BatchTables(spark, root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.tables.write("enriched", batch_id, batch.withColumn("batch", F.lit(batch_id).cast("long")))
        self.tables.commit(batch_id)

    def batch_rows(self, batch_id: int) -> DataFrame:
        """The rows of a batch (what a retry receives again)."""
        return self.tables.read_batch("enriched", batch_id, _ENRICHED)

    def _latest(self) -> DataFrame:
        rows = self.tables.read_all("enriched", f"{_ENRICHED}, batch bigint")
        latest = F.max_by(F.struct("timestamp", "key", "value"), "batch").alias("_m")
        return rows.groupBy("partition", "offset").agg(latest).select("partition", "offset", "_m.*")

    def enriched(self) -> DataFrame:
        return self._latest().select("partition", "offset", "key", "value")

    def points(self) -> DataFrame:
        """The enriched messages as points, numbered in record order."""
        return enrich.to_points(enrich.running_count(self._latest()))


class LivePoints:
    """Passes each batch's points to ``write(points, batch_id)``: ``partition``,
    ``offset``, ``time_ms``, ``value`` and ``count``.

    New points are numbered after those of the batches before. A point whose value has
    changed comes again without a count: the writer replaces its value and leaves
    its count, as time-series stores do with the fields that a point lacks. A batch that
    is delivered again has the same points and the same ``batch_id``, by which the writer
    replaces what it wrote before. The store is the caller's and stays.
    """

    def __init__(self, spark: SparkSession, root: str, write: Callable[[DataFrame, int], None]):
        self.tables = BatchTables(spark, root)
        self.write = write

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # the batch's state is worked out once
        before = self.tables.progress(self.tables.last_committed_before(batch_id)).get("last_count", 0)
        new = batch.where("is_new")
        numbered = enrich.running_count(new, copies=False).withColumn("count", F.col("count") + F.lit(before))
        again = batch.where("not is_new").withColumn("count", F.lit(None).cast("long"))
        points = numbered.unionByName(again)
        self.write(points.select("partition", "offset", F.unix_millis("timestamp").alias("time_ms"), enrich.point_value().alias("value"), "count"), batch_id)
        self.tables.commit(batch_id, last_count=before + new.count())
        batch.unpersist()


def start(enriched: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Runs an :func:`enriched_stream` from its checkpoint on, and passes each batch to
    ``write(batch, batch_id)``."""
    writer = enriched.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    with keyed_state(enriched.sparkSession):
        return writer.start()


def start_table(
    records: DataFrame, root: str, checkpoint: str, starting_offsets: Mapping[int, int] | None = None, available_now: bool = True
) -> tuple[StreamingQuery, EnrichedTable]:
    """Enriches a stream of records of both topics into a table under ``root``."""
    table = EnrichedTable(records.sparkSession, root)
    return start(enriched_stream(records, starting_offsets=starting_offsets), table, checkpoint, available_now), table


def start_points(
    records: DataFrame,
    root: str,
    checkpoint: str,
    write: Callable[[DataFrame, int], None],
    starting_offsets: Mapping[int, int] | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, LivePoints]:
    """Delivers the points of a stream of records of both topics (:class:`LivePoints`)."""
    points = LivePoints(records.sparkSession, root, write)
    return start(enriched_stream(records, starting_offsets=starting_offsets), points, checkpoint, available_now), points
