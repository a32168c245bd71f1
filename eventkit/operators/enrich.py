"""Key-value enrichment: the changelog as a table, lookups against the store,
as-of enrichment from the changelog, and the numbered time-series points."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventkit.functions import text, times
from eventkit.operators import scan, topics
from eventkit.operators.neighbours import with_neighbour

# Records in a changelog or message log are ordered by this key.
RECORD_ORDER = ["timestamp", "partition", "offset"]
DEFAULT_UPSERT_SINCE = dt.datetime(2026, 2, 23, tzinfo=dt.timezone.utc)
# So many tasks share the messages that one key has in a time bucket.
KEY_GROUPS = 8


def _order_struct() -> F.Column:
    return F.struct(*RECORD_ORDER)


def valid_updates(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("is_valid")).select("key", "value", *RECORD_ORDER)


def latest_values(updates: DataFrame) -> DataFrame:
    """Last write wins per key: the value of the key's greatest record in
    (timestamp, partition, offset). Partial aggregation keeps a hot key cheap."""
    latest = F.max_by(F.struct("value", "timestamp"), _order_struct())
    return updates.groupBy("key").agg(latest.alias("_l")).select(
        "key", F.col("_l.value").alias("value"), F.col("_l.timestamp").alias("updated_at")
    )


def value_history(updates: DataFrame) -> DataFrame:
    """Which value each key held from when to when (``valid_to`` is exclusive, and null
    for the value held last). Repeating the held value starts no new period, and of
    several updates at the same time only the last in record order counts."""
    last = F.max_by("value", F.struct("partition", "offset")).alias("value")
    moments = updates.groupBy("key", "timestamp").agg(last)
    before = with_neighbour(moments, "key", ["timestamp"], ["value"], times.MICROS_PER_DAY, "_before", previous=True)
    changes = before.where(~F.col("value").eqNullSafe(F.col("_before.value"))).select("key", "timestamp", "value")
    periods = with_neighbour(changes, "key", ["timestamp"], [], times.MICROS_PER_DAY, "_next")
    return periods.select("key", "value", F.col("timestamp").alias("valid_from"), F.col("_next.timestamp").alias("valid_to"))


def compact_changelog(records: DataFrame) -> DataFrame:
    """Each key's last valid record of the changelog, original columns unchanged."""
    deduped = topics.distinct_records(records)
    payload = text.decode_utf8("value")
    keyed = deduped.where(text.changelog_is_valid(payload)).withColumn("_key", text.changelog_key(payload))
    last = F.max_by(F.struct("topic", "partition", "offset", "timestamp", "value"), _order_struct())
    return keyed.groupBy("_key").agg(last.alias("_r")).select("_r.*")


def merge_updates(table: DataFrame, updates: DataFrame, since=DEFAULT_UPSERT_SINCE) -> DataFrame:
    """The table after merging the latest update of every key updated at or after
    ``since``: changed values replaced, new keys inserted, other rows kept.
    Merging the same updates again gives the same table."""
    recent = latest_values(updates.where(F.col("timestamp") >= F.lit(since))).select(
        "key", F.col("value").alias("_new")
    )
    return table.join(recent, "key", "full_outer").select("key", F.coalesce("_new", "value").alias("value"))


def store_log_drift(store: DataFrame, latest: DataFrame) -> DataFrame:
    """Keys where the store and the changelog's table disagree, and how."""
    s = store.select("key", F.col("value").alias("store_value"))
    g = latest.select("key", F.col("value").alias("log_value"))
    kind = (
        F.when(F.col("_in_log").isNull(), "store_only")
        .when(F.col("_in_store").isNull(), "log_only")
        .when(F.col("store_value") != F.col("log_value"), "different")
    )
    return (
        s.withColumn("_in_store", F.lit(True))
        .join(g.withColumn("_in_log", F.lit(True)), "key", "full_outer")
        .withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select("key", "store_value", "log_value", "kind")
    )


def publishable(table: DataFrame) -> DataFrame:
    """Table rows as changelog payloads, for rows that read back unchanged."""
    return table.where(text.round_trips("key", "value")).select(
        "key", text.changelog_payload("key", "value").alias("payload")
    )


def missing_updates(table: DataFrame, records: DataFrame, topic: str = "updates") -> DataFrame:
    """The records that a changelog lacks so that replaying it rebuilds ``table``: one for
    each row whose key it doesn't have, or has with another latest value. Only rows
    that read back unchanged are among them (:func:`unpublishable` has the others).

    Returns the columns of a record with ``key`` and ``payload``. A key stays in its
    partition, and a new one goes to any. Offsets go on after each partition's last one
    without gaps, and the time is later than that of every record.
    """
    order = F.struct(*RECORD_ORDER)
    held = valid_updates(topics.parse_changelog(topics.replay_from(records))).groupBy("key").agg(F.max_by(F.struct("value", "partition"), order).alias("_held"))
    # One row for each partition of the topic.
    ends = records.groupBy("partition").agg(F.max("offset").alias("last"), F.max("timestamp").alias("time")).orderBy("partition").collect()
    partitions = F.array(*[F.lit(e.partition) for e in ends] or [F.lit(0)])
    own = F.coalesce("_held.partition", F.get(partitions, F.pmod(F.xxhash64("key"), F.size(partitions)).cast("int")))
    lacking = table.where(text.round_trips("key", "value")).join(held, "key", "left").where(~F.col("value").eqNullSafe(F.col("_held.value")))
    numbered = scan.number_rows(lacking.select("key", text.changelog_payload("key", "value").alias("payload"), own.alias("partition")), ["partition", "key"], out="_n")
    first = numbered.groupBy("partition").agg(F.min("_n").alias("_first"))
    last = F.coalesce(*[F.when(F.col("partition") == e.partition, F.lit(e.last)) for e in ends], F.lit(-1))
    later = F.lit(max(e.time for e in ends)) + F.expr("interval 1 millisecond") if ends else F.current_timestamp()
    return numbered.join(F.broadcast(first), "partition").select(
        F.lit(topic).alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        (last + F.col("_n") - F.col("_first") + 1).cast("long").alias("offset"),
        later.alias("timestamp"),
        F.encode("payload", "UTF-8").alias("value"),
        "key",
        "payload",
    )


def unpublishable(table: DataFrame) -> DataFrame:
    """Table rows whose payload would not read back unchanged."""
    return table.where(~text.round_trips("key", "value"))


def lookup(messages: DataFrame, table: DataFrame) -> DataFrame:
    """Left equi-lookup of every message's key in the table (unique keys): one
    row per message, null on a miss. Spark broadcasts the table if it is small, and
    else splits the partitions of hot message keys."""
    return messages.join(table.select("key", "value"), "key", "left")


def lookup_misses(messages: DataFrame, table: DataFrame) -> DataFrame:
    """Message keys with no value in the table, with how often and since when
    they were asked for. Messages are aggregated per key before the join."""
    per_key = messages.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("timestamp").alias("first_seen")
    )
    return per_key.join(table.select("key"), "key", "left_anti")


def asof_enrich(messages: DataFrame, updates: DataFrame, bucket_micros: int = times.MICROS_PER_HOUR, groups: int = KEY_GROUPS) -> DataFrame:
    """Each message with the value of the latest update of its key at or before
    the message's time (updates win ties; among updates the greatest in
    (timestamp, partition, offset)), and that update's time as ``updated_at``.
    Both null when there is none or the key is null.

    ``messages`` may still hold exported copies of a record (rows equal in
    partition and offset); one row per record comes out, with all its columns.

    Messages and updates are merged in time order per key and time bucket. What a
    bucket starts with, the last update of the key's latest earlier one, is worked out
    from a small row per bucket and added to it as one more update. The messages of a
    key's bucket are dealt to ``groups`` tasks by their offsets, and its few updates
    are sent to all of these; so a burst is spread, however short it is.
    """
    update = F.struct(F.col("value").alias("v"), F.col("timestamp").alias("t"))
    no_update = F.lit(None).cast("struct<v:string,t:timestamp>")
    at = times.micros("timestamp")
    bucket = F.floor(at / F.lit(bucket_micros))
    group = F.pmod(F.xxhash64("partition", "offset"), F.lit(groups)).cast("int")
    keyed = messages.where(F.col("key").isNotNull()).withColumns({"_b": bucket, "_g": group, "_at": at, "_side": F.lit(1)})
    changes = updates.select("key", "partition", "offset", bucket.alias("_b"), at.alias("_at"), F.lit(0).alias("_side"), update.alias("_update"))

    # A bucket's own last update must not reach its start: the mark of its messages
    # (side 0) sorts before it.
    last = changes.groupBy("key", "_b").agg(F.max_by("_update", F.struct("_at", "partition", "offset")).alias("_update"), F.lit(1).alias("_side"))
    asked = keyed.select("key", "_b", "_g").distinct().withColumns({"_update": no_update, "_side": F.lit(0)})
    earlier = Window.partitionBy("key").orderBy("_b", "_side").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        last.unionByName(asked, allowMissingColumns=True)
        .withColumn("_start", F.last("_update", ignorenulls=True).over(earlier))
        .where((F.col("_side") == 0) & F.col("_start").isNotNull())
        .select("key", "_b", "_g", (F.col("_b") * bucket_micros - 1).alias("_at"), "_side", F.col("_start").alias("_update"))
    )

    # Updates sort before messages at equal times, and copies of a record follow it.
    known = changes.withColumn("_g", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).unionByName(starts, allowMissingColumns=True)
    rows = keyed.unionByName(known, allowMissingColumns=True)
    in_order = Window.partitionBy("key", "_b", "_g").orderBy("_at", "_side", "partition", "offset")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    record = F.struct("_side", "partition", "offset")
    found = (
        rows.withColumn("_found", F.last("_update", ignorenulls=True).over(so_far))
        .withColumn("_copy", F.lag(record).over(in_order).eqNullSafe(record))
        .where((F.col("_side") == 1) & ~F.col("_copy"))
        .select(*messages.columns, F.col("_found.v").alias("value"), F.col("_found.t").alias("updated_at"))
    )
    keyless = messages.where(F.col("key").isNull()).distinct()
    return found.unionByName(keyless.withColumns({"value": F.lit(None).cast("string"), "updated_at": F.lit(None).cast("timestamp")}))


def staleness(enriched: DataFrame) -> DataFrame:
    """Per key and UTC hour of the message: messages, those that found no value,
    and the average and greatest age in milliseconds of the value they got (the
    message's time less the time of the update that supplied it)."""
    age = times.millis_between("timestamp", "updated_at")
    return enriched.groupBy("key", times.utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(F.col("updated_at").isNull().cast("long")).alias("n_without_value"),
        F.avg(age).alias("avg_age_ms"),
        F.max(age).alias("max_age_ms"),
    )


def running_count(records: DataFrame, out: str = "count", copies: bool = True) -> DataFrame:
    """Number records 1, 2, 3, ... in (timestamp, partition, offset) order; exported
    copies of a record count once. It is faster for records known to have no ``copies``."""
    return scan.number_in_slots(records, RECORD_ORDER, out=out, copies=copies)


def point_value() -> F.Column:
    """A (key, value) pair printed as a tuple: ``(foo,1)``, nulls as 'null'."""
    return F.concat(
        F.lit("("), F.coalesce(F.col("key"), F.lit("null")), F.lit(","), F.coalesce(F.col("value"), F.lit("null")),
        F.lit(")"),
    )


def to_points(numbered: DataFrame, measurement: str = "record") -> DataFrame:
    """Numbered enriched records as time-series points."""
    return numbered.select(
        F.lit(measurement).alias("measurement"),
        F.unix_millis("timestamp").alias("time_ms"),
        point_value().alias("value"),
        F.col("count").cast("long").alias("count"),
    )


def points_per_minute(points: DataFrame) -> DataFrame:
    """Points per UTC minute of a points table, those with a missing value, and
    the last count."""
    minute = F.timestamp_millis(F.col("time_ms") - F.pmod(F.col("time_ms"), F.lit(60_000)))
    return points.groupBy(minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum(F.col("value").endswith(",null)").cast("long")).alias("n_missing"),
        F.max("count").alias("last_count"),
    )


def minute_summary(enriched: DataFrame) -> DataFrame:
    """The per-minute view of the points the enriched records become, without
    numbering every point: points are numbered in time order, so a minute's
    last count is the running total of the per-minute counts up to it."""
    ms = F.unix_millis("timestamp")
    minute = F.timestamp_millis(ms - F.pmod(ms, F.lit(60_000)))
    per_minute = enriched.groupBy(minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum(point_value().endswith(",null)").cast("long")).alias("n_missing"),
    )
    return scan.running_total(per_minute, "minute", "n_points", out="last_count")
