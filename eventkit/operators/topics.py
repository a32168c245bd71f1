"""Message logs: record identity, decoding, offsets, ordering checks and key
statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventkit.functions import text, times

RECORD_ID = ["partition", "offset"]


def distinct_records(records: DataFrame, columns=("topic", "partition", "offset", "timestamp", "value")) -> DataFrame:
    """One row per record. Rows equal in (topic, partition, offset) are exported
    copies of one record, so removing equal rows keeps one per record; as a
    key-only hash aggregation it is combined map-side before the shuffle."""
    return records.select(*columns).distinct()


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): exported copies collapse."""
    return distinct_records(records)


def decode_records(records: DataFrame) -> DataFrame:
    """Every record row with its value decoded as UTF-8 text, copies kept (for
    operators that remove copies themselves, inside a shuffle they need anyway)."""
    return records.select("partition", "offset", "timestamp", text.decode_utf8("value").alias("key"))


def decode_messages(records: DataFrame) -> DataFrame:
    """One row per record with its value decoded as UTF-8 text: the message key."""
    return distinct_records(records, ("partition", "offset", "timestamp", "value")).select(
        "partition", "offset", "timestamp", text.decode_utf8("value").alias("key")
    )


def from_offsets(records: DataFrame, starting_offsets: Mapping[int, int] | None = None) -> DataFrame:
    """Records at or after the starting offset of their partition (partitions not
    in the map start at their first record). Row by row, so it runs on streams."""
    if not starting_offsets:
        return records
    cond = None
    for p, o in sorted(starting_offsets.items()):
        cond = (F.when if cond is None else cond.when)(F.col("partition") == int(p), F.col("offset") >= int(o))
    return records.where(cond.otherwise(F.lit(True)))


def replay_from(records: DataFrame, starting_offsets: Mapping[int, int] | None = None) -> DataFrame:
    """One row per record at or after the starting offsets, with the payload decoded."""
    return distinct_records(from_offsets(records, starting_offsets), ("partition", "offset", "timestamp", "value")).select(
        "partition", "offset", "timestamp", text.decode_utf8("value").alias("payload")
    )


def parse_changelog(replayed: DataFrame) -> DataFrame:
    """Split each payload into key and value; mark payloads that do not parse."""
    p = F.col("payload")
    return replayed.select(
        "partition",
        "offset",
        "timestamp",
        text.changelog_key(p).alias("key"),
        text.changelog_value(p).alias("value"),
        text.changelog_is_valid(p).alias("is_valid"),
    )


def changelog_rejects(replayed: DataFrame) -> DataFrame:
    """Records whose payload cannot be parsed, with why."""
    return replayed.where(~text.changelog_is_valid("payload")).select(
        "partition",
        "offset",
        "timestamp",
        "payload",
        F.when(F.col("payload").isNull(), "null").otherwise("unparsable").alias("reason"),
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, missing offsets and
    repeated rows. Distinct offsets are counted by a two-level aggregation, so a
    huge partition is spread over many tasks."""
    per_offset = records.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("n_records"),
            F.sum(F.col("_rows") - 1).cast("long").alias("n_repeated_rows"),
        )
        .select(
            "topic",
            "partition",
            "first_offset",
            "last_offset",
            "n_records",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("n_records")).alias("n_missing"),
            "n_repeated_rows",
        )
    )


def out_of_order(records: DataFrame, offsets_per_block: int = 1 << 20) -> DataFrame:
    """Per topic partition: records whose time stamp goes back relative to an
    earlier offset, the largest step back, and records timed equal to the
    previous offset.

    A partition is cut into blocks of consecutive offsets (offsets are dense, so
    a block holds at most ``offsets_per_block`` records); each block is scanned
    on its own and only one summary row per block is carried forward.
    """
    # Copies agree on every column, so the time stamp is enough to drop them;
    # the payload is never read.
    recs = distinct_records(records, ("topic", "partition", "offset", "timestamp")).select(
        "topic", "partition", "offset", times.micros("timestamp").alias("_ts"),
        F.floor(F.col("offset") / offsets_per_block).alias("_block"),
    )
    block = ["topic", "partition", "_block"]
    summary = recs.groupBy(*block).agg(
        F.max("_ts").alias("_block_max"), F.max_by("_ts", "offset").alias("_block_last")
    )
    earlier = Window.partitionBy("topic", "partition").orderBy("_block")
    carried = summary.select(
        *block,
        F.max("_block_max").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_max"),
        F.lag("_block_last").over(earlier).alias("_carry_last"),
    )
    within = Window.partitionBy(*block).orderBy("offset")
    scanned = (
        recs.withColumn("_prev_max", F.max("_ts").over(within.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_prev_ts", F.lag("_ts").over(within))
        .join(carried, block)
        .withColumn("_before_max", F.greatest("_prev_max", "_carry_max"))
        .withColumn("_before_ts", F.coalesce("_prev_ts", "_carry_last"))
    )
    step_back = F.col("_before_max") - F.col("_ts")
    return scanned.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum((step_back > 0).cast("long")).alias("n_out_of_order"),
        F.coalesce(F.max(F.when(step_back > 0, (step_back / 1000).cast("long"))), F.lit(0).cast("long")).alias(
            "max_step_back_ms"
        ),
        F.sum(F.coalesce((F.col("_ts") == F.col("_before_ts")).cast("long"), F.lit(0))).alias("n_equal_neighbours"),
    )


def key_counts(messages: DataFrame) -> DataFrame:
    """Messages per key (null is its own group), first and last seen."""
    return messages.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def hot_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``min_share`` of all messages with a key.

    Counts are combined map-side, so a hot key costs one row per task; the total
    is a scalar subquery over the same scan.
    """
    keyed = messages.where(F.col("key").isNotNull())
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
    total = keyed.select(F.count(F.lit(1))).scalar()
    return counts.select("key", (F.col("_n") / total).alias("share")).where(F.col("share") >= min_share)


def distinct_keys_daily(messages: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct keys per UTC day, with a mergeable HLL sketch per
    day (relative error about 0.8% at the default size; small days are exact)."""
    return messages.groupBy(times.utc_day("timestamp").alias("day")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("key", lg_config_k)), F.lit(0)).cast("double").alias("n_keys")
    )
