"""Message and changelog jobs over ``message_records``, ``update_records`` and
``kv_snapshot`` under a folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.operators import enrich, topics
from eventkit.schemas import TOPIC_RECORDS
from eventkit.session import checkpoint_dir
from eventkit.sources.tables import read_table, table_path, write_table
from eventkit.streaming.batches import path_exists


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _written(spark: SparkSession, df: DataFrame, output: str | None) -> DataFrame:
    if output is None:
        return df
    write_table(df, output)
    return spark.read.schema(df.schema).parquet(output)


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message records decoded into their keys, one row per record."""
    return topics.decode_messages(_read(spark, base_dir, "message_records"))


def replayed_changelog(spark: SparkSession, base_dir: str, starting_offsets: Mapping[int, int] | None = None) -> DataFrame:
    return topics.replay_from(_read(spark, base_dir, "update_records"), starting_offsets)


def parsed_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return topics.parse_changelog(replayed_changelog(spark, base_dir))


def updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid changelog updates: key, value and record order."""
    return enrich.valid_updates(parsed_changelog(spark, base_dir))


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return messages(spark, base_dir)


def dedup_message_records(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    return _written(spark, topics.dedup_records(_read(spark, base_dir, "message_records")), output)


def uppercase_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message upper-cased (batch form of the stream job)."""
    return messages(spark, base_dir).select("partition", "offset", F.upper("key").alias("text"))


def replay_changelog(spark: SparkSession, base_dir: str, starting_offsets: Mapping[int, int] | None = None) -> DataFrame:
    return replayed_changelog(spark, base_dir, starting_offsets)


def parse_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed_changelog(spark, base_dir)


def changelog_rejects(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Quarantine the changelog records that cannot be parsed."""
    return _written(spark, topics.changelog_rejects(replayed_changelog(spark, base_dir)), output)


def latest_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.latest_values(updates(spark, base_dir))


def changelog_history(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Which value each key held from when to when."""
    return _written(spark, enrich.value_history(updates(spark, base_dir)), output)


def changelog_compaction(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    return _written(spark, enrich.compact_changelog(_read(spark, base_dir, "update_records")), output)


def kv_table_upsert(
    spark: SparkSession, base_dir: str, since=enrich.DEFAULT_UPSERT_SINCE, output: str | None = None
) -> DataFrame:
    """The store after merging the changelog updates made at or after ``since``.

    With ``output`` the merged table is written there, which may be ``kv_snapshot``
    itself: the merged rows are in the checkpoint folder before anything is replaced.
    """
    merged = enrich.merge_updates(_read(spark, base_dir, "kv_snapshot"), updates(spark, base_dir), since)
    if output is not None:
        checkpoint_dir(spark)
        merged = merged.checkpoint()
    return _written(spark, merged, output)


def store_log_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.store_log_drift(_read(spark, base_dir, "kv_snapshot"), latest_values(spark, base_dir))


def _append_missing(spark: SparkSession, table: DataFrame, log: str | None, records: DataFrame) -> DataFrame:
    """The updates that ``records`` lacks, appended to the folder ``log`` if there is one."""
    checkpoint_dir(spark)
    missing = enrich.missing_updates(table, records).checkpoint()  # before the log changes
    if log is not None:
        write_table(missing.select(*TOPIC_RECORDS.fieldNames()), log, mode="append")
    return missing


def publish_updates(
    spark: SparkSession, base_dir: str, changelog_output: str | None = None, quarantine_output: str | None = None
) -> DataFrame:
    """Table rows as changelog payloads; rows that would not read back are set
    aside (to ``quarantine_output`` when given). With ``changelog_output``, the folder of
    a changelog, the updates that it lacks are appended to it; so publishing the same
    table again adds nothing."""
    table = _read(spark, base_dir, "kv_snapshot")
    if quarantine_output is not None:
        write_table(enrich.unpublishable(table), quarantine_output)
    if changelog_output is not None:
        held = path_exists(spark, changelog_output)
        records = spark.read.schema(TOPIC_RECORDS).parquet(changelog_output) if held else spark.createDataFrame([], TOPIC_RECORDS)
        _append_missing(spark, table, changelog_output, records)
    return enrich.publishable(table)


def changelog_repair(spark: SparkSession, base_dir: str, append: bool = False, quarantine_output: str | None = None) -> DataFrame:
    """The updates that the changelog lacks so that replaying it rebuilds the store.

    With ``append`` they are added to ``update_records``, so a second run finds none.
    Store rows that need repair but would not read back go to ``quarantine_output``."""
    table, records = _read(spark, base_dir, "kv_snapshot"), _read(spark, base_dir, "update_records")
    if quarantine_output is not None:
        drift = enrich.store_log_drift(table, latest_values(spark, base_dir)).where("kind != 'log_only'")
        write_table(enrich.unpublishable(table.join(drift.select("key"), "key", "left_semi")), quarantine_output)
    missing = _append_missing(spark, table, table_path(base_dir, "update_records") if append else None, records)
    return missing.select("key", "payload", "partition", "offset", "timestamp")


def offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    logs = _read(spark, base_dir, "message_records").unionByName(_read(spark, base_dir, "update_records"))
    return topics.offset_gaps(logs)


def out_of_order_records(spark: SparkSession, base_dir: str) -> DataFrame:
    logs = _read(spark, base_dir, "message_records").unionByName(_read(spark, base_dir, "update_records"))
    return topics.out_of_order(logs)


def message_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return topics.key_counts(messages(spark, base_dir))


def hot_keys_approx(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    return topics.hot_keys(messages(spark, base_dir), min_share)


def distinct_keys_daily_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    # Exported copies cannot change a distinct count, so they are not removed.
    return topics.distinct_keys_daily(topics.decode_records(_read(spark, base_dir, "message_records")))


def lookup_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message with its key's current value in the store (null on a miss)."""
    enriched = enrich.lookup(messages(spark, base_dir), _read(spark, base_dir, "kv_snapshot"))
    return enriched.select("partition", "offset", "key", "value")


def lookup_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.lookup_misses(messages(spark, base_dir), _read(spark, base_dir, "kv_snapshot"))


def asof_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    # The as-of merge removes exported copies itself.
    records = topics.decode_records(_read(spark, base_dir, "message_records"))
    return enrich.asof_enrich(records, updates(spark, base_dir))


def changelog_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message with its key's latest changelog value as of the message."""
    return asof_enriched(spark, base_dir).select("partition", "offset", "key", "value")


def lookup_vs_asof_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    asof = asof_enriched(spark, base_dir).withColumnRenamed("value", "asof_value")
    both = enrich.lookup(asof, _read(spark, base_dir, "kv_snapshot")).withColumnRenamed("value", "store_value")
    return both.where(~F.col("store_value").eqNullSafe(F.col("asof_value"))).select(
        "partition", "offset", "key", "store_value", "asof_value"
    )


def running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages numbered 1, 2, 3 in record order; the payload is never read."""
    records = _read(spark, base_dir, "message_records").select("partition", "offset", "timestamp")
    return enrich.running_count(records).select("partition", "offset", "count")


def changelog_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched messages as numbered time-series points. They are numbered first, as that
    needs each record's time alone."""
    numbered = enrich.running_count(topics.decode_records(_read(spark, base_dir, "message_records")))
    return enrich.to_points(enrich.asof_enrich(numbered, updates(spark, base_dir)))


def points_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute point counts, missing values and the last count of the
    enrichment time series."""
    return enrich.minute_summary(asof_enriched(spark, base_dir))


def enrichment_staleness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key and hour: how old the changelog values that messages were
    enriched with are, to size changelog retention and compaction."""
    return enrich.staleness(asof_enriched(spark, base_dir))
