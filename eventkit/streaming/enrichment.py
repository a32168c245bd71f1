"""Enrichment over topic streams, written per micro-batch.

* Lookup enrichment reads the store afresh for every micro-batch.
* The last-write-wins table is a streaming aggregation (its state lives in the
  checkpoint); each batch writes only the keys it changed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from eventkit.functions import text
from eventkit.operators import enrich, topics
from eventkit.schemas import KV_TABLE
from eventkit.streaming.batches import BatchTables
from eventkit.streaming.files import distinct_records
from eventkit.streaming.state import keyed_state

ENRICHED = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
    ]
)
LATEST = StructType(
    [StructField("key", StringType()), StructField("value", StringType()), StructField("updated_at", TimestampType())]
)


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    with keyed_state(df.sparkSession):
        return writer.start()


class LookupWriter:
    """Per micro-batch: look every message up in the store as it is now."""

    def __init__(self, spark: SparkSession, store_path: str, root: str):
        self.store_path = store_path
        self.tables = BatchTables(spark, root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = spark.read.schema(KV_TABLE).parquet(self.store_path)
        msgs = topics.decode_messages(batch)
        out = enrich.lookup(msgs, store).select("partition", "offset", "key", "value")
        self.tables.write("enriched", batch_id, out)
        self.tables.commit(batch_id)

    def result(self) -> DataFrame:
        return self.tables.read_all("enriched", ENRICHED)


def start_lookup_enrichment(
    records: DataFrame, store_path: str, root: str, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, LookupWriter]:
    writer = LookupWriter(records.sparkSession, store_path, root)
    return _start(distinct_records(records), writer, checkpoint, available_now), writer


class LatestValuesWriter:
    """Upserts the keys a micro-batch changed; the table is, per key, the row of
    the latest batch that changed it."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = BatchTables(spark, root)

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        rows = changed.select("key", "value", "updated_at", F.lit(batch_id).cast("long").alias("batch"))
        self.tables.write("changes", batch_id, rows)
        self.tables.commit(batch_id)

    def result(self) -> DataFrame:
        schema = StructType(LATEST.fields + [StructField("batch", LongType())])
        changes = self.tables.read_all("changes", schema)
        # Later batches hold later values: keep each key's row from its last batch.
        return changes.groupBy("key").agg(F.max_by(F.struct("value", "updated_at"), "batch").alias("_l")).select(
            "key", "_l.value", "_l.updated_at"
        )


def start_latest_values(
    records: DataFrame,
    root: str,
    checkpoint: str,
    starting_offsets: Mapping[int, int] | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, LatestValuesWriter]:
    """Maintain the last-write-wins table from the changelog stream. The latest
    update per key is a streaming aggregation, so an older update never replaces
    a newer one, whatever the batch boundaries."""
    # Exported copies can't change a maximum, so they needn't be remembered.
    replayed = topics.from_offsets(records, starting_offsets).withColumn("payload", text.decode_utf8("value"))
    parsed = topics.parse_changelog(replayed)
    updates = enrich.valid_updates(parsed)
    latest = updates.groupBy("key").agg(
        F.max_by(F.struct("value", "timestamp"), F.struct(*enrich.RECORD_ORDER)).alias("_l")
    ).select("key", F.col("_l.value").alias("value"), F.col("_l.timestamp").alias("updated_at"))
    writer = LatestValuesWriter(records.sparkSession, root)
    return _start(latest, writer, checkpoint, available_now, mode="update"), writer
