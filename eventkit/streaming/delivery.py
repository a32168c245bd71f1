"""Enrichment points, delivered as text records to a store of the caller's own."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventkit.operators import enrich
from eventkit.streaming.batches import BatchTables


def point_line() -> Column:
    """A point as text: ``record count=7i,value="(a,\\"b)" 5``. In the value, backslashes
    and double quotes get a backslash before them."""
    value = F.replace(F.replace("value", F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    parts = [F.col("measurement"), F.lit(" count="), F.col("count"), F.lit('i,value="'), value, F.lit('" '), F.col("time_ms")]
    return F.concat(*[p.cast("string") for p in parts])


class PointDelivery:
    """Numbers the points of each micro-batch after those of the batches before and
    passes them to ``write(lines, batch_id)``: one row per point, ``count`` and ``line``.

    Batches hold enriched messages (key, value and record order), one row for each record,
    and follow each other in record order. A batch that is delivered again has the same numbers and the same
    ``batch_id``, by which the writer replaces what it wrote before. Only the last count
    of each batch is kept under ``root``; the store is the caller's and stays.
    """

    def __init__(self, spark: SparkSession, root: str, write: Callable[[DataFrame, int], None]):
        self.tables = BatchTables(spark, root)
        self.write = write

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = self.tables.progress(self.tables.last_committed_before(batch_id)).get("last_count", 0)
        numbered = enrich.running_count(batch, copies=False).withColumn("count", F.col("count") + F.lit(before))
        self.write(enrich.to_points(numbered).select("count", point_line().alias("line")), batch_id)
        self.tables.commit(batch_id, last_count=before + batch.count())


def start_delivery(
    enriched: DataFrame, root: str, checkpoint: str, write: Callable[[DataFrame, int], None], available_now: bool = True
) -> tuple[StreamingQuery, PointDelivery]:
    """Deliver a stream of enriched messages, resuming from its checkpoint."""
    delivery = PointDelivery(enriched.sparkSession, root, write)
    writer = enriched.writeStream.option("checkpointLocation", checkpoint).foreachBatch(delivery)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start(), delivery
