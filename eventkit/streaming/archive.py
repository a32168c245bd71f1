"""Topic records, archived in one table divided by topic and day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from eventkit.functions import times
from eventkit.schemas import TOPIC_RECORDS
from eventkit.streaming.batches import path_exists

ARCHIVE = StructType([*TOPIC_RECORDS.fields, StructField("day", DateType())])
RECORD = ["topic", "partition", "offset"]


def from_topic_offsets(records: DataFrame, starting_offsets: Mapping[tuple[str, int], int] | None = None) -> DataFrame:
    """Records at or after the starting offset of their (topic, partition). Those not
    in the map start at their first record."""
    early = F.lit(False)
    for (topic, partition), offset in (starting_offsets or {}).items():
        early = early | ((F.col("topic") == topic) & (F.col("partition") == partition) & (F.col("offset") < offset))
    return records.where(~early)


class TopicArchive:
    """Adds each micro-batch to the archive under ``root``, one row per record.

    A repeated record has the time and offset of the first, so it can only be in the folders
    of the same day, among the batch's offsets: those alone are searched, and no state has to
    be kept. A log that goes on has higher offsets, and then hardly any row is read. A batch
    has a folder of its own in each day, which a retry of the batch replaces.
    """

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*TOPIC_RECORDS.fieldNames(), times.utc_day("timestamp").alias("day"))
        once = new.distinct()
        if path_exists(batch.sparkSession, self.root):
            once = once.join(self._repeatable(new, batch_id).select(*RECORD), RECORD, "left_anti")
        rows = once.withColumn("batch", F.lit(batch_id).cast("long"))
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("topic", "day", "batch").parquet(self.root)

    def _repeatable(self, new: DataFrame, batch_id: int) -> DataFrame:
        """The rows of other batches that ``new`` ones may repeat."""
        # One row for each topic; the calendar bounds the number of days.
        spans = new.groupBy("topic").agg(F.min("offset").alias("first"), F.max("offset").alias("last"), F.collect_set("day").alias("days")).collect()
        among = F.lit(False)
        for s in spans:
            same_day = F.col("day").isin(s.days) | F.col("day").isNull()
            among = among | ((F.col("topic") == s.topic) & F.col("offset").between(s.first, s["last"]) & same_day)
        return self._rows(new.sparkSession).where(among & (F.col("batch") != batch_id))

    def _rows(self, spark) -> DataFrame:
        return spark.read.schema(StructType([*ARCHIVE.fields, StructField("batch", LongType())])).parquet(self.root)

    def result(self, spark) -> DataFrame:
        return self._rows(spark).select(*ARCHIVE.fieldNames())


def start_archive(
    records: DataFrame,
    root: str,
    checkpoint: str,
    starting_offsets: Mapping[tuple[str, int], int] | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, TopicArchive]:
    """Archive a stream of one or more topics, resuming from its checkpoint."""
    archive = TopicArchive(root)
    writer = from_topic_offsets(records, starting_offsets).writeStream.option("checkpointLocation", checkpoint).foreachBatch(archive)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), archive
