"""Stateless streams from a folder of arriving files into a Parquet table.

The Parquet file sink and the checkpoint together give exactly-once output: a
stopped query resumes from its saved input position, and a table reader only
sees files of committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventkit.functions import text
from eventkit.operators import rides, shapes
from eventkit.schemas import RIDE_COLUMNS, RIDE_EVENTS, SHAPES, TOPIC_RECORDS
from eventkit.streaming.state import keyed_state


def read_stream(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Files arriving in ``folder`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_rides(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    return read_stream(spark, folder, RIDE_EVENTS, max_files_per_trigger)


def stream_records(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    return read_stream(spark, folder, TOPIC_RECORDS, max_files_per_trigger)


def stream_shapes(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    return read_stream(spark, folder, SHAPES, max_files_per_trigger)


def append_to_table(df: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table, checkpointing its progress."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    with keyed_state(df.sparkSession):
        return writer.start()


def replay_rides(events: DataFrame) -> DataFrame:
    """Ride events as they arrive, unchanged, with their arrival time."""
    return events.select(*RIDE_COLUMNS, "arrival_time")


def cleanse_stream(events: DataFrame) -> DataFrame:
    """Cleansing is stateless, so the batch operator runs on the stream as is."""
    return rides.cleanse_rides(events)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) on a stream. An exported log can
    repeat a record at any distance, so the seen ids are kept in state; a live
    topic delivers each offset once and does not need this step."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def uppercase_stream(records: DataFrame) -> DataFrame:
    """Every message upper-cased with full Unicode case mapping."""
    return distinct_records(records).select(
        "partition", "offset", F.upper(text.decode_utf8("value")).alias("text")
    )


def shape_match_stream(shape_rows: DataFrame) -> DataFrame:
    """The single-event shape pattern, stateless over the stream."""
    return shapes.match_events(shape_rows)
