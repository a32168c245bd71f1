"""The text feed of rides as a stream: compressed files of one ride event per line.

Lines that hold a ride event go to the ride table; the others go to a quarantine table,
unchanged and with the name of their file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, TimestampType

from eventkit.schemas import RIDE_EVENTS
from eventkit.streaming.batches import BatchTables

BROKEN = "line string, file string"


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of text files arriving in ``folder`` (``line`` and ``file``). Compressed
    files are told by their ending; each is read by one task."""
    reader = spark.readStream.schema("value string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(F.col("value").alias("line"), F.input_file_name().alias("file"))


def with_rides(lines: DataFrame) -> DataFrame:
    """``lines`` with the ride event on each ``line`` as ``ride``: comma-separated fields in
    the order of the ride table, each empty if it is null; times are in UTC unless they name
    a zone. Null if the line lacks a field, has too many, or has one that can't be read as
    its type. Each step has columns of its own, so a line is split and a field read once."""
    places = range(len(RIDE_EVENTS))
    parts = lines.withColumn("_parts", F.split("line", ",", -1))
    part = [F.get("_parts", F.lit(k)) for k in places]
    given = parts.withColumns({f"_given{k}": F.when(part[k] != "", part[k]) for k in places})
    read = given.withColumns({f"_read{k}": _read(F.col(f"_given{k}"), field.dataType) for k, field in enumerate(RIDE_EVENTS)})
    sound = F.size("_parts") == len(RIDE_EVENTS)
    for k in places:
        sound = sound & (F.col(f"_given{k}").isNull() | F.col(f"_read{k}").isNotNull())
    ride = F.struct(*[F.col(f"_read{k}").alias(field.name) for k, field in enumerate(RIDE_EVENTS)])
    return read.select(*lines.columns, F.when(F.coalesce(sound, F.lit(False)), ride).alias("ride"))


def _read(given: Column, kind: DataType) -> Column:
    if not isinstance(kind, TimestampType):
        return given.try_cast(kind)
    zoned = given.endswith("Z") | given.rlike(r"[+-]\d\d:?\d\d$")
    return F.when(zoned, given).otherwise(F.concat(given, F.lit("Z"))).try_cast("timestamp")


class RideFeed:
    """Writes the ride events and the broken lines of each batch. A batch that is
    delivered again replaces what it wrote before."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = BatchTables(spark, root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        read = with_rides(batch).persist()  # text is read once for both tables
        self.tables.write("rides", batch_id, read.where("ride is not null").select("ride.*"))
        self.tables.write("broken", batch_id, read.where("ride is null").select("line", "file"))
        self.tables.commit(batch_id)
        read.unpersist()

    def rides(self) -> DataFrame:
        return self.tables.read_all("rides", RIDE_EVENTS)

    def broken(self) -> DataFrame:
        return self.tables.read_all("broken", BROKEN)


def start_feed(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> tuple[StreamingQuery, RideFeed]:
    """Loads a stream of lines into tables under ``root``, resuming from its checkpoint."""
    feed = RideFeed(lines.sparkSession, root)
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(feed)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start(), feed
