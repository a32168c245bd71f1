"""Topic logs as (topic, partition, offset, timestamp, value) records.

Logs exported to files are read with the record schema; a live Kafka topic is
read with Spark's Kafka source, whose rows have the same columns.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from eventkit.schemas import TOPIC_RECORDS

_COLUMNS = [f.name for f in TOPIC_RECORDS.fields]


def read_topic_log(spark: SparkSession, path: str) -> DataFrame:
    """An exported topic log (Parquet), read with the record schema."""
    return spark.read.schema(TOPIC_RECORDS).parquet(path)


def stream_topic_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder that receives exported log files, read as a stream."""
    reader = spark.readStream.schema(TOPIC_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_starting_offsets(topic: str, offsets: Mapping[int, int], partitions: int) -> str:
    """The ``startingOffsets`` option for reading ``topic`` from given offsets. All of
    its partitions must be named there: those not in ``offsets`` start at their
    earliest record."""
    earliest = -2
    return json.dumps({topic: {str(p): int(offsets.get(p, earliest)) for p in range(partitions)}})


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: Mapping[int, int] | None = None,
    partitions: int | None = None,
    streaming: bool = True,
) -> DataFrame:
    """A Kafka topic through Spark's Kafka source (the connector must be on the
    classpath), projected to the record columns. It is read from the earliest record
    unless ``starting_offsets`` are given, which need the topic's number of
    ``partitions``."""
    reader = (spark.readStream if streaming else spark.read).format("kafka")
    reader = reader.option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic)
    if starting_offsets and partitions is None:
        raise ValueError("starting offsets need the topic's number of partitions")
    start = kafka_starting_offsets(topic, starting_offsets, partitions) if starting_offsets else "earliest"
    reader = reader.option("startingOffsets", start)
    return reader.load().select(*_COLUMNS)
