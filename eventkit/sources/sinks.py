"""Printing results: every row as one line of text, written as text files by the
executors, so that no result passes through the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def row_line(df: DataFrame) -> Column:
    """A row as ``(v1,v2,...)``, each value as Spark casts it to text, nulls as 'null'."""
    values = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
    return F.concat(F.lit("("), F.concat_ws(",", *values), F.lit(")")).alias("line")


def to_lines(df: DataFrame) -> DataFrame:
    """One text line per row, on a batch or a stream."""
    return df.select(row_line(df))


def write_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write every row of a batch result as a line of text under ``path``."""
    to_lines(df).write.mode(mode).text(path)


def stream_ride_lines(rides: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Print every row of a ride stream as a line of compressed CSV, the form rides are
    supplied in: :func:`eventkit.sources.tables.read_rides` gives the rows back."""
    writer = (
        rides.writeStream.format("csv")
        .option("compression", "gzip")
        .option("timeZone", "UTC")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def stream_lines(df: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Write every row of a stream as a line of text under ``path``, checkpointing
    the position so a restart resumes."""
    writer = to_lines(df).writeStream.format("text").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
