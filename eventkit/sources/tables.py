"""Reading the input tables with their declared schemas, and writing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventkit.schemas import RIDE_EVENTS, TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Where table ``name`` lies under ``base_dir``: ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the input tables, read with its declared schema (never inferred)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_rides(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Ride events from Parquet, or from CSV files (gzip is read transparently;
    a gzip file is one task, so a large feed should come as many files). Times that
    name no zone are UTC."""
    reader = spark.read.schema(RIDE_EVENTS)
    if fmt == "csv":
        return reader.option("header", "false").option("mode", "PERMISSIVE").option("timeZone", "UTC").csv(path)
    return reader.format(fmt).load(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
