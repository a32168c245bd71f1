"""User activity jobs over ``<base_dir>/events.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.operators import patterns
from eventkit.sources.tables import read_table


def click_purchase_status(
    spark: SparkSession,
    base_dir: str,
    first: Column | None = None,
    second: Column | None = None,
    timeout_micros: int = patterns.TIMEOUT_MICROS,
) -> DataFrame:
    """For every click, whether the user's next step was a purchase within two hours.
    ``first`` and ``second`` are conditions on ``event_type``."""
    first = F.col("event_type") == "click" if first is None else first
    second = F.col("event_type") == "purchase" if second is None else second
    steps = read_table(spark, base_dir, "events").where("user_id is not null and ts is not null and event_type is not null")
    found = patterns.follow_ups(steps, first, second, "user_id", "ts", ["event_type"], timeout_micros)
    return found.select("user_id", F.col("ts").alias("click_time"), "status", "next_time")
