"""Shape jobs over ``<base_dir>/shapes.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventkit.operators import shapes
from eventkit.sources.tables import read_table


def _shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shapes")


def blue_squares(spark: SparkSession, base_dir: str) -> DataFrame:
    return shapes.filter_shapes(_shapes(spark, base_dir))


def shape_surfaces(spark: SparkSession, base_dir: str) -> DataFrame:
    return shapes.shape_surfaces(_shapes(spark, base_dir))


def shape_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return shapes.shape_labels(_shapes(spark, base_dir))


def shape_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return shapes.shape_summary(_shapes(spark, base_dir))


def shape_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per blue square (the batch form of the stream job)."""
    return shapes.match_events(_shapes(spark, base_dir))
