"""Shape selection, surfaces, labels and the single-event pattern match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkit.functions import shapes as sf


def filter_shapes(shapes: DataFrame, kind: str = "Square", color: str = "BLUE") -> DataFrame:
    """Shapes of the given kind and colour, compared exactly; null never matches."""
    return shapes.where((F.col("kind") == kind) & (F.col("color") == color))


def with_surface(shapes: DataFrame) -> DataFrame:
    return shapes.withColumn("surface", sf.surface())


def shape_surfaces(shapes: DataFrame) -> DataFrame:
    return with_surface(shapes).select("seq", "kind", "color", "surface")


def shape_labels(shapes: DataFrame) -> DataFrame:
    """``COLOR Kind (surface)`` for every shape with a known surface."""
    measured = with_surface(shapes).where(F.col("surface").isNotNull())
    return measured.select("seq", sf.shape_label(F.col("surface")).alias("label"))


def match_events(shapes: DataFrame, kind: str = "Square", color: str = "BLUE") -> DataFrame:
    """One line per matching shape, printed as a one-event match:
    ``>> [BLUE Square (25.0)] <<``. Stateless, so it runs on a stream too."""
    matched = with_surface(filter_shapes(shapes, kind, color)).where(F.col("surface").isNotNull())
    line = F.concat(F.lit(">> ["), sf.shape_label(F.col("surface")), F.lit("] <<"))
    return matched.select("seq", line.alias("line"))


def shape_summary(shapes: DataFrame) -> DataFrame:
    """Shapes, total and largest surface per kind and colour."""
    return (
        with_surface(shapes)
        .groupBy("kind", "color")
        .agg(
            F.count(F.lit(1)).alias("n_shapes"),
            F.sum("surface").alias("total_surface"),
            F.max("surface").alias("max_surface"),
        )
    )
