"""Each row's neighbour in the time order of its key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventkit.functions import times


def with_neighbour(
    rows: DataFrame, key: str, order: Sequence[str], columns: Sequence[str], bucket_micros: int, out: str, previous: bool = False
) -> DataFrame:
    """``rows`` with ``out``: the columns ``order`` and ``columns`` of the key's next row
    (or ``previous`` one) as a struct, null where there is none.

    ``order`` begins with a timestamp and tells the rows of a key apart. Rows are
    shuffled on the key and a time bucket, so a key with a large share of all rows is
    spread over its buckets. A copy of each bucket's first (or last) row is added to the
    nearest bucket before (or after) it, so no row has to look outside its own bucket.
    """
    taken = F.struct(*order, *columns)
    cut = rows.withColumn("_b", times.bucket_index(order[0], bucket_micros)).withColumn("_own", F.lit(True))
    edge = (F.max_by if previous else F.min_by)(taken, F.struct(*order))
    buckets = Window.partitionBy(key).orderBy("_b")
    target = F.lead("_b").over(buckets) if previous else F.lag("_b").over(buckets)
    copies = (
        cut.groupBy(key, "_b")
        .agg(edge.alias("_edge"))
        .select(key, target.alias("_b"), "_edge.*", F.lit(False).alias("_own"))
        .where(F.col("_b").isNotNull())
    )
    in_bucket = Window.partitionBy(key, "_b").orderBy(*order)
    neighbour = F.lag(taken) if previous else F.lead(taken)
    return (
        cut.unionByName(copies, allowMissingColumns=True)
        .withColumn(out, neighbour.over(in_bucket))
        .where("_own")
        .drop("_b", "_own")
    )
