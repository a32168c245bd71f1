"""Order-dependent scans that stay distributed.

A running count or running maximum over a total order is inherently sequential.
These helpers split the order into slots of time, compute one small summary row per
slot, carry the summaries forward, and finish each slot locally, so no task ever holds
more than a few slots. Orders that don't begin with a time or number are cut into
ranges of about equal size instead, which takes a sample and a checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from eventkit.functions import times
from eventkit.session import checkpoint_dir, shuffle_partitions

# Slots that one task carries forward.
SLOTS_PER_BLOCK = 1024

_RANGE = "_range"
_POS = "_pos"


def _ranged(df: DataFrame, order_cols: Sequence[str], partitions: int | None, with_pos: bool) -> DataFrame:
    """Range-partition ``df`` on the order and tag each row with its range id
    (and its position inside the range). The result is checkpointed so every
    later use sees the same ranges, also after the loss of an executor."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or shuffle_partitions(spark)
    # Range partitioning first samples its input, then shuffles it: cache the
    # input so it is computed once for both (a lost block is recomputed). A
    # cache the caller made is used and left in place.
    own_cache = not df.storageLevel.useMemory and not df.storageLevel.useDisk
    cached = df.persist(StorageLevel.MEMORY_AND_DISK) if own_cache else df
    ranged = cached.repartitionByRange(n, *order_cols).withColumn(_RANGE, F.spark_partition_id())
    if with_pos:
        ranged = ranged.sortWithinPartitions(*order_cols).withColumn(
            _POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_RANGE).cast("long"), 33)
        )
    ranged = ranged.checkpoint(eager=True)
    if own_cache:
        cached.unpersist()
    return ranged


def number_rows(df: DataFrame, order_cols: Sequence[str], out: str = "count", partitions: int | None = None) -> DataFrame:
    """Number the rows 1, 2, 3, ... in the given total order, without gaps.

    The order must be a total order over the rows (for example a unique key), so
    the numbering is deterministic.
    """
    ranged = _ranged(df, order_cols, partitions, with_pos=True)
    sizes = ranged.groupBy(_RANGE).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: a proven bound of `partitions` rows.
    offsets = sizes.select(_RANGE, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return ranged.join(F.broadcast(offsets), _RANGE).select(
        *df.columns, (F.col("_before") + F.col(_POS) + 1).alias(out)
    )


def _slot(df: DataFrame, order_col: str, width: int) -> Column:
    """The slot of ``width`` that an order value lies in; a time counts in microseconds."""
    at = times.micros(order_col) if isinstance(df.schema[order_col].dataType, TimestampType) else F.col(order_col)
    return F.floor(at / F.lit(width))


def _carried(slots: DataFrame, total: Callable[[str], Column], both: Callable[[Column, Column], Column]) -> DataFrame:
    """For each ``_slot``, the total of ``_v`` over all earlier ones as ``_before``. Blocks
    of slots are carried forward first, then the slots of each block. Both steps read the
    same shuffled slots, so the rows behind these are worked through once."""
    earlier = (Window.unboundedPreceding, -1)
    blocked = slots.withColumn("_block", F.floor(F.col("_slot") / SLOTS_PER_BLOCK)).where("_slot is not null and _block is not null").repartition("_block")
    up_to = total("_v").over(Window.partitionBy("_block").orderBy("_slot").rowsBetween(Window.unboundedPreceding, 0))
    blocks = blocked.withColumn("_v", up_to).groupBy("_block").agg(F.max_by("_v", "_slot").alias("_v"))
    far = blocks.select("_block", total("_v").over(Window.orderBy("_block").rowsBetween(*earlier)).alias("_far"))
    near = total("_v").over(Window.partitionBy("_block").orderBy("_slot").rowsBetween(*earlier))
    return blocked.withColumn("_near", near).join(far, "_block").select("_slot", both(F.col("_far"), F.col("_near")).alias("_before"))


def _plus(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def number_in_slots(df: DataFrame, order_cols: Sequence[str], width: int = times.MICROS_PER_MINUTE, out: str = "count", copies: bool = True) -> DataFrame:
    """The distinct rows of ``df``, numbered 1, 2, 3, ... in the given order. The first
    order column is a time or a number and never null; rows equal in all order columns
    are copies of one row. A task numbers the rows of one slot of ``width``. Without
    ``copies``, a slot's rows are counted before the shuffle, which then happens once."""
    inside = Window.partitionBy("_slot").orderBy(*order_cols)
    if not copies:
        slotted = df.withColumn("_slot", _slot(df, order_cols[0], width))
        before = _carried(slotted.groupBy("_slot").agg(F.count(F.lit(1)).alias("_v")), F.sum, _plus)
        ranked = slotted.withColumn("_rank", F.row_number().over(inside))
        return ranked.join(before, "_slot").select(*df.columns, (F.col("_before") + F.col("_rank")).alias(out))
    row = F.struct(*order_cols)
    ranked = df.withColumn("_slot", _slot(df, order_cols[0], width)).withColumn("_rank", F.dense_rank().over(inside)).withColumn("_last", F.lag(row).over(inside))
    before = _carried(ranked.groupBy("_slot").agg(F.max("_rank").cast("long").alias("_v")), F.sum, _plus)
    once = ranked.where(~F.col("_last").eqNullSafe(row))
    return once.join(before, "_slot").select(*df.columns, (F.col("_before") + F.col("_rank")).alias(out))


def with_prior_max(df: DataFrame, order_col: str, value_col: str, width: int = times.MICROS_PER_MINUTE, out: str = "prior_max") -> DataFrame:
    """``df`` with the greatest ``value_col`` among the rows whose ``order_col`` is strictly
    smaller (null when there is none, or no order value)."""
    slotted = df.withColumn("_slot", _slot(df, order_col, width))
    at = times.micros(order_col) if isinstance(df.schema[order_col].dataType, TimestampType) else F.col(order_col).cast("long")
    inside = Window.partitionBy("_slot").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    before = _carried(slotted.where("_slot is not null").groupBy("_slot").agg(F.max(value_col).alias("_v")), F.max, F.greatest)
    own = F.when(F.col("_slot").isNotNull(), F.max(value_col).over(inside))
    return slotted.withColumn("_own", own).join(before, "_slot", "left").select(*df.columns, F.greatest("_before", "_own").alias(out))


def running_total(df: DataFrame, order_col: str, value_col: str, width: int = times.MICROS_PER_DAY, out: str = "running_total") -> DataFrame:
    """For every row, the sum of ``value_col`` over the rows whose ``order_col`` is
    at most its own. ``order_col`` must be unique (for example a group key)."""
    slotted = df.withColumn("_slot", _slot(df, order_col, width))
    before = _carried(slotted.groupBy("_slot").agg(F.sum(value_col).alias("_v")), F.sum, _plus)
    inside = Window.partitionBy("_slot").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return slotted.withColumn("_own", F.sum(value_col).over(inside)).join(before, "_slot").select(*df.columns, (F.col("_before") + F.col("_own")).alias(out))
