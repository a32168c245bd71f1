"""What keyed streams remember: the store that Spark keeps it in, and tables of rows as
single values of it."""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import feather
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.session import apply_settings, shuffle_partitions

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PARTITIONS = "spark.sql.shuffle.partitions"
# A stream's state has a partition for each core of the cluster, but no fewer than these.
LEAST_PARTITIONS = 8
# Keys are dealt to so many groups, each with one state, and a group's keys are worked out
# together. A batch reads the state of the groups that it touches: long histories want more.
GROUPS = 256
# So many bytes of rows are held at a time to be dealt to their groups.
PACKED_BYTES = 32 * 1024 * 1024


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams that start in here keep their state on local disks, in a store that can hold
    maps and timers; a query keeps the settings that it started with.

    Every partition of the state is saved in every batch, however little has changed, and
    its task reports to the driver on all partitions. So their number follows the cores, not the
    data, unless the session asks for fewer."""
    most = max(spark.sparkContext.defaultParallelism, LEAST_PARTITIONS)
    settings = {STATE_STORE: ROCKSDB, PARTITIONS: str(min(shuffle_partitions(spark), most))}
    before = {name: spark.conf.get(name) for name in settings}
    apply_settings(spark, settings)
    try:
        yield
    finally:
        apply_settings(spark, before)


def group_of(*key: Column | str, groups: int = GROUPS) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(groups))


def packed(rows: pd.DataFrame) -> tuple[bytes]:
    """Rows as a value of a state with the schema ``rows binary``."""
    out = io.BytesIO()
    rows.reset_index(drop=True).to_feather(out)
    return (out.getvalue(),)


def unpacked(value: tuple) -> pd.DataFrame:
    return pd.read_feather(io.BytesIO(value[0]))


def _pack(rows: pa.Table) -> pa.RecordBatch:
    rows = rows.sort_by("group")
    groups = rows["group"].to_numpy()
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    values = []
    for start, end in zip(starts, np.append(starts[1:], len(groups))):
        out = io.BytesIO()
        feather.write_feather(rows.slice(start, end - start).drop_columns("group"), out)
        values.append(out.getvalue())
    return pa.record_batch([pa.array(groups[starts]), pa.array(values, pa.binary())], ["group", "rows"])


def packed_by_group(rows: DataFrame) -> DataFrame:
    """The rows of a stream by ``group``, many in one value that :func:`unpacked` reads. A
    stateful processor is handed its rows one by one, which takes longer than its work."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.nbytes for b in held) >= PACKED_BYTES:
                yield _pack(pa.Table.from_batches(held))
                held = []
        if held:
            yield _pack(pa.Table.from_batches(held))

    return rows.mapInArrow(pack, "group bigint, rows binary")
