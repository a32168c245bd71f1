"""Tables written one folder per micro-batch: ``<root>/<name>/batch_id=<n>``.

A batch's folders are overwritten when the batch is retried, and a batch counts
as committed once its progress row is written, so readers only ever combine
committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PROGRESS = "_progress"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def completed_batches(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids whose folder under ``folder`` holds a completed write."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


class BatchTables:
    """Per-batch tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, batch_id: int | str | None = None) -> str:
        base = f"{self.root}/{name}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name, batch_id))

    def read_batch(self, name: str, batch_id: int, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name, batch_id))

    def read_all(self, name: str, schema: StructType | str, before: int | None = None) -> DataFrame:
        """Rows of every committed batch of table ``name``, or of those ``before`` one."""
        written = set(completed_batches(self.spark, self.path(name)))
        done = [b for b in self.committed() if b in written and (before is None or b < before)]
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.path(name, b) for b in done])

    def committed(self) -> list[int]:
        return completed_batches(self.spark, self.path(PROGRESS))

    def last_committed_before(self, batch_id: int) -> int | None:
        # Batches are numbered without gaps, so the list is only read after a lost one.
        if path_exists(self.spark, f"{self.path(PROGRESS, batch_id - 1)}/_SUCCESS"):
            return batch_id - 1
        earlier = [b for b in self.committed() if b < batch_id]
        return earlier[-1] if earlier else None

    def progress(self, batch_id: int | None) -> dict:
        """The cumulative progress values recorded by a committed batch."""
        if batch_id is None:
            return {}
        row = self.spark.read.parquet(self.path(PROGRESS, batch_id)).first()
        return row.asDict() if row else {}

    def commit(self, batch_id: int, **values) -> None:
        """Record a batch as done, with its cumulative progress values."""
        cols = [F.lit(v).alias(k) for k, v in values.items()] or [F.lit(0).alias("done")]
        self.spark.range(1).select(*cols).coalesce(1).write.mode("overwrite").parquet(self.path(PROGRESS, batch_id))
