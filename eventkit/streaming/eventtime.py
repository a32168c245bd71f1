"""Event-time streams with a per-event watermark.

Each event sees the watermark W = (greatest event time among earlier-arriving events)
- allowed disorder. An event is late for a window or a timeout that W has already
passed. Spark's own watermark only moves between micro-batches, so it would admit events
that arrive in the same batch as the events that make them late. So these jobs have two
steps: the first works out W for every event and writes what isn't late to a table; the
second reads that table as a stream and keeps its state in Spark's state store.

Batches must arrive in arrival-time order with equal arrival times in one
batch, as a file replay cut on arrival time or a log delivers them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventkit.functions import geo, times
from eventkit.operators import rides, windows
from eventkit.schemas import RIDE_EVENTS
from eventkit.streaming.batches import BatchTables

DISORDER_MICROS = 60 * times.MICROS_PER_SECOND
COUNTS = "batch bigint, cell_id int, is_start boolean, window_end timestamp, cnt bigint"


class EventTimeJob:
    """The first step: writes a table of each batch and carries on the greatest event
    time. A batch that is written again may reach the second step twice, which must
    not count its rows again."""

    table: str

    def __init__(self, spark: SparkSession, root: str, disorder_micros: int = DISORDER_MICROS):
        self.tables = BatchTables(spark, root)
        self.disorder = disorder_micros

    def _write(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows to write, from events with ``_wm_us``, the watermark each one sees."""
        raise NotImplementedError

    def _usable(self, batch: DataFrame) -> DataFrame:
        raise NotImplementedError

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        usable = self._usable(batch).persist()
        before = self.tables.progress(self.tables.last_committed_before(batch_id)).get("max_event_us")
        carried = F.lit(before).cast("long")
        marked = windows.with_watermark_before(usable).withColumn("_wm_us", F.greatest("_prior_us", carried) - F.lit(self.disorder))
        self.tables.write(self.table, batch_id, self._write(marked, batch_id))
        latest = usable.agg(F.max(times.micros("event_time"))).first()[0]
        self.tables.commit(batch_id, max_event_us=max((t for t in (before, latest) if t is not None), default=None))
        usable.unpersist()

    def _close(self, schema: str, values: dict[str, Column], wait_micros: int, time: str) -> None:
        """Adds a row that is later than all others by more than ``wait_micros``."""
        committed = self.tables.committed()
        latest = self.tables.progress(committed[-1]).get("max_event_us") if committed else None
        if latest is None:
            return
        end = F.timestamp_micros(F.lit(latest + wait_micros + 60 * times.MICROS_PER_MINUTE + 2 * self.disorder))
        empty = self.tables.spark.createDataFrame([], schema)
        row = [(values | {time: end}).get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in empty.schema]
        self.tables.write(self.table, committed[-1] + 1, self.tables.spark.range(1).select(*row))


class OnTimeEvents(EventTimeJob):
    """Ride events that aren't late: their time isn't before the watermark they see. The
    streams that read them need no more tolerance than ``DISORDER``, and repeated events
    mustn't matter to them."""

    table = "events"
    DISORDER = "61 seconds"

    def _usable(self, batch: DataFrame) -> DataFrame:
        return batch.where("is_start is not null and event_time is not null")

    def _write(self, marked: DataFrame, batch_id: int) -> DataFrame:
        on_time = F.col("_wm_us").isNull() | (times.micros("event_time") >= F.col("_wm_us"))
        return marked.where(on_time).select(*RIDE_EVENTS.fieldNames())

    def stream(self) -> DataFrame:
        return self.tables.spark.readStream.schema(RIDE_EVENTS).parquet(self.tables.path(self.table, "*"))

    def close_input(self, timeout_micros: int) -> None:
        """End of input passes every deadline: adds an event of no kind after them."""
        self._close(RIDE_EVENTS, {"ride_id": F.lit(0), "taxi_id": F.lit(0)}, timeout_micros, "event_time")


class PopularPlacesStream(EventTimeJob):
    """Counts each batch's events in those of their windows that are open at the event's
    watermark. :meth:`popular` adds the counts up and gives each window once, when it
    closes, if its count is above the threshold."""

    table = "counts"

    def __init__(self, spark: SparkSession, root: str, threshold: int = windows.THRESHOLD, grid: geo.Grid = geo.NYC):
        super().__init__(spark, root)
        self.threshold, self.grid = threshold, grid

    def _usable(self, batch: DataFrame) -> DataFrame:
        return rides.usable_events(batch, self.grid)

    def _write(self, marked: DataFrame, batch_id: int) -> DataFrame:
        us = times.micros("event_time")
        first_end = us - F.pmod(us, F.lit(windows.SLIDE_MICROS)) + F.lit(windows.SLIDE_MICROS)
        ends = F.array(*[first_end + F.lit(i * windows.SLIDE_MICROS) for i in range(windows.WINDOW_MICROS // windows.SLIDE_MICROS)])
        return (
            rides.with_cell(marked, self.grid)
            .select("cell_id", "is_start", "_wm_us", F.explode(ends).alias("_end"))
            .where(F.col("_wm_us").isNull() | (F.col("_end") > F.col("_wm_us")))
            .groupBy("cell_id", "is_start", "_end")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.lit(batch_id).cast("long").alias("batch"), "cell_id", "is_start", F.timestamp_micros("_end").alias("window_end"), "cnt")
        )

    def popular(self) -> DataFrame:
        # A window ends up to its length after its events, which may be late besides.
        wait = f"{(windows.WINDOW_MICROS + self.disorder) // times.MICROS_PER_SECOND} seconds"
        counts = self.tables.spark.readStream.schema(COUNTS).parquet(self.tables.path(self.table, "*")).withWatermark("window_end", wait)
        group = ["cell_id", "is_start", "window_end"]
        total = counts.dropDuplicatesWithinWatermark(["batch", *group]).groupBy(*group).agg(F.sum("cnt").alias("cnt"))
        return total.where(F.col("cnt") > self.threshold).select(
            geo.cell_lon("cell_id", self.grid).alias("lon"),
            geo.cell_lat("cell_id", self.grid).alias("lat"),
            F.unix_millis("window_end").alias("window_end_ms"),
            "is_start",
            "cnt",
        )

    def close_input(self) -> None:
        """End of input closes every window: adds an empty one after them."""
        self._close(COUNTS, {"batch": F.lit(-1), "cnt": F.lit(0)}, windows.WINDOW_MICROS, "window_end")


def start(df: DataFrame, job: EventTimeJob, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the first step on every micro-batch of ``df`` with the given checkpoint."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(job)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
