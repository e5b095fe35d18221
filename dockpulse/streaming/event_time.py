"""Run-outs per station in sliding event-time windows, closed by a watermark.

Windows ``[s, s + length)`` start at every multiple of ``slide`` from
1970-01-01 00:00 on the readings' own (zone-less) clock.  The watermark after
batch b is the latest run-out time seen in batches 0..b minus ``delay``; a
row counts in a window only if the window ends after the watermark of the
previous batch, and a window is emitted once the watermark reaches its end.
This is Spark's own windowed aggregation in append mode; its state holds only
windows that are still open.

Spark keeps rows that miss every window to itself, so a second handler keeps
the same watermark per batch and logs those late run-outs.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockpulse.functions.readings import is_runout, keep_not_null, utc_to_local, with_reading_time
from dockpulse.streaming.batch_tables import BatchTable

# With a single stateful operator, Spark then drops a row from a window that
# ends at or before the watermark set by the previous batch, the rule above.
# (Allowing chained stateful operators makes Spark compare late rows with the
# watermark of the batch before that, which counts some rows that are late.)
SINGLE_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

WINDOWS = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("station", T.StringType()),
        T.StructField("runouts", T.LongType()),
    ]
)

LATE = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("ts_text", T.StringType()),
        T.StructField("file_name", T.StringType()),
    ]
)

WATERMARK = T.StructType([T.StructField("latest_micros", T.LongType())])

_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def interval_micros(text: str) -> int:
    """Microseconds in an interval written like '2 days' or '30 minutes'."""
    amount, unit = text.split()
    return int(amount) * _MICROS[unit.lower().rstrip("s")]


def timed_runouts(stream: DataFrame) -> DataFrame:
    """Run-outs with a parseable time as ``event_time`` (TIMESTAMP on the UTC clock)."""
    selected = stream.where(is_runout()).select("station", "ts_text", "file_name")
    return keep_not_null(with_reading_time(selected, "ts_text", "event_time", utc=True), "event_time")


def windowed_runouts(
    stream: DataFrame, length: str = "2 days", slide: str = "1 day", delay: str = "0 seconds"
) -> DataFrame:
    """Streaming frame of closed windows: ``window_start, window_end, station, runouts``."""
    counted = (
        timed_runouts(stream)
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", length, slide).alias("w"), "station")
        .agg(F.count(F.lit(1)).alias("runouts"))
    )
    return counted.select(
        utc_to_local(F.col("w.start")).alias("window_start"),
        utc_to_local(F.col("w.end")).alias("window_end"),
        "station",
        "runouts",
    )


class WindowSink:
    """``foreachBatch`` handler keeping each batch's closed windows in a batch table.

    A batch replayed after a crash runs again and replaces its own output.
    """

    def __init__(self, output_dir: str):
        self.output_dir = output_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        BatchTable(batch.sparkSession, self.output_dir, WINDOWS).write(batch, batch_id, again=True)


def closed_windows(spark: SparkSession, output_dir: str) -> DataFrame:
    """All emitted windows, ordered by start, run-outs descending and station."""
    return (
        BatchTable(spark, output_dir, WINDOWS)
        .read()
        .select("window_start", "window_end", "station", "runouts")
        .orderBy("window_start", F.col("runouts").desc(), "station")
    )


class LateRunoutLog:
    """``foreachBatch`` handler logging run-outs that miss every open window.

    A run-out of batch b is late when even the latest window holding its time
    ends at or before the watermark after batch b-1.  The watermark's source
    (latest run-out time so far) is stored per batch, one row each.
    """

    def __init__(
        self, state_dir: str, output_dir: str,
        length: str = "2 days", slide: str = "1 day", delay: str = "0 seconds",
    ):
        self.state_dir = state_dir
        self.output_dir = output_dir
        self.length = interval_micros(length)
        self.slide = interval_micros(slide)
        self.delay = interval_micros(delay)
        if self.length < self.slide:
            raise ValueError("window length must be at least the slide")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest_t = BatchTable(spark, f"{self.state_dir}/latest", WATERMARK)
        late_t = BatchTable(spark, self.output_dir, LATE)
        runouts = timed_runouts(batch).withColumn("micros", F.unix_micros("event_time"))
        # the batch's run-outs are read twice (latest time, late rows)
        runouts.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._log(spark, runouts, batch_id, latest_t, late_t)
        finally:
            runouts.unpersist()

    def _log(
        self, spark: SparkSession, runouts: DataFrame, batch_id: int,
        latest_t: BatchTable, late_t: BatchTable,
    ) -> None:
        previous = latest_t.batch(batch_id - 1).first() if batch_id > 0 else None
        previous_latest = previous[0] if previous is not None else None
        batch_latest = runouts.agg(F.max("micros")).first()[0]
        candidates = [v for v in (previous_latest, batch_latest) if v is not None]
        latest = max(candidates) if candidates else None
        # a row of an Arrow table needs no Python worker and comes as one partition
        latest_t.write(spark.createDataFrame(pa.table({"latest_micros": pa.array([latest], pa.int64())})), batch_id)

        if previous_latest is None:
            # no watermark yet (first batch, or no run-out so far): nothing is late
            late = runouts.where(F.lit(False))
        else:
            watermark = previous_latest - self.delay
            last_window_end = (
                F.col("micros") - F.pmod(F.col("micros"), F.lit(self.slide)) + F.lit(self.length)
            )
            late = runouts.where(last_window_end <= F.lit(watermark))
        late_t.write(late.select("station", "ts_text", "file_name"), batch_id)


def late_runouts(spark: SparkSession, output_dir: str) -> DataFrame:
    """All logged late run-outs with their batch id."""
    return BatchTable(spark, output_dir, LATE).read().select(
        "batch_id", "station", "ts_text", "file_name"
    )
