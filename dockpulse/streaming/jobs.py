"""Streaming jobs over a landing folder.

Each job starts one query per output with its own checkpoint under
``work_dir``.  With the default drain trigger the job processes every file
that has landed, one per batch, and returns; with ``trigger=WATCH_TRIGGER``
it keeps watching and returns the running queries.  ``files_per_batch`` is for
feeds whose deliveries come as several files each.  Restarting a job on the
same ``work_dir`` resumes from its checkpoints; checkpoints are never deleted.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dockpulse.functions.readings import is_runout, weekday_hour_slot
from dockpulse.plans.stations import timed_runouts as timed_station_runouts
from dockpulse.sources.lines import readings_from_lines
from dockpulse.sources.tables import PAGE_VIEWS, READING_LINES, STATION_READINGS, VIEW_LINES
from dockpulse.streaming import event_clock, event_time, per_batch
from dockpulse.streaming.source import DRAIN_TRIGGER, drain, file_stream, start_batches, text_line_stream
from dockpulse.streaming.windows import BatchCountWindows, running_ranking, window_ranking


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply ``settings`` to the session while a query starts, then restore them.

    A streaming query copies the session's settings when it starts, so they
    apply to that query only.
    """
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@dataclass
class StreamRun:
    """Queries of one job run and where its outputs are kept."""

    work_dir: str
    queries: list[StreamingQuery] = field(default_factory=list)
    handler: object | None = None

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def _run(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger: dict | None,
    text: bool = False,
    files_per_batch: int = 1,
) -> StreamingQuery:
    trig = trigger or DRAIN_TRIGGER
    if text:
        stream = text_line_stream(spark, landing_dir, files_per_batch)
    else:
        stream = file_stream(spark, landing_dir, schema, files_per_batch=files_per_batch)
    query = start_batches(stream, handler, checkpoint_dir, trig)
    if trig == DRAIN_TRIGGER:
        drain(query)
    return query


def station_runouts(batch: DataFrame) -> DataFrame:
    """Run-out rows of a batch of station readings, keyed by station."""
    return batch.where(is_runout()).select("station")


def line_runouts(batch: DataFrame) -> DataFrame:
    """Run-out rows of a batch of raw reading lines (malformed lines dropped)."""
    return station_runouts(readings_from_lines(batch, "drop").rows)


def runout_rankings(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    window: int | None = 2,
    slide: int = 1,
    raw_lines: bool = False,
    show: int | None = None,
    trigger: dict | None = None,
    text: bool = False,
    files_per_batch: int = 1,
) -> StreamRun:
    """Per batch: all-time run-outs per station and, every ``slide`` batches, the last ``window``.

    ``raw_lines`` reads landed raw lines ``(file_name, line_no, line)`` instead
    of parsed reading rows; ``text`` reads text files of such lines.
    """
    handler = BatchCountWindows(
        f"{work_dir}/state", line_runouts if raw_lines or text else station_runouts, "station",
        window, slide, show,
    )
    schema = READING_LINES if raw_lines else STATION_READINGS
    query = _run(spark, landing_dir, schema, handler, f"{work_dir}/checkpoint", trigger, text, files_per_batch)
    return StreamRun(work_dir, [query], handler)


def running_profile(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    station: str,
    trigger: dict | None = None,
    files_per_batch: int = 1,
) -> StreamRun:
    """Per batch: one station's weekday-and-hour run-out counts so far."""

    def slots(batch: DataFrame) -> DataFrame:
        return timed_station_runouts(batch, station, "drop").select(
            weekday_hour_slot("ts").alias("slot")
        )

    handler = BatchCountWindows(f"{work_dir}/state", slots, "slot")
    query = _run(spark, landing_dir, STATION_READINGS, handler, f"{work_dir}/checkpoint", trigger, files_per_batch=files_per_batch)
    return StreamRun(work_dir, [query], handler)


def event_time_rankings(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    length: str = "2 days",
    slide: str = "1 day",
    delay: str = "0 seconds",
    trigger: dict | None = None,
    files_per_batch: int = 1,
) -> StreamRun:
    """Closed event-time windows per station, plus the log of late run-outs."""
    trig = trigger or DRAIN_TRIGGER
    readings = file_stream(spark, landing_dir, STATION_READINGS, files_per_batch=files_per_batch)
    writer = (
        event_time.windowed_runouts(readings, length, slide, delay)
        .writeStream.outputMode("append")
        .foreachBatch(event_time.WindowSink(f"{work_dir}/windows"))
        .option("checkpointLocation", f"{work_dir}/checkpoint-windows")
        .trigger(**trig)
    )
    # every partition of the state costs time in every batch, and counts by window and station are few
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    with session_conf(spark, event_time.SINGLE_WATERMARK_CONF | {"spark.sql.shuffle.partitions": str(partitions)}):
        windows = writer.start()
    late = start_batches(
        file_stream(spark, landing_dir, STATION_READINGS, files_per_batch=files_per_batch),
        event_time.LateRunoutLog(f"{work_dir}/late-state", f"{work_dir}/late", length, slide, delay),
        f"{work_dir}/checkpoint-late",
        trig,
    )
    if trig == DRAIN_TRIGGER:
        # the two queries are independent; let them run side by side
        drain(windows)
        drain(late)
    return StreamRun(work_dir, [windows, late])


def top_page_per_batch(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    raw_lines: bool = False,
    show: int | None = None,
    trigger: dict | None = None,
    text: bool = False,
    files_per_batch: int = 1,
) -> StreamRun:
    """Per batch alone: each project and language's top page.

    ``raw_lines`` and ``text`` are those of ``runout_rankings``.
    """
    handler = per_batch.TopPagePerBatch(
        f"{work_dir}/top", per_batch.view_records_from_lines if raw_lines or text else None, show
    )
    schema = VIEW_LINES if raw_lines else PAGE_VIEWS
    query = _run(spark, landing_dir, schema, handler, f"{work_dir}/checkpoint", trigger, text, files_per_batch)
    return StreamRun(work_dir, [query], handler)


def page_records_per_batch(
    spark: SparkSession, landing_dir: str, work_dir: str, trigger: dict | None = None
) -> StreamRun:
    """Per batch of page-view text files: records that beat all earlier views of their group."""
    handler = per_batch.PageRecords(f"{work_dir}/records")
    query = _run(spark, landing_dir, VIEW_LINES, handler, f"{work_dir}/checkpoint", trigger, text=True)
    return StreamRun(work_dir, [query], handler)


def top_page_windows(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    window: int = 2,
    show: int | None = None,
    trigger: dict | None = None,
    files_per_batch: int = 1,
) -> StreamRun:
    """Per batch: each project and language's most-viewed record of the last ``window`` batches."""
    handler = per_batch.TopPageWindow(f"{work_dir}/top", window, show)
    query = _run(spark, landing_dir, PAGE_VIEWS, handler, f"{work_dir}/checkpoint", trigger, files_per_batch=files_per_batch)
    return StreamRun(work_dir, [query], handler)


def runout_episodes(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    gap: int = 5,
    delay: str = "2 days",
    trigger: dict | None = None,
    files_per_batch: int = 1,
) -> StreamRun:
    """Each station's run-out episodes, reported once they are over."""
    handler = event_clock.RunoutEpisodes(f"{work_dir}/state", gap, delay)
    query = _run(spark, landing_dir, STATION_READINGS, handler, f"{work_dir}/checkpoint", trigger, files_per_batch=files_per_batch)
    return StreamRun(work_dir, [query], handler)


def unique_readings(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    delay: str = "2 days",
    trigger: dict | None = None,
    files_per_batch: int = 1,
) -> StreamRun:
    """Pass each reading on once; late and untimed ones are set aside."""
    handler = event_clock.UniqueReadings(f"{work_dir}/readings", delay)
    query = _run(spark, landing_dir, STATION_READINGS, handler, f"{work_dir}/checkpoint", trigger, files_per_batch=files_per_batch)
    return StreamRun(work_dir, [query], handler)


def load_readings(
    spark: SparkSession, landing_dir: str, work_dir: str, trigger: dict | None = None, files_per_batch: int = 1
) -> StreamRun:
    """Append each batch's valid raw reading lines to ``{work_dir}/readings``; quarantine the rest."""
    handler = per_batch.ReadingLoader(f"{work_dir}/readings", f"{work_dir}/quarantine")
    query = _run(spark, landing_dir, READING_LINES, handler, f"{work_dir}/checkpoint", trigger, files_per_batch=files_per_batch)
    return StreamRun(work_dir, [query], handler)


def rankings_by_kind(run: StreamRun, spark: SparkSession) -> DataFrame:
    """Running and windowed rankings of a ``runout_rankings`` run as one table with ``kind``."""
    handler = run.handler
    running = running_ranking(handler, spark).withColumn("kind", F.lit("running"))
    sliding = window_ranking(handler, spark).withColumn("kind", F.lit("sliding"))
    return (
        running.unionByName(sliding)
        .select("batch_id", "kind", "station", "runouts")
        .orderBy("batch_id", "kind", F.col("runouts").desc(), "station")
    )
