"""Reports about file delivery: batch order, late rows and per-file counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.readings import is_runout, keep_not_null, with_reading_time
from dockpulse.operators.aggregate import count_by
from dockpulse.operators.ordering import number_in_order

FEEDS = ("readings", "readings_raw", "views", "views_raw")


def stream_batches(landing_files: DataFrame, feed: str) -> DataFrame:
    """Batch number of each file of ``feed``: its position by arrival, ties by name.

    This is the order in which a file stream reading one file per trigger
    sees the feed.
    """
    if feed not in FEEDS:
        raise ValueError(f"feed must be one of {FEEDS}, not {feed!r}")
    files = landing_files.where(F.col("feed") == F.lit(feed)).select("file_name", "arrived_at")
    return number_in_order(
        files, [F.col("arrived_at").asc(), F.col("file_name").asc()], F.to_date("arrived_at"), "batch_id"
    ).orderBy("batch_id")


def late_readings(readings: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Readings whose own date is before the day of the file they arrived in.

    Most readings sit in their own day's file; a cheap prefix test on the
    time text (the file's day, padded or not) sets those aside, so only the
    few others have their time parsed.  The two day prefixes are computed
    once per file, on the small side of the join.
    """
    files = landing_files.select(
        "file_name",
        "covers_day",
        F.concat(F.date_format("covers_day", "dd-MM-yyyy"), F.lit(" ")).alias("_padded_day"),
        F.concat(F.date_format("covers_day", "d-M-yyyy"), F.lit(" ")).alias("_plain_day"),
    )
    on_file_day = F.col("ts_text").startswith(F.col("_padded_day")) | F.col("ts_text").startswith(
        F.col("_plain_day")
    )
    candidates = (
        readings.select("file_name", "station", "ts_text")
        .join(files, "file_name")
        .where(~on_file_day)
        .drop("_padded_day", "_plain_day")
    )
    timed = keep_not_null(with_reading_time(candidates, "ts_text", "ts"), "ts")
    days_late = F.datediff(F.col("covers_day"), F.to_date("ts"))
    return timed.where(days_late >= 1).select(
        "file_name", "covers_day", "station", "ts_text", days_late.cast("int").alias("days_late")
    )


def runouts_per_file(readings: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Run-outs per station and reading file, with the file's batch number."""
    counts = count_by(readings.where(is_runout()), ["file_name", "station"], "runouts")
    batches = stream_batches(landing_files, "readings").select("file_name", "batch_id")
    return (
        counts.join(batches, "file_name")
        .select("file_name", "batch_id", "station", "runouts")
        .orderBy("batch_id", F.col("runouts").desc(), "station")
    )


def feed_delivery_report(landing_files: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per feed and calendar day: files delivered, how many are empty, their rows and the last arrival.

    ``tables`` holds each feed's rows.  Every feed has a row for every day from
    the first to the last that any listed file covers, so gaps show as zeros.
    """
    rows = reduce(
        DataFrame.unionByName,
        [count_by(table, ["file_name"], "rows").withColumn("feed", F.lit(feed)) for feed, table in tables.items()],
    )
    listed = landing_files.where(F.col("feed").isin(list(tables)))
    days = (
        listed.join(rows, ["feed", "file_name"], "left")
        .groupBy("feed", F.col("covers_day").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(F.col("rows").isNull()).alias("empty_files"),
            F.sum(F.coalesce("rows", F.lit(0))).alias("row_count"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
    calendar = listed.agg(F.sequence(F.min("covers_day"), F.max("covers_day")).alias("days"))
    calendar = calendar.select(F.explode("days").alias("day")).select(
        "day", F.explode(F.array(*map(F.lit, tables))).alias("feed")
    )
    return (
        calendar.join(days, ["feed", "day"], "left")
        .na.fill(0, ["files", "empty_files", "row_count"])
        .select("feed", "day", "files", "empty_files", "row_count", "last_arrived_at")
        .orderBy("feed", "day")
    )


def runouts_by_arrival(per_file: DataFrame, length: str = "2 days", slide: str = "1 day") -> DataFrame:
    """Run-outs per station in the files that arrived in each sliding window of time, ranked.

    ``per_file`` has ``station, runouts, arrived_at``.  A station has a row for
    every window since its first one, with 0 where nothing arrived, up to the
    first window after the last file.
    """
    arrived = per_file.groupBy("station", F.window("arrived_at", length, slide)["start"].alias("window_start"))
    counted = arrived.agg(F.sum("runouts").alias("runouts"))
    step, size = F.expr(f"interval {slide}"), F.expr(f"interval {length}")
    since = counted.groupBy("station").agg(F.min("window_start").alias("first"))
    end = counted.agg((F.max("window_start") + step).alias("last"))
    calendar = since.join(F.broadcast(end)).select("station", F.explode(F.sequence("first", "last", step)).alias("window_start"))
    return (
        calendar.join(counted, ["station", "window_start"], "left")
        .select(
            "window_start", (F.col("window_start") + size).alias("window_end"), "station",
            F.coalesce("runouts", F.lit(0)).cast("bigint").alias("runouts"),
        )
        .orderBy("window_start", F.col("runouts").desc(), "station")
    )
