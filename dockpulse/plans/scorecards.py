"""Readings stored by station, and the reports that read them from there without moving them again.

The table is bucketed by station and reading date.  All of a station's
readings of one day lie together, sorted by station, so reports that work
station by station and day by day, such as episodes, need no shuffle.  Totals per
station add up counts of whole days.  Buckets by station alone would put a
station with a third of all readings into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.readings import is_runout, minute_of_day, weekday_hour_slot, with_reading_time
from dockpulse.operators.aggregate import count_by, top_per_group
from dockpulse.operators.episodes import mark_episodes, summarise_episodes
from dockpulse.plans.stations import DEFAULT_GAP_MINUTES


def store_by_station(readings: DataFrame, table: str, path: str, buckets: int | None = None) -> DataFrame:
    """Write every reading to the new table ``table``, its files under ``path``, and return the table.

    All columns stay as they are; ``reading_ts`` and ``reading_date`` are added,
    null where the time doesn't parse.  ``buckets`` defaults to the session's
    number of shuffle partitions; each is written by one task, into one file.
    """
    spark = readings.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dated = with_reading_time(readings, "ts_text", "reading_ts").withColumn("reading_date", F.to_date("reading_ts"))
    (
        dated.repartition(buckets, "station", "reading_date")
        .write.bucketBy(buckets, "station", "reading_date")
        .sortBy("station", "reading_ts")
        .option("path", path)
        .saveAsTable(table)
    )
    return spark.table(table)


def stored_episodes(stored: DataFrame, gap: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Run-out episodes of every station from the stored table, without a shuffle.

    Returns ``station, date, episode, start_ts, end_ts, readings``.
    """
    minutes = (
        stored.where(is_runout()).where("reading_date is not null")
        .groupBy("station", F.col("reading_date").alias("date"), minute_of_day("reading_ts").alias("minute_of_day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("reading_ts").alias("first_ts"),
            F.max("reading_ts").alias("last_ts"),
        )
    )
    return summarise_episodes(mark_episodes(minutes, ["station"], gap), ["station"])


def station_scorecards(stored: DataFrame, gap: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """One row per station of the stored table: readings, run-outs, last reading, episodes and worst hour of the week.

    ``worst_slot`` is the weekday and hour with the most run-outs, ties to the
    smallest text; stations without timed run-outs have none, and 0 episodes.
    """
    totals = stored.groupBy("station").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(is_runout()).alias("runouts"),
        F.max("reading_ts").alias("last_reading"),
    )
    episodes = stored_episodes(stored, gap).groupBy("station").agg(
        F.count(F.lit(1)).alias("episodes"), F.max("readings").alias("longest_episode")
    )
    slots = count_by(
        stored.where(is_runout()).where("reading_ts is not null").select("station", weekday_hour_slot("reading_ts").alias("worst_slot")),
        ["station", "worst_slot"], "slot_runouts",
    )
    worst = top_per_group(slots, ["station"], [F.col("slot_runouts").desc(), F.col("worst_slot").asc()])
    return (
        totals.join(episodes, "station", "left")
        .join(worst, "station", "left")
        .na.fill(0, ["episodes", "longest_episode"])
        .select("station", "readings", "runouts", "last_reading", "episodes", "longest_episode", "worst_slot")
        .orderBy("station")
    )
