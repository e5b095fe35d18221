"""How long stations stay empty: from the end of each run-out episode to the next reading with bikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.readings import (
    IN_SERVICE,
    date_text,
    is_runout,
    keep_not_null,
    minute_of_day,
    shows_bikes,
    time_text,
    with_reading_time,
)
from dockpulse.plans.stations import DEFAULT_GAP_MINUTES


def episode_recovery_times(readings: DataFrame, gap: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Every run-out episode with the station's next reading that shows bikes, on any later date.

    ``minutes`` runs from the episode's last reading to ``recovered_at``,
    seconds of both ignored; both are null if bikes never come back.

    Readings are first reduced to one row per station and time.  One sorted
    pass over each station's day then marks the episodes and looks ahead for
    bikes.  Where a day ends empty, the first bikes of the station's later days
    come from a table with one row per station and day.  So even a station
    with a third of all readings is worked on day by day.
    """
    in_service = readings.where(F.col("status") == F.lit(IN_SERVICE)).where(is_runout() | shows_bikes())
    timed = keep_not_null(with_reading_time(in_service.select("station", "status", "available", "ts_text")), "ts")
    times = (
        timed.groupBy("station", "ts")
        .agg(F.bool_or(is_runout()).alias("empty"), F.bool_or(shows_bikes()).alias("bikes"))
        .withColumn("date", F.to_date("ts"))
    )
    day = Window.partitionBy("station", "date").orderBy("ts")
    earlier = day.rowsBetween(Window.unboundedPreceding, -1)
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy("station", "date").orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last(F.when(F.col("empty"), minute_of_day("ts")), ignorenulls=True).over(earlier)
    starts = F.col("empty") & (F.col("previous").isNull() | (minute_of_day("ts") - F.col("previous") > gap))
    marked = (
        times.withColumn("previous", previous)
        .withColumn("episode", F.sum(F.when(starts, 1).otherwise(0)).over(so_far))
        .withColumn("next_bikes", F.last(F.when(F.col("bikes"), F.col("ts")), ignorenulls=True).over(later))
    )

    # Readings outside episodes share a row (episode null), which carries the day's bikes.
    found = marked.groupBy("station", "date", F.when(F.col("empty"), F.col("episode")).alias("episode")).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.max_by("next_bikes", "ts").alias("same_day"),
        F.min(F.when(F.col("bikes"), F.col("ts"))).alias("bikes_ts"),
    )
    later_days = Window.partitionBy("station").orderBy(-F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    recovered = found.withColumn("recovered_at", F.coalesce("same_day", F.min("bikes_ts").over(later_days)))
    minutes = F.datediff("recovered_at", "end_ts") * 1440 + minute_of_day("recovered_at") - minute_of_day("end_ts")
    return (
        recovered.where("episode is not null")
        .select(
            "station", date_text("start_ts").alias("date"), time_text("start_ts").alias("start_time"),
            time_text("end_ts").alias("end_time"), "recovered_at", minutes.cast("bigint").alias("minutes"),
        )
        .orderBy("station", "date", "start_time")
    )
