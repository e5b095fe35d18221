"""An even time series from uneven readings: each station's bikes at every full hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.readings import IN_SERVICE, keep_not_null, with_reading_time


def hourly_station_status(readings: DataFrame, max_age: int = 6) -> DataFrame:
    """Each station's last known number of bikes at every full hour.

    The latest in-service reading at or before the hour counts, the one with
    the fewest bikes if several share its time, unless it is more than
    ``max_age`` hours old.  Readings whose time or number of bikes doesn't
    parse are passed over.

    A reading can only be the latest one at the first full hour after it or,
    if none follows, at later hours.  So readings are first reduced to one row
    per station and hour, in every task before the shuffle, and only those rows
    are put in order and repeated over the hours that they fill.
    """
    digits = F.when(F.col("available").rlike(r"^[0-9]+\z"), F.col("available").try_cast("bigint"))
    known = readings.where(F.col("status") == F.lit(IN_SERVICE)).select("station", "ts_text", digits.alias("bikes"))
    timed = keep_not_null(with_reading_time(known.where("bikes is not null"), utc=True), "ts")
    latest = (
        timed.select("station", "bikes", F.unix_seconds("ts").alias("second"))
        .groupBy("station", F.ceil(F.col("second") / 3600).alias("first_hour"))
        .agg(F.max(F.struct("second", (-F.col("bikes")).alias("fewest"))).alias("reading"))
    )
    following = F.lead("first_hour").over(Window.partitionBy("station").orderBy("first_hour"))
    oldest = F.floor(F.col("reading.second") / 3600 + max_age)
    filled = latest.withColumn("last_hour", F.least(following - 1, oldest)).where("first_hour <= last_hour")
    hours = filled.select("station", "reading", F.explode(F.sequence("first_hour", "last_hour")).alias("hour"))
    return hours.select(
        "station",
        F.timestamp_add("HOUR", F.col("hour"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).alias("hour"),
        (-F.col("reading.fewest")).alias("bikes"),
        F.floor((F.col("hour") * 3600 - F.col("reading.second")) / 60).cast("int").alias("age_minutes"),
    ).orderBy("station", "hour")
