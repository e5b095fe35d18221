"""The day on which each station's share of run-outs shifted most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.readings import is_runout, keep_not_null, with_reading_time
from dockpulse.operators.aggregate import top_per_group


def runout_share_shifts(readings: DataFrame) -> DataFrame:
    """Per station, the date that best divides its daily run-out shares into a low and a high stretch.

    This is Pettitt's test.  For every date but the first, pairs of an earlier
    and a later date (or the date itself) count +1 if the share rose and -1 if
    it fell; the date with the largest sum in size is the shift, the earliest
    one on ties.  ``p_value`` is the chance of such a sum without any shift.
    Stations whose shares never differ have no row.

    All pairs within the earlier dates cancel out, so a date's sum follows from
    how many of all dates have a higher and a lower share: ranks and running
    sums over one row per station and date, not a comparison of pairs.
    """
    timed = keep_not_null(with_reading_time(readings.select("station", "status", "available", "ts_text")), "ts")
    days = timed.groupBy("station", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(is_runout()).alias("runouts")
    )
    days = days.withColumn("share", F.col("runouts") / F.col("readings"))

    station = Window.partitionBy("station")
    lower = F.rank().over(station.orderBy("share")) - 1
    higher = F.rank().over(station.orderBy(F.desc("share"))) - 1
    earlier = station.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    summed = days.withColumn("balance", higher - lower).select(
        "station", "date",
        F.sum("balance").over(earlier).alias("rises"),
        F.sum("readings").over(earlier).alias("readings_before"),
        F.sum("runouts").over(earlier).alias("runouts_before"),
        F.sum("readings").over(station).alias("readings"),
        F.sum("runouts").over(station).alias("runouts"),
        F.count(F.lit(1)).over(station).cast("double").alias("n"),
    )
    shift = top_per_group(summed.where("rises <> 0"), ["station"], [F.abs("rises").desc(), F.col("date").asc()])
    n, size = F.col("n"), F.abs("rises").cast("double")
    return shift.select(
        "station",
        F.col("date").alias("shift_date"),
        (F.col("runouts_before") / F.col("readings_before")).alias("share_before"),
        ((F.col("runouts") - F.col("runouts_before")) / (F.col("readings") - F.col("readings_before"))).alias("share_after"),
        F.least(F.lit(1.0), 2 * F.exp(-6 * size * size / (n * n * n + n * n))).alias("p_value"),
    ).orderBy("p_value", "station")
