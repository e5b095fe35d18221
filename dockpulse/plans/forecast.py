"""How likely a station is to be empty, learnt from past readings."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.readings import is_runout, keep_not_null, with_reading_time
from dockpulse.session import saved

TEST_DAYS = 7

# Readings that the expected share counts for beside a station's own readings.
PRIOR_READINGS = 50


class Forecast(NamedTuple):
    """The forecast for each station and hour of the test days, and its error in one row."""

    hours: DataFrame
    error: DataFrame


def runout_forecast(readings: DataFrame) -> Forecast:
    """Forecast the share of run-outs per station and hour of the last seven days from the days before.

    A station's share of run-outs is scaled by how much more or less often all
    stations are empty at that hour, on working days or at weekends, and then
    drawn towards what the station itself showed at such hours.  A new station
    starts from the share over all stations.  ``error`` holds the mean squared
    error over the test readings (``forecast``) beside that of always
    forecasting the station's share (``station_share``).
    """
    timed = keep_not_null(with_reading_time(readings.select("station", "status", "available", "ts_text")), "ts")
    weekend = F.dayofweek("ts").isin(1, 7)
    hours = saved(
        timed.groupBy("station", F.to_date("ts").alias("date"), F.hour("ts").alias("hour"), weekend.alias("weekend")).agg(
            F.count(F.lit(1)).alias("readings"), F.count_if(is_runout()).alias("runouts")
        ),
        "station-hours",
    )
    first_day = F.date_sub(F.lit(hours.agg(F.max("date")).first()[0]).cast("date"), TEST_DAYS - 1)
    past, test = hours.where(F.col("date") < first_day), hours.where(F.col("date") >= first_day)
    overall = F.lit(past.agg(F.sum("runouts") / F.sum("readings")).first()[0] or 0.0)

    n, r = F.sum("readings"), F.sum("runouts")
    stations = past.groupBy("station").agg(
        (r / n).alias("share"), ((r + PRIOR_READINGS * overall) / (n + PRIOR_READINGS)).alias("steady_share")
    )
    slots = past.groupBy("weekend", "hour").agg(F.try_divide(r / n, overall).alias("scale"))
    own = past.groupBy("station", "weekend", "hour").agg(n.alias("own_readings"), r.alias("own_runouts"))
    known = test.join(stations, "station", "left").join(slots, ["weekend", "hour"], "left").join(own, ["station", "weekend", "hour"], "left")

    expected = F.least(F.lit(1.0), F.coalesce("steady_share", overall) * F.coalesce("scale", F.lit(1.0)))
    seen, empty = F.coalesce("own_readings", F.lit(0)), F.coalesce("own_runouts", F.lit(0))
    predicted = (empty + PRIOR_READINGS * expected) / (seen + PRIOR_READINGS)
    forecast = known.withColumn("predicted_share", predicted)

    def error(share):
        missed = F.col("runouts") * (1 - share) ** 2 + (F.col("readings") - F.col("runouts")) * share**2
        return F.sum(missed) / F.sum("readings")

    return Forecast(
        forecast.select("station", "date", "hour", "readings", "runouts", "predicted_share"),
        forecast.agg(
            error(F.col("predicted_share")).alias("forecast"), error(F.coalesce("share", overall)).alias("station_share")
        ),
    )
