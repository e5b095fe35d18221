"""Where to go instead: each station's nearest stations, and whether they had bikes while it was empty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.readings import is_runout, keep_not_null, shows_bikes, with_reading_time
from dockpulse.operators.aggregate import count_by, top_per_group
from dockpulse.operators.neighbours import nearest_on_globe
from dockpulse.plans.stations import station_key

# Longest time between a run-out and a reading of a nearby station, in seconds.
NEAR_SECONDS = 300


def _degrees(text: str, most: int) -> Column:
    """Decimal degrees from text, null if it is none or beyond ``most``."""
    value = F.when(F.col(text).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), F.col(text).try_cast("double"))
    return F.when(F.abs(value) <= most, value)


def station_positions(readings: DataFrame) -> DataFrame:
    """Each station's most frequent position: ``station_key, latitude, longitude``; ties to the smallest texts."""
    # spellings are few: count them before keys are made, not after
    spelled = count_by(readings, ["station", "field_2", "field_3"], "readings")
    counted = spelled.groupBy(station_key().alias("station_key"), "field_2", "field_3").agg(F.sum("readings").alias("readings"))
    placed = counted.select(
        "*", _degrees("field_2", 90).alias("latitude"), _degrees("field_3", 180).alias("longitude")
    ).where("station_key <> '' and latitude is not null and longitude is not null")
    order = [F.col("readings").desc(), F.col("field_2").asc(), F.col("field_3").asc()]
    return top_per_group(placed, ["station_key"], order).select("station_key", "latitude", "longitude")


def nearby_bikes(readings: DataFrame, n: int = 3) -> DataFrame:
    """Per station and each of its ``n`` nearest stations: run-outs, and how many of them found bikes there.

    ``reported`` counts the station's run-outs for which the nearby station
    has a reading at most five minutes earlier or later, ``with_bikes`` those
    for which such a reading shows bikes.

    Times are cut into stretches of five minutes, of which each station keeps
    the first and last reading.  A run-out looks at its own stretch and the one
    on either side: a reading there is near enough if the first or last one is.
    Stations seldom report twice in a stretch, so readings are shuffled as they
    are; counting before the shuffle would hold nearly all of a task's rows.
    """
    nearest = nearest_on_globe(station_positions(readings), "station_key", n)

    # a key is empty if its name is blank; asking the name saves making the key twice
    named = readings.where(F.trim("station") != "")
    timed = keep_not_null(
        with_reading_time(named.select(station_key().alias("station_key"), "status", "available", "ts_text"), utc=True), "ts"
    )
    seconds = timed.select(
        "station_key", F.unix_seconds("ts").alias("second"),
        is_runout().alias("empty"), shows_bikes().alias("bikes"),
    ).withColumn("stretch", F.floor(F.col("second") / NEAR_SECONDS))

    bikes_at = F.when(F.col("bikes"), F.col("second"))
    stretches = seconds.repartition("station_key", "stretch").groupBy(F.col("station_key").alias("nearby_key"), "stretch").agg(
        F.min("second").alias("first"), F.max("second").alias("last"),
        F.min(bikes_at).alias("first_bikes"), F.max(bikes_at).alias("last_bikes"),
    )

    def near(kind: str) -> Column:
        """Whether the stretch has a reading near the run-out; null if it has none at all."""
        second = F.col("second")
        return (F.col("last" + kind) >= second - NEAR_SECONDS) & (F.col("first" + kind) <= second + NEAR_SECONDS)

    runouts = count_by(seconds.where("empty"), ["station_key", "stretch", "second"], "runouts").join(nearest, "station_key")
    around = F.explode(F.array(*[F.col("stretch") + side for side in (-1, 0, 1)])).alias("stretch")
    pair = ["station_key", "rank", "nearby_key", "distance_m"]
    looked_up = runouts.select(*pair, "second", "runouts", around).join(stretches, ["nearby_key", "stretch"], "left")
    found = looked_up.groupBy(*pair, "second", "runouts").agg(
        F.bool_or(near("")).alias("reported"), F.bool_or(near("_bikes")).alias("with_bikes")
    )
    return (
        found.groupBy(*pair)
        .agg(
            F.sum("runouts").alias("runouts"),
            *[F.sum(F.when(F.col(c), F.col("runouts")).otherwise(0)).alias(c) for c in ("reported", "with_bikes")],
        )
        .orderBy("station_key", "rank")
    )
