"""Nearest places on the globe without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000

# Finest grid: cells of 2 / 2**22 of the earth's radius, about 3 metres.
FINEST = 22


def nearest_on_globe(places: DataFrame, key: str, n: int) -> DataFrame:
    """Each place's ``n`` nearest others: ``key, rank, nearby_key, distance_m``.

    ``places`` has one row per ``key`` with ``latitude`` and ``longitude`` in
    degrees.  Distances are along great circles; ties go to the smallest key.

    Places are points in space, in a cube cut into ever finer grids.  Each
    looks for neighbours in the finest grid in which its own cell holds ``n``
    others.  Those are at most a cell's diagonal away, 1.74 of its sides, so
    no nearer place lies more than two cells off.  Without such a grid there
    are at most ``n`` others, and the coarsest grid's few cells hold them all.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = places.select(
        key, lat.alias("lat"), lon.alias("lon"),
        F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)).alias("at"),
    )
    levels = F.explode(F.sequence(F.lit(0), F.lit(FINEST))).alias("level")
    cell = F.transform("at", lambda x: F.floor((x + 1) / 2 * F.pow(F.lit(2.0), F.col("level"))))
    cells = points.select("*", levels).withColumn("cell", cell)

    crowded = cells.groupBy("level", "cell").agg(F.count(F.lit(1)).alias("places")).where(F.col("places") > n)
    finest = cells.join(crowded, ["level", "cell"]).groupBy(key).agg(F.max("level").alias("level"))
    seekers = points.join(finest, key, "left").na.fill(0, ["level"]).withColumn("cell", cell)
    steps = F.sequence(F.lit(-2), F.lit(2))
    for axis in range(3):
        seekers = seekers.withColumn(f"step{axis}", F.explode(steps))
    around = F.array(*[F.get("cell", F.lit(axis)) + F.col(f"step{axis}") for axis in range(3)])
    seekers = seekers.select(key, "lat", "lon", "level", around.alias("cell"))

    others = cells.select("level", "cell", F.col(key).alias("nearby_key"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    pairs = seekers.join(others, ["level", "cell"]).where(F.col(key) != F.col("nearby_key"))
    half_chord = F.pow(F.sin((F.col("lat2") - F.col("lat")) / 2), F.lit(2)) + F.cos("lat") * F.cos("lat2") * F.pow(
        F.sin((F.col("lon2") - F.col("lon")) / 2), F.lit(2)
    )
    distance = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))
    order = Window.partitionBy(key).orderBy("distance_m", "nearby_key")
    ranked = pairs.withColumn("distance_m", distance).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select(key, "rank", "nearby_key", "distance_m")
