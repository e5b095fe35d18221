"""Approximate reports for inputs where exact answers cost too much.

Each one uses Spark's built-in sketches, merged partially on the map side:
HyperLogLog++ for distinct counts, the Greenwald-Khanna style summary of
``percentile_approx`` for quantiles and frequent items for heavy hitters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.plans import stations

# Relative standard deviation of the HyperLogLog++ sketches (1% gives a
# 16k-register sketch, about 12 KB per group).
DISTINCT_RSD = 0.01

# Quantiles of episode length that the report gives, and the summary
# accuracy (rank error about 1/accuracy of the row count).
EPISODE_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def approx_runout_station_count(readings: DataFrame) -> DataFrame:
    """Estimated number of distinct stations with a run-out."""
    return stations.runout_readings(readings).agg(
        F.approx_count_distinct("station", DISTINCT_RSD).cast("bigint").alias("stations")
    )


def approx_distinct_pages_per_group(views: DataFrame) -> DataFrame:
    """Estimated distinct titles per project and language."""
    return (
        views.groupBy("project", "language")
        .agg(F.approx_count_distinct("page", DISTINCT_RSD).cast("bigint").alias("pages"))
        .orderBy("project", "language")
    )


def approx_episode_length_quantiles(
    readings: DataFrame,
    quantiles: Sequence[float] = EPISODE_QUANTILES,
    gap: int = stations.DEFAULT_GAP_MINUTES,
) -> DataFrame:
    """Approximate quantiles of run-out episode length (in readings)."""
    qs = list(quantiles)
    lengths = stations.episodes(readings, None, gap).select(
        F.col("readings").cast("bigint").alias("readings")
    )
    summary = lengths.agg(
        F.percentile_approx("readings", qs, QUANTILE_ACCURACY).alias("values")
    )
    pairs = F.array(
        *[
            F.struct(F.lit(float(q)).alias("q"), F.get("values", i).alias("readings"))
            for i, q in enumerate(qs)
        ]
    )
    return summary.select(F.inline(pairs)).select(
        F.col("q").cast("double").alias("q"), F.col("readings").cast("bigint").alias("readings")
    )


def approx_top_stations(readings: DataFrame, share: float = 0.01, tracked: int = 16_384) -> DataFrame:
    """Stations holding at least ``share`` of all run-outs, with estimated counts.

    One aggregate keeps a frequent-items sketch of at most ``tracked``
    stations and the total, so memory doesn't grow with the number of
    stations.  Estimates are never too low, and too high by at most about
    5 / ``tracked`` of the total.
    """
    most = int(2 / share) + 1
    found = stations.runout_readings(readings).agg(
        F.expr(f"approx_top_k(station, {most}, {max(tracked, most)})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    return (
        found.select("total", F.inline("top"))
        .where(F.col("count") >= F.col("total") * F.lit(share))
        .select(F.col("item").alias("station"), F.col("count").alias("runouts"))
        .orderBy(F.col("runouts").desc(), F.col("station").asc())
    )
