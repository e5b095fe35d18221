"""Positions in a global order, computed without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(
    df: DataFrame, order: Sequence[Column], part: Column, name: str = "position", start: int = 0
) -> DataFrame:
    """Add each row's position in the total order ``order``, counting from ``start``.

    ``part`` cuts the order into stretches, such as the day of a time: rows
    with a smaller ``part`` must sort before those with a larger one.  Rows
    are numbered within their part and shifted by the row count of all earlier
    parts, a table with one row per part.  Both come from the rows' values, so
    it doesn't matter how often or where they are computed.  ``part`` must not
    be null.
    """
    parted = df.withColumn("_part", part)
    within = Window.partitionBy("_part").orderBy(*order)
    sizes = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_offset") + F.row_number().over(within) - F.lit(1) + F.lit(start)
    return parted.join(offsets, "_part").withColumn(name, position.cast("bigint")).drop("_part", "_offset")
