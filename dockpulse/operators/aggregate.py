"""Aggregations: counts, arg-max per group, last-write-wins and shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; duplicates count each time.

    Planned as a partial and a final hash aggregate, so a hot key is
    pre-counted in every map task before the shuffle.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The single first row of each group under ``order`` (arg-max with tie-breaks).

    ``row_number() == 1`` lets Catalyst insert a WindowGroupLimit on the map
    side of the shuffle, so each task forwards at most one row per group and a
    hot group never reaches one task whole.  ``order`` must be total for the
    result to be deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1).drop("_pos")


def max_per_group(
    df: DataFrame, keys: Sequence[str], value: str, ties: Sequence[str]
) -> DataFrame:
    """Per group of ``keys``: the largest ``value``, ties to the smallest ``ties``.

    Returns ``keys``, ``ties`` and ``value``.  Each task forwards one row per
    group, so the shuffle stays small however many values ``ties`` has.  Null
    values never win.
    """
    order = [F.col(value).desc(), *[F.col(c).asc() for c in ties]]
    return top_per_group(df.where(F.col(value).isNotNull()).select(*keys, *ties, value), keys, order)


def last_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Last-write-wins: per key, the row with the largest ``order_col``."""
    return top_per_group(df, keys, [F.col(order_col).desc()])


def share_of_total(
    df: DataFrame, value: str, within: Sequence[str] = (), name: str = "pct"
) -> DataFrame:
    """Add ``(value / total) * 100`` where total sums ``value`` over ``within``.

    Dividing before multiplying is intentional: it fixes the floating-point
    result.  Use on already-aggregated rows (one per group), which keeps the
    window partitions small.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    return df.withColumn(name, (F.col(value) / F.sum(value).over(w)) * F.lit(100))
