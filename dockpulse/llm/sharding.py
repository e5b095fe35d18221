"""Shards of near-equal size by range partitioning with sampled splitters.

Documents are ordered by a key that keeps equal texts together.  A
size-weighted sample of keys gives quantile boundaries; ranges that still hold
too many rows are sampled again and subdivided.  Sizes are then added up
exactly, range by range, and cut into shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.session import saved

#: The low bits of a key come from the document, so that copies of one text can be divided.
_DOC_BITS = (1 << 24) - 1


def _range_of(splitters: np.ndarray) -> Column:
    """The number of the range that ``key`` falls into."""

    @F.pandas_udf("int")
    def lookup(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), side="right").astype(np.int32))

    return lookup("key")


def _drawn(keys: DataFrame, count: int) -> np.ndarray:
    """``count`` keys drawn with chances in proportion to size, the same ones in every run.

    Each row waits for a time that is shorter, on average, the larger it is, and
    the first ones are drawn.  A bound on the time keeps all but about that many
    rows from leaving their tasks.
    """
    unit = (F.pmod(F.xxhash64("key", "doc_id", F.lit(7)), F.lit(1 << 40)) + 0.5) / F.lit(float(1 << 40))
    waiting = keys.select("key", (-F.log(unit) / F.col("size")).alias("at"))
    rows, size = keys.agg(F.count("*"), F.sum("size")).first()
    bound = 1.3 * count / max(size or 1, 1)
    while True:
        found = sorted((r["at"], r["key"]) for r in waiting.where(F.col("at") <= bound).collect())
        if len(found) >= min(count, rows):
            return np.array(sorted(key for _, key in found[:count]), np.int64)
        bound *= 2


def range_splitters(keys: DataFrame, ranges: int, range_rows: int, draws: int = 16) -> np.ndarray:
    """Boundaries that cut ``keys`` into ranges of at most about ``range_rows`` rows.

    The first boundaries are quantiles of ``draws`` keys a range.  Ranges above
    the limit are drawn from again, in proportion to their rows, until none is
    left or their keys can't be told apart.
    """
    drawn = _drawn(keys, ranges * draws)
    splitters = np.unique(drawn[draws::draws])
    while True:
        at = _range_of(splitters)
        full = keys.groupBy(at.alias("range")).agg(
            F.count("*").alias("rows"), F.min("key").alias("low"), F.max("key").alias("high")
        )
        full = full.where((F.col("rows") > range_rows) & (F.col("low") < F.col("high"))).collect()
        if not full:
            return splitters
        numbers, parts = [r["range"] for r in full], sum(-(-r["rows"] // range_rows) for r in full)
        within = _drawn(keys.where(at.isin(numbers)), draws * parts)
        finer = np.union1d(splitters, np.append(within[::draws], [r["high"] for r in full]))
        if len(finer) == len(splitters):
            return splitters
        splitters = finer


def assign_shards(docs: DataFrame, shards: int = 40, ranges: int = 320, range_rows: int = 200_000) -> DataFrame:
    """Put every row of ``docs`` (``doc_id``, ``text``) into one of ``shards`` shards of near-equal bytes.

    A document's size is its text's UTF-8 bytes plus 16 for its record; null
    texts have none.  Equal texts are neighbours, so they share a shard unless
    a boundary falls between them.  Returns ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` and ``slot``, its place in the shard from 0.
    Repeated rows are documents of their own; an empty table gives no rows;
    other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    keys = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.octet_length(text) + F.lit(16)).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).bitwiseAND(F.lit(~_DOC_BITS))
        .bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(_DOC_BITS))).alias("key"),
    )
    keys = saved(keys, "shard-keys")
    splitters = range_splitters(keys, ranges, range_rows)
    ranged = keys.withColumn("range", _range_of(splitters))

    sums = np.zeros((2, len(splitters) + 2), np.int64)
    for r in ranged.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect():
        sums[:, r["range"] + 1] = r["size"], r["rows"]
    bytes_before, rows_before = sums.cumsum(axis=1)
    total = max(1, int(bytes_before[-1]))

    @F.pandas_udf("bytes bigint, rows bigint")
    def before(number: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"bytes": bytes_before[number], "rows": rows_before[number]})

    inside = Window.partitionBy("range").orderBy("key", "doc_id", "text_crc32", "size")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranged.select(
        "*", F.sum("size").over(running).alias("end"), F.row_number().over(inside).alias("row")
    ).withColumn("before", before("range"))
    middle = F.col("before.bytes") + F.col("end") - F.col("size") / F.lit(2)
    placed = placed.select(
        "doc_id", "size", "text_crc32",
        F.least(F.floor(middle * F.lit(shards) / F.lit(total)), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("before.rows") + F.col("row")).alias("position"),
    )
    placed = saved(placed, "shard-places")
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))
    slot = (F.col("position") - F.col("first")).alias("slot")
    return placed.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", slot)
