"""A training mix of sources by weight, taken in blocks of equal length.

Each source's words are laid out in seeded order and cut into blocks.  The
number of blocks that the mix takes is settled first.  Sainte-Laguë
apportionment hands them to the sources, and each source's to its shards, so no
claim is lost because it is small.  A seeded choice says which blocks of a shard
those are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.session import saved

_WORD = r"[^\x20\x09-\x0D]+"
_PRIME = 2_147_483_647
#: A source is hashed into this many cells, which its shards are made of; sources are hashed into as many groups.
_CELLS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_repeats: int) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    ``weights`` go to the sources in code point order, null last, repeating.
    Targets share the sum of all sizes by weight; none exceeds
    ``most_repeats`` times its source's size, and the excess is shared again
    among the others.  In order of size per weight, the sources at their limit
    come first, so running sums find the level at which the rest are filled.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(most_repeats)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full) / open_weight
    levels = sizes.withColumn("weight", weight).withColumn("limit", limit).withColumn("level", level)
    fits = F.col("level") * F.col("weight") <= F.col("limit")
    filled = F.max(F.when(fits, F.struct(-F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.least(F.col("limit").cast("double"), filled * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def sainte_lague(votes: np.ndarray, seats: int) -> np.ndarray:
    """Give each of ``seats`` in turn to the highest of the quotients votes / (seats so far + 1/2).

    Searches for the quotient at which the seats run out, so the work doesn't
    grow with their number.  Ties go to the first.
    """
    got = np.zeros(len(votes), np.int64)
    if seats <= 0 or not votes.sum() > 0:
        return got
    low, high = votes.sum() / (2 * (seats + len(votes) + 1)), 2.1 * votes.max()
    for _ in range(80):
        middle = (low + high) / 2
        if np.floor(votes / middle + 0.5).sum() > seats:
            low = middle
        else:
            high = middle
    got = np.floor(votes / high + 0.5).astype(np.int64)
    last = np.argsort(-votes / (got + 0.5), kind="stable")[: seats - got.sum()]
    got[last] += 1
    return got


def _key(source: str) -> Column:
    """The source's name, or the empty text for null, so that sources join and group alike."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _block_quotas(targets: DataFrame, cells: DataFrame, blocks: int, shard_words: int) -> DataFrame:
    """``quota`` blocks for every ``shard`` of a source (``key``), with its number of ``shards``, ``source_size`` and ``target``.

    Blocks go to groups of sources, then to the sources of a group, then to the
    shards of a source.  No step sees more than one row for each of a few
    thousand groups or shards, but for the sources of one group.
    """
    shards = F.least(F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.col("source_size") / shard_words, F.lit(1))))), F.lit(_CELLS))
    grouped = targets.withColumn("group", F.pmod(F.xxhash64("source"), F.lit(_CELLS)).cast("int")).withColumn("shards", shards.cast("int"))
    votes = sorted(grouped.groupBy("group").agg(F.sum("target").alias("votes")).collect())
    given = dict(zip((r["group"] for r in votes), sainte_lague(np.array([r["votes"] for r in votes], float), blocks).tolist()))

    def to_sources(rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows["source"]))
        seats = sainte_lague(rows["target"].to_numpy(), given[rows["group"][0].as_py()])
        return rows.drop_columns("group").append_column("blocks", pa.array(seats))

    def to_shards(rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows["shard"]))
        seats = sainte_lague(rows["words"].to_numpy().astype(float), rows["blocks"][0].as_py())
        return rows.drop_columns(["blocks", "words"]).append_column("quota", pa.array(seats))

    of_source = "source string, source_size bigint, target double, shards int"
    claims = grouped.groupBy("group").applyInArrow(to_sources, f"{of_source}, blocks bigint")
    claims = saved(claims.withColumn("key", _key("source")), "source-blocks")
    sizes = cells.select(_key("source").alias("key"), "cell", "words").join(claims, "key")
    sizes = sizes.groupBy("key", "source_size", "target", "shards", "blocks", (F.col("cell") % F.col("shards")).alias("shard"))
    return sizes.agg(F.sum("words").alias("words")).groupBy("key").applyInArrow(
        to_shards, "key string, source_size bigint, target double, shards int, shard int, quota bigint"
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    most_repeats: int = 3,
    block_words: int = 8,
    shard_words: int = 32_768,
    seed: int = 1,
    keep: tuple[str, ...] = ("*",),
) -> DataFrame:
    """Say how many words the mix takes of every row of ``docs``.

    Needs ``doc_id``, ``source`` and ``text``; has the columns named in ``keep``
    (all by default) under ``doc`` and adds ``size`` (words), ``source_size``, ``target`` (words the mix
    wants of the source) and ``taken`` (words taken, repeats counted, at most
    ``most_repeats`` times ``size``).  A source is dealt over shards of about
    ``shard_words``, so a large one is many tasks' work.  Null texts have no
    words; null is a source of its own; repeated rows count as documents; the
    same seed gives the same mix.
    """
    doc = F.struct(*keep).alias("doc")
    order = F.xxhash64("doc_id", "text", F.lit(seed)).alias("order")
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint").alias("size")
    rows = docs.select(doc, "source", order, size)
    rows = rows.withColumn("cell", F.pmod(F.shiftright("order", 8), F.lit(_CELLS)).cast("int"))
    cells = saved(rows.groupBy("source", "cell").agg(F.sum("size").alias("words")), "source-cells")
    totals = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = saved(source_targets(totals, weights, most_repeats), "source-targets")
    everything = targets.agg(F.sum("target")).first()[0] or 0
    quotas = saved(_block_quotas(targets, cells, round(everything / block_words), shard_words), "shard-blocks")

    cell = Window.partitionBy("key", "shard")
    running = cell.orderBy("order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        rows.withColumn("key", _key("source"))
        .join(quotas.select("key", "shards").distinct(), "key")
        .withColumn("shard", F.col("cell") % F.col("shards"))
        .join(quotas.drop("shards"), ["key", "shard"])
        .withColumn("end", F.sum("size").over(running))
        .withColumn("words", F.sum("size").over(cell))
        .withColumn("blocks", F.greatest(F.round(F.col("words") / block_words), F.lit(1)).cast("bigint"))
        .withColumn("quota", F.least("quota", F.col("blocks") * most_repeats))
    )
    blocks, words, quota = F.col("blocks"), F.col("words"), F.col("quota")
    start, end = F.col("end") - F.col("size"), F.col("end")

    def edge(block: Column) -> Column:
        return F.floor(block * words / blocks)

    def extra(total: Column, block: Column) -> Column:
        """Add the words this document has in ``block``, if the last, partial pass takes it."""
        chosen = F.pmod(block * F.lit(_PRIME) + F.xxhash64("key", "shard", F.lit(seed)) % blocks, blocks)
        shared = F.greatest(F.least(end, edge(block + 1)) - F.greatest(start, edge(block)), F.lit(0))
        return total + F.when(chosen < F.pmod(quota, blocks), shared).otherwise(0)

    first = F.greatest(F.floor(start * blocks / words) - 1, F.lit(0))
    last = F.least(F.floor(end * blocks / words) + 1, blocks - 1)
    partial = F.aggregate(F.sequence(first, last), F.lit(0).cast("bigint"), extra)
    taken = F.when(F.col("size") > 0, F.floor(quota / blocks) * F.col("size") + partial).otherwise(0)
    return placed.select("doc", "size", "source_size", "target", taken.cast("bigint").alias("taken"))
