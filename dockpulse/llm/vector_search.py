"""Exact nearest vectors by inner product, with branch-and-bound over dimensions.

Vectors are stored by dimension in blocks of rows.  Scores build up a few
dimensions at a time; after each step, what the remaining dimensions can still
add (at most the product of their norms) rules out rows that can't reach the
best ones, and the survivors are compacted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.session import saved

#: Components beyond this are refused: their products don't fit the decimal scores.
_LARGEST = 1 << 57
_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score string"


def _whole_vectors(scale: int):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, packed = [], []
            for vec_id, vector in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                if vec_id is None or vector is None or None in vector:
                    continue
                scaled = np.floor(np.array(vector, np.float64) * scale)
                if np.all(np.abs(scaled) < _LARGEST):  # false for NaN too
                    ids.append(vec_id)
                    packed.append(scaled.astype("<i8").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], ["id", "vector"])

    return convert


def _columns(vectors: list[bytes], dims: int) -> np.ndarray:
    """One row per dimension; shorter vectors end in zeros."""
    out = np.zeros((dims, len(vectors)), np.int64)
    for i, vector in enumerate(vectors):
        out[: len(vector) // 8, i] = np.frombuffer(vector, "<i8")
    return out


def _fit_64_bits(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether every inner product of columns of ``a`` and ``b`` does."""
    return not a.size or not b.size or float(np.abs(a).max()) * float(np.abs(b).max()) * len(a) < 1 << 62


def best_rows(query: np.ndarray, columns: np.ndarray, rest: np.ndarray, skip: np.ndarray, k: int, step: int):
    """Rows that may be among the ``k`` best by inner product, with exact scores.

    ``rest[i]`` holds the rows' norms over dimensions ``i * step`` and up;
    ``skip`` marks rows left out.  Rows tied with the k-th best are all kept.
    """
    alive = np.flatnonzero(~skip)
    score = np.zeros(len(alive), columns.dtype)
    for i, start in enumerate(range(0, len(query), step)):
        score = score + query[start : start + step] @ columns[start : start + step, alive]
        if len(alive) > k:
            reach = np.linalg.norm(query[start + step :].astype(float)) * rest[i + 1][alive] * (1 + 1e-9)
            so_far = score.astype(float)
            reach = reach + 1e-12 * np.abs(so_far)  # what rounding can hide
            stay = so_far + reach >= np.partition(so_far - reach, -k)[-k]
            alive, score = alive[stay], score[stay]
    return alive, score


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    block_rows: int = 4096,
    block_queries: int = 1024,
    step: int = 8,
) -> DataFrame:
    """For each query its ``k`` highest-scoring other rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition
    on ``vec_id``.  Components count as ``floor(scale * x)``; ties go to the
    smaller id.  Rows with a null id, a null vector, or null, non-finite or
    astronomic components (2 to the power of 57) take no part; a shorter vector
    ends in zeros; rows that repeat an id are vectors of their own, and each
    that is a query has its own ranks.  A score that 64 bits can't hold is null.
    Every block of queries meets every block of rows once, in a task that holds
    only those two.
    """
    plain = vectors.select(F.col("vec_id").cast("bigint"), "embedding").mapInArrow(
        _whole_vectors(scale), "id bigint, vector binary"
    )
    rows = saved(plain.withColumn("row", F.monotonically_increasing_id()), "whole-vectors")
    queries = rows.withColumnRenamed("id", "vec_id").where(is_query).withColumnRenamed("vec_id", "id")
    row_blocks = -(-rows.count() // block_rows) or 1
    query_blocks = -(-queries.count() // block_queries) or 1

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")

    own = [F.col(c).alias(c) for c in ("row", "id", "vector")]  # columns that both sides had in common would be lost
    candidates = rows.select(block(row_blocks).alias("rows"), every(query_blocks).alias("queries"), *own)
    asked = queries.select(every(row_blocks).alias("rows"), block(query_blocks).alias("queries"), "row", "id", "vector")

    def search(asked_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        asks, found = asked_rows["vector"].to_pylist(), candidate_rows["vector"].to_pylist()
        dims = max((len(v) // 8 for v in asks + found), default=0)
        query_columns, columns = _columns(asks, dims), _columns(found, dims)
        squares = columns.astype(float) ** 2
        rest = [np.sqrt(squares[start:].sum(axis=0)) for start in range(0, dims + step, step)]
        if not _fit_64_bits(query_columns, columns):
            query_columns, columns = query_columns.astype(object), columns.astype(object)
        ids, numbers = candidate_rows["id"].to_numpy(), candidate_rows["row"].to_numpy()
        out = []
        for i, (query, query_id) in enumerate(zip(asked_rows["row"].to_pylist(), asked_rows["id"].to_pylist())):
            alive, score = best_rows(query_columns[:, i], columns, rest, numbers == query, k, step)
            best = sorted(zip((-score).tolist(), ids[alive].tolist()))[:k]
            out += [(query, query_id, vec_id, str(-score)) for score, vec_id in best]
        types = pa.int64(), pa.int64(), pa.int64(), pa.string()
        parts = list(zip(*out)) or [()] * 4
        return pa.table([pa.array(p, t) for p, t in zip(parts, types)], ["query", "query_id", "vec_id", "score"])

    pairs = asked.groupBy("rows", "queries").cogroup(candidates.groupBy("rows", "queries"))
    scored = pairs.applyInArrow(search, _SCHEMA).withColumn("score", F.col("score").cast("decimal(38,0)"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    best = scored.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", F.expr("try_cast(score as bigint)").alias("score"))
