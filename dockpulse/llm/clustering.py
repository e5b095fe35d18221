"""Exact k-means of vectors, with distances bounded in a rotated space.

A rotation along the principal components puts most of a vector's length into
its first coordinates.  Each vector keeps those and the norm of the rest.  The
squared distance between the first coordinates, plus the squared difference of
the norms, is never more than the true squared distance, so it rules out most
centroids.  Those left are compared in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.session import saved

#: From this size on, components are compared in Python integers, which don't overflow.
_WIDE = 1 << 27
#: Components beyond this don't fit the decimal sums.
_LARGEST = 1e27


@dataclass(frozen=True)
class Clusters:
    """``vectors`` has ``vec_id``, ``cluster`` and ``distance`` (squared, to the centroid); centroids are whole numbers."""

    vectors: DataFrame
    centroids: list[tuple[int, ...]]


def whole(vectors: np.ndarray) -> np.ndarray:
    """Whole numbers held in floats as integers, wide enough for exact squared distances."""
    if not vectors.size or np.abs(vectors).max() < _WIDE:
        return vectors.astype(np.int64)
    return np.array([[int(x) for x in row] for row in vectors.tolist()], object)


class Rotation:
    """The principal axes of a sample of vectors; ``lead`` coordinates are kept."""

    def __init__(self, sample: np.ndarray, lead: int):
        self.middle = sample.mean(axis=0)
        _, axes = np.linalg.eigh(np.cov(sample - self.middle, rowvar=False)) if len(sample) > 1 else (0, np.eye(len(self.middle)))
        self.axes, self.lead = axes[:, ::-1], lead

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """One row per vector: its leading coordinates, then the norm of the others."""
        turned = (vectors.astype(float) - self.middle) @ self.axes
        return np.column_stack([turned[:, : self.lead], np.linalg.norm(turned[:, self.lead :], axis=1)])


def nearest(vectors: np.ndarray, turned: np.ndarray, centroids: list[tuple[int, ...]], turned_centroids: np.ndarray):
    """The nearest centroid of every vector (ties to the smaller number) and the squared distance.

    ``vectors`` are whole numbers in floats; ``turned`` has their bounds.
    """
    exact = whole(vectors)
    centres = np.array(centroids, object if exact.dtype == object or max(map(abs, sum(centroids, ()))) >= _WIDE else np.int64)
    least = ((turned[:, None, :] - turned_centroids[None]) ** 2).sum(axis=2)
    # What rounding can add to a bound, and a little more.
    slack = 1e-9 * ((turned**2).sum(axis=1) + (turned_centroids**2).sum(axis=1).max() + 1)
    best = least.argmin(axis=1)
    distance = ((exact - centres[best]) ** 2).sum(axis=1)
    for number, centre in enumerate(centres):
        left = np.flatnonzero((least[:, number] <= distance.astype(float) + slack) & (best != number))
        found = ((exact[left] - centre) ** 2).sum(axis=1)
        closer = (found < distance[left]) | ((found == distance[left]) & (number < best[left]))
        best[left[closer]], distance[left[closer]] = number, found[closer]
    return best, distance


def _usable(dims: int, scale: int):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, packed = [], []
            for vec_id, vector in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                if vector is None or len(vector) != dims or None in vector:
                    continue
                scaled = np.floor(np.array(vector, np.float64) * scale)
                if np.all(np.abs(scaled) < _LARGEST):  # false for NaN too
                    ids.append(vec_id)
                    packed.append(scaled.astype("<f8").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], ["vec_id", "vector"])

    return convert


def _unpacked(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, width)


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3,
    dims: int = 64, scale: int = 1024, lead: int = 16, sample: int = 4096,
) -> Clusters:
    """Lloyd's k-means over every vector with ``dims`` components, in whole numbers.

    ``vectors`` has ``vec_id`` and ``embedding``; components count as
    ``floor(scale * x)``.  The ``k`` vectors whose seeded id hashes lowest are
    the first centroids.  In each round a centroid becomes the floor of its
    vectors' mean; one without vectors stays.  Null vectors, those of another
    length and those with null, non-finite or astronomic components (1e27)
    take no part; repeated rows each count; with fewer than ``k`` vectors each
    is a centroid; an empty table gives no rows.  A distance that 64 bits can't
    hold is null.  Other columns are ignored.

    The rotation comes from about ``sample`` vectors picked by hash; it only
    affects how many centroids are ruled out, not the result.  Of each round
    only the centroids' sums reach the driver.
    """
    spark = vectors.sparkSession
    plain = vectors.select(F.col("vec_id").cast("bigint"), "embedding").mapInArrow(_usable(dims, scale), "vec_id bigint, vector binary")
    rows = saved(plain, "whole-vectors")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(place.asc_nulls_last(), "vector").limit(k).collect()
    if not first:
        return Clusters(spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), [])
    centroids = [tuple(int(x) for x in np.frombuffer(r["vector"], "<f8")) for r in first]

    part = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(1 << 30)) < F.lit((1 << 30) * sample / rows.count())
    picked = [r["vector"] for r in rows.where(part).select("vector").collect()] or [first[0]["vector"]]
    rotation = Rotation(np.frombuffer(b"".join(picked), "<f8").reshape(-1, dims), min(lead, dims))

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = [x.tobytes() for x in rotation(_unpacked(batch["vector"], dims))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(turned, pa.binary())], ["vec_id", "vector", "turned"])

    stored = saved(rows.mapInArrow(turn, "vec_id bigint, vector binary, turned binary"), "rotated-vectors")

    def assigned(batch: pa.RecordBatch, centres: list[tuple[int, ...]], turned_centres: np.ndarray):
        found = _unpacked(batch["vector"], dims)
        width = rotation.lead + 1
        return found, *nearest(found, _unpacked(batch["turned"], width), centres, turned_centres)

    for _ in range(rounds):
        turned_centroids = rotation(np.array(centroids, float))

        def add_up(batches: Iterator[pa.RecordBatch], centres=centroids, turned_centres=turned_centroids):
            sums = [[0] * (dims + 1) for _ in centres]  # the last one counts
            for batch in batches:
                found, best, _ = assigned(batch, centres, turned_centres)
                for number in np.unique(best).tolist():
                    members = whole(found[best == number])
                    total = [*members.sum(axis=0).tolist(), len(members)]
                    sums[number] = [a + b for a, b in zip(sums[number], total)]
            flat = [(c, d, str(x)) for c, row in enumerate(sums) if row[-1] for d, x in enumerate(row)]
            columns = list(zip(*flat)) or [(), (), ()]
            types = pa.int32(), pa.int32(), pa.string()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["cluster", "dim", "part"])

        parts = stored.select("vector", "turned").mapInArrow(add_up, "cluster int, dim int, part string")
        sums = {
            (r["cluster"], r["dim"]): int(r["total"])
            for r in parts.groupBy("cluster", "dim").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
        }
        moved = [
            tuple(sums[c, d] // sums[c, dims] for d in range(dims)) if (c, dims) in sums else old
            for c, old in enumerate(centroids)
        ]
        if moved == centroids:
            break  # no later round would change anything
        centroids = moved

    turned_centroids = rotation(np.array(centroids, float))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, best, distance = assigned(batch, centroids, turned_centroids)
            distance = [x if x < 1 << 63 else None for x in distance.tolist()]
            columns = [batch["vec_id"], pa.array(best, pa.int32()), pa.array(distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return Clusters(stored.mapInArrow(label, "vec_id bigint, cluster int, distance bigint"), centroids)
