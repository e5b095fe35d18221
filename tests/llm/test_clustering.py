"""K-means in whole numbers against a plain computation."""

import hashlib

import numpy as np
import pytest

from dockpulse.llm.clustering import Rotation, cluster_vectors, nearest, whole

SCHEMA = "vec_id long, embedding array<float>, vector string, cluster int"


def lloyd(ids, vectors, k, rounds):
    """Python integers throughout."""
    vectors = [[int(np.floor(float(np.float32(x)) * 1024)) for x in v] for v in vectors]
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]
    for turn in range(rounds + 1):
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for v in vectors]
        best = [row.index(min(row)) for row in distances]
        if turn < rounds:
            groups = [[v for v, b in zip(vectors, best) if b == c] for c in range(len(centroids))]
            centroids = [[sum(x) // len(g) for x in zip(*g)] if g else old for g, old in zip(groups, centroids)]
    return sorted((i, b, row[b]) for i, b, row in zip(ids, best, distances)), [tuple(c) for c in centroids]


@pytest.mark.parametrize("size", [1.0, 3e5])
def test_clusters_match_a_plain_computation(spark, size):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(5, 6))
    vectors = (size * (centres[draw.integers(0, 5, 150)] + 0.3 * draw.normal(size=(150, 6)))).tolist()
    vectors += [vectors[0]] * 40  # copies
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors)]
    odd = [(900, None, "x", 1), (901, [1.0, None] * 3, "x", 1), (902, [float("inf")] * 6, "x", 1), (903, [1.0], "x", 1), (904, [float("nan")] * 6, "x", 1)]
    found = cluster_vectors(spark.createDataFrame(rows + odd, SCHEMA), k=4, rounds=3, dims=6, lead=2)
    want, centroids = lloyd(list(range(len(vectors))), vectors, 4, 3)
    assert sorted(map(tuple, found.vectors.collect())) == want and found.centroids == centroids


def test_few_equal_and_no_vectors(spark):
    rows = [(i, [0.5] * 4, None, None) for i in range(3)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), dims=4)
    assert sorted(map(tuple, found.vectors.collect())) == [(0, 0, 0), (1, 0, 0), (2, 0, 0)] and len(found.centroids) == 3
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).vectors.count() == 0


def test_bounds_never_lose_the_nearest_centroid():
    draw = np.random.default_rng(5)
    vectors = draw.integers(-50, 50, (2000, 12)).astype(float)
    centroids = [tuple(map(int, row)) for row in vectors[:9]]
    rotation = Rotation(vectors[:300], 3)
    best, distance = nearest(vectors, rotation(vectors), centroids, rotation(np.array(centroids, float)))
    every = ((whole(vectors)[:, None] - np.array(centroids)[None]) ** 2).sum(axis=2)
    assert (best == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
