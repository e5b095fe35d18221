"""Nearest places against a comparison of all pairs."""

import math
import random

import pytest

from dockpulse.operators.neighbours import EARTH_RADIUS_M, nearest_on_globe


def metres(a, b):
    (lat, lon), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1, h)))


def city(rng, n):
    return [(44.8 + rng.gauss(0, 0.03), 20.4 + rng.gauss(0, 0.03)) for _ in range(n)]


def world(rng, n):
    return [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(n)]


@pytest.mark.parametrize("places", [
    [],
    [(10.0, 10.0)],
    [(10.0, 10.0), (-10.0, -170.0), (90.0, 0.0)],  # fewer than n others, on opposite sides
    [(1.5, 2.5)] * 6 + [(1.5, 2.6)],  # one spot for many
    [(0.0, 180.0), (0.5, -179.999), (1.0, 179.99), (89.99, 0.0), (89.98, 180.0), (-90.0, 5.0), (3.0, 170.0)],  # date line and poles
    city(random.Random(1), 150) + world(random.Random(2), 100),
])
def test_equals_all_pairs(spark, places):
    named = {f"p{i:03d}": place for i, place in enumerate(places)}
    df = spark.createDataFrame([(k, *p) for k, p in named.items()], "name string, latitude double, longitude double")
    got = {}
    for r in nearest_on_globe(df, "name", 3).orderBy("name", "rank").collect():
        assert r.distance_m == pytest.approx(metres(named[r.name], named[r.nearby_key]), abs=1e-3)
        got.setdefault(r.name, []).append(r.nearby_key)
    want = {
        k: [o for _, o in sorted((round(metres(p, q), 4), o) for o, q in named.items() if o != k)[:3]]
        for k, p in named.items() if len(named) > 1
    }
    assert got == want
