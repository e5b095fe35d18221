"""Approximate reports stay within their error bounds of the exact answers."""

import os

import pytest

from dockpulse import reports
from dockpulse.plans import estimates, stations
from dockpulse.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    exact = reports.runout_station_count(spark, root).first()[0]
    approx = reports.approx_runout_station_count(spark, root).first()[0]
    assert abs(approx - exact) <= 0.05 * exact

    exact_pages = {(r.project, r.language): r.pages for r in reports.distinct_pages_per_group(spark, root).collect()}
    approx_pages = {(r.project, r.language): r.pages for r in reports.approx_distinct_pages_per_group(spark, root).collect()}
    assert approx_pages.keys() == exact_pages.keys()
    for group, n in exact_pages.items():
        assert abs(approx_pages[group] - n) <= max(0.05 * n, 2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_episode_length_quantiles(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    lengths = sorted(r.readings for r in reports.episode_length_histogram(spark, root).collect()
                     for _ in range(r.episodes))
    n = len(lengths)
    got = {r.q: r.readings for r in reports.approx_episode_length_quantiles(spark, root).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, value in got.items():
        assert value in lengths
        shorter = sum(1 for x in lengths if x < value)
        no_longer = sum(1 for x in lengths if x <= value)
        assert shorter <= (q + 0.01) * n
        assert no_longer >= (q - 0.01) * n


@pytest.mark.parametrize("share", [0.01, 0.05])
def test_heavy_hitters(spark, data_dir, share):
    readings = read_table(spark, os.path.join(data_dir, "sf0.01"), "station_readings")
    exact = {r.station: r.runouts for r in stations.runouts_by_station(readings).collect()}
    total = sum(exact.values())
    got = {r.station: r.runouts for r in estimates.approx_top_stations(readings, share).collect()}
    for station, n in exact.items():
        if n >= share * total:
            assert station in got
    for station, n in got.items():
        assert exact[station] >= (share - 0.001) * total
        assert abs(n - exact[station]) <= 0.001 * total
