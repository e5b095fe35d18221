"""Properties that tie reports to each other."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dockpulse.plans import pageviews, stations
from dockpulse.sources.tables import PAGE_VIEWS, read_table
from dockpulse.streaming import jobs, per_batch
from tests import fixtures
from tests.test_streaming import land


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize(
    "report",
    [stations.runouts_by_station, stations.runout_episodes_all, stations.weekday_hour_profile_all,
     stations.longest_runout_episode],
)
def test_station_reports_ignore_row_order_and_partitioning(spark, data_dir, report):
    readings = read_table(spark, os.path.join(data_dir, "sf0.01"), "station_readings")
    shuffled = readings.repartition(7).orderBy(F.rand(seed=11)).repartition(5)
    assert rows(report(readings)) == rows(report(shuffled))


def test_top_page_ignores_row_order(spark, data_dir):
    views = read_table(spark, os.path.join(data_dir, "sf0.01"), "page_views")
    shuffled = views.repartition(9).orderBy(F.rand(seed=3))
    assert rows(pageviews.top_page(views)) == rows(pageviews.top_page(shuffled))


def test_percentages_sum_to_one_hundred(spark, data_dir):
    readings = read_table(spark, os.path.join(data_dir, "sf0.01"), "station_readings")
    totals = defaultdict(float)
    for station, _, _, pct in rows(stations.weekday_hour_profile_all(readings)):
        totals[station] += pct
    assert totals and all(abs(t - 100.0) < 1e-9 for t in totals.values())


def test_episode_readings_sum_to_counted_runouts(spark, data_dir):
    readings = read_table(spark, os.path.join(data_dir, "sf0.01"), "station_readings")
    per_station = defaultdict(int)
    for station, _, _, n in rows(stations.runout_episodes_all(readings)):
        per_station[station] += n
    counted = dict(rows(stations.timed_runouts(readings).groupBy("station").count()))
    assert per_station == counted


def test_single_file_stream_equals_top_page(spark, scratch):
    land(f"{scratch}/landing", PAGE_VIEWS, [fixtures.view_rows()])
    jobs.top_page_per_batch(spark, f"{scratch}/landing", f"{scratch}/job")
    streamed = [r[1:] for r in rows(per_batch.top_pages_by_batch(spark, f"{scratch}/job/top"))]
    assert streamed == rows(pageviews.top_page(fixtures.views(spark)))
