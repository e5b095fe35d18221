"""Run-outs by time of arrival against a direct count (made-up arrivals)."""

import datetime as dt
import random

from dockpulse.plans.arrivals import runouts_by_arrival


def test_windows_match_a_direct_count_and_run_empty(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        draw, day = random.Random(3), dt.timedelta(days=1)
        start = dt.datetime(2024, 3, 5)
        rows = [(draw.choice("KMO"), draw.randint(1, 4), start + dt.timedelta(hours=draw.choice((0, 5, 30, 150, 200)))) for _ in range(40)]
        got = runouts_by_arrival(spark.createDataFrame(rows, "station string, runouts bigint, arrived_at timestamp")).collect()
        want = []
        for at in (start + i * day for i in range(-1, 10)):
            for station in "KMO":
                if any(s == station and t < at + 2 * day for s, _, t in rows):
                    want.append((at, at + 2 * day, station, sum(n for s, n, t in rows if s == station and at <= t < at + 2 * day)))
        assert sorted(map(tuple, got)) == sorted(want)
        assert {r.runouts for r in got if r.window_start == max(x.window_start for x in got)} == {0}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
