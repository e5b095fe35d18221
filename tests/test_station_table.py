"""Readings stored by station, hourly status, nearby bikes and missing languages on small made-up rows."""

import datetime as dt
from collections import Counter

from dockpulse.plans.hourly import hourly_station_status
from dockpulse.plans.nearby import nearby_bikes
from dockpulse.plans.pageviews import missing_page_languages
from dockpulse.plans.scorecards import station_scorecards, store_by_station, stored_episodes
from dockpulse.plans.stations import episodes
from dockpulse.sources.tables import PAGE_VIEWS, STATION_READINGS
from tests import fixtures


def rows(df):
    return [tuple(r) for r in df.collect()]


def reading(station, time, bikes, status="0", lat="10.0", lon="20.0"):
    return (status, station, lat, lon, time, bikes, "9", "f")


def test_stored_readings_need_no_shuffle(spark, scratch):
    readings = fixtures.readings(spark)
    stored = store_by_station(readings, "readings_for_episodes", f"{scratch}/stored", buckets=4)
    assert Counter(rows(stored.select(*readings.columns))) == Counter(rows(readings))
    found = stored_episodes(stored, 5)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    columns = ["station", "date", "episode", "start_ts", "end_ts", "readings"]
    assert Counter(rows(found.select(*columns))) == Counter(rows(episodes(readings, None, 5).select(*columns)))


def test_scorecards_of_odd_stations(spark, scratch):
    given = [
        reading("", "n/a", "0"), reading("", "n/a", "0"),  # run-outs without a time
        reading("Pier", "1-5-2017 8:00:00", "4", status="1"),
        reading("Mole", "01-05-2017 09:00:00", "0"), reading("Mole", "02-05-2017 08:00:00", "0"),
    ]
    stored = store_by_station(spark.createDataFrame(given, STATION_READINGS), "odd_readings", f"{scratch}/odd")
    assert rows(station_scorecards(stored)) == [
        ("", 2, 2, None, 0, 0, None),
        ("Mole", 2, 2, dt.datetime(2017, 5, 2, 8), 2, 1, "Monday_09"),
        ("Pier", 1, 0, dt.datetime(2017, 5, 1, 8), 0, 0, None),
    ]
    nothing = store_by_station(spark.createDataFrame([], STATION_READINGS), "no_readings", f"{scratch}/none")
    assert rows(station_scorecards(nothing)) == []


def test_hours_between_readings(spark):
    given = [
        reading("Pier", "01-05-2017 08:00:00", "7"), reading("Pier", "01-05-2017 08:00:00", "5"),
        reading("Pier", "01-05-2017 08:59:59", "3"), reading("Pier", "01-05-2017 10:30:01", "0"),
        reading("Pier", "01-05-2017 10:40:00", "2", status="1"), reading("Pier", "01-05-2017 10:45:00", "-1"),
        reading("Pier", "01-05-2017 10:50:00", "9" * 30), reading("Pier", "31-12-2017 23:30:00", "8"),
    ]
    df = spark.createDataFrame(given, STATION_READINGS)
    hour = dt.datetime(2017, 5, 1)
    found = rows(hourly_station_status(df, max_age=2).where("hour < '2017-06-01'"))
    assert found == [
        ("Pier", hour.replace(hour=8), 5, 0), ("Pier", hour.replace(hour=9), 3, 0),
        ("Pier", hour.replace(hour=10), 3, 60), ("Pier", hour.replace(hour=11), 0, 29),
        ("Pier", hour.replace(hour=12), 0, 89),
    ]
    last = rows(hourly_station_status(df, max_age=1).where("hour > '2017-06-01'"))
    assert last == [("Pier", dt.datetime(2018, 1, 1), 8, 30)]
    assert {r[1].hour for r in rows(hourly_station_status(df, max_age=0))} == {8}


def test_bikes_up_to_five_minutes_away(spark):
    given = [reading("Pier", f"01-05-2017 {time}", "0") for time in ("08:00:00", "08:00:00", "08:20:00", "09:00:00", "10:00:00")]
    given += [
        reading("MOLE", "01-05-2017 08:05:00", "2", lon="20.1"),  # exactly five minutes after two run-outs
        reading("mole ", "01-05-2017 08:14:59", "2", lon="20.1"),  # a second too early
        reading("Mole", "01-05-2017 08:55:00", "0", lon="20.1"),  # near, but empty
        reading("Mole", "01-05-2017 10:01:00", "3", status="1", lon="20.1"),  # out of service
        reading("Nowhere", "01-05-2017 08:00:00", "0", lat="n/a"), reading(" ", "01-05-2017 08:00:00", "0"),
    ]
    found = rows(nearby_bikes(spark.createDataFrame(given, STATION_READINGS)).drop("distance_m"))
    assert found == [("mole", 1, "pier", 1, 1, 0), ("pier", 1, "mole", 5, 4, 2)]


def test_nearby_bikes_holds_no_table_of_readings_before_the_shuffle(spark):
    readings = spark.createDataFrame([reading("Pier", "01-05-2017 08:00:00", "0")], STATION_READINGS)
    lines = nearby_bikes(readings)._jdf.queryExecution().executedPlan().toString().splitlines()
    below = [lines[i + 1] for i, line in enumerate(lines) if "Exchange hashpartitioning(station_key" in line and " stretch" in line and "second" not in line]
    assert below and not any("Aggregate" in line for line in below)


def test_missing_languages_of_large_and_small_ones(spark):
    records = [("wiki", f"Page {i:03d}", "en", 1000 - i // 3) for i in range(200)]
    records += [("wiki", f"Page {i:03d}", "de", 5) for i in range(0, 200, 2)] + [("wiki", "Nur hier", "de", None)]
    records += [("wiki", "Page 001", "fr", 0), ("dict", "Alone", "en", 7)]
    df = spark.createDataFrame([(*r, "f", i) for i, r in enumerate(records)], PAGE_VIEWS)
    views, having = Counter(), {}
    for project, page, language, seen in records:
        views[project, page] += seen or 0
        having.setdefault((project, page), set()).add(language)
    want = []
    for project, language in sorted({(r[0], r[2]) for r in records}):
        lacking = sorted((-views[k], k[1]) for k in having if k[0] == project and language not in having[k])
        want += [(project, language, i + 1, page, -v, len(having[project, page])) for i, (v, page) in enumerate(lacking[:7])]
    assert rows(missing_page_languages(df, 7)) == want
