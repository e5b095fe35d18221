import pytest
from pyspark.errors import PySparkException

from dockpulse.plans import jobs, stations
from dockpulse.plans.forecast import runout_forecast
from dockpulse.sources.tables import STATION_READINGS
from tests import fixtures


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_ranking_and_count(spark):
    r = fixtures.readings(spark)
    assert rows(stations.runouts_by_station(r)) == [("King's Quay", 8), ("Mill Road", 4)]
    assert rows(stations.runout_station_count(r)) == [(2,)]
    assert rows(stations.station_runout_total(r)) == [(12,)]
    assert rows(stations.top_stations(r, 1)) == [("King's Quay", 8)]


def test_weekly_profile(spark):
    got = rows(stations.weekday_hour_profile(fixtures.readings(spark), "King's Quay"))
    assert got == [
        ("Monday_09", 3, 37.5),
        ("Monday_08", 2, 25.0),
        ("Friday_08", 1, 12.5),
        ("Monday_23", 1, 12.5),
        ("Tuesday_00", 1, 12.5),
    ]
    assert rows(stations.weekday_hour_profile(fixtures.readings(spark), "Oak Lane")) == []
    assert rows(stations.weekday_hour_profile(fixtures.readings(spark), "Nowhere")) == []


def test_episodes(spark):
    got = rows(stations.runout_episodes(fixtures.readings(spark), "King's Quay", 5))
    assert got == [
        ("King's Quay", "2017-05-01", "08:50:00", 3),
        ("King's Quay", "2017-05-01", "09:06:00", 2),
        ("King's Quay", "2017-05-01", "23:58:00", 1),
        ("King's Quay", "2017-05-02", "00:03:00", 1),
        ("King's Quay", "2017-05-05", "08:50:00", 1),
    ]


def test_gaps_and_episode_ids(spark):
    r = fixtures.readings(spark)
    gaps = sorted(
        ((str(ts), g) for s, ts, g in rows(stations.runout_gaps(r)) if s == "Mill Road"),
        key=lambda p: (p[0], -1 if p[1] is None else p[1]),
    )
    # two equal readings at 10:00: the first has no earlier run-out that day, the copy has 0
    assert gaps == [
        ("2017-05-01 08:50:00", None),
        ("2017-05-02 10:00:00", None),
        ("2017-05-02 10:00:00", 0),
        ("2017-05-07 18:00:00", None),
    ]
    ids = sorted((d, str(ts), e) for s, d, ts, e in rows(stations.runout_episode_ids(r)) if s == "King's Quay")
    assert [e for _, _, e in ids] == [1, 1, 1, 2, 2, 3, 1, 1]


def test_awkward_lines(spark):
    awkward = fixtures.lines(spark, {"awkward.csv": fixtures.AWKWARD_LINES})
    with pytest.raises(Exception):
        jobs.runout_ranking_job(awkward, "fail").ranking.collect()
    ranked = rows(jobs.runout_ranking_job(awkward, "drop").ranking)
    assert ranked == [("", 1), ("A", 1), ("G", 1), ("H", 1), ("I", 1)]
    assert rows(jobs.runout_ranking_job(awkward, "drop").stations) == [(5,)]


def test_bad_time_only_fails_when_selected(spark):
    awkward = fixtures.lines(spark, {"awkward.csv": fixtures.AWKWARD_LINES})
    assert rows(jobs.weekly_profile_job(awkward, "H", "drop")) == [("Monday_08", 1, 100.0)]
    assert rows(jobs.weekly_profile_job(awkward, "I", "drop")) == [("Sunday_01", 1, 100.0)]
    assert rows(jobs.weekly_profile_job(awkward, "G", "drop")) == []
    valid = fixtures.readings(spark, {"f.csv": [l for l in fixtures.AWKWARD_LINES if l.count(";") == 6 and '"' not in l]})
    assert rows(stations.weekday_hour_profile(valid, "H", "fail")) == [("Monday_08", 1, 100.0)]
    with pytest.raises((PySparkException, Exception)):
        stations.weekday_hour_profile(valid, "G", "fail").collect()


def test_shares_and_complement(spark):
    r = fixtures.readings(spark)
    share = {s: (n, k) for s, n, k, _ in rows(stations.station_runout_share(r))}
    assert share == {"King's Quay": (9, 8), "Mill Road": (5, 4), "Oak Lane": (3, 0)}
    assert rows(stations.stations_without_runouts(r)) == [("Oak Lane", 3)]


def test_selected_files(spark):
    r = fixtures.readings(spark)
    got = rows(stations.selected_files_runouts(r, ["readings_20170502.csv", "missing.csv"]))
    assert got == [("Mill Road", 2), ("King's Quay", 1)]
    assert rows(stations.selected_files_runouts(r, [])) == []


def test_longest_and_histogram(spark):
    r = fixtures.readings(spark)
    longest = rows(stations.longest_runout_episode(r))
    assert longest[0] == ("King's Quay", "2017-05-01", "08:50:00", 3)
    hist = rows(stations.episode_length_histogram(r))
    assert sum(a * b for a, b in hist) == 12


def test_forecast_beats_the_station_shares(spark):
    # Made-up stations: one is empty every morning, one every evening, one is new in the last week.
    rows = [
        ("0", name, "x", "y", f"{day:02d}-04-2024 {hour:02d}:{minute:02d}:00", "0" if hour in empty else "5", "z", "f")
        for name, empty, first in (("am", (7, 8), 1), ("pm", (18,), 1), ("new", (7,), 27))
        for day in range(first, 31) for hour in range(24) for minute in (0, 30)
    ]
    rows.append(("0", "am", "x", "y", "31-04-2024 07:00:00", "0", "z", "f"))  # no such day
    result = runout_forecast(spark.createDataFrame(rows, STATION_READINGS))
    hours = {(r.station, r.date.day, r.hour): r for r in result.hours.collect()}
    assert len(hours) == (7 + 7 + 4) * 24 and min(day for _, day, _ in hours) == 24
    assert all(0 <= r.predicted_share <= 1 for r in hours.values())
    assert hours["am", 24, 7].predicted_share > hours["pm", 24, 7].predicted_share
    error = result.error.first()
    assert error.forecast < 0.8 * error.station_share
    assert runout_forecast(spark.createDataFrame([], STATION_READINGS)).hours.count() == 0
