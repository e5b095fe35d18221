"""Loads into the clean readings table (rows are made up for the tests)."""

import datetime as dt
import glob
import random

from dockpulse.plans.ingest import CLEAN_COLUMNS, checked_reading_lines, clean_readings, last_readings
from dockpulse.plans.merge import CleanReadings, merge_landed_files
from tests import fixtures

DAY = dt.date(2024, 3, 4)


def load(spark, table, files):
    table.merge(last_readings(checked_reading_lines(fixtures.lines(spark, files))), DAY)


def log(table):
    return sorted((r.load, r.reading_date.day, r.added, r.replaced, r.readings) for r in table.log().collect())


def test_a_load_rewrites_only_the_dates_it_changes(spark, scratch):
    table = CleanReadings(spark, f"{scratch}/t")
    assert table.read().count() == 0 and table.read().columns == CLEAN_COLUMNS
    first = {"b.csv": ["0;A;x;y;1-5-2017 8:00:00;0;9", "0;A;x;y;02-05-2017 08:00:00;0;9", "0;;x;y;02-05-2017 08:00:00;0;9"]}
    load(spark, table, first)
    assert log(table) == [(0, 1, 1, 0, 1), (0, 2, 2, 0, 2)]
    files = set(glob.glob(f"{scratch}/t/**/*.parquet", recursive=True))

    load(spark, table, first)  # again: nothing changes
    load(spark, table, {"a.csv": ["0;A;x;y;1-5-2017 8:00:00;5;4"]})  # an older file doesn't displace a newer one's line
    assert set(glob.glob(f"{scratch}/t/**/*.parquet", recursive=True)) == files

    load(spark, CleanReadings(spark, f"{scratch}/t"), {"c.csv": ["0;A;x;y;2-5-2017 8:00:00;7;2", "0;B;x;y;2-5-2017 8:00:00;7;2"]})
    table = CleanReadings(spark, f"{scratch}/t")
    assert log(table)[2:] == [(1, 2, 1, 1, 3)]
    new = set(glob.glob(f"{scratch}/t/**/*.parquet", recursive=True)) - files
    assert {path.split("/")[-2] for path in new if "/rows/" in path} == {"reading_date=2017-05-02"}
    got = sorted((r.station, r.ts.day, r.available, r.file_name) for r in table.read().collect())
    assert got == [("", 2, "0", "b.csv"), ("A", 1, "0", "b.csv"), ("A", 2, "7", "c.csv"), ("B", 2, "7", "c.csv")]


def test_a_load_that_died_leaves_no_trace(spark, scratch):
    table = CleanReadings(spark, f"{scratch}/t")
    load(spark, table, {"b.csv": ["0;A;x;y;1-5-2017 8:00:00;0;9"]})
    table.read().write.partitionBy("reading_date").parquet(f"{scratch}/t/rows/000001-unfinished")
    assert CleanReadings(spark, f"{scratch}/t").read().count() == 1


def test_loads_by_day_end_in_the_table_of_one_load(spark, scratch):
    draw = random.Random(1)
    files = {
        f"f{i}.csv": [f"0;{draw.choice('ABC')};x;y;{draw.randint(1, 4)}-5-2017 {draw.randint(0, 5)}:00:00;{draw.randint(0, 9)};1" for _ in range(40)]
        + ["bad line", "0;A;x;y;31-2-2017 8:00:00;0;9"]
        for i in range(6)
    }
    lines = fixtures.lines(spark, files)
    arrivals = [(f"f{i}.csv", "readings_raw", DAY, dt.datetime(2024, 3, draw.randint(5, 8), 12, tzinfo=dt.timezone.utc)) for i in range(6)]
    landing = spark.createDataFrame(arrivals, "file_name string, feed string, covers_day date, arrived_at timestamp")
    merged = merge_landed_files(spark, lines, landing, f"{scratch}/t", f"{scratch}/q")
    whole = clean_readings(spark, lines, f"{scratch}/t1", f"{scratch}/q1")
    assert sorted(merged.read().collect()) == sorted(whole.collect())
    reasons = [r.reason for r in spark.read.parquet(f"{scratch}/q").collect()]
    assert sorted(reasons) == ["field count"] * 6 + ["time"] * 6
