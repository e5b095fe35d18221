import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockpulse.functions import (
    is_runout,
    minute_of_day,
    reading_time,
    time_text,
    weekday_hour_slot,
)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("04-03-2024 08:05:09", dt.datetime(2024, 3, 4, 8, 5, 9)),
        ("4-3-2024 8:5:9", dt.datetime(2024, 3, 4, 8, 5, 9)),
        ("29-02-2024 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
        ("30-02-2024 08:10:00", None),
        ("2024-03-12 07:45:00", None),
        ("n/a", None),
        ("", None),
        (" 04-03-2024 08:05:09", None),
        ("04-03-2024 08:05:09 ", None),
        ("04-03-2024 08:05:60", None),
        ("04-03-2024 24:00:00", None),
        ("04-13-2024 08:00:00", None),
        ("004-03-2024 08:00:00", None),
    ],
)
def test_reading_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "ts_text string")
    assert df.select(reading_time("ts_text")).first()[0] == expected


def test_time_parts_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Dublin")
    try:
        df = spark.createDataFrame([("26-03-2017 01:30:00",), ("4-3-2024 8:05:09",)], "ts_text string")
        got = df.select(
            weekday_hour_slot(reading_time("ts_text")).alias("slot"),
            time_text(reading_time("ts_text")).alias("t"),
            minute_of_day(reading_time("ts_text")).alias("m"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [tuple(r) for r in got] == [("Sunday_01", "01:30:00", 90), ("Monday_08", "08:05:09", 485)]


def test_runout_compares_text(spark):
    df = spark.createDataFrame(
        [("0", "0"), ("0", "00"), ("0", " 0"), ("0", ""), ("1", "0")], "status string, available string"
    )
    assert [r[0] for r in df.select(is_runout()).collect()] == [True, False, False, False, False]


def test_expressions_are_not_python(spark):
    df = spark.createDataFrame([("4-3-2024 8:5:9",)], "ts_text string").select(
        weekday_hour_slot(reading_time("ts_text"))
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_nothing_may_follow_a_time_or_a_number(spark):
    from dockpulse.functions.pageviews import is_int64_text
    from dockpulse.functions.readings import reading_time

    ends = ["", "\r", "\n", "\r\n", "\x85", "\u2028", " "]
    rows = spark.createDataFrame([(f"04-03-2024 08:05:09{end}", f"17{end}") for end in ends], "t string, n string")
    got = rows.select(reading_time("t").isNotNull(), is_int64_text(F.col("n"))).collect()
    assert [tuple(r) for r in got] == [(end == "", end == "") for end in ends]
