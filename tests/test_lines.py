import pytest

from dockpulse.sources.lines import page_views_from_lines, readings_from_lines
from dockpulse.sources.tables import VIEW_LINES
from tests import fixtures


def test_reading_lines_split_and_quarantine(spark):
    lines = fixtures.lines(spark, {"awkward.csv": fixtures.AWKWARD_LINES})
    parsed = readings_from_lines(lines, "quarantine")
    bad = sorted((r.line_no, r.fields) for r in parsed.rejected.collect())
    assert bad == [(2, 6), (3, 8), (4, 1), (5, 8)]
    good = {r.line_no: r for r in parsed.rows.collect()}
    assert good[1].field_6 == ""
    assert good[7].station == ""
    assert len(good) + len(bad) == len(fixtures.AWKWARD_LINES)


def test_reading_lines_keep_exact_text(spark):
    # a byte-order mark and spaces are kept as they are
    lines = fixtures.lines(spark, {"f.csv": ["﻿0;S ;x;y;1-1-2024 0:0:0; 0;z"]})
    row = readings_from_lines(lines, "fail").rows.first()
    assert row.status == "﻿0" and row.station == "S " and row.available == " 0"


def test_fail_policy_raises(spark):
    lines = fixtures.lines(spark, {"f.csv": ["0;A;x;y;t;0;1", "0;B"]})
    with pytest.raises(Exception):
        readings_from_lines(lines, "fail").rows.collect()
    with pytest.raises(ValueError):
        readings_from_lines(lines, "ignore")


@pytest.mark.parametrize(
    "views_text, valid",
    [
        ("17", True), ("-4", True), ("007", True), ("0", True),
        ("9223372036854775807", True), ("-9223372036854775808", True),
        ("9223372036854775808", False), ("99999999999999999999", False),
        (" 17", False), ("17 ", False), ("3.0", False), ("12k", False), ("", False),
        ("n/a", False), ("+5", False),
    ],
)
def test_views_number_check(spark, views_text, valid):
    df = spark.createDataFrame([("f", 1, f"wiki;P;en;{views_text}")], VIEW_LINES)
    parsed = page_views_from_lines(df, "drop")
    assert parsed.rows.count() == (1 if valid else 0)
    reasons = [r.reason for r in parsed.rejected.collect()]
    assert reasons == ([] if valid else ["views"])


def test_view_field_count(spark):
    rows = [("f", 1, "wiki;P;en"), ("f", 2, "wiki;P;Q;en;5"), ("f", 3, ""), ("f", 4, "wiki;P;en;5")]
    parsed = page_views_from_lines(spark.createDataFrame(rows, VIEW_LINES), "quarantine")
    assert sorted((r.line_no, r.reason) for r in parsed.rejected.collect()) == [
        (1, "fields"), (2, "fields"), (3, "fields")
    ]
    assert [tuple(r) for r in parsed.rows.collect()] == [("f", 4, "wiki", "P", "en", 5)]
    with pytest.raises(Exception):
        page_views_from_lines(spark.createDataFrame(rows, VIEW_LINES), "fail").rows.collect()
