"""Physical plans have the shape the reports are designed for."""

import os

import pytest

from dockpulse import reports
from dockpulse.plans import ingest, pageviews
from tests import fixtures


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_runout_filter_and_pruning_reach_the_scan(spark, data_dir):
    df = reports.runouts_by_station(spark, os.path.join(data_dir, "sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), IsNotNull(available), EqualTo(status,0), EqualTo(available,0)]" in text
    assert "ReadSchema: struct<status:string,station:string,available:string>" in text


def test_counts_are_combined_before_the_shuffle(spark, data_dir):
    df = reports.runouts_by_station(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "partial_count" in text


def test_arg_max_limits_rows_before_the_shuffle(spark, data_dir):
    df = reports.top_page(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert text.count("WindowGroupLimit") >= 2


def test_episode_window_runs_on_minute_groups(spark, data_dir):
    df = reports.runout_episodes_all(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    window_at = text.index("Window [")
    # the ordered window sits above the per-minute aggregate, not on raw rows
    assert "HashAggregate" in text[window_at:]


# Reports that write files before returning are left out.  Those joining file
# metadata read a second table; numbering files by arrival reads the (small)
# file table twice, once for partition sizes and once for the rows.
WRITES = {
    "reading_ingest", "page_view_ingest", "clean_readings_job", "runout_forecast_job",
    "top_page_map_reduce_job", "top_page_folder_job", "delimited_export", "readings_merge_job", "rolling_distinct_pages",
}
EXPECTED_SCANS = {
    "late_readings": 2, "stream_batches": 2, "runouts_per_file": 3, "trending_pages": 3, "feed_delivery_report": 6,
}
SCANNED = [
    name for name in dir(reports)
    if not name.startswith("_") and callable(getattr(reports, name))
    and getattr(getattr(reports, name), "__module__", "") == reports.__name__ and name not in WRITES
]


def test_top_page_sends_one_row_per_group_and_task(spark):
    plan = pageviews.top_page(fixtures.views(spark))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "page" not in exchanges[0]
    assert "WindowGroupLimit" in plan


def test_a_filter_on_the_reason_does_not_parse_lines_again(spark):
    lines = spark.createDataFrame([("a.csv", 1, "0;Pier;1;2;04-03-2024 00:00:04;3;4")], "file_name string, line_no long, line string")
    for reason in ("reason is null", "reason is not null"):
        checked = ingest.checked_reading_lines(lines).where(reason)
        # one split for the line and one for its time
        assert checked._jdf.queryExecution().optimizedPlan().toString().count("split(") == 2
