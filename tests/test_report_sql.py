"""Every report with expected-rows SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from dockpulse import reports
from dockpulse.plans import sql
from tests.compare import duckdb_rows, duckdb_schema, normalised, same_multiset

# Reports whose order is not part of their definition.
UNORDERED = {
    "runout_readings", "station_readings_for", "unparsed_reading_times", "runout_slots",
    "runout_time_parts", "runout_gaps", "runout_episode_ids", "last_record_per_page",
    "malformed_reading_lines", "bad_view_lines", "reading_ingest", "page_view_ingest",
    "late_readings", "delimited_export", "clean_readings_job", "runout_subtotals",
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_report_matches_its_sql(spark, data_dir, scale, name):
    root = os.path.join(data_dir, scale)
    df = getattr(reports, name)(spark, root)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == duckdb_schema(root, sql.load(name))
    got = [tuple(r) for r in df.collect()]
    expected = duckdb_rows(root, sql.load(name))
    ok, message = same_multiset(got, expected)
    assert ok, message
    if name not in UNORDERED:
        assert normalised(got) == normalised(expected)
