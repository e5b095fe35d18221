"""Distinct pages over ranges of days, against exact counts."""

import os

import duckdb

from dockpulse import reports
from dockpulse.plans.page_days import PageDays, distinct_pages_between
from dockpulse.sources.tables import read_table

WEEK = """
WITH f AS (SELECT file_name, covers_day AS day FROM landing_files WHERE feed = 'views')
SELECT d.day, project, language, count(DISTINCT page) AS pages
FROM (SELECT DISTINCT day FROM f) d JOIN f ON f.day BETWEEN d.day - 6 AND d.day JOIN page_views USING (file_name) GROUP BY ALL
"""


def exact(root, sql):
    con = duckdb.connect()
    for name in ("page_views", "landing_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    return {row[:-1]: row[-1] for row in con.execute(sql).fetchall()}


def near(got, want):
    return got.keys() == want.keys() and all(abs(got[k] - n) <= max(2, 0.05 * n) for k, n in want.items())


def test_weeks_come_near_the_exact_numbers(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {tuple(r)[:-1]: r.pages for r in reports.rolling_distinct_pages(spark, root).collect()}
    assert near(got, exact(root, WEEK))


def test_new_days_leave_older_summaries_alone(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    views, files = read_table(spark, root, "page_views"), read_table(spark, root, "landing_files")
    days = PageDays(spark, f"{scratch}/days")
    days.add(views, files.where("covers_day <= '2024-03-08'"))
    before = {path: os.path.getmtime(path) for path in _files(scratch)}
    days.add(views, files.where("covers_day between '2024-03-08' and '2024-03-10'"))  # the 8th again
    assert before.items() <= {path: os.path.getmtime(path) for path in _files(scratch)}.items()
    between = "SELECT project, language, count(DISTINCT page) FROM page_views JOIN landing_files USING (file_name) WHERE covers_day BETWEEN '2024-03-07' AND '2024-03-09' GROUP BY ALL"
    got = {tuple(r)[:-1]: r.pages for r in distinct_pages_between(days, "2024-03-07", "2024-03-09").collect()}
    assert near(got, exact(root, between))


def _files(folder):
    return [os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
