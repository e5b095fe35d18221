"""Ingest and two-step jobs over small made-up files."""

import os

import pytest

from dockpulse.plans import ingest, jobs, stations
from dockpulse.sinks.delimited import read_lines
from dockpulse.sources.tables import VIEW_LINES
from tests import fixtures


def test_ingest_readings_writes_table_and_quarantine(spark, scratch):
    lines = fixtures.lines(spark, {"awkward.csv": fixtures.AWKWARD_LINES})
    loaded = ingest.ingest_readings(spark, lines, f"{scratch}/t", f"{scratch}/q")
    assert loaded.count() == 6
    assert spark.read.parquet(f"{scratch}/q").count() == 4
    # an existing table folder is never overwritten
    with pytest.raises(Exception):
        ingest.ingest_readings(spark, lines, f"{scratch}/t", f"{scratch}/q2")
    with pytest.raises(Exception):
        ingest.ingest_readings(spark, lines, f"{scratch}/t3", f"{scratch}/q3", on_malformed="fail")
    assert not os.path.exists(f"{scratch}/q3")


def test_ingest_page_views_reasons(spark, scratch):
    rows = [("f", 1, "wiki;A;en;5"), ("f", 2, "wiki;B;en;5k"), ("f", 3, "wiki;B;en"), ("f", 4, "wiki;C;en;-2")]
    loaded = ingest.ingest_page_views(spark, spark.createDataFrame(rows, VIEW_LINES), f"{scratch}/t", f"{scratch}/q")
    assert sorted((r.seq, r.views) for r in loaded.collect()) == [(1, 5), (4, -2)]
    assert sorted((r.line_no, r.reason) for r in spark.read.parquet(f"{scratch}/q").collect()) == [
        (2, "views"), (3, "fields")
    ]


def test_map_reduce_job(spark, scratch):
    rows = [
        (name, i + 1, line)
        for name, ls in {**fixtures.VIEW_FILES, "bad.txt": ["wiki;X;en;n/a", ""]}.items()
        for i, line in enumerate(ls)
    ]
    lines = spark.createDataFrame(rows, VIEW_LINES)
    ranked = [(r.project_language, r.page, r.views)
              for r in jobs.top_page_map_reduce_job(spark, lines, f"{scratch}/job").collect()]
    assert ranked == [("wiki_en", "Beta", 80), ("voyage_en", "Delta", 30), ("wiki_es", "Alpha", 9)]
    map_lines = [r.value for r in spark.read.text(f"{scratch}/job/map").collect()]
    assert "Alpha\t9;wiki;es" in map_lines and all(line.count("\t") == 1 for line in map_lines)
    result = sorted(r.value for r in spark.read.text(f"{scratch}/job/result").collect())
    assert result == ["voyage_en\tDelta\t30", "wiki_en\tBeta\t80", "wiki_es\tAlpha\t9"]


# Titles with characters that some readers take for the end of a line or field.
ODD_TITLES = ["a\rb", "tab\there", "next\x85line", "para\u2028graph", "", "plain"]


def odd_title_lines():
    return [f"wiki;{title};l{i};{i + 1}" for i, title in enumerate(ODD_TITLES)]


def test_text_between_steps_keeps_every_title(spark, scratch):
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(odd_title_lines())], VIEW_LINES)
    ranked = jobs.top_page_map_reduce_job(spark, lines, f"{scratch}/job")
    want = {f"l{i}": (title, i + 1) for i, title in enumerate(ODD_TITLES)}
    assert {r.language: (r.page, r.views) for r in ranked.collect()} == want
    written = {r.line for r in read_lines(spark, f"{scratch}/job/result").collect()}
    assert written == {f"wiki_l{i}\t{title}\t{i + 1}" for i, title in enumerate(ODD_TITLES)}


def test_top_pages_of_a_text_folder(spark, scratch):
    os.makedirs(f"{scratch}/in")
    files = {**fixtures.VIEW_FILES, "odd.txt": [*odd_title_lines(), "bad line", "wiki;Alone;xx;3", "dict;Alone;yy;1"]}
    for name, lines in files.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(lines) + "\n")
    got = {(r.project, r.language): tuple(r)[2:] for r in jobs.top_page_folder_job(spark, f"{scratch}/in", f"{scratch}/w").collect()}
    assert got[("wiki", "en")] == ("Alpha", 100, "Beta", 80, False)
    assert got[("voyage", "en")] == ("Delta", 30, "Delta", 30, True)
    assert got[("wiki", "xx")] == ("Alone", 3, None, None, False)
    assert all(got[("wiki", f"l{i}")] == (t, i + 1, t, i + 1, True) for i, t in enumerate(ODD_TITLES))


@pytest.mark.parametrize("bad", ["0;A;x;y;not a time;0;9", "too;short"])
def test_jobs_fail_on_bad_input_when_asked(spark, bad):
    lines = fixtures.lines(spark, {"f": [bad]})
    with pytest.raises(Exception):
        jobs.weekly_profile_job(lines, "A").collect()
    with pytest.raises(Exception):
        jobs.runout_episode_job(lines, "A").collect()
    with pytest.raises(Exception):
        jobs.top_page_job(lines).collect()
    if bad.count(";") == 6:
        readings = fixtures.readings(spark, {"f": [bad]})
        with pytest.raises(Exception):
            stations.runout_episodes(readings, "A", on_malformed="fail").collect()
