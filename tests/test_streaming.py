"""Streaming jobs over small landing folders built here (rows are made up for the tests)."""

from __future__ import annotations

import glob
import os
import random
import shutil
import time

import pyarrow as pa
import pyarrow.parquet as pq

from dockpulse.sources.tables import PAGE_VIEWS, READING_FIELDS, READING_LINES, STATION_READINGS
from dockpulse.streaming import event_time, jobs, per_batch, source
from tests import fixtures

ARROW = {"string": pa.string(), "bigint": pa.int64()}


def land(folder: str, schema, batches: list[list[tuple]], first: int = 0) -> None:
    """Write one Parquet file per batch with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    arrow_schema = pa.schema([(f.name, ARROW[f.dataType.simpleString()]) for f in schema.fields])
    base = int(time.time()) + 60 + 100 * first
    for i, rows in enumerate(batches):
        n = first + i
        columns = list(zip(*rows)) if rows else [[] for _ in schema.fields]
        table = pa.table({f.name: list(c) for f, c in zip(schema.fields, columns)}, schema=arrow_schema)
        path = os.path.join(folder, f"file-{n:05d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (base + 10 * i, base + 10 * i))


def reading_batches():
    return [fixtures.reading_rows({name: ls}) for name, ls in fixtures.READING_FILES.items()]


def by_batch(df, key="station"):
    out: dict[int, list[tuple]] = {}
    for r in df.collect():
        out.setdefault(r.batch_id, []).append((r[key], r.runouts))
    return out


def test_restart_resumes_from_checkpoint(spark, scratch):
    batches = reading_batches()
    land(f"{scratch}/landing", STATION_READINGS, batches[:3])
    jobs.runout_rankings(spark, f"{scratch}/landing", f"{scratch}/job")
    land(f"{scratch}/landing", STATION_READINGS, batches[3:], first=3)
    resumed = jobs.runout_rankings(spark, f"{scratch}/landing", f"{scratch}/job")
    land(f"{scratch}/landing-all", STATION_READINGS, batches)
    whole = jobs.runout_rankings(spark, f"{scratch}/landing-all", f"{scratch}/job-all")
    got = sorted(tuple(r) for r in jobs.rankings_by_kind(resumed, spark).collect())
    expected = sorted(tuple(r) for r in jobs.rankings_by_kind(whole, spark).collect())
    assert got == expected and {r[0] for r in got} == set(range(6))


def test_event_time_windows(spark, scratch):
    land(f"{scratch}/landing", STATION_READINGS, reading_batches())
    jobs.event_time_rankings(spark, f"{scratch}/landing", f"{scratch}/job")
    got = [
        (r.window_start.date().isoformat(), r.station, r.runouts)
        for r in event_time.closed_windows(spark, f"{scratch}/job/windows").collect()
    ]
    K, M = "King's Quay", "Mill Road"
    assert got == [
        ("2017-04-30", K, 6), ("2017-04-30", M, 1),
        ("2017-05-01", K, 7), ("2017-05-01", M, 3),
        ("2017-05-02", M, 2), ("2017-05-02", K, 1),
        ("2017-05-04", K, 1),
        ("2017-05-05", K, 1),
    ]
    assert event_time.late_runouts(spark, f"{scratch}/job/late").count() == 0


def test_late_rows_are_dropped_and_logged(spark, scratch):
    row = lambda day, hour: ("0", "S", "x", "y", f"{day:02d}-05-2017 {hour:02d}:00:00", "0", "z", f"f{day}")
    batches = [[row(1, 8)], [row(4, 8)], [row(2, 9), row(4, 9)], [row(3, 23)]]
    land(f"{scratch}/landing", STATION_READINGS, batches)
    jobs.event_time_rankings(spark, f"{scratch}/landing", f"{scratch}/job", "1 day", "1 day")
    late = [(r.batch_id, r.ts_text) for r in event_time.late_runouts(spark, f"{scratch}/job/late").collect()]
    # after batch 1 the watermark is 05-04 08:00: days 2 and 3 are closed
    assert sorted(late) == [(2, "02-05-2017 09:00:00"), (3, "03-05-2017 23:00:00")]
    counted = [(r.window_start.day, r.runouts) for r in event_time.closed_windows(spark, f"{scratch}/job/windows").collect()]
    assert counted == [(1, 1)]
    # the latest time is one row a batch, written by a single task
    assert len(glob.glob(f"{scratch}/job/late-state/latest/*/*.parquet")) == len(batches)


def test_top_page_per_batch(spark, scratch):
    batches = [
        [r for r in fixtures.view_rows() if r[4] == name] for name in fixtures.VIEW_FILES
    ]
    land(f"{scratch}/landing", PAGE_VIEWS, batches)
    jobs.top_page_per_batch(spark, f"{scratch}/landing", f"{scratch}/job")
    got = [(r.batch_id, r.project_language, r.page, r.views)
           for r in per_batch.top_pages_by_batch(spark, f"{scratch}/job/top").collect()]
    assert got == [
        (0, "wiki_en", "Alpha", 100), (0, "voyage_en", "Delta", 30), (0, "wiki_es", "Alpha", 9),
        (1, "wiki_en", "Beta", 80), (1, "voyage_en", "Omega", 7),
    ]


def test_reading_loader_exactly_once(spark, scratch):
    files = {**fixtures.READING_FILES, "awkward.csv": fixtures.AWKWARD_LINES}
    batches = [[(name, i + 1, line) for i, line in enumerate(ls)] for name, ls in files.items()]
    land(f"{scratch}/landing", READING_LINES, batches[:4])
    jobs.load_readings(spark, f"{scratch}/landing", f"{scratch}/job")
    land(f"{scratch}/landing", READING_LINES, batches[4:], first=4)
    jobs.load_readings(spark, f"{scratch}/landing", f"{scratch}/job")
    loaded = per_batch.loaded_readings(spark, f"{scratch}/job/readings").collect()
    keys = [(r.file_name, r.line_no) for r in loaded]
    assert len(keys) == len(set(keys))
    total = sum(len(ls) for ls in files.values())
    quarantined = per_batch.quarantined_lines(spark, f"{scratch}/job/quarantine").count()
    assert len(keys) + quarantined == total and quarantined == 4
    assert [c for c in loaded[0].asDict() if c in READING_FIELDS] == READING_FIELDS


def test_batch_table_keeps_a_committed_batch(spark, scratch):
    from pyspark.sql import types as T

    from dockpulse.streaming.batch_tables import BatchTable

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    table = BatchTable(spark, f"{scratch}/t", schema)
    assert not table.committed(0)
    table.write(spark.createDataFrame([("a", 1)], schema), 0)
    assert table.committed(0)
    # a replay of batch 0 leaves the committed rows in place, unless asked to run again
    table.write(spark.createDataFrame([("x", 9)], schema), 0)
    assert [tuple(r) for r in table.batch(0).collect()] == [("a", 1)]
    table.write(spark.createDataFrame([("x", 9)], schema), 0, again=True)
    assert [tuple(r) for r in table.batch(0).collect()] == [("x", 9)]
    table.write(spark.createDataFrame([("a", 1)], schema), 0, again=True)
    table.write(spark.createDataFrame([("b", 2)], schema), 1)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 1, 0), ("b", 2, 1)]
    assert [tuple(r) for r in table.read(1, 1).collect()] == [("b", 2, 1)]
    assert table.read(5, 4).count() == 0


def test_watermark_delay_keeps_rows_longer(spark, scratch):
    row = lambda day, hour: ("0", "S", "x", "y", f"{day:02d}-05-2017 {hour:02d}:00:00", "0", "z", f"f{day}")
    batches = [[row(1, 8)], [row(4, 8)], [row(2, 9), row(4, 9)], [row(3, 23)]]
    land(f"{scratch}/landing", STATION_READINGS, batches)
    jobs.event_time_rankings(spark, f"{scratch}/landing", f"{scratch}/job", "1 day", "1 day", "1 day")
    late = [(r.batch_id, r.ts_text) for r in event_time.late_runouts(spark, f"{scratch}/job/late").collect()]
    # watermark after batch 1 is 05-03 08:00: day 2 is closed, day 3 (batch 3) is not
    assert late == [(2, "02-05-2017 09:00:00")]
    closed = [(r.window_start.day, r.runouts) for r in event_time.closed_windows(spark, f"{scratch}/job/windows").collect()]
    assert closed == [(1, 1)]


def test_event_time_windows_survive_a_crash_before_the_commit(spark, scratch):
    land(f"{scratch}/landing", STATION_READINGS, reading_batches()[:4])
    jobs.event_time_rankings(spark, f"{scratch}/landing", f"{scratch}/crashed")
    # as if the process had died between writing the last batch and committing it
    crashed = shutil.copytree(f"{scratch}/crashed", f"{scratch}/restarted")
    commits = f"{crashed}/checkpoint-windows/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    for state in glob.glob(f"{crashed}/checkpoint-windows/state/0/*/{last + 1}.*"):
        os.remove(state)
        if os.path.exists(crc := f"{os.path.dirname(state)}/.{os.path.basename(state)}.crc"):
            os.remove(crc)
    land(f"{scratch}/landing", STATION_READINGS, reading_batches()[4:], first=4)
    for job in ("crashed", "restarted"):
        jobs.event_time_rankings(spark, f"{scratch}/landing", f"{scratch}/{job}")
    whole, again = (sorted(event_time.closed_windows(spark, f"{scratch}/{job}/windows").collect()) for job in ("crashed", "restarted"))
    assert whole and whole == again


def test_page_records_of_text_files_survive_a_replay(spark, scratch):
    files = ["wiki;A;en;5\nwiki;B;en;5\nwiki;C;es;-4\n", "", "wiki;D;en;5\nwiki;E;es;x\n", "wiki;F;en;9\nwiki;F;es;0\n"]
    os.makedirs(f"{scratch}/landing")
    now = time.time() + 60

    def land_text(numbers):
        for i in numbers:
            with open(f"{scratch}/landing/{i}.txt", "w", encoding="utf-8") as out:
                out.write(files[i])
            os.utime(f"{scratch}/landing/{i}.txt", (now + 10 * i, now + 10 * i))

    land_text(range(3))
    jobs.page_records_per_batch(spark, f"{scratch}/landing", f"{scratch}/job")
    # as if the process had died between writing the last batch and committing it
    for name in ("2", ".2.crc"):
        os.remove(f"{scratch}/job/checkpoint/commits/{name}")
    land_text([3])
    jobs.page_records_per_batch(spark, f"{scratch}/landing", f"{scratch}/job")
    assert [tuple(r) for r in per_batch.page_records(spark, f"{scratch}/job/records").collect()] == [
        (0, "wiki", "en", "A", 5, None, None), (0, "wiki", "es", "C", -4, None, None),
        (3, "wiki", "en", "F", 9, "A", 5), (3, "wiki", "es", "F", 0, "C", -4),
    ]


def test_top_page_of_the_last_batches(spark, scratch):
    draw = random.Random(4)
    batches = [
        [(draw.choice(["wiki", "dict"]), draw.choice("abc"), "en", draw.choice([None, *range(9)]), "f", i) for i in range(draw.randint(0, 4))]
        for _ in range(9)
    ]
    land(f"{scratch}/landing", PAGE_VIEWS, batches)
    for window in (1, 3, 20):
        jobs.top_page_windows(spark, f"{scratch}/landing", f"{scratch}/w{window}", window)
        want = []
        for b in range(len(batches)):
            best = {}
            for project, page, _, views, *_ in (r for rows in batches[max(0, b - window + 1) : b + 1] for r in rows):
                if views is not None:
                    best[project] = min(best.get(project, (1,)), (-views, page))
            want += [(b, project, "en", page, -views) for project, (views, page) in sorted(best.items(), key=lambda x: (x[1][0], x[0]))]
        assert [tuple(r) for r in per_batch.top_pages_by_window(spark, f"{scratch}/w{window}/top").collect()] == want


def test_a_delivery_in_several_files_is_one_batch(spark, scratch, monkeypatch):
    monkeypatch.setattr(source, "LISTED_AHEAD", 3)  # less than two deliveries
    batches = reading_batches()
    land(f"{scratch}/landing", STATION_READINGS, [half for rows in batches for half in (rows[::2], rows[1::2])])
    run = jobs.runout_rankings(spark, f"{scratch}/landing", f"{scratch}/halves", files_per_batch=2)
    land(f"{scratch}/whole", STATION_READINGS, batches)
    whole = jobs.runout_rankings(spark, f"{scratch}/whole", f"{scratch}/job")
    assert jobs.rankings_by_kind(run, spark).collect() == jobs.rankings_by_kind(whole, spark).collect()


def test_window_state_has_no_more_partitions_than_cores(spark, scratch):
    land(f"{scratch}/landing", STATION_READINGS, reading_batches()[:1])
    cores = spark.sparkContext.defaultParallelism
    with jobs.session_conf(spark, {"spark.sql.shuffle.partitions": str(cores + 3)}):
        jobs.event_time_rankings(spark, f"{scratch}/landing", f"{scratch}/job")
    assert len(glob.glob(f"{scratch}/job/checkpoint-windows/state/0/[0-9]*")) == cores
