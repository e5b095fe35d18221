"""Positioned text lines stay exact when files are split across many tasks."""

import os

from dockpulse.sinks.delimited import read_lines, write_delimited
from dockpulse.sources.text import read_text_lines


def test_line_numbers_across_splits(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    expected = {}
    for f in range(3):
        lines = [f"0;Station {i % 7};x;y;1-3-2024 {i % 24}:00:00;{i % 3};z" for i in range(2000 + f)]
        lines[5] = ""
        path = os.path.join(folder, f"readings_{f}.csv")
        with open(path, "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
        expected.update({(f"readings_{f}.csv", i + 1): line for i, line in enumerate(lines)})
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = {(os.path.basename(r.file_name), r.line_no): r.line for r in rows}
    assert len(rows) == len(expected)
    assert got == expected


def test_file_selection_ignores_missing_names(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    for name in ("a.csv", "b.csv"):
        with open(os.path.join(folder, name), "w") as out:
            out.write(f"{name}\n")
    rows = read_text_lines(spark, folder, ["b.csv", "missing.csv"]).collect()
    assert [(os.path.basename(r.file_name), r.line_no, r.line) for r in rows] == [("b.csv", 1, "b.csv")]


def test_delimited_round_trip(spark, scratch):
    df = spark.createDataFrame([("wiki_en", "Aé", 5), ("x_y", "", None)], "k string, p string, v bigint")
    out = os.path.join(scratch, "out")
    write_delimited(df, out)
    assert sorted(r.line for r in read_lines(spark, out).collect()) == ["wiki_en\tAé\t5", "x_y\t\t"]


def test_files_are_read_once(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/a.csv", "w") as out:
        out.write("one\ntwo\n")
    lines = read_text_lines(spark, f"{scratch}/landing")
    os.truncate(f"{scratch}/landing/a.csv", 0)
    assert sorted((r.line_no, r.line) for r in lines.collect()) == [(1, "one"), (2, "two")]
