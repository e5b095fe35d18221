"""Small hand-made inputs with known answers (all rows are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockpulse.sources.tables import PAGE_VIEWS, READING_LINES, STATION_READINGS

# Six daily reading files; 2017-05-06 has no file.  K = King's Quay, M = Mill Road.
READING_FILES = {
    "readings_20170501.csv": [
        "0;King's Quay;x;y;01-05-2017 08:50:00;0;20",
        "0;King's Quay;x;y;01-05-2017 08:55:00;0;20",
        "0;King's Quay;x;y;01-05-2017 09:00:59;0;20",
        "0;King's Quay;x;y;01-05-2017 09:06:00;0;20",
        "0;King's Quay;x;y;01-05-2017 09:08:00;3;17",
        "0;King's Quay;x;y;01-05-2017 09:11:00;0;20",
        "0;King's Quay;x;y;01-05-2017 23:58:00;0;20",
        "0;Mill Road;x;y;01-05-2017 08:50:00;0;15",
        "1;Mill Road;x;y;01-05-2017 08:55:00;0;15",
        "0;Oak Lane;x;y;01-05-2017 08:50:00;4;6",
    ],
    "readings_20170502.csv": [
        "0;King's Quay;x;y;02-05-2017 00:03:00;0;20",
        "0;Mill Road;x;y;02-05-2017 10:00:00;0;15",
        "0;Mill Road;x;y;02-05-2017 10:00:00;0;15",
    ],
    "readings_20170503.csv": ["0;Oak Lane;x;y;03-05-2017 12:00:00;2;8"],
    "readings_20170504.csv": ["0;Oak Lane;x;y;04-05-2017 12:00:00;1;9"],
    "readings_20170505.csv": ["0;King's Quay;x;y;05-05-2017 08:50:00;0;20"],
    "readings_20170507.csv": ["0;Mill Road;x;y;07-05-2017 18:00:00;0;15"],
}

# Awkward lines: wrong field counts, a quoted name holding ';', odd values.
AWKWARD_LINES = [
    "0;A;x;y;01-05-2017 08:00:00;0;",
    "0;B;x;y;01-05-2017 08:00:00;0",
    "0;C;x;y;01-05-2017 08:00:00;0;9;extra",
    "",
    '0;"D;E";x;y;01-05-2017 08:00:00;0;9',
    "0;F;x;y;01-05-2017 08:00:00;00;9",
    "0;;x;y;01-05-2017 08:00:00;0;9",
    "0;G;x;y;31-02-2017 08:00:00;0;9",
    "0;H;x;y;1-5-2017 8:05:00;0;9",
    "0;I;x;y;26-03-2017 01:30:00;0;9",
]

# Two page-view dump files: project;page;language;views.
VIEW_FILES = {
    "views_0.txt": [
        "wiki;Alpha;en;100",
        "wiki;Beta;en;25",
        "wiki;Alpha;es;9",
        "voyage;Gamma;en;30",
        "voyage;Delta;en;30",
    ],
    "views_1.txt": ["wiki;Beta;en;80", "voyage;Omega;en;7"],
}


def reading_rows(files: dict[str, list[str]]) -> list[tuple]:
    rows = []
    for name, lines in files.items():
        for line in lines:
            rows.append(tuple(line.split(";")) + (name,))
    return rows


def readings(spark: SparkSession, files: dict[str, list[str]] = READING_FILES) -> DataFrame:
    return spark.createDataFrame(reading_rows(files), STATION_READINGS)


def lines(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    rows = [(name, i + 1, line) for name, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, READING_LINES)


def view_rows(files: dict[str, list[str]] = VIEW_FILES) -> list[tuple]:
    rows = []
    for name, ls in files.items():
        for i, line in enumerate(ls):
            p, page, lang, v = line.split(";")
            rows.append((p, page, lang, int(v), name, i + 1))
    return rows


def views(spark: SparkSession, files: dict[str, list[str]] = VIEW_FILES) -> DataFrame:
    return spark.createDataFrame(view_rows(files), PAGE_VIEWS)
