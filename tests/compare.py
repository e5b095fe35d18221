"""Row comparison between a Spark result and expected-rows SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["station_readings", "reading_lines", "page_views", "view_lines", "landing_files"]


def data_root(sf: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


# DuckDB result types and the Spark types they correspond to.
SPARK_TYPE_OF = {
    "VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double",
    "DATE": "date", "TIMESTAMP": "timestamp_ntz", "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def _connect(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    return [tuple(r) for r in _connect(root).execute(sql).fetchall()]


def duckdb_schema(root: str, sql: str) -> list[tuple[str, str]]:
    """Column names and the matching Spark type names of the SQL's result."""
    rel = _connect(root).sql(sql)
    return [(n, SPARK_TYPE_OF.get(str(t), str(t))) for n, t in zip(rel.columns, rel.types)]


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 9)) if math.isfinite(v) else ("f", str(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, int) and not isinstance(v, bool):
        return ("i", v)
    return ("s", v)


def normalised(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def same_multiset(actual, expected) -> tuple[bool, str]:
    a, e = Counter(normalised(actual)), Counter(normalised(expected))
    if a == e:
        return True, ""
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    return False, f"{sum(a.values())} vs {sum(e.values())} rows; missing {missing}; extra {extra}"
