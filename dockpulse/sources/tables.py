"""Schemas of the landed tables and a reader that enforces them.

The schemas are given explicitly so a job never infers types from data and a
stream (which needs a schema up front) reads the same columns as a batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The seven ';'-separated fields of a station reading line, in file order.
READING_FIELDS = ["status", "station", "field_2", "field_3", "ts_text", "available", "field_6"]

STATION_READINGS = T.StructType(
    [T.StructField(c, T.StringType()) for c in READING_FIELDS]
    + [T.StructField("file_name", T.StringType())]
)

READING_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

VIEW_LINES = READING_LINES

PAGE_VIEWS = T.StructType(
    [
        T.StructField("project", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)

LANDING_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("covers_day", T.DateType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "station_readings": STATION_READINGS,
    "reading_lines": READING_LINES,
    "view_lines": VIEW_LINES,
    "page_views": PAGE_VIEWS,
    "landing_files": LANDING_FILES,
}


# The table that holds the rows of each feed's files.
FEED_TABLES = {
    "readings": "station_readings",
    "readings_raw": "reading_lines",
    "views": "page_views",
    "views_raw": "view_lines",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet``.

    Known tables are read with their declared schema, so column pruning and
    filter pushdown reach the Parquet scan and no schema is inferred.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")
