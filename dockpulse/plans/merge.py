"""A clean readings table that grows by loads, each of which rewrites only the dates it changes.

The table holds one row per station and reading time: the last valid line by
file name and line number of everything loaded so far.  It is kept as::

    {table}/rows/<load>/reading_date=<date>/   a date as one load left it, whole
    {table}/log/                               what each load changed, and where it wrote

A date's rows are those of the last load in the log that changed it.  The log
entry is written last, so a load that dies half-way leaves the table as it
was, and dates that a load doesn't change keep the files they have.  Rows that
a later load replaced stay until a retention rule removes them.  One load runs
at a time.
"""

from __future__ import annotations

import datetime
import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockpulse.operators.aggregate import top_per_group
from dockpulse.plans.ingest import CLEAN_COLUMNS, checked_reading_lines, last_readings
from dockpulse.session import work_dir

_TYPES = {"ts": T.TimestampNTZType(), "reading_date": T.DateType(), "line_no": T.LongType()}
CLEAN_READINGS = T.StructType([T.StructField(c, _TYPES.get(c, T.StringType())) for c in CLEAN_COLUMNS])
_STORED = T.StructType([f for f in CLEAN_READINGS.fields if f.name != "reading_date"])

LOAD_LOG = T.StructType(
    [
        T.StructField("load", T.LongType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("reading_date", T.DateType()),
        T.StructField("added", T.LongType()),
        T.StructField("replaced", T.LongType()),
        T.StructField("readings", T.LongType()),
        T.StructField("folder", T.StringType()),
    ]
)


class CleanReadings:
    """The clean readings kept under ``path``; a new table is empty.

    The object reads the log once and then follows its own loads; open the
    table anew to see what others have loaded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._latest = self._read_latest()

    def log(self) -> DataFrame:
        """One row per load and reading date that it changed, with the date's number of readings since."""
        try:
            return self.spark.read.schema(LOAD_LOG).parquet(f"{self.path}/log")
        except AnalysisException:  # nothing has been loaded yet
            return self.spark.createDataFrame([], LOAD_LOG)

    def _read_latest(self) -> dict[datetime.date, T.Row]:
        """The log entry in force for every date (a table has few dates, whatever its size)."""
        latest = self.log().groupBy("reading_date").agg(F.max_by(F.struct("load", "readings", "folder"), "load").alias("last"))
        return {r["reading_date"]: r["last"] for r in latest.collect()}

    def _rows(self, latest: dict[datetime.date, T.Row]) -> DataFrame:
        folders = [f"{self.path}/rows/{last['folder']}/reading_date={date}" for date, last in latest.items()]
        if not folders:
            return self.spark.createDataFrame([], CLEAN_READINGS)
        stored = self.spark.read.schema(_STORED).parquet(*folders)
        return stored.withColumn("reading_date", F.to_date("ts")).select(*CLEAN_COLUMNS)

    def read(self) -> DataFrame:
        """The table as the last load left it."""
        return self._rows(self._latest)

    def merge(self, incoming: DataFrame, load_date: datetime.date) -> None:
        """Load ``incoming`` (one row per station and time, with the table's columns).

        A row counts if its station and time are new or its line comes after
        the one in the table, so rows loaded before change nothing.
        """
        latest = self._latest
        dates = [r[0] for r in incoming.select("reading_date").distinct().collect()]
        stored = self._rows({date: latest[date] for date in dates if date in latest})

        key, line = ["station", "ts"], F.struct("file_name", "line_no").alias("line")
        before = stored.select(*key, line)
        after = incoming.select("reading_date", *key, line).alias("new").join(before.alias("old"), key, "left")
        changes = after.groupBy("reading_date").agg(
            F.count_if(F.col("old.line").isNull()).alias("added"),
            F.count_if(F.col("new.line") > F.col("old.line")).alias("replaced"),
        )
        changed = changes.where("added + replaced > 0").orderBy("reading_date").collect()
        if not changed:
            return

        touched = [r["reading_date"] for r in changed]
        rows = self._rows({date: latest[date] for date in touched if date in latest}).union(
            incoming.select(*CLEAN_COLUMNS).where(F.col("reading_date").isin(touched))
        )
        merged = top_per_group(rows, key, [F.col("file_name").desc(), F.col("line_no").desc()])
        number = max((last["load"] for last in latest.values()), default=-1) + 1
        folder = f"{number:06d}-{uuid.uuid4().hex[:12]}"
        merged.hint("rebalance", F.col("reading_date")).write.partitionBy("reading_date").parquet(f"{self.path}/rows/{folder}")

        last = {
            date: T.Row(load=number, readings=added + (latest[date]["readings"] if date in latest else 0), folder=folder)
            for date, added, _ in changed
        }
        entries = [(number, load_date, date, added, gone, last[date]["readings"], folder) for date, added, gone in changed]
        rows = pa.table([pa.array(column) for column in zip(*entries)], LOAD_LOG.names)
        self.spark.createDataFrame(rows).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        self._latest = latest | last


def merge_landed_files(
    spark: SparkSession, lines: DataFrame, landing_files: DataFrame, table_dir: str, quarantine_dir: str
) -> CleanReadings:
    """Load the raw reading files into the table at ``table_dir``, one load per UTC date of arrival.

    ``lines`` holds the files' lines; files that ``landing_files`` doesn't list
    are left out.  Lines are parsed once for all loads.  Invalid ones go to a
    new folder ``quarantine_dir`` with their reason and load date.
    """
    utc_day = F.date_add(F.lit(datetime.date(1970, 1, 1)), F.floor(F.unix_seconds("arrived_at") / 86_400).cast("int"))
    files = landing_files.where("feed = 'readings_raw'").select("file_name", utc_day.alias("load_date"))
    checked = checked_reading_lines(lines.join(files, "file_name"))
    checked.where("reason is not null").select(
        "load_date", "file_name", "line_no", "line", "reason"
    ).write.parquet(quarantine_dir)

    landed_dir = work_dir(spark, "landed-readings")
    landed = last_readings(checked, ["load_date"])
    landed.hint("rebalance", F.col("load_date")).write.partitionBy("load_date").parquet(landed_dir)
    landed = spark.read.schema(landed.schema).parquet(landed_dir)

    table = CleanReadings(spark, table_dir)
    for (load_date,) in files.select("load_date").distinct().orderBy("load_date").collect():
        table.merge(landed.where(F.col("load_date") == F.lit(load_date)), load_date)
    return table
