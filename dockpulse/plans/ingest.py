"""Load raw lines into typed tables, quarantining lines with the wrong shape.

Valid rows and quarantined lines are written to separate Parquet folders.
With ``on_malformed='fail'`` the load raises on the first bad line and writes
no quarantine.  Output folders must not exist yet, so nothing is overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.readings import with_reading_time
from dockpulse.operators.aggregate import top_per_group
from dockpulse.sources.lines import Parsed, check_policy, page_views_from_lines, readings_from_lines, split_fields
from dockpulse.sources.tables import READING_FIELDS


def _write(spark: SparkSession, parsed: Parsed, table_dir: str, quarantine_dir: str,
           on_malformed: str) -> DataFrame:
    parsed.rows.write.mode("errorifexists").parquet(table_dir)
    if on_malformed == "quarantine":
        parsed.rejected.write.mode("errorifexists").parquet(quarantine_dir)
    return spark.read.parquet(table_dir)


def ingest_readings(
    spark: SparkSession,
    lines: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    on_malformed: str = "quarantine",
) -> DataFrame:
    """Write seven-field reading lines to ``table_dir``; others to ``quarantine_dir``.

    Returns the loaded table: ``file_name, line_no`` and the seven text fields.
    """
    check_policy(on_malformed)
    return _write(spark, readings_from_lines(lines, on_malformed), table_dir, quarantine_dir,
                  on_malformed)


def ingest_page_views(
    spark: SparkSession,
    lines: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    on_malformed: str = "quarantine",
) -> DataFrame:
    """Write valid page-view lines to ``table_dir``; invalid ones (with a reason) to quarantine."""
    check_policy(on_malformed)
    return _write(spark, page_views_from_lines(lines, on_malformed), table_dir, quarantine_dir,
                  on_malformed)


CLEAN_COLUMNS = ["station", "ts", "reading_date", "status", "field_2", "field_3", "available", "field_6", "file_name", "line_no"]


def checked_reading_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with their ``fields``, the reading time ``ts`` and the ``reason`` why a line is invalid.

    A line needs seven fields ('field count') and a real time ('time'); a
    byte-order mark before it is ignored.  The reason of valid lines is null.

    The reason comes out of a generator, one row per line.  A filter on it then
    stays above the parsing; moved below, it would split the line again for
    every part of the time.
    """
    unmarked = F.when(F.col("line").startswith("\ufeff"), F.expr("substring(line, 2)")).otherwise(F.col("line"))
    split = lines.withColumn("fields", split_fields(unmarked))
    timed = with_reading_time(split.withColumn("ts_text", F.get("fields", F.lit(READING_FIELDS.index("ts_text")))))
    reason = F.when(F.size("fields") != len(READING_FIELDS), "field count").when(F.col("ts").isNull(), "time")
    found = timed.drop("ts_text").withColumn("_reason", reason)
    return found.withColumn("reason", F.explode(F.array("_reason"))).drop("_reason")


def last_readings(checked: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per station and time (and ``keys``): the last valid line by file name and line number."""
    texts = [F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(READING_FIELDS)]
    valid = checked.where("reason is null").select(
        *keys, "ts", F.to_date("ts").alias("reading_date"), *texts, "file_name", "line_no"
    )
    last = top_per_group(valid, [*keys, "station", "ts"], [F.col("file_name").desc(), F.col("line_no").desc()])
    return last.select(*keys, *CLEAN_COLUMNS)


def clean_readings(spark: SparkSession, lines: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Write one row per station and reading time to ``table_dir``, divided by the reading's own date.

    Of valid lines with the same station and time the last one counts, by file
    name and line number.  Other lines go to ``quarantine_dir`` with the
    reason, 'field count' or 'time'.  Returns the written table.  To add files
    to a table later, keep it with ``dockpulse.plans.merge`` instead.
    """
    checked = checked_reading_lines(lines)
    checked.where("reason is not null").select("file_name", "line_no", "line", "reason").write.parquet(quarantine_dir)
    clean = last_readings(checked)
    # Gathers each date's rows into few files, and splits dates that are too large for one task.
    clean.hint("rebalance", F.col("reading_date")).write.partitionBy("reading_date").parquet(table_dir)
    return spark.read.schema(clean.schema).parquet(table_dir).select(*CLEAN_COLUMNS)
