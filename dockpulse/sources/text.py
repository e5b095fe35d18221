"""Read raw text files as positioned lines ``(file_name, line_no, line)``.

Line numbers are computed without sending a whole file through one task:
each file split is read in order by one task, so a line's position inside its
split is its row id minus the split's first row id.  A small per-split table
(one row per split) gives each split's offset in its file.  The files are read
once: both come from lines saved with their positions, so it doesn't matter if
another scan would split the files elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockpulse.session import saved


def read_text_lines(
    spark: SparkSession, path: str, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Lines of the text files under ``path`` with their file and 1-based number.

    ``file_names`` restricts the scan to files with those base names; names
    that match no file are ignored.  Only a line feed ends a line.  Spark's
    line reader removes a UTF-8 byte-order mark at the very start of a file;
    where that mark must be kept as text, land the lines as
    ``(file_name, line_no, line)`` records instead.  The lines are copied to the
    shared work folder.
    """
    raw = spark.read.text(path, lineSep="\n")
    if file_names is not None:
        raw = raw.where(F.col("_metadata.file_name").isin(list(file_names)))
    positioned = saved(raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    ), "text-lines")
    splits = positioned.groupBy("file_name", "block_start").agg(
        F.count(F.lit(1)).alias("lines"), F.min("row_id").alias("first_row_id")
    )
    in_file = Window.partitionBy("file_name").orderBy("block_start")
    splits = splits.withColumn("offset", F.sum("lines").over(in_file) - F.col("lines"))
    return positioned.join(splits, ["file_name", "block_start"]).select(
        "file_name",
        (F.col("offset") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        "line",
    )
