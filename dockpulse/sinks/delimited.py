"""Write results as delimited text lines, the way the reports are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write ``df`` as text lines: its columns' text joined by ``sep``.

    No header, quoting or escaping; a null becomes empty text.  The folder
    must not exist yet, so nothing is ever overwritten.  Rows keep the frame's
    order: a sorted frame is written as ordered part files.
    """
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the text files under ``path`` as a ``line`` column; only a line feed ends one."""
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))
