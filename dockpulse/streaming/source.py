"""Stream sources over a landing folder and helpers to run a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

# Trigger used by a job that keeps watching the landing folder.
WATCH_TRIGGER = {"processingTime": "10 seconds"}
# Trigger that processes what has landed (one file per batch) and stops.
DRAIN_TRIGGER = {"availableNow": True}
# Most files that a stream lists at once and works through before it looks again.
LISTED_AHEAD = 10_000


def file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    fmt: str = "parquet",
    files_per_batch: int = 1,
    max_file_age: str = "100000d",
) -> DataFrame:
    """Stream of the files landing in ``landing_dir``, ``files_per_batch`` per batch.

    Files are taken in order of modification time, so one file per batch
    makes every delivered file its own batch, even when it holds no rows.
    A feed whose deliveries come as n files each, all of one modification
    time, sets ``files_per_batch`` to n: tasks then share the work of a batch.
    Such a delivery has to land whole before the stream sees it.

    A file that lands with a modification time more than ``max_file_age``
    before that of the newest file seen is skipped; copies and backfills keep
    old times, so by default none is.  The stream remembers the names of files
    up to that age: a folder that is cleared of old files may set less.
    """
    return (
        spark.readStream.schema(schema)
        .format(fmt)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", max_file_age)
        # files listed ahead are whole batches too, or a delivery would be torn where they end
        .option("maxCachedFiles", max(1, LISTED_AHEAD // files_per_batch) * files_per_batch)
        .option("lineSep", "\n")
        .load(landing_dir)
    )


def text_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of text files, ``files_per_batch`` per batch, as ``file_name, line_no, line``.

    Only a line feed ends a line.  A stream has no line positions, so
    ``line_no`` is null.
    """
    text = file_stream(spark, landing_dir, StructType([StructField("value", StringType())]), "text", files_per_batch)
    return text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def start_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``handler`` on every micro-batch, resuming from ``checkpoint_dir`` if it exists."""
    writer = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or WATCH_TRIGGER))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Wait for a query started with the drain trigger to finish; re-raise its failure."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"streaming query failed: {failure}")
