"""Stateless per-batch reports and the streaming loader of raw lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockpulse.operators.aggregate import max_per_group
from dockpulse.plans.pageviews import GROUP, top_page
from dockpulse.sources.lines import page_views_from_lines, readings_from_lines
from dockpulse.sources.tables import READING_FIELDS
from dockpulse.streaming.batch_tables import BatchTable

TOP_PAGE = T.StructType(
    [
        T.StructField("project", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("project_language", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("views", T.LongType()),
    ]
)

PAGE_RECORD = T.StructType(
    [
        T.StructField("project", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("since", T.LongType()),
        T.StructField("previous_page", T.StringType()),
        T.StructField("previous_views", T.LongType()),
    ]
)

WINDOW_CANDIDATE = T.StructType(
    [
        T.StructField("project", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("since", T.LongType()),
    ]
)

LOADED_READINGS = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in READING_FIELDS]
)

QUARANTINED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("fields", T.IntegerType()),
    ]
)


class TopPagePerBatch:
    """``foreachBatch`` handler: each batch's top page per project and language, alone.

    ``records`` turns the micro-batch into page-view records (identity for a
    stream of records, a parser for a stream of raw lines).
    """

    def __init__(
        self, output_dir: str,
        records: Callable[[DataFrame], DataFrame] | None = None,
        show: int | None = None,
    ):
        self.output_dir = output_dir
        self.records = records
        self.show = show

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        records = self.records(batch) if self.records else batch
        table = BatchTable(batch.sparkSession, self.output_dir, TOP_PAGE)
        table.write(top_page(records), batch_id)
        if self.show:
            print(f"-- batch {batch_id}: top pages")
            table.batch(batch_id).orderBy(F.col("views").desc(), "project_language").select(
                "project_language", "page", "views"
            ).show(self.show, truncate=False)


def view_records_from_lines(batch: DataFrame) -> DataFrame:
    """Valid page-view records of a batch of raw lines; invalid lines are dropped."""
    return page_views_from_lines(batch, "drop").rows


def top_pages_by_batch(spark: SparkSession, output_dir: str) -> DataFrame:
    """All batches' top pages, ranked within each batch."""
    return (
        BatchTable(spark, output_dir, TOP_PAGE)
        .read()
        .select("batch_id", *[f.name for f in TOP_PAGE.fields])
        .orderBy("batch_id", F.col("views").desc(), "project_language")
    )


class ReadingLoader:
    """``foreachBatch`` handler loading raw reading lines into a table and a quarantine.

    Each batch's rows go to their own batch folder, which a batch replayed
    after a restart leaves as it is, so each line is loaded exactly once.
    """

    def __init__(self, table_dir: str, quarantine_dir: str):
        self.table_dir = table_dir
        self.quarantine_dir = quarantine_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # two outputs read the batch: keep it so its files are read once
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            parsed = readings_from_lines(batch, "quarantine")
            BatchTable(spark, self.table_dir, LOADED_READINGS).write(parsed.rows, batch_id)
            BatchTable(spark, self.quarantine_dir, QUARANTINED_LINES).write(parsed.rejected, batch_id)
        finally:
            batch.unpersist()


def loaded_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The loaded readings table with each row's batch id."""
    return BatchTable(spark, table_dir, LOADED_READINGS).read().select(
        "file_name", "line_no", "batch_id", *READING_FIELDS
    )


def quarantined_lines(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return BatchTable(spark, quarantine_dir, QUARANTINED_LINES).read()


class PageRecords:
    """``foreachBatch`` handler: each group's most-viewed page so far, and since which batch.

    A batch's table holds every group, so the next batch reads only that one,
    and a batch replayed after a crash starts from the same rows again.
    """

    def __init__(self, output_dir: str):
        self.output_dir = output_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        table = BatchTable(batch.sparkSession, self.output_dir, PAGE_RECORD)
        group = ["project", "language"]
        best = top_page(view_records_from_lines(batch)).select(
            *group, F.struct("page", "views", F.lit(batch_id).cast("bigint").alias("since")).alias("best")
        )
        so_far = table.batch(batch_id - 1).select(*group, F.struct("page", "views", "since", "previous_page", "previous_views").alias("old"))
        beaten = F.col("old").isNull() | (F.col("best.views") > F.col("old.views"))
        record = F.when(
            beaten,
            F.struct("best.*", F.col("old.page").alias("previous_page"), F.col("old.views").alias("previous_views")),
        ).otherwise(F.col("old"))
        records = so_far.join(best, group, "full").select(*group, record.alias("record"))
        table.write(records.select(*group, "record.*"), batch_id)


def page_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """The records set in each batch, with the record that each one beat."""
    return (
        BatchTable(spark, output_dir, PAGE_RECORD)
        .read()
        .where("since = batch_id")
        .select("batch_id", "project", "language", "page", "views", "previous_page", "previous_views")
        .orderBy("batch_id", F.col("views").desc(), "project", "language")
    )


class TopPageWindow:
    """``foreachBatch`` handler: each group's most-viewed record of the last ``window`` batches.

    A maximum can't be taken back when its batch leaves the window, so a
    batch's table keeps every record that may still win: those that no later
    batch beats.  Each batch reads only the table before it, and of many
    batches in no particular order few records stay.
    """

    def __init__(self, output_dir: str, window: int = 2, show: int | None = None):
        if window < 1:
            raise ValueError("window must be at least one batch")
        self.output_dir = output_dir
        self.window = window
        self.show = show

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        table = BatchTable(batch.sparkSession, self.output_dir, WINDOW_CANDIDATE)
        best = max_per_group(batch, GROUP, "views", ["page"]).withColumn("since", F.lit(batch_id).cast("bigint"))
        inside = table.batch(batch_id - 1).where(F.col("since") > batch_id - self.window)
        newer = Window.partitionBy(*GROUP).orderBy(F.desc("since")).rowsBetween(Window.unboundedPreceding, -1)
        place = F.struct((-F.col("views")).alias("views"), "page")
        ranked = inside.unionByName(best).withColumn("place", place).withColumn("newer", F.min("place").over(newer))
        table.write(ranked.where("newer is null or place < newer"), batch_id)
        if self.show:
            print(f"-- batch {batch_id}: top pages of the last {self.window} batches")
            _window_winners(table.batch(batch_id), []).show(self.show, truncate=False)


def _window_winners(candidates: DataFrame, batch: list[str]) -> DataFrame:
    winners = max_per_group(candidates, [*batch, *GROUP], "views", ["page"])
    return winners.orderBy(*batch, F.col("views").desc(), *GROUP)


def top_pages_by_window(spark: SparkSession, output_dir: str) -> DataFrame:
    """After every batch, each group's top page of the window, ranked."""
    return _window_winners(BatchTable(spark, output_dir, WINDOW_CANDIDATE).read(), ["batch_id"])
