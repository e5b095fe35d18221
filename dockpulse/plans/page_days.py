"""Distinct pages over any range of days, from one stored summary per day, project and language.

A summary is a HyperLogLog sketch of the page titles.  Sketches merge, so a
page seen on several days counts once, and no range of days needs the records
again.  Estimates are off by about 0.8% (one standard error).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.plans.pageviews import GROUP

SKETCH_BITS = 14
SCHEMA = "project string, language string, pages binary, day date"


class PageDays:
    """The summaries kept under ``path``, one folder per day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add(self, views: DataFrame, landing_files: DataFrame) -> None:
        """Summarise the days that the listed files cover; ``views`` holds the files' records.

        Earlier summaries are not read or changed.  A file that comes after its
        day was summarised adds a further sketch to that day, and one that is
        added twice changes no estimate.
        """
        files = landing_files.where("feed = 'views'").select("file_name", F.col("covers_day").alias("day"))
        daily = views.join(files, "file_name").groupBy("day", *GROUP).agg(F.hll_sketch_agg("page", SKETCH_BITS).alias("pages"))
        daily.hint("rebalance", F.col("day")).write.mode("append").partitionBy("day").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(SCHEMA).parquet(self.path)


def distinct_pages_between(summaries: PageDays, first: str, last: str) -> DataFrame:
    """Estimated distinct pages per project and language from day ``first`` to ``last``; other days aren't read."""
    days = summaries.read().where(F.col("day").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
    return days.groupBy(*GROUP).agg(F.hll_sketch_estimate(F.hll_union_agg("pages")).alias("pages"))


def rolling_distinct_pages(summaries: PageDays, landing_files: DataFrame, days: int = 7) -> DataFrame:
    """For every day that a file covers: estimated distinct pages per group in the ``days`` up to it."""
    covered = landing_files.where("feed = 'views'").select(F.col("covers_day").alias("day")).distinct()
    windows = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    counted = (
        summaries.read()
        .select(windows.alias("day"), *GROUP, "pages")
        .join(covered, "day")
        .groupBy("day", *GROUP)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("pages")).alias("pages"))
    )
    return counted.orderBy("day", *GROUP)
