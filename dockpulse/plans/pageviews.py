"""Most-viewed page reports over page-view records.

A group is a project and a language, compared as exact text ('EN' and 'en '
are their own groups).  A group's winner is its single record with the most
views: views are never summed, ties go to the smallest page in binary order,
and records with null views never win.  ``project_language`` is a display
label only; grouping always uses both columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.pageviews import project_language
from dockpulse.operators.aggregate import count_by, last_per_key, max_per_group
from dockpulse.session import saved

GROUP = ["project", "language"]
RANKED_COLUMNS = ["project", "language", "project_language", "page", "views"]


def _winners(views: DataFrame, keys: Sequence[str]) -> DataFrame:
    return max_per_group(views, keys, "views", ["page"])


def _ranked(winners: DataFrame) -> DataFrame:
    return winners.select(
        "project", "language", project_language().alias("project_language"), "page", "views"
    )


def top_page(views: DataFrame) -> DataFrame:
    """Per project and language, the record with the most views, winners ranked by views."""
    return _ranked(_winners(views, GROUP)).orderBy(
        F.col("views").desc(), "project_language", "project", "language"
    )


def top_pages_head(views: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the top-page ranking."""
    return top_page(views).limit(n)


def top_pages_per_group(views: DataFrame, k: int = 3) -> DataFrame:
    """Per project and language, its first ``k`` records by views (ties by page).

    Records are kept whole: two records of the same page are two rows and
    both can place.  ``rank`` is 1 for the winner.  ``row_number() <= k`` is
    planned with a WindowGroupLimit on both sides of the shuffle, so each task
    forwards at most ``k`` records per group.
    """
    w = Window.partitionBy(*GROUP).orderBy(F.col("views").desc(), F.col("page").asc())
    ranked = views.where(F.col("views").isNotNull()).withColumn("rank", F.row_number().over(w))
    return (
        ranked.where(F.col("rank") <= F.lit(k))
        .select("project", "language", project_language().alias("project_language"),
                F.col("rank").cast("int").alias("rank"), "page", "views")
        .orderBy("project", "language", "rank")
    )


def last_record_per_page(views: DataFrame, keys: Sequence[str] = ("file_name", "page")) -> DataFrame:
    """Last-write-wins: per file and title, the record with the largest ``seq``."""
    return last_per_key(views, list(keys), "seq").select(
        "file_name", "page", "project", "language", "views", "seq"
    )


def top_page_last_record(
    views: DataFrame, keys: Sequence[str] = ("file_name", "page")
) -> DataFrame:
    """Top page per group after keeping only each key's last record.

    A later record of a title replaces an earlier one even from another
    project or language, so this can differ from ``top_page``.
    """
    return top_page(last_per_key(views, list(keys), "seq"))


def top_page_per_file(views: DataFrame) -> DataFrame:
    """Top page per project and language within each file separately."""
    winners = _winners(views, ["file_name", *GROUP])
    return winners.select(
        "file_name", "project", "language", project_language().alias("project_language"),
        "page", "views",
    ).orderBy("file_name", F.col("views").desc(), "project_language")


def top_page_win_counts(views: DataFrame) -> DataFrame:
    """Per project, language and page, the number of files in which it won."""
    winners = _winners(views, ["file_name", *GROUP])
    return count_by(winners, ["project", "language", "page"], "wins").orderBy(
        F.col("wins").desc(), "project", "language", "page"
    )


def distinct_pages_per_group(views: DataFrame) -> DataFrame:
    """Per project and language: records and the exact number of distinct titles."""
    return (
        views.groupBy(*GROUP)
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("page").alias("pages"))
        .orderBy(*GROUP)
    )


def top_page_per_project(views: DataFrame) -> DataFrame:
    """Per project, the record with the most views over all languages."""
    winners = max_per_group(views, ["project"], "views", ["page", "language"])
    return winners.select("project", "language", "page", "views").orderBy(
        F.col("views").desc(), "project"
    )


def trending_pages(views: DataFrame, landing_files: DataFrame, n: int = 10) -> DataFrame:
    """Per day, project and language: the ``n`` pages whose views rose most since the day before.

    A record belongs to the day its file covers.  A page's views are summed
    over the day, null as 0.  Days whose previous day no file covers are left
    out, since everything would seem to rise.
    """
    files = landing_files.where(F.col("feed") == "views").select("file_name", F.col("covers_day").alias("day"))
    comparable = files.select(F.date_add("day", 1).alias("day")).distinct()
    daily = (
        views.join(files, "file_name")
        .groupBy("day", *GROUP, "page")
        .agg(F.sum(F.coalesce("views", F.lit(0))).alias("views"))
    )
    page = Window.partitionBy(*GROUP, "page").orderBy("day")
    day_before = F.lag("day").over(page) == F.date_sub("day", 1)
    risen = daily.withColumn("previous_views", F.when(day_before, F.lag("views").over(page)).otherwise(0))
    risen = risen.withColumn("rise", F.col("views") - F.col("previous_views")).where("rise > 0").join(comparable, "day", "left_semi")
    rank = F.row_number().over(Window.partitionBy("day", *GROUP).orderBy(F.col("rise").desc(), "page"))
    return (
        risen.withColumn("rank", rank)
        .where(F.col("rank") <= n)
        .select("day", *GROUP, "rank", "page", "views", "previous_views", "rise")
        .orderBy("day", *GROUP, "rank")
    )


def missing_page_languages(views: DataFrame, n: int = 10) -> DataFrame:
    """Per project and language: the ``n`` most-viewed pages that the project has only in other languages.

    Views are summed over all of the project's records of a page, null as 0;
    ``languages`` is the number of its languages that have the page.

    A language that has k pages can miss its first n only among the project's
    first k + n.  Counts of pages by views level, eight to every doubling, say
    how far down that is for each language.  So a page is held against the
    languages that reach down to it, not against all of them.
    """
    pages = saved(
        views.groupBy("project", "page").agg(
            F.sum(F.coalesce("views", F.lit(0))).alias("views"), F.collect_set("language").alias("having")
        ), "project-pages",
    ).withColumn("level", F.floor(8 * F.log2(F.greatest("views", F.lit(0)) + 1)))

    downwards = Window.partitionBy("project").orderBy(F.desc("level"))
    levels = count_by(pages, ["project", "level"], "pages").withColumn("pages_from", F.sum("pages").over(downwards))
    owned = count_by(pages.select("project", F.explode("having").alias("language")), GROUP, "owned")
    enough = F.when(F.col("pages_from") >= F.col("owned") + n, F.col("level"))
    reach = owned.join(levels, "project").groupBy(*GROUP).agg(F.coalesce(F.max(enough), F.lit(0)).alias("lowest"))
    seekers = reach.groupBy("project").agg(F.collect_list(F.struct("language", "lowest")).alias("seekers"))

    lacking = F.filter("seekers", lambda x: (x["lowest"] <= F.col("level")) & ~F.array_contains("having", x["language"]))
    missing = pages.join(seekers, "project").select(
        "project", F.explode(F.transform(lacking, lambda x: x["language"])).alias("language"), "page", "views",
        F.size("having").cast("bigint").alias("languages"),
    )
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.col("views").desc(), "page"))
    return (
        missing.withColumn("rank", rank)
        .where(F.col("rank") <= n)
        .select(*GROUP, "rank", "page", "views", "languages")
        .orderBy(*GROUP, "rank")
    )
