"""End-to-end jobs over raw delimited lines, as they land.

Each job takes lines ``(file_name, line_no, line)``, checks their shape with
the chosen ``on_malformed`` policy and then runs the matching report.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators.aggregate import count_by
from dockpulse.plans import pageviews, stations
from dockpulse.session import saved
from dockpulse.sinks.delimited import read_lines, write_delimited
from dockpulse.sources.lines import page_views_from_lines, readings_from_lines
from dockpulse.sources.text import read_text_lines


class RunoutRanking(NamedTuple):
    """The station ranking and the number of stations in it."""

    ranking: DataFrame
    stations: DataFrame


def runout_ranking_job(lines: DataFrame, on_malformed: str = "fail") -> RunoutRanking:
    """Rank stations by run-out lines and count the stations that ran out.

    The lines are parsed once: both results come from the saved counts.
    """
    runouts = stations.runout_readings(readings_from_lines(lines, on_malformed).rows)
    counts = saved(count_by(runouts, ["station"], "runouts"), "station-runouts")
    return RunoutRanking(
        counts.orderBy(F.col("runouts").desc(), "station"), counts.agg(F.count(F.lit(1)).alias("stations"))
    )


def weekly_profile_job(lines: DataFrame, station: str, on_malformed: str = "fail") -> DataFrame:
    """One station's weekday-and-hour run-out profile from raw lines."""
    readings = readings_from_lines(lines, on_malformed).rows
    return stations.weekday_hour_profile(readings, station, on_malformed)


def runout_episode_job(
    lines: DataFrame,
    station: str,
    gap: int = stations.DEFAULT_GAP_MINUTES,
    on_malformed: str = "fail",
) -> DataFrame:
    """One station's run-out episodes per day from raw lines."""
    readings = readings_from_lines(lines, on_malformed).rows
    return stations.runout_episodes(readings, station, gap, on_malformed).select(
        "date", "start_time", "readings"
    )


def top_page_job(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Top page per project and language from raw page-view lines."""
    return pageviews.top_page(page_views_from_lines(lines, on_malformed).rows)


def map_last_records(lines: DataFrame, map_dir: str) -> None:
    """Map step: per file, keep each title's last valid line; write key/value text.

    Output lines are ``page <TAB> views;project;language``.  Invalid lines are skipped.
    """
    records = page_views_from_lines(lines, "drop").rows
    value = F.concat_ws(";", F.col("views").cast("string"), "project", "language")
    last = pageviews.last_record_per_page(records)
    last.select(F.concat_ws("\t", "page", value).alias("value")).write.mode("errorifexists").text(map_dir)


def reduce_top_pages(spark: SparkSession, map_dir: str) -> DataFrame:
    """Reduce step: read only the map output and pick each group's top page.

    Fields of valid lines hold no ';', and views are digits, so the last tab
    before the first ';' ends the title, whatever other characters it holds.
    """
    fields = F.split("line", ";", -1)
    views = F.substring_index(F.get(fields, 0), "\t", -1)
    records = read_lines(spark, map_dir).select(
        F.get(fields, 1).alias("project"),
        F.substr(F.get(fields, 0), F.lit(1), F.length(F.get(fields, 0)) - F.length(views) - 1).alias("page"),
        F.get(fields, 2).alias("language"),
        views.cast("bigint").alias("views"),
    )
    return pageviews.top_page(records)


def top_page_map_reduce_job(
    spark: SparkSession, lines: DataFrame, work_dir: str
) -> DataFrame:
    """Two-step top page: map to ``{work_dir}/map``, reduce, write ``{work_dir}/result``.

    Returns the ranked result computed from the written map output.
    """
    map_dir = f"{work_dir}/map"
    map_last_records(lines, map_dir)
    ranked = reduce_top_pages(spark, map_dir)
    write_delimited(ranked.select("project_language", "page", "views"), f"{work_dir}/result")
    return ranked


def top_page_folder_job(spark: SparkSession, folder: str, work_dir: str) -> DataFrame:
    """Top pages of a folder of page-view text files, found directly and by map and reduce.

    Per project and language with a valid line: the record with the most views
    (``page``, ``views``), the winner once only each title's last line per file
    counts (``reduced_page``, ``reduced_views``; null if none is left), and
    whether the two agree (``same``).  The map output goes to ``{work_dir}/map``.
    """
    lines = read_text_lines(spark, folder)
    map_last_records(lines, f"{work_dir}/map")
    reduced = reduce_top_pages(spark, f"{work_dir}/map").select(
        "project", "language", F.col("page").alias("reduced_page"), F.col("views").alias("reduced_views")
    )
    same = F.col("page").eqNullSafe(F.col("reduced_page")) & F.col("views").eqNullSafe(F.col("reduced_views"))
    return (
        top_page_job(lines, "drop")
        .join(reduced, ["project", "language"], "left")
        .select("project", "language", "page", "views", "reduced_page", "reduced_views", same.alias("same"))
        .orderBy(F.col("views").desc(), "project", "language")
    )
