"""Reports over a folder of landed tables.

Every function takes ``(spark, root)`` where ``root`` holds the tables as
``{root}/{table}.parquet`` (see ``dockpulse.sources.tables``), runs one report
with its default parameters and returns the result DataFrame unevaluated.
Some take parameters, such as a station.  With ``text``, ``root`` is instead a
folder of text files holding the raw lines.  Reports that write files put them in a new folder under the session's
checkpoint root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockpulse.plans import (
    arrivals, estimates, forecast, hourly, ingest, jobs, merge, nearby, page_days, pageviews, recovery, scorecards,
    shifts, stations
)
from dockpulse.session import work_dir
from dockpulse.sinks.delimited import read_lines, write_delimited
from dockpulse.sources.lines import page_views_from_lines, readings_from_lines
from dockpulse.sources.tables import FEED_TABLES, read_table
from dockpulse.sources.text import read_text_lines

# Station used by the one-station reports: the network's central hub.
HUB_STATION = "Central Plaza"

# Daily reading files of the first week (2024-03-04 to 03-10) plus one name
# that matches no file, for the file-selection report.
FIRST_WEEK_READING_FILES = [
    "archive/readings_20240304_p000.csv",
    "archive/readings_20240305_p000.csv",
    "archive/readings_20240306_p000.csv",
    "archive/readings_20240307_p000.csv",
    "archive/readings_20240308_p000.csv",
    "archive/readings_20240309_p000.csv",
    "archive/readings_20240310_p000.csv",
    "archive/no_such_file.csv",
]


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_readings")


def _views(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_views")


def _lines(spark: SparkSession, root: str, table: str, text: bool) -> DataFrame:
    return read_text_lines(spark, root) if text else read_table(spark, root, table)


# --- station run-outs ------------------------------------------------------

def runouts_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Stations ranked by run-out readings."""
    return stations.runouts_by_station(_readings(spark, root))


def runout_station_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of stations with a run-out."""
    return stations.runout_station_count(_readings(spark, root))


def station_runout_total(spark: SparkSession, root: str) -> DataFrame:
    """Number of run-out readings."""
    return stations.station_runout_total(_readings(spark, root))


def top_stations(spark: SparkSession, root: str) -> DataFrame:
    """The ten stations with the most run-outs."""
    return stations.top_stations(_readings(spark, root), 10)


def runout_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every run-out reading."""
    return stations.runout_readings(_readings(spark, root))


def station_readings_for(spark: SparkSession, root: str, station: str = HUB_STATION) -> DataFrame:
    """All readings of one station."""
    return stations.station_readings_for(_readings(spark, root), station)


def selected_files_runouts(spark: SparkSession, root: str) -> DataFrame:
    """Station ranking over the first week's reading files."""
    return stations.selected_files_runouts(_readings(spark, root), FIRST_WEEK_READING_FILES)


def station_runout_share(spark: SparkSession, root: str) -> DataFrame:
    """Per station: readings, run-outs and run-out share."""
    return stations.station_runout_share(_readings(spark, root))


def stations_without_runouts(spark: SparkSession, root: str) -> DataFrame:
    """Stations that never ran out, with their reading count."""
    return stations.stations_without_runouts(_readings(spark, root))


def unparsed_reading_times(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose time text does not parse."""
    return stations.unparsed_reading_times(_readings(spark, root))


def runout_slots(spark: SparkSession, root: str) -> DataFrame:
    """Each parseable run-out with its weekday-and-hour slot."""
    return stations.runout_slots(_readings(spark, root))


def runout_time_parts(spark: SparkSession, root: str) -> DataFrame:
    """Each parseable run-out with date, time of day and minute of day."""
    return stations.runout_time_parts(_readings(spark, root))


def weekday_hour_profile(
    spark: SparkSession, root: str, station: str = HUB_STATION, on_malformed: str = "drop"
) -> DataFrame:
    """One station's weekday-and-hour profile."""
    return stations.weekday_hour_profile(_readings(spark, root), station, on_malformed)


def weekday_hour_profile_all(spark: SparkSession, root: str) -> DataFrame:
    """Every station's weekday-and-hour profile."""
    return stations.weekday_hour_profile_all(_readings(spark, root))


def network_weekday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """All stations' run-outs per weekday-and-hour slot."""
    return stations.network_weekday_hour_profile(_readings(spark, root))


def runouts_by_station_date(spark: SparkSession, root: str) -> DataFrame:
    """Run-outs per station and reading date."""
    return stations.runouts_by_station_date(_readings(spark, root))


def first_runout_per_station_day(spark: SparkSession, root: str) -> DataFrame:
    """First run-out time and run-outs per station and date."""
    return stations.first_runout_per_station_day(_readings(spark, root))


def runout_episodes(
    spark: SparkSession, root: str, station: str = HUB_STATION, gap: int = 5, on_malformed: str = "drop"
) -> DataFrame:
    """One station's run-out episodes."""
    return stations.runout_episodes(_readings(spark, root), station, gap, on_malformed)


def runout_episodes_all(spark: SparkSession, root: str, gap: int = 5) -> DataFrame:
    """Every station's run-out episodes."""
    return stations.runout_episodes_all(_readings(spark, root), gap)


def runout_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Minutes since the previous run-out of the station that day, per run-out."""
    return stations.runout_gaps(_readings(spark, root))


def runout_episode_ids(spark: SparkSession, root: str) -> DataFrame:
    """Episode number (gap 5 minutes) of each run-out."""
    return stations.runout_episode_ids(_readings(spark, root))


def longest_runout_episode(spark: SparkSession, root: str) -> DataFrame:
    """Each station's longest run-out episode."""
    return stations.longest_runout_episode(_readings(spark, root))


def episode_durations(spark: SparkSession, root: str) -> DataFrame:
    """Every run-out episode with first and last time and length in minutes."""
    return stations.episode_durations(_readings(spark, root))


def station_daily_runout_share(spark: SparkSession, root: str) -> DataFrame:
    """Per station and reading date: readings, run-outs and share."""
    return stations.station_daily_runout_share(_readings(spark, root))


def episode_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Number of episodes of each length."""
    return stations.episode_length_histogram(_readings(spark, root))


def daily_peak_empty_stations(spark: SparkSession, root: str, gap: int = 5) -> DataFrame:
    """Per date, the most stations empty at the same time, and when."""
    return stations.daily_peak_empty_stations(_readings(spark, root), gap)


def station_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Each spelling of a station's name with a shared key and its most common spelling."""
    return stations.station_spellings(_readings(spark, root))


def episode_recovery_times(spark: SparkSession, root: str, gap: int = 5) -> DataFrame:
    """Minutes from every run-out episode's end until the station is next seen with bikes."""
    return recovery.episode_recovery_times(_readings(spark, root), gap)


def runout_share_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The day on which each station's run-out share shifted most, and the odds of chance."""
    return shifts.runout_share_shifts(_readings(spark, root))


def runout_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Run-outs by station, weekday and hour with every subtotal."""
    return stations.runout_subtotals(_readings(spark, root))


def hourly_station_status(spark: SparkSession, root: str) -> DataFrame:
    """Each station's last known number of bikes at every full hour."""
    return hourly.hourly_station_status(_readings(spark, root))


def nearby_bikes_job(spark: SparkSession, root: str) -> DataFrame:
    """Each station's three nearest stations and how often they had bikes while it was empty."""
    return nearby.nearby_bikes(_readings(spark, root))


def station_scorecard_job(spark: SparkSession, root: str, gap: int = 5) -> DataFrame:
    """Stores the readings by station, then draws every station's scorecard from that table."""
    out = work_dir(spark, "readings_by_station")
    table = out.rsplit("/", 1)[1].replace("-", "_")
    return scorecards.station_scorecards(scorecards.store_by_station(_readings(spark, root), table, out), gap)


def runout_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Forecast share of run-outs per station and hour of the last week; prints its error."""
    result = forecast.runout_forecast(_readings(spark, root))
    error = result.error.first()
    print(f"mean squared error: {error.forecast} (station shares: {error.station_share})")
    return result.hours


# --- estimates -------------------------------------------------------------

def approx_runout_station_count(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of stations with a run-out."""
    return estimates.approx_runout_station_count(_readings(spark, root))


def approx_distinct_pages_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct titles per project and language."""
    return estimates.approx_distinct_pages_per_group(_views(spark, root))


def approx_episode_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of episode length."""
    return estimates.approx_episode_length_quantiles(_readings(spark, root))


def approx_top_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations with at least 1% of all run-outs."""
    return estimates.approx_top_stations(_readings(spark, root))


# --- page views ------------------------------------------------------------

def top_page(spark: SparkSession, root: str) -> DataFrame:
    """Top page per project and language, ranked by views."""
    return pageviews.top_page(_views(spark, root))


def top_pages_head(spark: SparkSession, root: str) -> DataFrame:
    """The first ten rows of the top-page ranking."""
    return pageviews.top_pages_head(_views(spark, root), 10)


def top_pages_per_group(spark: SparkSession, root: str) -> DataFrame:
    """The first three records per project and language."""
    return pageviews.top_pages_per_group(_views(spark, root), 3)


def last_record_per_page(spark: SparkSession, root: str) -> DataFrame:
    """Per file and title, its last record."""
    return pageviews.last_record_per_page(_views(spark, root))


def top_page_last_record(spark: SparkSession, root: str) -> DataFrame:
    """Top page per group after keeping each file's last record of every title."""
    return pageviews.top_page_last_record(_views(spark, root))


def top_page_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Top page per project and language within each file."""
    return pageviews.top_page_per_file(_views(spark, root))


def top_page_win_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of files in which each page won its group."""
    return pageviews.top_page_win_counts(_views(spark, root))


def distinct_pages_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Records and exact distinct titles per project and language."""
    return pageviews.distinct_pages_per_group(_views(spark, root))


def top_page_per_project(spark: SparkSession, root: str) -> DataFrame:
    """Top page per project over all languages."""
    return pageviews.top_page_per_project(_views(spark, root))


def trending_pages(spark: SparkSession, root: str) -> DataFrame:
    """Per day, project and language, the ten pages whose views rose most."""
    return pageviews.trending_pages(_views(spark, root), read_table(spark, root, "landing_files"), 10)


def missing_page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per project and language, the ten most-viewed pages that only its other languages have."""
    return pageviews.missing_page_languages(_views(spark, root), 10)


def rolling_distinct_pages(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Stores a summary of each day's pages; estimates how many differ in the week up to every day."""
    summaries = page_days.PageDays(spark, work_dir(spark, "page-days"))
    files = read_table(spark, root, "landing_files")
    summaries.add(_views(spark, root), files)
    return page_days.rolling_distinct_pages(summaries, files, days)


# --- raw lines: quarantine, ingest and end-to-end jobs ----------------------

def malformed_reading_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw reading lines without exactly seven fields."""
    return readings_from_lines(read_table(spark, root, "reading_lines"), "drop").rejected


def bad_view_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw page-view lines with a bad field count or views value, with the reason."""
    return page_views_from_lines(read_table(spark, root, "view_lines"), "drop").rejected


def reading_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Loads raw reading lines into a table (and a quarantine); returns the table."""
    out = work_dir(spark, "reading-ingest")
    return ingest.ingest_readings(
        spark, read_table(spark, root, "reading_lines"), f"{out}/readings", f"{out}/quarantine"
    )


def page_view_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Loads raw page-view lines into a table (and a quarantine); returns the table."""
    out = work_dir(spark, "page-view-ingest")
    return ingest.ingest_page_views(
        spark, read_table(spark, root, "view_lines"), f"{out}/page_views", f"{out}/quarantine"
    )


def clean_readings_job(spark: SparkSession, root: str, text: bool = False) -> DataFrame:
    """Loads raw reading lines into a table of one row per station and time; returns the table."""
    out = work_dir(spark, "clean-readings")
    return ingest.clean_readings(
        spark, _lines(spark, root, "reading_lines", text), f"{out}/readings", f"{out}/quarantine"
    )


def readings_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Merges the raw reading files into a clean table, one load per day of arrival; returns what each changed."""
    out = work_dir(spark, "readings-merge")
    table = merge.merge_landed_files(
        spark, read_table(spark, root, "reading_lines"), read_table(spark, root, "landing_files"),
        f"{out}/readings", f"{out}/quarantine",
    )
    log = table.log().select("load_date", "reading_date", "added", "replaced", "readings")
    return log.orderBy("load_date", "reading_date")


def runout_ranking_job(
    spark: SparkSession, root: str, on_malformed: str = "drop", text: bool = False
) -> DataFrame:
    """Station ranking from raw reading lines; prints how many stations ran out."""
    result = jobs.runout_ranking_job(_lines(spark, root, "reading_lines", text), on_malformed)
    print(f"stations with a run-out: {result.stations.first()[0]}")
    return result.ranking


def weekly_profile_job(
    spark: SparkSession, root: str, station: str = HUB_STATION, on_malformed: str = "drop", text: bool = False
) -> DataFrame:
    """One station's profile from raw reading lines."""
    return jobs.weekly_profile_job(_lines(spark, root, "reading_lines", text), station, on_malformed)


def runout_episode_job(
    spark: SparkSession, root: str, station: str = HUB_STATION, gap: int = 5, on_malformed: str = "drop", text: bool = False
) -> DataFrame:
    """One station's episodes from raw reading lines."""
    return jobs.runout_episode_job(_lines(spark, root, "reading_lines", text), station, gap, on_malformed)


def top_page_job(
    spark: SparkSession, root: str, on_malformed: str = "drop", text: bool = False
) -> DataFrame:
    """Top page from raw page-view lines."""
    return jobs.top_page_job(_lines(spark, root, "view_lines", text), on_malformed)


def top_page_map_reduce_job(spark: SparkSession, root: str) -> DataFrame:
    """Two-step top page through written map output."""
    return jobs.top_page_map_reduce_job(
        spark, read_table(spark, root, "view_lines"), work_dir(spark, "top-page-map-reduce")
    )


def top_page_folder_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top pages of a folder of page-view text files, directly and by map and reduce."""
    return jobs.top_page_folder_job(spark, folder, work_dir(spark, "top-page-folder"))


def delimited_export(spark: SparkSession, root: str) -> DataFrame:
    """The top-page ranking written as tab-separated lines, read back."""
    out = work_dir(spark, "top-page-export")
    ranked = pageviews.top_page(_views(spark, root))
    write_delimited(ranked.select("project_language", "page", "views"), out)
    return read_lines(spark, out)


# --- file arrival ----------------------------------------------------------

def stream_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batch number of each 'readings' file by arrival."""
    return arrivals.stream_batches(read_table(spark, root, "landing_files"), "readings")


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings delivered in a file of a later day than their own."""
    return arrivals.late_readings(_readings(spark, root), read_table(spark, root, "landing_files"))


def runouts_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Run-outs per station and reading file, with the file's batch number."""
    return arrivals.runouts_per_file(
        _readings(spark, root), read_table(spark, root, "landing_files")
    )


def feed_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Files, rows and last arrival per feed and day."""
    tables = {feed: read_table(spark, root, table) for feed, table in FEED_TABLES.items()}
    return arrivals.feed_delivery_report(read_table(spark, root, "landing_files"), tables)
