"""Station run-out reports over the station readings table.

A run-out is a reading with status '0' and available '0', compared as text.
Station names are compared exactly (case, spaces, Unicode; the empty string is
a station).  Reports that need time parse ``ts_text`` only after selecting
run-outs, so a bad time never affects a report that does not read it.

All functions take and return DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.readings import (
    date_text,
    is_runout,
    keep_not_null,
    minute_of_day,
    require_time,
    time_text,
    weekday_hour_slot,
    weekday_name,
    with_reading_time,
)
from dockpulse.operators.aggregate import count_by, share_of_total, top_per_group
from dockpulse.operators.episodes import (
    episode_rows,
    mark_episodes,
    minute_groups,
    summarise_episodes,
)
from dockpulse.sources.lines import check_policy

DEFAULT_GAP_MINUTES = 5


def runout_readings(readings: DataFrame) -> DataFrame:
    """Every run-out reading, all columns unchanged, repeats kept."""
    return readings.where(is_runout())


def station_readings_for(readings: DataFrame, station: str) -> DataFrame:
    """All readings of one station, matched exactly as data (never spliced into SQL)."""
    return readings.where(F.col("station") == F.lit(station))


def runouts_by_station(readings: DataFrame) -> DataFrame:
    """Run-out readings per station, largest first, ties by station."""
    return count_by(runout_readings(readings), ["station"], "runouts").orderBy(
        F.col("runouts").desc(), F.col("station").asc()
    )


def runout_station_count(readings: DataFrame) -> DataFrame:
    """Number of distinct stations with at least one run-out."""
    return runout_readings(readings).agg(F.count_distinct("station").alias("stations"))


def station_runout_total(readings: DataFrame) -> DataFrame:
    """Number of run-out readings over all stations."""
    return runout_readings(readings).agg(F.count(F.lit(1)).alias("runouts"))


def top_stations(readings: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the station ranking (planned as a top-k, not a full sort)."""
    return runouts_by_station(readings).limit(n)


def selected_files_runouts(readings: DataFrame, files: list[str]) -> DataFrame:
    """Station ranking over the rows of the listed files only.

    The file filter is pushed into the Parquet scan; unknown names are ignored
    and an empty list gives no rows.
    """
    return runouts_by_station(readings.where(F.col("file_name").isin(list(files))))


def station_runout_share(readings: DataFrame) -> DataFrame:
    """Per station: all readings, run-outs and the run-out share."""
    return _station_totals(readings).withColumn(
        "share", (F.col("runouts") / F.col("readings")).cast("double")
    ).orderBy(F.col("share").desc(), F.col("station").asc())


def stations_without_runouts(readings: DataFrame) -> DataFrame:
    """Stations that sent readings but never ran out, with their reading count."""
    return (
        _station_totals(readings)
        .where(F.col("runouts") == 0)
        .select("station", "readings")
        .orderBy(F.col("readings").desc(), F.col("station").asc())
    )


def _station_totals(readings: DataFrame) -> DataFrame:
    return readings.groupBy("station").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(is_runout(), F.lit(1))).alias("runouts"),
    )


def timed_runouts(
    readings: DataFrame, station: str | None = None, on_malformed: str = "drop"
) -> DataFrame:
    """Run-outs (optionally of one station) with parsed ``ts``.

    With ``on_malformed='fail'`` a selected run-out whose time does not parse
    raises; otherwise it is left out.
    """
    check_policy(on_malformed)
    selected = runout_readings(readings)
    if station is not None:
        selected = selected.where(F.col("station") == F.lit(station))
    timed = with_reading_time(selected, "ts_text", "ts")
    if on_malformed == "fail":
        return timed.withColumn("ts", require_time(F.col("ts"), "ts_text"))
    return keep_not_null(timed, "ts")


def unparsed_reading_times(readings: DataFrame) -> DataFrame:
    """Readings whose ``ts_text`` is not a valid day-month-year time."""
    timed = with_reading_time(readings, "ts_text", "_ts")
    flagged = timed.withColumn("_unparsed", F.when(F.col("_ts").isNull(), F.lit(True)))
    return keep_not_null(flagged, "_unparsed").select(*readings.columns)


def runout_slots(readings: DataFrame) -> DataFrame:
    """Each parseable run-out with its weekday-and-hour slot."""
    return timed_runouts(readings).select(
        "station", "ts_text", "ts", weekday_hour_slot("ts").alias("slot")
    )


def runout_time_parts(readings: DataFrame) -> DataFrame:
    """Each parseable run-out with its date, time of day and minute of day."""
    return timed_runouts(readings).select(
        "station",
        "ts",
        date_text("ts").alias("date"),
        time_text("ts").alias("time"),
        minute_of_day("ts").cast("int").alias("minute_of_day"),
    )


def weekday_hour_profile(
    readings: DataFrame, station: str, on_malformed: str = "fail"
) -> DataFrame:
    """One station's run-outs per weekday-and-hour slot with each slot's percentage."""
    slots = count_by(
        timed_runouts(readings, station, on_malformed).select(weekday_hour_slot("ts").alias("slot")),
        ["slot"],
        "runouts",
    )
    return share_of_total(slots, "runouts").orderBy(F.col("runouts").desc(), F.col("slot").asc())


def weekday_hour_profile_all(readings: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """The weekday-and-hour profile of every station in one job."""
    slots = count_by(
        timed_runouts(readings, None, on_malformed).select(
            "station", weekday_hour_slot("ts").alias("slot")
        ),
        ["station", "slot"],
        "runouts",
    )
    return share_of_total(slots, "runouts", ["station"]).orderBy(
        F.col("station").asc(), F.col("runouts").desc(), F.col("slot").asc()
    )


def network_weekday_hour_profile(readings: DataFrame) -> DataFrame:
    """All stations' run-outs per weekday-and-hour slot with each slot's percentage."""
    slots = count_by(
        timed_runouts(readings).select(weekday_hour_slot("ts").alias("slot")), ["slot"], "runouts"
    )
    return share_of_total(slots, "runouts").orderBy(F.col("runouts").desc(), F.col("slot").asc())


def runouts_by_station_date(readings: DataFrame) -> DataFrame:
    """Run-outs per station and the reading's own calendar date."""
    return count_by(
        timed_runouts(readings).select("station", F.to_date("ts").alias("date")),
        ["station", "date"],
        "runouts",
    ).orderBy("station", "date")


def first_runout_per_station_day(readings: DataFrame) -> DataFrame:
    """Per station and date: the first run-out time and the number of run-outs."""
    return (
        timed_runouts(readings)
        .groupBy("station", F.to_date("ts").alias("date"))
        .agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("runouts"))
        .select("station", "date", time_text("first_ts").alias("first_time"), "runouts")
        .orderBy("station", "date")
    )


def episodes(
    readings: DataFrame,
    station: str | None = None,
    gap: int = DEFAULT_GAP_MINUTES,
    on_malformed: str = "drop",
) -> DataFrame:
    """Run-out episodes per station and date: ``station, date, episode, start_ts, readings``."""
    times = timed_runouts(readings, station, on_malformed)
    marked = mark_episodes(minute_groups(times, ["station"]), ["station"], gap)
    return summarise_episodes(marked, ["station"])


def _episode_report(episodes_df: DataFrame) -> DataFrame:
    return episodes_df.select(
        "station",
        F.col("date").cast("string").alias("date"),
        time_text("start_ts").alias("start_time"),
        F.col("readings").cast("bigint").alias("readings"),
    )


def runout_episodes(
    readings: DataFrame, station: str, gap: int = DEFAULT_GAP_MINUTES, on_malformed: str = "fail"
) -> DataFrame:
    """One station's run-out episodes per day with start time and reading count."""
    return _episode_report(episodes(readings, station, gap, on_malformed)).orderBy(
        "date", "start_time"
    )


def runout_episodes_all(
    readings: DataFrame, gap: int = DEFAULT_GAP_MINUTES, on_malformed: str = "drop"
) -> DataFrame:
    """Run-out episodes of every station in one job."""
    return _episode_report(episodes(readings, None, gap, on_malformed)).orderBy(
        "station", "date", "start_time"
    )


def episode_durations(readings: DataFrame, gap: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Every run-out episode with its first and last reading time and its length in minutes.

    ``minutes`` is the last reading's minute of day minus the first's (seconds
    ignored, as in the gap rule), so a single-reading episode lasts 0.
    """
    eps = episodes(readings, None, gap)
    return eps.select(
        "station",
        F.col("date").cast("string").alias("date"),
        time_text("start_ts").alias("start_time"),
        time_text("end_ts").alias("end_time"),
        F.col("readings").cast("bigint").alias("readings"),
        (minute_of_day("end_ts") - minute_of_day("start_ts")).cast("int").alias("minutes"),
    ).orderBy("station", "date", "start_time")


def station_daily_runout_share(readings: DataFrame) -> DataFrame:
    """Per station and reading date: readings, run-outs and the run-out share.

    Readings whose time does not parse have no date and are left out.
    """
    dated = keep_not_null(with_reading_time(readings.select("station", "status", "available", "ts_text")), "ts")
    return (
        dated.groupBy("station", F.to_date("ts").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(is_runout(), F.lit(1))).alias("runouts"),
        )
        .withColumn("share", (F.col("runouts") / F.col("readings")).cast("double"))
        .orderBy("station", "date")
    )


def runout_gaps(readings: DataFrame) -> DataFrame:
    """Each run-out with the minutes since the station's previous run-out that day."""
    return episode_rows(timed_runouts(readings), ["station"], DEFAULT_GAP_MINUTES).select(
        "station", "ts", "gap_minutes"
    )


def runout_episode_ids(readings: DataFrame, gap: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Each run-out with its episode number within its station and day."""
    return episode_rows(timed_runouts(readings), ["station"], gap).select(
        "station", F.col("date").cast("string").alias("date"), "ts", "episode"
    )


def longest_runout_episode(readings: DataFrame, gap: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Per station, its episode with the most readings (ties: earliest date, start)."""
    eps = _episode_report(episodes(readings, None, gap))
    longest = top_per_group(
        eps,
        ["station"],
        [F.col("readings").desc(), F.col("date").asc(), F.col("start_time").asc()],
    )
    return longest.orderBy(F.col("readings").desc(), F.col("station").asc())


def episode_length_histogram(readings: DataFrame, gap: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """How many episodes, over all stations, have each length in readings."""
    return (
        count_by(episodes(readings, None, gap).select(F.col("readings").cast("bigint").alias("readings")),
                 ["readings"], "episodes")
        .orderBy("readings")
    )


def daily_peak_empty_stations(readings: DataFrame, gap: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Per date: the most stations empty in the same minute, since when and for how many minutes.

    A station is empty from the minute of an episode's first reading to that of
    its last.  Only the minutes in which the count changes are kept, at most
    1,441 a date, and the count holds until the next of them.
    """
    change = F.explode(
        F.array(
            F.struct(minute_of_day("start_ts").alias("minute"), F.lit(1).alias("change")),
            F.struct((minute_of_day("end_ts") + 1).alias("minute"), F.lit(-1).alias("change")),
        )
    )
    changes = episodes(readings, None, gap).select("date", change.alias("at")).groupBy("date", "at.minute").agg(
        F.sum("at.change").alias("change")
    )
    day = Window.partitionBy("date").orderBy("minute")
    counts = changes.select(
        "date", "minute",
        F.sum("change").over(day).alias("stations"),
        (F.lead("minute").over(day) - F.col("minute")).alias("minutes"),
    )
    peaks = counts.groupBy("date", "stations").agg(F.min("minute").alias("start"), F.sum("minutes").alias("peak_minutes"))
    return top_per_group(peaks, ["date"], [F.col("stations").desc()]).select(
        F.col("date").cast("string").alias("date"),
        "stations",
        F.format_string("%02d:%02d", F.floor(F.col("start") / 60), F.col("start") % 60).alias("peak_start"),
        "peak_minutes",
    ).orderBy("date")


def station_key() -> Column:
    """A key that variants of a station's name share.

    It is the name in lower case, without spaces at its ends and with single
    spaces inside; nothing else is changed.
    """
    return F.regexp_replace(F.trim(F.lower("station")), " +", " ")


def station_spellings(readings: DataFrame) -> DataFrame:
    """Each spelling of a station's name with its ``station_key`` and that key's most common spelling."""
    spellings = count_by(readings, ["station"], "readings").withColumn("station_key", station_key())
    variants = Window.partitionBy("station_key").orderBy(F.col("readings").desc(), F.col("station").asc())
    return spellings.select(
        "station", "station_key", F.first("station").over(variants).alias("common_name"), "readings"
    ).orderBy("station_key", "station")


def runout_subtotals(readings: DataFrame) -> DataFrame:
    """Run-outs by station, weekday and hour with every subtotal and the grand total.

    A column left out of a grouping is null.  Rows are counted by all three
    columns first, so only those counts are repeated for the eight groupings.
    The grand total is there even without run-outs: an empty count stands in.
    """
    slots = timed_runouts(readings).select("station", weekday_name("ts").alias("weekday"), F.hour("ts").alias("hour"))
    counted = count_by(slots, ["station", "weekday", "hour"], "runouts")
    none = readings.sparkSession.range(1).selectExpr(
        "cast(null as string) station", "cast(null as string) weekday", "cast(null as int) hour", "0L runouts"
    )
    levels = counted.union(none).cube("station", "weekday", "hour").agg(
        F.sum("runouts").alias("runouts"), F.grouping_id().alias("left_out")
    )
    return levels.where("runouts > 0 or left_out = 7").drop("left_out")
