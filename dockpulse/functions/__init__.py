"""Column expressions shared by the batch and streaming jobs."""

from dockpulse.functions.readings import (
    WEEKDAY_NAMES,
    date_text,
    is_runout,
    keep_not_null,
    minute_of_day,
    reading_time,
    reading_time_utc,
    require_time,
    shows_bikes,
    time_text,
    utc_to_local,
    weekday_hour_slot,
    weekday_name,
    with_reading_time,
)
from dockpulse.functions.pageviews import is_int64_text, project_language

__all__ = [
    "WEEKDAY_NAMES",
    "date_text",
    "is_int64_text",
    "is_runout",
    "keep_not_null",
    "minute_of_day",
    "project_language",
    "reading_time",
    "reading_time_utc",
    "require_time",
    "shows_bikes",
    "time_text",
    "utc_to_local",
    "weekday_hour_slot",
    "weekday_name",
    "with_reading_time",
]
