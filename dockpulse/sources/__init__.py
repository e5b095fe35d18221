"""Table and raw-line sources."""

from dockpulse.sources.tables import (
    LANDING_FILES,
    PAGE_VIEWS,
    READING_FIELDS,
    READING_LINES,
    STATION_READINGS,
    VIEW_LINES,
    read_table,
)
from dockpulse.sources.lines import (
    load_delimited,
    page_views_from_lines,
    readings_from_lines,
    split_fields,
)
from dockpulse.sources.text import read_text_lines

__all__ = [
    "LANDING_FILES",
    "PAGE_VIEWS",
    "READING_FIELDS",
    "READING_LINES",
    "STATION_READINGS",
    "VIEW_LINES",
    "load_delimited",
    "page_views_from_lines",
    "read_table",
    "read_text_lines",
    "readings_from_lines",
    "split_fields",
]
