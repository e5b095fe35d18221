"""Generic DataFrame operators used by the station and page-view reports."""

from dockpulse.operators.aggregate import (
    count_by,
    last_per_key,
    max_per_group,
    share_of_total,
    top_per_group,
)
from dockpulse.operators.ordering import number_in_order

__all__ = [
    "count_by",
    "last_per_key",
    "max_per_group",
    "number_in_order",
    "share_of_total",
    "top_per_group",
]
