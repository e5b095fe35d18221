"""SQL (DuckDB dialect) stating the rows a report returns, one file per report.

Each file reads the landed tables registered as views under their own names
(``station_readings``, ``page_views``, ...) and uses the report's default
parameters.  The tests run it next to the Spark report and compare rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Report names that have expected-rows SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """Text of ``{name}.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
