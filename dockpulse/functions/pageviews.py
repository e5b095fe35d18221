"""Column expressions over page-view records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A views count as written in a dump line: optional '-' then decimal digits.
INT_TEXT_SHAPE = r"^-?[0-9]+\z"


def project_language(project: str = "project", language: str = "language") -> Column:
    """Display label 'project_language'; grouping always uses both columns."""
    return F.concat(F.col(project), F.lit("_"), F.col(language))


def is_int64_text(text: Column) -> Column:
    """True when ``text`` is a base-10 integer that fits a signed 64-bit value."""
    return text.rlike(INT_TEXT_SHAPE) & text.try_cast("bigint").isNotNull()
