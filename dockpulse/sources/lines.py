"""Turn raw delimited lines into typed rows plus a quarantine of bad lines.

Lines are split with ``split(line, sep, -1)``: no quoting, empty fields kept
as empty strings (never null), a trailing separator adds an empty field and a
blank line is one empty field.  The CSV reader is deliberately not used: it
honours quotes and turns empty text into null.

``on_malformed`` decides what happens to a line with the wrong shape:

* ``"fail"`` – the load raises on the first such line.  The check guards the
  split array itself, so column pruning cannot remove it.
* ``"drop"`` / ``"quarantine"`` – valid rows are returned; the bad lines are
  available as the ``rejected`` frame with their position and reason.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.pageviews import is_int64_text
from dockpulse.sources.tables import READING_FIELDS

ON_MALFORMED = ("fail", "drop", "quarantine")

# Page-view dump line fields, in file order.
VIEW_FIELDS = ["project", "page", "language", "views"]


@dataclass(frozen=True)
class Parsed:
    """Valid typed rows and the rejected lines of one load."""

    rows: DataFrame
    rejected: DataFrame


def check_policy(on_malformed: str) -> None:
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}, not {on_malformed!r}")


def split_fields(line: str | Column = "line", sep: str = ";") -> Column:
    """Split a line at every ``sep`` keeping empty fields (``sep`` is literal)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, re.escape(sep), -1)


def load_delimited(
    lines: DataFrame,
    columns: list[str],
    on_malformed: str = "fail",
    sep: str = ";",
    keep: tuple[str, ...] = ("file_name", "line_no"),
) -> Parsed:
    """Split positioned lines into ``columns`` of exact text, checking the field count.

    ``rows`` has the ``keep`` columns then ``columns``; ``rejected`` has
    ``file_name, line_no, line, fields`` for lines with another field count.
    """
    check_policy(on_malformed)
    fields = split_fields("line", sep)
    n = F.size(fields)
    width = len(columns)
    if on_malformed == "fail":
        checked = F.when(n == width, fields).otherwise(
            F.raise_error(
                F.concat(
                    F.lit("malformed line "), F.col("file_name"), F.lit(":"),
                    F.col("line_no").cast("string"), F.lit(" has "), n.cast("string"),
                    F.lit(f" fields, not {width}"),
                )
            )
        )
        source = lines
    else:
        checked = fields
        source = lines.where(n == width)
    rows = source.select(*keep, *[F.get(checked, i).alias(name) for i, name in enumerate(columns)])
    rejected = lines.where(n != width).select(
        "file_name", "line_no", "line", n.cast("int").alias("fields")
    )
    return Parsed(rows, rejected)


def readings_from_lines(lines: DataFrame, on_malformed: str = "fail", sep: str = ";") -> Parsed:
    """Reading lines ``(file_name, line_no, line)`` to the seven-field layout.

    ``rows`` has ``file_name, line_no`` and the seven fields as exact text;
    ``rejected`` has ``file_name, line_no, line, fields`` for lines without
    exactly seven fields.
    """
    return load_delimited(lines, READING_FIELDS, on_malformed, sep)


def page_views_from_lines(lines: DataFrame, on_malformed: str = "fail", sep: str = ";") -> Parsed:
    """Page-view lines to ``file_name, seq, project, page, language, views``.

    A line is valid with exactly four fields and the fourth a base-10 integer
    that fits 64 bits.  ``rejected`` has ``file_name, line_no, line, reason``
    with reason 'fields' or 'views'.
    """
    check_policy(on_malformed)
    fields = split_fields("line", sep)
    n = F.size(fields)
    views_text = F.get(fields, 3)
    reason = F.when(n != len(VIEW_FIELDS), F.lit("fields")).when(
        ~is_int64_text(views_text), F.lit("views")
    )
    if on_malformed == "fail":
        checked = F.when(reason.isNull(), fields).otherwise(
            F.raise_error(
                F.concat(
                    F.lit("invalid page-view line "), F.col("file_name"), F.lit(":"),
                    F.col("line_no").cast("string"), F.lit(" ("), reason, F.lit(")"),
                )
            )
        )
        source = lines
    else:
        checked = fields
        source = lines.where(reason.isNull())
    rows = source.select(
        "file_name",
        F.col("line_no").alias("seq"),
        F.get(checked, 0).alias("project"),
        F.get(checked, 1).alias("page"),
        F.get(checked, 2).alias("language"),
        F.get(checked, 3).cast("bigint").alias("views"),
    )
    rejected = lines.where(reason.isNotNull()).select(
        "file_name", "line_no", "line", reason.alias("reason")
    )
    return Parsed(rows, rejected)
