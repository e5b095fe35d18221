"""Column expressions over station readings.

Every expression here is a built-in Spark expression, so it stays inside
whole-stage code generation; none of them depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text values of a run-out reading: status '0' (in service) and available '0'
# (no bike).  Both are compared as text, so '00' or ' 0' are not run-outs.
IN_SERVICE = "0"
NO_BIKES = "0"

# English weekday names in the order of Spark's dayofweek() (1 = Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Shape of a reading time: day-month-year hour:minute:second, fields padded or
# not, four-digit year, nothing before or after.
READING_TIME_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_runout(status: str | Column = "status", available: str | Column = "available") -> Column:
    """True for a reading that is in service with no bike available."""
    return (_col(status) == F.lit(IN_SERVICE)) & (_col(available) == F.lit(NO_BIKES))


def shows_bikes(status: str | Column = "status", available: str | Column = "available") -> Column:
    """True for a reading that is in service with at least one bike: digits only, not all of them 0."""
    return (_col(status) == F.lit(IN_SERVICE)) & _col(available).rlike(r"^[0-9]*[1-9][0-9]*\z")


def reading_time_fields(text: str | Column = "ts_text") -> Column:
    """The six numeric fields of well-shaped time text as a string array, else null."""
    t = _col(text)
    return F.when(t.rlike(READING_TIME_SHAPE), F.split(t, "[- :]"))


def reading_time_from_fields(fields: str | Column, utc: bool = False) -> Column:
    """Timestamp from ``reading_time_fields``; null for impossible dates or times.

    The fields are digits only (the shape was checked), so the casts are safe.
    With ``utc`` the result is a TIMESTAMP holding the same wall-clock time in
    UTC (watermarks need TIMESTAMP); otherwise a zone-less TIMESTAMP_NTZ.
    """
    f = _col(fields)
    day, month, year, hour, minute, second = [F.get(f, i).cast("int") for i in range(6)]
    parts = dict(years=year, months=month, days=day, hours=hour, mins=minute, secs=second)
    made = (
        F.try_make_timestamp(**parts, timezone=F.lit("UTC")) if utc
        else F.try_make_timestamp_ntz(**parts)
    )
    return F.when(second < 60, made)


def reading_time(text: str | Column = "ts_text") -> Column:
    """Parse reading time text into a zone-less timestamp, or null.

    Accepts ``d-M-yyyy H:m:s`` with or without zero padding; rejects other
    shapes, surrounding spaces, impossible dates (30 February) and times.
    As a single expression it splits the text once per field; on large inputs
    prefer ``with_reading_time``, which splits once per row.
    """
    return reading_time_from_fields(reading_time_fields(text))


def reading_time_utc(text: str | Column = "ts_text") -> Column:
    """The same wall-clock time as ``reading_time`` as a TIMESTAMP on the UTC clock."""
    return reading_time_from_fields(reading_time_fields(text), utc=True)


def with_reading_time(
    df: DataFrame, text: str = "ts_text", name: str = "ts", utc: bool = False
) -> DataFrame:
    """Add the parsed time of ``text`` as ``name`` (null when it does not parse).

    The text is split in one projection and the fields combined in the next;
    Catalyst keeps the two apart rather than copy the split into every use.
    """
    fields = f"_{name}_fields"
    return (
        df.withColumn(fields, reading_time_fields(text))
        .withColumn(name, reading_time_from_fields(fields, utc))
        .drop(fields)
    )


def keep_not_null(df: DataFrame, name: str) -> DataFrame:
    """Rows whose column ``name`` is not null, evaluating that column once.

    The check runs as a generator (zero or one output row per input row), so
    the optimizer cannot push it below the projection that computes ``name``
    and recompute an expensive expression inside the pushed filter.
    """
    kept = f"_{name}_kept"
    return (
        df.withColumn(kept, F.explode(F.when(F.col(name).isNotNull(), F.array(F.col(name)))))
        .drop(name)
        .withColumnRenamed(kept, name)
    )


def utc_to_local(ts: str | Column) -> Column:
    """Zone-less timestamp holding the UTC wall-clock value of a TIMESTAMP."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(_col(ts)), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    )


def require_time(ts: Column, text: str | Column = "ts_text") -> Column:
    """Pass ``ts`` through, raising when it is null (the 'fail' policy)."""
    return F.when(
        ts.isNull(),
        F.raise_error(F.concat(F.lit("unparseable reading time: '"), _col(text), F.lit("'"))),
    ).otherwise(ts)


def weekday_name(ts: str | Column = "ts") -> Column:
    """English weekday name, whatever the session's language."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(_col(ts)))


def weekday_hour_slot(ts: str | Column = "ts") -> Column:
    """English weekday name, '_' and the two-digit hour, e.g. 'Monday_08'."""
    return F.concat(weekday_name(ts), F.lit("_"), F.lpad(F.hour(_col(ts)).cast("string"), 2, "0"))


def date_text(ts: str | Column = "ts") -> Column:
    """Calendar date as sortable 'yyyy-MM-dd' text."""
    return F.to_date(_col(ts)).cast("string")


def time_text(ts: str | Column = "ts") -> Column:
    """Time of day as zero-padded 'HH:mm:ss' text, seconds kept."""
    t = _col(ts)
    return F.format_string("%02d:%02d:%02d", F.hour(t), F.minute(t), F.second(t))


def minute_of_day(ts: str | Column = "ts") -> Column:
    """hour * 60 + minute, 0 to 1439; seconds are dropped."""
    t = _col(ts)
    return F.hour(t) * 60 + F.minute(t)
