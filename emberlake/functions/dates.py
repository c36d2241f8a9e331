"""Day keys, calendar days, wall-clock timestamps and period starts.

Days are always taken from text, never from a zoned timestamp, so the session time zone
cannot move a record from one day to another.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar day written strictly as four-digit year, two-digit month and two-digit day.
DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
# A local wall-clock time written as yyyy-MM-ddTHH:mm:ss.SSS.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}\z"

GRAINS = ("day", "week", "month", "quarter", "year")


def day_key(text: Column) -> Column:
    """The first ten characters of the text (all of it when shorter); not validated."""
    return F.substring(text, 1, 10)


def strict_day(text: Column) -> Column:
    """Read ``yyyy-MM-dd`` as a date: exact digits, a real calendar day, no spaces; else null."""
    return F.when(text.rlike(DAY_PATTERN), text.try_cast("date"))


def row_day(incident_date: Column) -> Column:
    """The calendar day a record belongs to: its day key read strictly, or null."""
    return strict_day(day_key(incident_date))


def wall_clock(text: Column) -> Column:
    """Read ``yyyy-MM-ddTHH:mm:ss.SSS`` as a zone-less timestamp; null when it does not read."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end`` (zone-less timestamps), as a double."""
    return F.timestamp_diff("MILLISECOND", start, end).cast("double") / F.lit(60000.0)


def hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` (zone-less timestamps), as a double."""
    return F.timestamp_diff("MILLISECOND", start, end).cast("double") / F.lit(3600000.0)


def period_start(grain: str, day: Column) -> Column:
    """First day of the period holding ``day``: itself, its ISO-week Monday, month, quarter, year."""
    if grain == "day":
        return day.cast("date")
    if grain == "week":
        return F.date_trunc("week", day).cast("date")
    if grain in ("month", "quarter", "year"):
        return F.trunc(day, grain)
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def month_start(day: Column) -> Column:
    """First day of the calendar month of ``day``."""
    return F.trunc(day, "month")


def parse_day(value: str | _dt.date) -> _dt.date:
    """Check a day argument before any job runs; a malformed day raises ``ValueError``."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = str(value)
    if len(text) != 10:
        raise ValueError(f"day must be written yyyy-MM-dd, got {value!r}")
    return _dt.date.fromisoformat(text)


def format_day(value: str | _dt.date) -> str:
    """The ``yyyy-MM-dd`` text of a checked day, for predicates and folder names."""
    return parse_day(value).isoformat()
