"""Column expressions for event time.

All helpers work on ``TimestampType`` columns and give the same answer in any
session time zone: days, hours and weeks are UTC, and seconds are whole epoch
seconds cut toward the past (the rule every duration in this library uses).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds of a timestamp; null stays null."""
    return F.unix_seconds(col_(ts))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_seconds(col_(ts)) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_date_of_seconds(sec: str | Column) -> Column:
    """UTC calendar date of whole epoch seconds."""
    return F.date_from_unix_date(F.floor(col_(sec) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """The timestamp cut down to the whole UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_(ts)) / 3600) * 3600)


def utc_minute(ts: str | Column) -> Column:
    """The timestamp cut down to the whole UTC minute."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_(ts)) / 60) * 60)


def week_start(d: str | Column) -> Column:
    """The Monday of the ISO week that holds a date."""
    d = col_(d)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, 7).cast("int"))
