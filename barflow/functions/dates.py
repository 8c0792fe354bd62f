"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

from barflow.functions.numeric import ColumnOrName

DAY_SECONDS = 86_400
DAY_MICROS = DAY_SECONDS * 1_000_000


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / DAY_SECONDS).cast("int"))


def utc_month(ts: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(ts), "month")


def utc_midnight(date: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(date).cast("long") * DAY_SECONDS)


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of complete 24-hour days from ``start`` to a later ``end``."""
    return call_function(
        "div", unix_micros(end) - unix_micros(start), lit(DAY_MICROS)
    ).cast("int")


def add_days(ts: ColumnOrName, days: Column) -> Column:
    """Add a number of 24-hour days to a timestamp."""
    return timestamp_micros(unix_micros(ts) + days.cast("long") * DAY_MICROS)
