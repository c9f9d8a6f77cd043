"""Date and time helpers for ``TIMESTAMP_NTZ`` columns.

These expressions avoid ``date_format``, ``date_trunc`` and ``timestampdiff``, which convert through the session
time zone and return incorrect results around daylight saving time transitions.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    get,
    hour,
    lit,
    minute,
    month,
    pmod,
    second,
    substring,
    to_date,
    weekday,
    year,
)

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def day_range(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    return [start + timedelta(days=offset) for offset in range((end - start).days)]


def day_of(timestamp: Column | str) -> Column:
    return to_date(timestamp)


def collect_distinct_days(df: DataFrame, column: str) -> set[date]:
    """Collect the distinct dates in a date or timestamp column. Cardinality stays low regardless of row count."""
    return {row[0] for row in df.select(day_of(column)).distinct().collect()}


def is_in_days(column: str, days: Iterable[date]) -> Column:
    """Return a predicate matching dates or timestamps in ``days``. Enables pruning when used on a partition column."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return (
        expr(f"CAST(`{column}` AS date) IN ({date_literals})")
        if date_literals
        else lit(False)
    )


def format_date(timestamp: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd``."""
    return day_of(timestamp).cast("string")


def format_month(timestamp: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring(format_date(timestamp), 1, 7)


def start_of_hour(timestamp: Column | str) -> Column:
    return day_of(timestamp).cast("timestamp_ntz") + hour(timestamp).cast(
        "interval hour"
    )


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to integer microseconds since the Unix epoch."""
    seconds = (timestamp - expr("TIMESTAMP_NTZ '1970-01-01'")).cast("decimal(18, 6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Return expressions for the time dimension attributes, keyed by column name."""
    return {
        "year": year(day_of(timestamp)),
        "month": month(day_of(timestamp)),
        "hour": hour(timestamp),
        "minute": minute(timestamp),
        "second": second(timestamp),
        "microsecond": pmod(epoch_micros(timestamp), lit(MICROS_PER_SECOND)).cast(
            "int"
        ),
        "day_of_week": get(lit(list(_WEEKDAYS)), weekday(day_of(timestamp))),
    }
