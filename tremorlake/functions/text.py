"""Strict parsing of the feed's text fields.

Spark's casts accept values the feed format does not allow (surrounding spaces, ``NaN``, ``1d``, dates without
a time), so values are validated against a regex before casting. Non-matching values become null.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nanvl,
    nullif,
    regexp_extract,
    substring,
    translate,
    when,
)

_INTEGER = r"\A[+-]?\d++\z"
_NUMBER = r"\A[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_TIME = r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"


def non_empty(text: Column) -> Column:
    """Convert empty strings to null. Whitespace is not trimmed, and ``NA`` is not treated as null."""
    return nullif(text, lit(""))


def is_integer(text: Column) -> Column:
    return text.rlike(_INTEGER)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double."""
    number = when(text.rlike(_NUMBER), text.try_cast("double"))
    # A large exponent can overflow to infinity. Infinity times zero is NaN, which nanvl replaces with null.
    return nanvl(number + number * 0.0, lit(None))


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z`` or an offset into a ``timestamp_ntz`` in UTC."""
    local_timestamp = regexp_extract(text, _TIME, 1).try_cast("timestamp_ntz")
    abs_offset_minutes = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    offset_minutes = (
        when(text.endswith("Z"), 0)
        .when(substring(text, -6, 1) == "-", -abs_offset_minutes)
        .otherwise(abs_offset_minutes)
    )
    return local_timestamp - offset_minutes.cast("interval minute")


def ascii_lower(text: Column) -> Column:
    """Convert ASCII letters to lowercase, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)
