"""Helpers for long array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join, concat_ws, transform, zip_with


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would otherwise re-evaluate it at every use in an array function."""
    return transform(array(value), lambda bound: body(bound))[0]


def interleave(parts: Column, separators: Column) -> Column:
    """Concatenate ``parts`` with ``separators`` between them. Expects one fewer separator than parts."""
    return array_join(
        zip_with(
            parts, separators, lambda part, separator: concat_ws("", part, separator)
        ),
        "",
    )
