"""Validate rows against the constraints of a table definition and report violations."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, lit, struct, when

from tremorlake.schemas import STRING, Field


class Constraints:
    """Checks typed columns for ``missing``, ``too_long`` and ``malformed`` values, with at most one violation each.

    ``text_of`` returns the raw text a column was parsed from, or null if there was none. If it is omitted, the typed
    columns are validated directly and no value is reported as malformed.
    """

    def __init__(
        self, fields: Iterable[Field], text_of: Callable[[Field], Column] | None = None
    ):
        self._given = {
            field: text_of(field) if text_of else col(field.name) for field in fields
        }
        self._rules = {
            field: _get_violated_rule(field, raw_value)
            for field, raw_value in self._given.items()
        }

    def kept(self) -> Column:
        """Return a predicate that is true for rows with no violations."""
        return reduce(and_, (rule.isNull() for rule in self._rules.values()))

    def violations(self) -> Column:
        """Return a row's violations as an array of ``(column_name, rule, field_text)`` structs."""
        check_results = [
            struct(
                lit(field.name).alias("column_name"),
                rule.alias("rule"),
                self._given[field].cast("string").alias("field_text"),
            )
            for field, rule in self._rules.items()
        ]
        return F.filter(
            array(*check_results), lambda violation: violation["rule"].isNotNull()
        )


def _get_violated_rule(field: Field, raw_value: Column) -> Column:
    rule = when(
        raw_value.isNull(), lit("missing" if field.required else None).cast("string")
    )
    if field.max_length is not None:
        return rule.when(length(raw_value) > field.max_length, "too_long")
    if field.type != STRING:
        return rule.when(col(field.name).isNull(), "malformed")
    return rule
