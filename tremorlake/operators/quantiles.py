"""Exact quantiles for groups of any size.

Spark's ``percentile`` keeps every distinct value of a group in the memory of one task. However, a quantile does not
change when the values far from it are clamped. For an oversized group, histograms first narrow down a bracket
around the quantile that contains few values, and ``percentile`` then runs on the values clamped to that bracket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    greatest,
    inline,
    lit,
    percentile,
    struct,
    when,
)

from tremorlake.limits import GROUP_ROWS
from tremorlake.operators.lookup import Lookup, join_lookup
from tremorlake.sources.scratch import restage, stage

_BUCKETS = 4096


class Quantile(NamedTuple):
    """The value at position ``fraction * (n - 1)`` of a double column's n sorted values, interpolated linearly."""

    column: str
    fraction: float


def aggregate_with_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, Quantile],
    *other_aggs: Column,
) -> DataFrame:
    """Group ``df`` by ``group_cols`` and compute ``other_aggs`` and the named ``quantiles``.

    ``group_cols`` must not contain nulls. Null values are ignored. ``df`` is read more than once.
    """
    values = {name: col(quantile.column) for name, quantile in quantiles.items()}
    brackets = _find_quantile_brackets(df, list(group_cols), quantiles)
    if brackets is not None:
        pivoted_brackets = brackets.groupBy(*group_cols).agg(
            *(
                F.max(when(col("_name") == name, col(bound))).alias(f"{bound}_{name}")
                for name in quantiles
                for bound in ("_low", "_high")
            )
        )
        df = join_lookup(df, pivoted_brackets, group_cols, "left")
        values = {
            name: _clamp(value, col(f"_low_{name}"), col(f"_high_{name}"))
            for name, value in values.items()
        }
    quantile_aggs = [
        percentile(values[name], quantile.fraction).alias(name)
        for name, quantile in quantiles.items()
    ]
    return df.groupBy(*group_cols).agg(*other_aggs, *quantile_aggs)


def _clamp(value: Column, low: Column, high: Column) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def _find_quantile_brackets(
    df: DataFrame, group_cols: list[str], quantiles: Mapping[str, Quantile]
) -> DataFrame | None:
    """Return a narrow range around each quantile of each oversized group, or None if no group is oversized."""
    quantile_structs = [
        struct(
            lit(name).alias("_name"),
            lit(fraction).alias("_fraction"),
            col(column).alias("_value"),
        )
        for name, (column, fraction) in quantiles.items()
    ]
    values = df.select("*", inline(array(*quantile_structs))).filter(
        col("_value").isNotNull()
    )
    keys = [*group_cols, "_name"]
    needs_narrowing = (col("_size") > GROUP_ROWS.of(df)) & (col("_low") < col("_high"))
    brackets = stage(
        values.groupBy(*keys, "_fraction")
        .agg(*_bracket_aggregates())
        .filter(needs_narrowing)
        .select(
            *keys,
            "_size",
            "_low",
            "_high",
            (col("_fraction") * (col("_size") - 1)).alias("_position"),
        )
    )
    if brackets.isEmpty():
        return None
    while not brackets.filter(needs_narrowing).isEmpty():
        bracket_values = (
            Lookup(brackets.filter(needs_narrowing), keys)
            .join(values)
            .filter("_value BETWEEN _low AND _high")
        )
        brackets = restage(
            brackets,
            brackets.filter(~needs_narrowing).unionByName(
                _narrow_brackets(bracket_values, keys)
            ),
        )
    return brackets


def _narrow_brackets(bracket_values: DataFrame, keys: list[str]) -> DataFrame:
    """Split each bracket into equal-width buckets and keep the one that contains the quantile's position."""
    # Scale by the larger absolute bound to prevent overflow or underflow in the differences.
    scale = greatest(F.abs("_low"), F.abs("_high"))
    value, low, high = (col(name) / scale for name in ("_value", "_low", "_high"))
    bucket = floor((value - low) / (high - low) * _BUCKETS).alias("_bucket")
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy("_bucket")
    ) - col("_size")
    target_buckets = (
        bracket_values.groupBy(*keys, "_position", bucket)
        .agg(*_bracket_aggregates())
        .withColumn("_position", col("_position") - preceding_count)
        .filter((col("_position") > -1) & (col("_position") < col("_size")))
    )
    # A position between two buckets is bounded by the first's maximum and the second's minimum, with no values between.
    is_single_bucket = count("*") == 1
    return target_buckets.groupBy(*keys).agg(
        when(is_single_bucket, F.min("_size")).otherwise(0).alias("_size"),
        when(is_single_bucket, F.min("_low")).otherwise(F.min("_high")).alias("_low"),
        when(is_single_bucket, F.max("_high")).otherwise(F.max("_low")).alias("_high"),
        F.min("_position").alias("_position"),
    )


def _bracket_aggregates() -> list[Column]:
    return [
        count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]
