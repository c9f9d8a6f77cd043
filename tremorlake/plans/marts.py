"""Daily marts: total events, events per country and the most active region. All event types are included."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, zeroifnull

from tremorlake.functions.times import format_date, day_of
from tremorlake.plans.star import Star
from tremorlake.schemas import (
    ALL_COUNT,
    COUNT_COLUMN,
    COUNTRY_COUNT,
    DATE_COLUMN,
    REGION_COUNT,
    Table,
)


def count_by_day(events: DataFrame, *group_cols: str) -> DataFrame:
    """Count events grouped by day and ``group_cols``."""
    return events.groupBy(day_of("time").alias(DATE_COLUMN), *group_cols).agg(
        count("*").alias(COUNT_COLUMN)
    )


def aggregate_star_counts(star: Star) -> DataFrame:
    """Count the facts that have a time by day, country and region. Facts with no location get null for both names.

    All three marts are derived from these counts, so the star schema is joined only once.
    """
    events = star.events("time_id").join(
        star.dimension("location_id"), "location_id", "left"
    )
    return count_by_day(events, "country", "region")


def all_count(counts: DataFrame) -> DataFrame:
    """Return the event count per day. Days without events have no row."""
    return _sum_daily_counts(counts)


def country_count(counts: DataFrame) -> DataFrame:
    """Return the event count per day and country."""
    return _sum_daily_counts(counts.filter(col("country").isNotNull()), "country")


def region_count(counts: DataFrame) -> DataFrame:
    """Return each day's most active region. Regions are grouped by name only, and ties are broken by smallest name."""
    rank_window = Window.partitionBy(DATE_COLUMN).orderBy(desc(COUNT_COLUMN), "region")
    regions = _sum_daily_counts(counts.filter(col("region").isNotNull()), "region")
    return (
        regions.withColumn("rank", row_number().over(rank_window))
        .filter("rank = 1")
        .drop("rank")
    )


def build_all_marts(counts: DataFrame) -> dict[Table, DataFrame]:
    """Build each mart from the output of :func:`aggregate_star_counts`."""
    return {
        ALL_COUNT: all_count(counts),
        COUNTRY_COUNT: country_count(counts),
        REGION_COUNT: region_count(counts),
    }


def union_marts(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Union the three marts into one table with columns ``mart``, ``date``, ``name`` and ``earthquakes_count``."""
    name_cols = {
        ALL_COUNT: lit("all"),
        COUNTRY_COUNT: col("country"),
        REGION_COUNT: col("region"),
    }
    marts = [
        read_table(table).select(
            lit(table.name).alias("mart"), "date", name_col.alias("name"), COUNT_COLUMN
        )
        for table, name_col in name_cols.items()
    ]
    return reduce(DataFrame.unionByName, marts)


def join_marts(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Join each ``all_count`` row to the country totals and top region for its date, for reconciliation."""
    countries = (
        read_table(COUNTRY_COUNT)
        .groupBy("date")
        .agg(count("*").alias("n"), F.sum(COUNT_COLUMN).alias("sum"))
    )
    regions = read_table(REGION_COUNT).select(
        "date", "region", col(COUNT_COLUMN).alias("region_events")
    )
    joined = (
        read_table(ALL_COUNT)
        .join(countries, "date", "left")
        .join(regions, "date", "left")
    )
    return joined.select(
        "date",
        COUNT_COLUMN,
        zeroifnull("n").alias("country_rows"),
        zeroifnull("sum").alias("country_total"),
        "region",
        "region_events",
    )


def _sum_daily_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    totals = counts.groupBy(DATE_COLUMN, *group_cols).agg(
        F.sum(COUNT_COLUMN).alias(COUNT_COLUMN)
    )
    return totals.select(
        format_date(DATE_COLUMN).alias("date"), *group_cols, COUNT_COLUMN, DATE_COLUMN
    )
