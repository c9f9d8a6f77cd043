"""Jobs that load and maintain the data marts."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct

from tremorlake.functions.times import is_in_days
from tremorlake.jobs.report import LoadReport
from tremorlake.plans import marts
from tremorlake.plans.geocoding import reverse_geocode
from tremorlake.plans.star import Star, get_late_events
from tremorlake.schemas import (
    ALL_COUNT,
    COUNT_COLUMN,
    COUNTRY_COUNT,
    COUNTRY_COUNT_WITH_LATE,
    DATE_COLUMN,
    DIM_LOCATION,
    DIM_TIME,
    MART_TABLES,
    REGION_COUNT,
)
from tremorlake.sources.scratch import staged
from tremorlake.sources.warehouse import Warehouse


def load_marts(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> LoadReport:
    """Incrementally load the marts from the star schema, optionally limited to ``days``. Only missing days are read."""
    available_days = warehouse.days(DIM_TIME, days)
    skipped_days = warehouse.days(ALL_COUNT, available_days if days is None else days)
    report = _build_report({})
    if available_days - skipped_days:
        report = _load_counts(
            warehouse, _count_stored_events(warehouse, available_days - skipped_days)
        )
    return report.among(days or available_days, skipped_days).log()


def load_marts_from(warehouse: Warehouse, star: Star) -> LoadReport:
    """Aggregate the given star schema and load the days missing from the marts."""
    return _load_counts(
        warehouse,
        marts.aggregate_star_counts(star.without_days(warehouse.days(ALL_COUNT))),
    ).log()


def _count_stored_events(warehouse: Warehouse, days: set[date]) -> DataFrame:
    """Count events by day, country and region.

    Only imported days need a join: native loads write exactly one location row per event to that day's partition.
    """
    imported_days = warehouse.imported_days(days)
    native_counts = (
        warehouse.read(DIM_LOCATION, days - imported_days)
        .groupBy(DATE_COLUMN, "country", "region")
        .agg(F.count("*").alias(COUNT_COLUMN))
    )
    return (
        native_counts.unionByName(
            marts.aggregate_star_counts(warehouse.star(imported_days))
        )
        if imported_days
        else native_counts
    )


def _load_counts(warehouse: Warehouse, counts: DataFrame) -> LoadReport:
    with staged(counts) as counts:
        countries_per_day = dict(
            counts.groupBy(DATE_COLUMN).agg(count_distinct("country")).collect()
        )
        warehouse.commit(MART_TABLES, marts.build_all_marts(counts))
    return _build_report(countries_per_day)


def _build_report(countries_per_day: dict[date, int]) -> LoadReport:
    """Derive the rows written from each day's distinct country count. A day with no countries has no top region row."""
    rows_written = {
        ALL_COUNT.name: len(countries_per_day),
        COUNTRY_COUNT.name: sum(countries_per_day.values()),
        REGION_COUNT.name: sum(1 for count in countries_per_day.values() if count),
    }
    return LoadReport("marts", rows_written, loaded=set(countries_per_day))


def merge_late_events(
    warehouse: Warehouse, raw: DataFrame, star: Star, gazetteer: DataFrame
) -> LoadReport:
    """Update ``country_count`` with raw events that arrived after their day was loaded into the star schema.

    The merge is idempotent: each row's stored ``late_count`` is subtracted before the current one is added. Only
    days whose late counts have changed are rewritten. ``raw`` must be the full raw table.
    """
    mart = warehouse.table(COUNTRY_COUNT_WITH_LATE)
    late_counts = marts.country_count(
        marts.count_by_day(
            reverse_geocode(get_late_events(raw, star), gazetteer), "country"
        )
    )
    with staged(late_counts.withColumnRenamed(COUNT_COLUMN, "now_late")) as late_counts:
        joined = (
            mart.read(mart.partitions_of(late_counts))
            .join(late_counts, [DATE_COLUMN, "date", "country"], "full")
            .fillna(0)
        )
        has_changed = bool_or(col("now_late") != col("late_count")).alias("changed")
        row_counts = dict(
            joined.groupBy(DATE_COLUMN)
            .agg(F.count("*"), has_changed)
            .filter("changed")
            .drop("changed")
            .collect()
        )
        merged = joined.filter(is_in_days(DATE_COLUMN, row_counts)).withColumns(
            {
                COUNT_COLUMN: col(COUNT_COLUMN) - col("late_count") + col("now_late"),
                "late_count": col("now_late"),
            }
        )
        mart.write(merged.filter(col(COUNT_COLUMN) > 0))
    return LoadReport(
        "late events",
        {COUNTRY_COUNT.name: sum(row_counts.values())},
        loaded=set(row_counts),
    ).log()
