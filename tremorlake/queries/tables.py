"""Build individual star schema and mart tables as the load jobs would write them, without a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.operators.ordering import add_row_numbers
from tremorlake.plans import marts, star
from tremorlake.plans.geocoding import reverse_geocode
from tremorlake.schemas import (
    DATE_COLUMN,
    DIM_LOCATION,
    DIM_MAGNITUDE,
    DIM_TIME,
    DIMENSIONS,
    FACT,
    RAW,
    Table,
)
from tremorlake.sources.dataset import Dataset


def time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the time dimension: one row per raw event, with its calendar attributes."""
    return _build_star_table(Dataset(spark, folder), DIM_TIME)


def location_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the location dimension: one row per raw event, with its region and country."""
    return _build_star_table(Dataset(spark, folder), DIM_LOCATION)


def magnitude_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the magnitude dimension: one row per raw event."""
    return _build_star_table(Dataset(spark, folder), DIM_MAGNITUDE)


def fact_events(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table from all raw events, with foreign keys to the three dimensions."""
    return _build_star_table(Dataset(spark, folder), FACT)


def mart_daily_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count events in the star schema per day."""
    return marts.all_count(
        marts.count_by_day(Dataset(spark, folder).star.events("time_id"))
    ).drop(DATE_COLUMN)


def mart_country_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count events in the star schema per day and country."""
    events = Dataset(spark, folder).star.events("time_id", "location_id")
    return marts.country_count(marts.count_by_day(events, "country")).drop(DATE_COLUMN)


def mart_top_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the region with the most events for each day in the star schema."""
    events = Dataset(spark, folder).star.events("time_id", "location_id")
    return marts.region_count(marts.count_by_day(events, "region")).drop(DATE_COLUMN)


def _build_star_table(dataset: Dataset, table: Table) -> DataFrame:
    """Build one star schema table with surrogate keys starting at 1. The input is not validated."""
    required_columns = [
        name for name in RAW.columns if name in (*star.KEY_ORDER, *table.columns)
    ]
    numbered_df = add_row_numbers(
        dataset.raw.select(*required_columns), star.KEY_ORDER, "number"
    )
    events = star.offset_surrogate_keys(numbered_df, dict.fromkeys(DIMENSIONS, 0))
    return star.project_star_table(
        reverse_geocode(events, dataset.gazetteer) if table == DIM_LOCATION else events,
        table,
    ).drop(DATE_COLUMN)
