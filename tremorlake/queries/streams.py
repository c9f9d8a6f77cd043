"""Streaming queries over the input tables. Each processes all available files and returns its stored result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tremorlake.functions.times import is_in_days
from tremorlake.queries.setup import create_warehouse
from tremorlake.schemas import COUNTRY_COUNT, DATE_COLUMN, FEED, LANDED_FILES, RAW
from tremorlake.sources.dataset import Dataset
from tremorlake.sources.scratch import create_scratch_folder
from tremorlake.streaming import events, feed
from tremorlake.streaming.landing import process_landing_stream


def stream_landing_to_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load days into the marts as their files land, and return the per-country mart."""
    dataset = Dataset(spark, folder)
    warehouse = create_warehouse(dataset)

    def read_files_for_days(days: set[date]) -> DataFrame:
        return dataset.landed_files.filter(is_in_days("request_day", days))

    process_landing_stream(
        warehouse, dataset.stream(LANDED_FILES), read_files_for_days, dataset.gazetteer
    )
    return warehouse.read(COUNTRY_COUNT).drop(DATE_COLUMN)


def stream_daily_count(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a running count of events per day, deduplicating redelivered events."""
    return feed.daily_counts(
        Dataset(spark, folder).stream(FEED), create_scratch_folder(spark, "stream")
    )


def stream_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest version of each event; an older version never overwrites a newer one."""
    return feed.latest_versions(
        Dataset(spark, folder).stream(FEED), create_scratch_folder(spark, "stream")
    )


def stream_country_count(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly counts and maximum magnitudes per country, geocoding events as they arrive."""
    dataset = Dataset(spark, folder)
    return events.hourly_country_counts(
        dataset.stream(RAW), dataset.gazetteer, create_scratch_folder(spark, "stream")
    )


def stream_swarm_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Detect swarms: sessions of at least five events in one grid cell."""
    return events.swarm_sessions(
        Dataset(spark, folder).stream(RAW), create_scratch_folder(spark, "stream")
    )


def stream_burst_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect six-hour windows in which a network's event rate tripled."""
    return events.burst_alerts(
        Dataset(spark, folder).stream(RAW), create_scratch_folder(spark, "stream")
    )


def stream_aftershock_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count nearby events in the 24 hours after each strong event."""
    return events.aftershock_counts(
        Dataset(spark, folder).stream(RAW), create_scratch_folder(spark, "stream")
    )
