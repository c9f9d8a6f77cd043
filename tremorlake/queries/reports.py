"""Exact and approximate dashboard metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.plans import dashboards, regions, sketches
from tremorlake.sources.dataset import Dataset


def region_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event with the event count for its region and day."""
    return dashboards.add_region_day_counts(Dataset(spark, folder).star)


def count_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up event counts by month, country and region, with all subtotals."""
    return dashboards.rollup_event_counts(Dataset(spark, folder).star)


def top_regions_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top ten regions by event count, including ties."""
    return dashboards.rank_regions_by_month(Dataset(spark, folder).star)


def country_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled daily series per country, with a seven-day moving average and a running total."""
    return dashboards.compute_country_daily_trend(Dataset(spark, folder).star)


def country_month_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each country's share of monthly events and its month-over-month change."""
    return dashboards.compute_country_month_share(Dataset(spark, folder).star)


def weekday_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Count events by weekday and hour."""
    return dashboards.weekday_hour_heatmap(Dataset(spark, folder).star)


def magnitude_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Build the magnitude histogram and its cumulative curve for each magnitude scale."""
    return dashboards.build_magnitude_histogram(Dataset(spark, folder).star)


def country_depth_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count each country's events by depth class, with median depth and maximum magnitude."""
    return dashboards.country_depth_profile(Dataset(spark, folder).star)


def strongest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's top ten events by magnitude."""
    return dashboards.get_strongest_events(Dataset(spark, folder).star)


def map_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute event count, maximum magnitude and released energy per grid cell at three zoom levels."""
    return dashboards.compute_grid_density(Dataset(spark, folder).star)


def map_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to 50 events per country for plotting."""
    return dashboards.sample_events_by_country(Dataset(spark, folder).star)


def region_rate_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days when a region's event rate far exceeded its baseline over the previous four weeks."""
    return regions.detect_rate_anomalies(Dataset(spark, folder).star)


def region_active_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each region's longest streak of consecutive days with events."""
    return regions.find_longest_streaks(Dataset(spark, folder).star)


def region_event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute inter-event times per region to distinguish steady activity from bursts."""
    return regions.compute_interevent_times(Dataset(spark, folder).star)


def region_b_value(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each region's magnitude of completeness and b-value (the slope of its magnitude-frequency curve)."""
    return regions.estimate_b_values(Dataset(spark, folder).star)


def approx_distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct events in the feed per day, per month and overall."""
    return sketches.estimate_distinct_events(Dataset(spark, folder).feed)


def approx_country_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate magnitude and depth quantiles for each country."""
    return sketches.estimate_country_quantiles(Dataset(spark, folder).star)


def approx_frequent_places(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent place descriptions in the feed, with estimated counts."""
    return sketches.estimate_frequent_places(Dataset(spark, folder).feed)
