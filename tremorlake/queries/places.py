"""Geocoding and event location queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.plans import geocoding, marts, quality
from tremorlake.schemas import DATE_COLUMN
from tremorlake.sources.dataset import Dataset

_GEOCODED_COLUMNS = ("id", "place_id", "region", "country", "distance_deg")


def reverse_geocode(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each event the region and country of the nearest populated place."""
    dataset = Dataset(spark, folder)
    return geocoding.reverse_geocode(dataset.raw, dataset.gazetteer).select(
        *_GEOCODED_COLUMNS
    )


def approx_reverse_geocode(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode events with one lookup per grid cell; the match is at most 0.1 degrees farther than the nearest place."""
    dataset = Dataset(spark, folder)
    return geocoding.reverse_geocode_by_cell(dataset.raw, dataset.gazetteer).select(
        *_GEOCODED_COLUMNS
    )


def country_count_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per country and day directly from the raw layer."""
    dataset = Dataset(spark, folder)
    counts = marts.count_by_day(
        geocoding.reverse_geocode(dataset.raw, dataset.gazetteer), "country"
    )
    return marts.country_count(counts).drop(DATE_COLUMN)


def nearest_places_great_circle(spark: SparkSession, folder: str) -> DataFrame:
    """Find each event's three nearest places by great-circle distance, which handles the poles and the antimeridian."""
    dataset = Dataset(spark, folder)
    return geocoding.find_nearest_places(dataset.raw, dataset.gazetteer)


def place_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the events of magnitude 4 or higher within 100 km of each place."""
    dataset = Dataset(spark, folder)
    return geocoding.place_exposure(dataset.raw, dataset.gazetteer)


def place_text_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each event's free-text place into distance, direction, locality and area."""
    return quality.parse_places(Dataset(spark, folder).raw.select("id", "place")).drop(
        "place"
    )


def geocode_metric_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find events whose region or country would change if the geocoder used great-circle distance."""
    dataset = Dataset(spark, folder)
    return geocoding.find_metric_mismatches(dataset.raw, dataset.gazetteer)


def place_area_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most common geocoded country and its share of events for each area named in the feed."""
    dataset = Dataset(spark, folder)
    return geocoding.compute_area_agreement(dataset.raw, dataset.gazetteer)
