"""Queries for event relationships and statistical models of the catalogue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from tremorlake.functions.times import day_of
from tremorlake.models import country_forecast, decay, outliers, triggering
from tremorlake.models.event_type import EventTypeModel, is_not_earthquake
from tremorlake.models.location_error import LocationErrorModel
from tremorlake.models.zones import ZoneModel
from tremorlake.plans import clusters, seismicity
from tremorlake.sources.dataset import Dataset

_TRAIN_BEFORE = date(2026, 1, 16)


def cross_network_twins(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate events reported by two networks under different ids, which the marts double-count."""
    return seismicity.cross_network_twins(Dataset(spark, folder).raw)


def aftershock_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Decluster the catalogue by assigning each aftershock its mainshock; other events get a null mainshock."""
    return seismicity.assign_aftershocks(Dataset(spark, folder).raw)


def trigger_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Link each event to the stronger event that likely triggered it and to the root of its trigger chain."""
    return seismicity.trigger_chains(Dataset(spark, folder).raw)


def event_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster events into sequences: connected components formed by linking events within 10 km and one hour."""
    return clusters.event_sequences(Dataset(spark, folder).raw)


def density_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find hotspots by merging adjacent grid cells with unusually high event counts."""
    return clusters.find_density_hotspots(Dataset(spark, folder).raw)


def aftershock_decay_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the aftershock decay rate for each strong event."""
    return decay.fit_decay(Dataset(spark, folder).raw)


def event_type_classifier(
    spark: SparkSession, folder: str, train_before: date = _TRAIN_BEFORE
) -> DataFrame:
    """Train a non-earthquake classifier on events before ``train_before``, and return scores and labels for the rest."""
    raw = Dataset(spark, folder).raw
    is_train = day_of("time") < train_before
    model = EventTypeModel.fit(raw.filter(is_train))
    return raw.filter(~is_train).select(
        "id", is_not_earthquake().alias("is_positive"), model.score().alias("score")
    )


def horizontal_error_imputation(
    spark: SparkSession, folder: str, train_before: date = _TRAIN_BEFORE
) -> DataFrame:
    """Impute missing ``horizontal_error`` values with a model trained on events before ``train_before``."""
    raw = Dataset(spark, folder).raw
    is_train = day_of("time") < train_before
    model = LocationErrorModel.fit(raw.filter(is_train))
    is_held_out = col("horizontal_error").isNotNull() & ~is_train
    predictions = raw.select(
        "id",
        "horizontal_error",
        is_held_out.alias("held_out"),
        model.predict().alias("predicted"),
    )
    return predictions.withColumn("filled", coalesce("horizontal_error", "predicted"))


def country_count_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest per-country forecasts against actuals for the star schema's last week, training on earlier days."""
    return country_forecast.backtest(Dataset(spark, folder).star)


def seismic_zone_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster events into twenty seismic zones which, unlike countries, also suit offshore events."""
    raw = Dataset(spark, folder).raw
    return ZoneModel.fit(raw).assign(raw)


def event_outlier_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all events for manual review by outlier score relative to their network and area."""
    return outliers.compute_outlier_scores(Dataset(spark, folder).raw)


def triggering_model_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast background and triggered event counts per grid cell for the day after the catalogue ends."""
    return triggering.forecast_next_day(Dataset(spark, folder).raw)
