"""Evaluate models on held-out events or against a brute-force fit."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, to_date

from tests.comparing import assert_same_rows, collect_sorted_rows, run_duckdb_sql
from tests.rows import march_timestamp, make_event, create_df
from tremorlake.models import country_forecast, triggering
from tremorlake.models.decay import fit_decay
from tremorlake.models.event_type import EventTypeModel
from tremorlake.models.location_error import LocationErrorModel
from tremorlake.models.outliers import compute_outlier_scores
from tremorlake.models.zones import ZoneModel
from tremorlake.plans.star import Star
from tremorlake.queries import seismology, sql
from tremorlake.schemas import DATE_COLUMN, DIM_TIME, FACT, RAW
from tremorlake.sources.dataset import Dataset


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


def grid_search_decay_p(delays: list[float]) -> float:
    """Return the maximum-likelihood decay exponent p using a coarse-to-fine grid search."""
    best_p = 1.6
    width = 1.4
    mean_log = np.log(np.array(delays) + 0.05).mean()
    for _ in range(4):
        grid = np.clip(np.linspace(best_p - width, best_p + width, 200), 0.2, 3)
        norm = 0.05 ** (1 - grid) * np.expm1((1 - grid) * math.log(141)) / (1 - grid)
        best_p = grid[np.argmax(-grid * mean_log - np.log(norm))]
        width = width / 50
    return float(best_p)


def to_unit_vectors(latitude, longitude) -> np.ndarray:
    lat_rad = np.radians(latitude)
    lon_rad = np.radians(longitude)
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


@pytest.mark.parametrize("tables", ["folder", "odd_tables"])
def test_decay_fit_matches_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    pairs_sql = "event_pairs WHERE o.mag >= 6 AND delay > 0 AND km <= 50"
    delay_rows = collect_sorted_rows(
        run_duckdb_sql(
            sql.prepend_shared_ctes(
                f"SELECT o.id, list(delay / 24) FROM {pairs_sql} GROUP BY ALL"
            ),
            folder,
        )
    )
    expected = [
        (event_id, len(delays), grid_search_decay_p(delays))
        for event_id, delays in delay_rows
        if len(delays) >= 20
    ]
    assert expected
    assert_same_rows(
        seismology.aftershock_decay_fit(spark, folder), expected, tolerance=1e-6
    )


def test_decay_exponent_is_clamped_to_bounds(spark, any_limits):
    events = [
        make_event("fast", march_timestamp(1), mag=6.0),
        make_event("slow", march_timestamp(1), mag=6.0, latitude=0.0),
    ]
    events += [
        make_event(f"soon {i}", march_timestamp(1) + timedelta(microseconds=1))
        for i in range(20)
    ]
    events += [
        make_event(f"last {i}", march_timestamp(8), latitude=0.0) for i in range(20)
    ]
    assert collect_sorted_rows(fit_decay(create_df(spark, RAW, events))) == [
        ("fast", 20, 3.0),
        ("slow", 20, 0.2),
    ]


def test_classifier_ranks_held_out_blasts_above_earthquakes(spark, folder):
    scored = seismology.event_type_classifier(spark, folder).toPandas()
    positive, negative = (
        scored.score[scored.is_positive == label].to_numpy() for label in (True, False)
    )
    assert (
        scored.score.between(0, 1).all()
        and (positive[:, None] > negative).mean() > 0.95
    )


def test_imputation_beats_median_baseline_on_held_out_events(spark, folder):
    result = seismology.horizontal_error_imputation(spark, folder).toPandas()
    held_out = result[result.held_out]
    median = result.horizontal_error[~result.held_out].median()
    mae, baseline_mae = (
        (held_out.horizontal_error - pred).abs().mean()
        for pred in (held_out.predicted, median)
    )
    assert mae < 0.6 * baseline_mae
    assert result.filled.equals(result.horizontal_error.fillna(result.predicted))


def test_models_handle_null_and_extreme_values(spark, odd_tables):
    scores = (
        seismology.event_type_classifier(spark, odd_tables, date(2026, 3, 2))
        .toPandas()
        .score
    )
    predicted = (
        seismology.horizontal_error_imputation(spark, odd_tables, date(2026, 3, 9))
        .toPandas()
        .predicted
    )
    outliers = seismology.event_outlier_scores(spark, odd_tables).toPandas()
    assert (
        scores.between(0, 1).all()
        and predicted.between(0, 1000).all()
        and np.isfinite(outliers.score).all()
    )
    assert sorted(outliers.review_rank) == list(range(1, len(predicted) + 1))


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    counts = run_duckdb_sql(
        sql.prepend_shared_ctes(
            "SELECT country, event_date, count(*) FROM located_facts GROUP BY ALL"
        ),
        folder,
    )
    actual = {
        (country, day): count for country, day, count in collect_sorted_rows(counts)
    }
    test_week = [
        max(day for _, day in actual) - timedelta(days=offset) for offset in range(7)
    ]
    countries = {country for country, day in actual if day < min(test_week)}
    rows = seismology.country_count_forecast(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (c, day, actual.get((c, day), 0)) for c in countries for day in test_week
    )
    baseline = [
        actual.get((row.country, row.event_date - timedelta(days=7)), 0) for row in rows
    ]
    y_true = [row.actual_count for row in rows]
    y_pred = [row.forecast for row in rows]
    assert (
        math.dist(y_pred, y_true) < math.dist(baseline, y_true)
        and 0.7 < sum(y_pred) / sum(y_true) < 1.4
    )


def test_forecast_has_no_leakage_from_test_week(spark, folder):
    star = Dataset(spark, folder).star
    last_day = (
        star.events("time_id", "location_id").agg(F.max(to_date("time"))).first()[0]
    )
    time_ids_df = (
        star[DIM_TIME]
        .where(datediff(lit(last_day), "time").between(1, 6))
        .selectExpr("id AS time_id")
    )
    filtered_star = Star(
        {**star.tables, FACT: star[FACT].join(time_ids_df, "time_id", "left_anti")}
    )
    forecasts = [
        country_forecast.backtest(source).drop("actual_count")
        for source in (star, filtered_star)
    ]
    assert_same_rows(forecasts[0], collect_sorted_rows(forecasts[1]))


def test_zones_are_compact_and_events_map_to_nearest_centroid(spark, folder):
    events = (
        seismology.seismic_zone_clusters(spark, folder)
        .join(Dataset(spark, folder).raw, "id")
        .toPandas()
    )
    zones = events[["zone", "centre_lat", "centre_lon"]].drop_duplicates()
    points = to_unit_vectors(events.latitude, events.longitude)
    assigned_dist = np.linalg.norm(
        points - to_unit_vectors(events.centre_lat, events.centre_lon), axis=1
    )
    min_dist = np.linalg.norm(
        points[:, None] - to_unit_vectors(zones.centre_lat, zones.centre_lon), axis=2
    ).min(axis=1)
    assert (
        zones.zone.is_unique
        and zones.zone.between(0, 19).all()
        and (assigned_dist <= min_dist + 1e-9).all()
    )
    assert (assigned_dist**2).sum() <= 0.06 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_zone_model_handles_fewer_positions_than_zones(spark):
    events_df = create_df(
        spark,
        RAW,
        [
            make_event("a", march_timestamp(1)),
            make_event("b", march_timestamp(1)),
            make_event("c", march_timestamp(1), latitude=-90.0, longitude=0.0),
        ],
    )
    assigned_df = ZoneModel.fit(events_df).assign(events_df).drop("zone")
    assert_same_rows(
        assigned_df, [("a", 36.0, -119.0), ("b", 36.0, -119.0), ("c", -90.0, 0.0)]
    )


def test_zone_model_separates_clusters_within_one_degree(spark):
    rng = random.Random(1)
    centroids = [
        (36.1 + 0.2 * row, -119.9 + 0.2 * column)
        for row in range(4)
        for column in range(5)
    ]
    rows = [
        make_event(
            f"{cluster_id} {n}",
            march_timestamp(1),
            latitude=rng.gauss(lat, 0.003),
            longitude=rng.gauss(lon, 0.003),
        )
        for cluster_id, (lat, lon) in enumerate(centroids)
        for n in range(30 * (cluster_id + 1))
    ]
    events_df = create_df(spark, RAW, rows)
    pairs = {
        (row.id.split()[0], row.zone)
        for row in ZoneModel.fit(events_df).assign(events_df).collect()
    }
    assert len(pairs) == len({zone for _, zone in pairs}) == 20


def test_outlier_scores_are_relative_to_local_area(spark):
    rng = random.Random(2)
    events = [
        make_event(
            f"{depth} {n}",
            march_timestamp(1),
            depth=rng.gauss(depth, stddev),
            mag=rng.uniform(1, 3),
            latitude=latitude,
        )
        for latitude, depth, stddev in [(36.0, 10, 2), (-20.0, 550, 30)]
        for n in range(400)
    ]
    events += [
        make_event("deep in the crust", march_timestamp(1), depth=550.0, mag=2.0),
        make_event("no magnitude", march_timestamp(1), mag=-9.99),
    ]
    outliers = (
        compute_outlier_scores(create_df(spark, RAW, events))
        .where("review_rank <= 2")
        .orderBy("review_rank")
        .collect()
    )
    actual = [(row.id, row.measure, row.observed) for row in outliers]
    assert actual == [
        ("no magnitude", "mag", -9.99),
        ("deep in the crust", "depth", 550.0),
    ]
    assert outliers[1].usual == pytest.approx(10, abs=4)


def test_triggering_model_recovers_simulated_productivity(spark):
    rng, events = np.random.default_rng(4), []

    def add_events(day: int, cell: int, mag: float, count: int) -> None:
        time = datetime(2026, 1, 1) + timedelta(days=day)
        for _ in range(count if day < 80 else 0):
            events.append(
                make_event(str(len(events)), time, longitude=10.5 * cell, mag=mag)
            )

    for day in range(80):
        for cell in range(10):
            add_events(day, cell, 2.0, rng.poisson(1 + cell / 3))
            if rng.random() < 0.04:
                add_events(day, cell, 6.5, 1)
                add_events(day + 1, cell, 2.0, rng.poisson(25))
    model = triggering.TriggeringModel.fit(
        triggering.aggregate_cell_activity(create_df(spark, RAW, events))
    )
    assert (
        model.weights["mag2_age0_same"] == pytest.approx(25, rel=0.15)
        and model.weights["mag2_age2_same"] < 1
    )


def test_triggering_fit_iterates_until_convergence(spark, data_dir, monkeypatch):
    original_rate = triggering.TriggeringModel._rate
    weight_history = []

    def rate_spy(model: triggering.TriggeringModel, causes):
        weight_history.append(model.weights)
        return original_rate(model, causes)

    monkeypatch.setattr(triggering.TriggeringModel, "_rate", rate_spy)
    activity_df = triggering.aggregate_cell_activity(
        Dataset(spark, data_dir / "sf0.001").raw
    )
    model = triggering.TriggeringModel.fit(activity_df, tolerance=1e-6)
    assert len(weight_history) > 20 and model.weights == pytest.approx(
        weight_history[-1], rel=0.01, abs=0.01
    )


def test_triggering_forecast_beats_constant_rates_on_held_out_days(spark, data_dir):
    activity_df = triggering.aggregate_cell_activity(
        Dataset(spark, data_dir / "sf0.1").raw
    )
    counts = (
        activity_df.groupBy("lat_cell", "lon_cell", DATE_COLUMN)
        .sum("events")
        .toPandas()
        .set_index(["lat_cell", "lon_cell"])
    )
    days = sorted(counts[DATE_COLUMN].unique())
    model = triggering.TriggeringModel.fit(
        activity_df.where(col(DATE_COLUMN) < days[-5])
    )
    loglik_gain = 0.0
    for day in days[-5:]:
        rates = (
            model.forecast(activity_df, day)
            .toPandas()
            .set_index(["lat_cell", "lon_cell"])
            .expected_events
        )
        baseline = counts[counts[DATE_COLUMN] < day]["sum(events)"].groupby(
            level=[0, 1]
        ).sum() / days.index(day)
        observed = counts[counts[DATE_COLUMN] == day]["sum(events)"].reindex(
            baseline.index, fill_value=0
        )
        loglik_gain += (
            (observed * np.log(rates[baseline.index] / baseline)).sum()
            - rates.sum()
            + baseline.sum()
        )
        assert 0.5 < rates.sum() / observed.sum() < 2
    assert loglik_gain > 0


def test_zones_and_forecasts_handle_edge_case_tables(spark, odd_tables, any_limits):
    zones = (
        seismology.seismic_zone_clusters(spark, odd_tables)
        .join(Dataset(spark, odd_tables).raw, "id")
        .toPandas()
    )
    offsets = to_unit_vectors(zones.latitude, zones.longitude) - to_unit_vectors(
        zones.centre_lat, zones.centre_lon
    )
    assert [(len(zones),)] == collect_sorted_rows(
        run_duckdb_sql(
            sql.prepend_shared_ctes("SELECT count(*) FROM placed_events"), odd_tables
        )
    )
    assert np.linalg.norm(offsets, axis=1).mean() < 0.01

    cells = seismology.triggering_model_forecast(spark, odd_tables).toPandas()
    assert (
        cells.lat_cell.between(-90, 90).all()
        and cells.lon_cell.between(-180, 179).all()
    )
    assert (
        cells.event_probability.between(0, 1).all()
        and not cells.duplicated(["lat_cell", "lon_cell"]).any()
    )

    countries = seismology.country_count_forecast(spark, odd_tables).toPandas()
    assert countries.country.value_counts().to_dict() == dict.fromkeys(
        ["", " ", "NA", "unknown"], 7
    )
    assert countries.forecast.between(0, 400).all()


def test_classifier_detects_synthetic_blasts_without_label_leakage(spark):
    def make_blasts_and_quakes(day: int, blast_type: str) -> list[dict]:
        blasts = [
            make_event(
                f"blast {n}",
                march_timestamp(day, 19 + n % 3),
                depth=0.1 * (n % 7),
                type=blast_type,
            )
            for n in range(30)
        ]
        return blasts + [
            make_event(
                f"quake {n}",
                march_timestamp(day, n % 24),
                depth=4.0 + n,
                type="EarthQuake",
            )
            for n in range(90)
        ]

    model = EventTypeModel.fit(
        create_df(spark, RAW, make_blasts_and_quakes(2, "quarry blast"))
    )
    scored = (
        create_df(spark, RAW, make_blasts_and_quakes(3, "earthquake"))
        .select("id", model.score())
        .collect()
    )
    assert all(
        (score > 0.5) == event_id.startswith("blast") for event_id, score in scored
    )


def test_imputation_learns_synthetic_power_law(spark):
    events = [
        make_event(
            str(n),
            march_timestamp(1),
            dmin=0.1 * n,
            horizontal_error=3 * math.sqrt(0.1 * n),
        )
        for n in range(1, 60)
    ]
    model = LocationErrorModel.fit(
        create_df(
            spark,
            RAW,
            [*events, make_event("unreported", march_timestamp(1), dmin=50.0)],
        )
    )
    predicted = (
        create_df(spark, RAW, [make_event("new", march_timestamp(2), dmin=2.25)])
        .select(model.predict())
        .first()[0]
    )
    assert predicted == pytest.approx(4.5, rel=0.02)
