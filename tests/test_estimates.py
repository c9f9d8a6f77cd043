"""Check that approximate queries stay within their error bounds by comparing them with exact results."""

from __future__ import annotations

import math

import pytest

from tests.comparing import collect_sorted_rows, run_duckdb_sql
from tremorlake.plans.dashboards import sample_events_by_country
from tremorlake.plans.star import Star
from tremorlake.queries import places, reports, sql
from tremorlake.sources.dataset import Dataset


@pytest.fixture(params=["sample tables", "odd tables"])
def folder(request, data_dir, odd_tables) -> str:
    return odd_tables if request.param == "odd tables" else str(data_dir / "sf0.01")


def compute_exact_results(query: str, folder: str) -> dict:
    return {
        key: values
        for key, *values in collect_sorted_rows(
            run_duckdb_sql(sql.prepend_shared_ctes(query), folder)
        )
    }


def test_approx_distinct_events(spark, folder):
    periods_sql = (
        "unnest([request_day::VARCHAR, strftime(request_day, '%Y-%m'), 'all'])"
    )
    subquery = f"(SELECT id, {periods_sql} AS period FROM quake_feed WHERE id != '')"
    exact = compute_exact_results(
        f"SELECT period, count(*), count(DISTINCT id) FROM {subquery} GROUP BY ALL",
        folder,
    )
    estimates = reports.approx_distinct_events(spark, folder).collect()
    assert sorted(row.period for row in estimates) == sorted(exact)
    for period, row_count, estimate in estimates:
        assert row_count == exact[period][0] and estimate == pytest.approx(
            exact[period][1], rel=0.05, abs=2
        )


def test_approx_country_quantiles(spark, folder):
    sorted_values_sql = "list(mag ORDER BY mag), list(depth ORDER BY depth)"
    exact = compute_exact_results(
        f"SELECT country, {sorted_values_sql} FROM measured_facts GROUP BY ALL", folder
    )
    estimates = reports.approx_country_quantiles(spark, folder).collect()
    assert len({row[:3] for row in estimates}) == len(estimates) == 6 * len(exact)
    for country, measure, percentile, row_count, estimate in estimates:
        values = exact[country][measure == "depth"]
        rank_errors = [
            abs(rank - row_count * percentile / 100)
            for rank, value in enumerate(values, 1)
            if value == estimate
        ]
        assert row_count == len(values) and min(rank_errors) <= 0.01 * row_count + 1


def test_approx_frequent_places(spark, folder, any_limits):
    exact = dict(
        collect_sorted_rows(
            run_duckdb_sql(
                "SELECT place, count(*) FROM quake_feed WHERE place != '' GROUP BY ALL",
                folder,
            )
        )
    )
    error_bound = sum(exact.values()) / 1000
    estimates = dict(reports.approx_frequent_places(spark, folder).collect())
    assert {place for place in exact if exact[place] >= 2 * error_bound} <= set(
        estimates
    )
    assert estimates and all(
        exact[place] >= error_bound and abs(count - exact[place]) <= error_bound
        for place, count in estimates.items()
    )


def test_approx_reverse_geocode(spark, folder):
    assert_approx_nearest(spark, folder)


def test_approx_reverse_geocode_without_broadcast(spark, odd_tables, tight_limits):
    assert_approx_nearest(spark, odd_tables)


def assert_approx_nearest(spark, folder: str) -> None:
    geocoded_df = places.approx_reverse_geocode(spark, folder)
    query = """
        SELECT count(*), count(*) FILTER (
          f.distance_deg <= n.distance_deg + 0.1
          AND f.distance_deg = sqrt((latitude - lat) * (latitude - lat) + (longitude - lon) * (longitude - lon))
          AND f.region = coalesce(admin1, 'unknown') AND f.country = coalesce(cc, 'unknown')),
          count(DISTINCT (latitude, longitude, f.place_id)) - count(DISTINCT (latitude, longitude))
        FROM raw_earthquakes JOIN nearest_place n USING (latitude, longitude)
        LEFT JOIN found f USING (id) LEFT JOIN gazetteer g ON g.place_id = f.place_id
    """
    assert collect_sorted_rows(
        run_duckdb_sql(sql.prepend_shared_ctes(query), folder, found=geocoded_df)
    ) == [(geocoded_df.count(), geocoded_df.count(), 0)]


def test_map_sample_is_complete_unbiased_and_deterministic(spark, folder):
    facts_sql = "fact_earthquakes f JOIN dim_location l ON l.id = location_id"
    exact = compute_exact_results(
        f"SELECT country, list(f.id ORDER BY location_id) FROM {facts_sql} GROUP BY ALL",
        folder,
    )
    sample = reports.map_sample(spark, folder).collect()
    in_first_half = []
    for country, (ids,) in exact.items():
        sample_weights = {
            row.id: row.weight for row in sample if row.country == country
        }
        assert len(sample_weights) == min(len(ids), 50) and sum(
            sample_weights.values()
        ) == pytest.approx(len(ids))
        in_first_half += [
            ids.index(event_id) < len(ids) / 2
            for event_id in sample_weights
            if len(ids) > 50
        ]
    assert abs(sum(in_first_half) - len(in_first_half) / 2) <= 2.5 * math.sqrt(
        len(in_first_half)
    )
    repartitioned_star = Star.of(
        lambda table: Dataset(spark, folder).read(table).repartition(3)
    )
    assert sorted(sample_events_by_country(repartitioned_star).collect()) == sorted(
        sample
    )
