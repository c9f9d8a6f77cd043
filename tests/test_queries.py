"""Compare every query that can be expressed in SQL against its DuckDB reference statement."""

from __future__ import annotations

import pytest

from tests.comparing import assert_same_table, run_duckdb_sql
from tests.odd_tables import write_empty_tables
from tremorlake.cli import get_builtin_queries
from tremorlake.queries import sql

QUERIES = get_builtin_queries()
STATEMENTS = sql.load_statements()

# Queries that switch execution strategy when a group, block or broadcast exceeds its size limit.
SIZE_DEPENDENT = [
    "aftershock_assignment",
    "country_depth_profile",
    "cross_network_twins",
    "event_revision_history",
    "event_sequences",
    "fetch_outcomes",
    "land_feed",
    "load_raw_with_quarantine",
    "nearest_places_great_circle",
    "network_quality",
    "place_exposure",
    "region_event_gaps",
    "region_window_count",
    "reverse_geocode",
    "stream_aftershock_counts",
    "trigger_chains",
]


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(tables_dir)
    return str(tables_dir)


def assert_query_matches_sql(spark, name: str, tables_dir: str) -> None:
    assert_same_table(
        QUERIES[name](spark, tables_dir), run_duckdb_sql(STATEMENTS[name], tables_dir)
    )


def test_every_sql_statement_has_matching_query():
    assert set(STATEMENTS) <= set(QUERIES)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_sample_tables(spark, data_dir, name):
    assert_query_matches_sql(spark, name, str(data_dir / "sf0.001"))


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_edge_cases_in_non_utc_time_zone(
    spark, odd_tables, far_time_zone, name
):
    assert_query_matches_sql(spark, name, odd_tables)


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_query_matches_sql_with_low_size_limits(spark, odd_tables, tight_limits, name):
    assert_query_matches_sql(spark, name, odd_tables)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_tables, name):
    if name in STATEMENTS:
        assert_query_matches_sql(spark, name, empty_tables)
    else:
        assert QUERIES[name](spark, empty_tables).collect() == []
