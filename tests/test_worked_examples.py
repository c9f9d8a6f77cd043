"""Query tests against hand-computed results, covering ties, boundary values and nulls."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

import pytest

from tests.comparing import INPUT_TABLES, assert_same_rows
from tests.rows import (
    march_timestamp,
    make_event,
    make_feed_row,
    make_landed_file,
    march_date,
    make_star_rows,
    write_parquet_file,
)
from tremorlake.queries import checks, places, reports
from tremorlake.schemas import (
    DIM_LOCATION,
    FACT,
    FEED,
    FEED_HEADER,
    LANDED_FILES,
    RAW,
    Table,
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query against the given tables, leaving all other input tables empty."""

    def run_query(query, tables: Mapping[Table, Sequence[Mapping]]):
        for table in INPUT_TABLES:
            write_parquet_file(
                tmp_path / f"{table.name}.parquet", table, tables.get(table, [])
            )
        return query(spark, str(tmp_path))

    return run_query


def make_daily_events(day_offset: int, region: str, count: int = 1) -> list[dict]:
    return [
        {"time": datetime(2026, 1, 1) + timedelta(days=day_offset), "region": region}
    ] * count


def test_b_value_requires_twenty_events_at_or_above_lowest_modal_magnitude(run):
    magnitudes_by_region = {
        "enough": [0.5, *[0.96] * 10, *[2.04] * 10, -9.99, 10.1],
        "few": [1.25] * 19,
        "edges": [-5.0, 10.0],
    }
    star_rows = make_star_rows(
        [
            {"region": region, "mag": mag}
            for region, mags in magnitudes_by_region.items()
            for mag in mags
        ]
    )
    expected = [
        ("US", "enough", 21, 1.0, 20, math.log10(math.e) / 0.55),
        ("US", "few", 19, 1.3, 19, None),
        ("US", "edges", 2, -5.0, 2, None),
    ]
    assert_same_rows(run(reports.region_b_value, star_rows), expected)


def test_anomaly_requires_full_baseline_and_count_strictly_above_three_stddevs(run):
    events = [
        *make_daily_events(27, "too early", 9),
        *make_daily_events(28, "after silence", 5),
        *make_daily_events(28, "too few", 4),
    ]
    # Four events every other day give a mean and standard deviation of 2, so the threshold is 8.
    for region, count in [("at the bar", 8), ("over the bar", 9)]:
        events += [
            row for day in range(0, 28, 2) for row in make_daily_events(day, region, 4)
        ] + make_daily_events(28, region, count)
    day = date(2026, 1, 29)
    expected = [
        ("US", "after silence", day, 5, 0.0, 0.0),
        ("US", "over the bar", day, 9, 2.0, 2.0),
    ]
    assert_same_rows(
        run(reports.region_rate_anomalies, make_star_rows(events)), expected
    )


def test_longest_streak_ties_resolve_to_earliest(run):
    events = [
        row
        for day, count in [(0, 1), (30, 1), (31, 2), (40, 5), (41, 5)]
        for row in make_daily_events(day, "A", count)
    ]
    expected = [
        ("US", "A", 5, 3, date(2026, 1, 31), date(2026, 2, 1), 2, 3),
        ("US", "a", 1, 1, date(2026, 1, 2), date(2026, 1, 2), 1, 1),
    ]
    assert_same_rows(
        run(
            reports.region_active_streaks,
            make_star_rows(events + make_daily_events(1, "a")),
        ),
        expected,
    )


def test_growth_is_relative_to_previous_calendar_month(run):
    monthly_counts = [
        (2025, 12, "US", 2),
        (2026, 1, "US", 3),
        (2026, 1, "NA", 1),
        (2026, 3, "US", 1),
    ]
    events = [
        {"time": datetime(year, month, 1), "country": cc}
        for year, month, cc, n in monthly_counts
        for _ in range(n)
    ]
    expected = [
        ("2025-12", "US", 2, 1.0, 0, None),
        ("2026-01", "US", 3, 0.75, 2, 0.5),
        ("2026-01", "NA", 1, 0.25, 0, None),
        ("2026-03", "US", 1, 1.0, 0, None),
    ]
    assert_same_rows(run(reports.country_month_share, make_star_rows(events)), expected)


def test_headers_are_compared_exactly(run):
    renamed_columns = [
        name.lower() if name == "magType" else name for name in FEED_HEADER[1:]
    ]
    headers = {
        "a": ["", *FEED_HEADER],
        "b": [*FEED_HEADER[::-1], ""],
        "c": ["z", *renamed_columns, " time"],
    }
    files = [make_landed_file(name, 1, [], header) for name, header in headers.items()]
    expected = [
        ("earthquakes/2026-03-01/a.csv", 23, True, "", "", False, True),
        ("earthquakes/2026-03-01/b.csv", 23, False, "", "", True, True),
        (
            "earthquakes/2026-03-01/c.csv",
            23,
            False,
            "time,magType",
            "z,magtype, time",
            False,
            False,
        ),
    ]
    assert_same_rows(run(checks.landed_header_check, {LANDED_FILES: files}), expected)


def test_single_nonconforming_value_widens_inferred_column_type(run):
    cases = {
        "none": ("", "", 0, "empty"),
        "whole": ("+1", "-007", 2, "integer"),
        "mixed": ("1", "1e3", 2, "double"),
        "padded": ("1", " 2", 2, "string"),
        "infinite": ("1.5", "1e999", 2, "string"),
        "times": ("2026-03-01T00:00:00.5+01:00", "", 1, "timestamp"),
        "no such day": ("2026-03-01T00:00:00Z", "2026-02-30T00:00:00Z", 2, "string"),
    }
    files = [
        make_landed_file(
            str(n), 1, [{name: case[n] for name, case in cases.items()}], list(cases)
        )
        for n in (0, 1)
    ]
    expected = [(march_date(1), name, *case[2:]) for name, case in cases.items()]
    assert_same_rows(run(checks.landed_type_inference, {LANDED_FILES: files}), expected)


def test_drift_compares_latest_fetch_with_loaded_day(run):
    raw_rows = [
        make_event(event_id, march_timestamp(1))
        for event_id in ("equal", "revised", "stale", "withdrawn", "unreadable")
    ]
    updated_at_by_id = {
        "equal": "2026-03-01T14:00:00+01:00",
        "revised": march_timestamp(2),
        "stale": march_timestamp(1),
        "unreadable": "?",
        "late": None,
    }
    feed_rows = [
        make_feed_row(event_id, 1, 1, updated=updated_at)
        for event_id, updated_at in updated_at_by_id.items()
    ]
    feed_rows += [
        make_feed_row("withdrawn", 1),
        make_feed_row("withdrawn", 1, 1, time=march_timestamp(2, 0)),
        make_feed_row("", 1, 1),
        make_feed_row("other", 2),
    ]
    expected = [
        (
            march_date(1),
            "revised",
            "revised",
            march_timestamp(1, 13),
            march_timestamp(2),
        ),
        (march_date(1), "stale", "stale", march_timestamp(1, 13), march_timestamp(1)),
        (march_date(1), "withdrawn", "withdrawn", march_timestamp(1, 13), None),
        (march_date(1), "late", "late", None, None),
    ]
    assert_same_rows(
        run(checks.loaded_day_drift, {RAW: raw_rows, FEED: feed_rows}), expected
    )


def test_audit_counts_shared_rows_once_per_day_and_ignores_unreferenced_rows(run):
    star_rows = make_star_rows([{"time": march_timestamp(day)} for day in (1, 1, 2, 2)])
    for fact in star_rows[FACT]:
        fact["location_id"] = star_rows[DIM_LOCATION][0]["id"]
    star_rows[FACT][2]["magnitude_id"] = star_rows[FACT][3]["time_id"] = 99
    tables = {
        **star_rows,
        FEED: [make_feed_row("a", 3)] * 2,
        RAW: [make_event("a", march_timestamp(4, 0))],
    }
    expected_counts = {
        "quake_feed": {3: 2},
        "raw_earthquakes": {4: 1},
        "dim_time": {1: 2, 2: 2},
        "fact_earthquakes": {1: 2, 2: 1},
        "dim_location": {1: 1, 2: 1},
        "dim_magnitude": {1: 2},
    }
    expected = [
        (table, march_date(day), count)
        for table, daily_counts in expected_counts.items()
        for day, count in daily_counts.items()
    ]
    assert_same_rows(run(checks.load_audit, tables), expected)


def test_parses_place_text_into_components(run):
    cases = {
        " 8 KM ene OF Town, North, Area ": (8, "ENE", "Town, North", "Area"),
        "99999 km W of Town": (99999, "W", None, "Town"),
        "100000 km W of Town": (None, None, None, "100000 km W of Town"),
        "5 km NNNE of A,\tB\n": (None, None, "5 km NNNE of A", "\tB\n"),
        " , ": (None, None, None, None),
    }
    raw_rows = [make_event(text, march_timestamp(1), place=text) for text in cases]
    assert_same_rows(
        run(places.place_text_parse, {RAW: raw_rows}),
        [(text, *components) for text, components in cases.items()],
    )


def test_each_refetch_is_compared_with_previous_fetch(run):
    feed_rows = [
        make_feed_row(event_id, 1) for event_id in ("stays", "goes", "changes")
    ] + [make_feed_row("alone", 2)]
    feed_rows += [
        make_feed_row("stays", 1, 1),
        make_feed_row("stays", 1, 1),
        make_feed_row("changes", 1, 1, updated=march_timestamp(9)),
    ]
    feed_rows += [
        make_feed_row("comes", 1, 1),
        make_feed_row("stray", 1, 24, time=march_timestamp(2, 0)),
    ]
    expected = [
        (march_date(1), datetime(2026, 4, 1, 1), 31, 3, 1, 1, 1),
        (march_date(1), datetime(2026, 4, 2), 32, 0, 0, 3, 0),
    ]
    assert_same_rows(run(checks.refetch_changes, {FEED: feed_rows}), expected)
