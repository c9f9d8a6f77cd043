from __future__ import annotations

import pytest

from tests.comparing import assert_same_rows
from tests.rows import (
    PLACES,
    make_feed_row,
    march_date,
    write_feed_responses,
    write_parquet_file,
)
from tremorlake.cli import main
from tremorlake.schemas import ALL_COUNT, GAZETTEER


@pytest.fixture
def command(spark, warehouse, tmp_path):
    """Provide a function that runs a CLI command with test values for the named options and returns its exit code."""
    write_parquet_file(tmp_path / "places.parquet", GAZETTEER, PLACES)
    responses = {
        1: [make_feed_row("a", 1), make_feed_row("b", 1)],
        2: [],
        3: [make_feed_row("c", 3)],
        4: [make_feed_row("d", 4, mag=None)],
    }
    url_template = write_feed_responses(tmp_path, responses)
    option_values = {
        "warehouse": warehouse.location,
        "feed": url_template,
        "gazetteer": tmp_path / "places.parquet",
    }

    def run(name: str, options: str, *extra_args: str) -> int:
        return main(
            [
                name,
                *(f"--{option}={option_values[option]}" for option in options.split()),
                *extra_args,
            ],
            spark,
        )

    return run


def test_stages_can_run_separately(command, warehouse):
    for stage, options in [
        ("land", "feed"),
        ("raw", ""),
        ("star", "gazetteer"),
        ("marts", ""),
    ]:
        assert not warehouse.days(ALL_COUNT)
        assert command(stage, f"warehouse {options}", "--start=2026-03-01") == 0
    assert_same_rows(warehouse.read(ALL_COUNT), [("2026-03-01", 2, march_date(1))])


def test_follow_command_defers_open_days(command, warehouse):
    command("land", "warehouse feed", "--start=2026-03-01", "--end=2026-03-04")
    assert warehouse.landing.days() == {march_date(1), march_date(2), march_date(3)}
    command("follow", "warehouse gazetteer", "--open-from=2026-03-03")
    assert warehouse.days(ALL_COUNT) == {march_date(1)}
    command("follow", "warehouse gazetteer", "--open-from=2026-03-04")
    assert warehouse.days(ALL_COUNT) == {march_date(1), march_date(3)}


def test_query_command_writes_result_to_parquet(spark, command, odd_tables, tmp_path):
    assert (
        command(
            "query",
            "",
            "weekday_hour_heatmap",
            f"--tables={odd_tables}",
            f"--output={tmp_path}/out",
        )
        == 0
    )
    assert "weekday_share" in spark.read.parquet(f"{tmp_path}/out").columns
