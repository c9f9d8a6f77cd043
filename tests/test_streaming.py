"""Streaming tests that ingest the edge-case tables file by file, out of event-time order, with mid-run failures."""

from __future__ import annotations

import os
import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.comparing import assert_same_rows, assert_same_table, run_duckdb_sql
from tests.rows import (
    PLACES,
    march_timestamp,
    list_data_files,
    make_event,
    make_feed_row,
    create_df,
    make_landed_file,
    local_path,
    march_date,
    write_parquet_file,
)
from tremorlake.functions.times import is_in_days
from tremorlake.plans.marts import union_marts
from tremorlake.queries import sql
from tremorlake.schemas import (
    ALL_COUNT,
    FEED,
    GAZETTEER,
    LANDED_FILES,
    MART_TABLES,
    RAW,
    RAW_REJECTIONS,
    STAR_TABLES,
)
from tremorlake.sources.dataset import Dataset
from tremorlake.streaming import events, feed
from tremorlake.streaming.landing import process_landing_stream
from tremorlake.streaming.revisions import process_revision_stream

STREAMS = {
    "stream_daily_count": (FEED, feed.daily_counts),
    "stream_latest_version": (FEED, feed.latest_versions),
    "stream_country_count": (RAW, events.hourly_country_counts),
    "stream_swarm_sessions": (RAW, events.swarm_sessions),
    "stream_burst_alerts": (RAW, events.burst_alerts),
    "stream_aftershock_counts": (RAW, events.aftershock_counts),
}


def fail_before_batch_commit(monkeypatch, failing_batch_id: int, run_stream) -> None:
    """Fail a stream after a micro-batch is written but before it is committed, so that it is replayed on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def write_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == failing_batch_id:
                raise RuntimeError("stopped by the test")

        return original_foreach_batch(writer, write_then_fail)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        run_stream()


@pytest.mark.parametrize("name", STREAMS)
def test_batching_late_data_and_restarts_do_not_change_result(
    spark, monkeypatch, odd_tables, tmp_path, name
):
    table, job = STREAMS[name]
    *early_files, late_file = sorted(
        Path(odd_tables, f"{table.name}.parquet").iterdir()
    )
    source_dir = tmp_path / f"{table.name}.parquet"
    source_dir.mkdir()
    static_dfs = (
        [Dataset(spark, odd_tables).gazetteer] if name == "stream_country_count" else []
    )

    def run_stream():
        return job(
            Dataset(spark, tmp_path).stream(table, files_per_batch=1),
            *static_dfs,
            str(tmp_path / "stream"),
        )

    for file in early_files:
        shutil.copy(file, source_dir)
    fail_before_batch_commit(monkeypatch, 1, run_stream)
    shutil.copy(late_file, source_dir)
    expected = run_duckdb_sql(sql.load_statements()[name], odd_tables)
    assert expected.num_rows > 0
    assert_same_table(run_stream(), expected)


def test_day_spanning_batches_and_restart_is_validated_in_full(
    spark, monkeypatch, warehouse, tmp_path
):
    batches = [
        [make_landed_file("a", 1, [make_feed_row("a1", 1)])],
        [
            make_landed_file("b", 1, [make_feed_row("b1", 1)]),
            make_landed_file("a", 2, [make_feed_row("a2", 2)]),
        ],
        [
            make_landed_file("b", 2, [make_feed_row("b2", 2, mag=None)]),
            make_landed_file("a", 3, [make_feed_row("a3", 3)]),
        ],
    ]

    dataset = Dataset(spark, tmp_path)

    def read_files_for_days(days):
        return dataset.landed_files.filter(is_in_days("request_day", days))

    def run_stream():
        stream_df = dataset.stream(LANDED_FILES, files_per_batch=1)
        return process_landing_stream(
            warehouse,
            stream_df,
            read_files_for_days,
            create_df(spark, GAZETTEER, PLACES),
        )

    for batch_id, files in enumerate(batches):
        path = tmp_path / f"{LANDED_FILES.name}.parquet" / f"{batch_id}.parquet"
        write_parquet_file(path, LANDED_FILES, files)
        os.utime(path, (1000 + batch_id, 1000 + batch_id))
    fail_before_batch_commit(monkeypatch, 1, run_stream)
    assert warehouse.days(ALL_COUNT) == {march_date(1)}
    assert {
        rejection for report in run_stream() for rejection in report.rejected.items()
    } == {(march_date(2), "invalid")}
    assert_same_rows(
        warehouse.read(ALL_COUNT).drop("date"), [(2, march_date(1)), (1, march_date(3))]
    )


@pytest.fixture
def land_and_follow(spark, warehouse):
    """Write files to the landing zone, run the stream to completion, and return the rejection reasons by day."""

    def land_and_process(*files: dict) -> dict:
        for file in files:
            path = local_path(f"{warehouse.landing.location}/{file['object_key']}")
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(file["body"])
        landing = warehouse.landing
        reports = process_landing_stream(
            warehouse,
            landing.stream(),
            landing.files,
            create_df(spark, GAZETTEER, PLACES),
        )
        return {
            day: reason for report in reports for day, reason in report.rejected.items()
        }

    return land_and_process


def test_file_arriving_after_completed_run_revalidates_its_day(
    spark, warehouse, land_and_follow
):
    assert (
        land_and_follow(
            *(
                make_landed_file("a", day, [make_feed_row(f"a{day}", day)])
                for day in (1, 2, 3)
            )
        )
        == {}
    )
    unaffected_files = {
        file
        for file in list_data_files(warehouse.location)
        if file.parent.name == "event_date=2026-03-03"
    }
    valid_file = make_landed_file("b", 1, [make_feed_row("b1", 1)])
    invalid_file = make_landed_file("b", 2, [make_feed_row("b2", 2, mag=None)])
    assert land_and_follow(valid_file, invalid_file) == {march_date(2): "invalid"}
    assert_same_rows(
        warehouse.read(ALL_COUNT).drop("date"), [(2, march_date(1)), (1, march_date(3))]
    )
    assert all(
        warehouse.days(table) == {march_date(1), march_date(3)}
        for table in (RAW, *STAR_TABLES, *MART_TABLES)
    )
    assert unaffected_files <= list_data_files(warehouse.location)


def test_duplicate_id_is_reassigned_to_earliest_valid_day(warehouse, land_and_follow):
    land_and_follow(
        make_landed_file("a", 4, [make_feed_row("shared", 4)])
        | {"object_key": "earthquakes/2026-03-04.csv"}
    )
    assert land_and_follow(make_landed_file("a", 3, [make_feed_row("shared", 3)])) == {
        march_date(4): "known_id"
    }
    assert warehouse.days(ALL_COUNT) == {march_date(3)}
    assert land_and_follow(
        make_landed_file("b", 3, [make_feed_row("faulty", 3, mag=None)])
    ) == {march_date(3): "invalid"}
    assert (warehouse.days(ALL_COUNT), warehouse.days(RAW_REJECTIONS)) == (
        {march_date(4)},
        {march_date(3)},
    )


def test_late_event_merges_sessions_and_rewrites_only_its_partition(spark, tmp_path):
    def run_stream(file_name: str, event_times: list[datetime]):
        write_parquet_file(
            tmp_path / f"{RAW.name}.parquet" / f"{file_name}.parquet",
            RAW,
            [make_event(str(t), t) for t in event_times],
        )
        swarms_df = events.swarm_sessions(
            Dataset(spark, tmp_path).stream(RAW), str(tmp_path / "stream")
        )
        return swarms_df.select(
            "first_time", "last_time", "earthquakes_count"
        ).collect()

    assert (
        run_stream(
            "early",
            [
                march_timestamp(1, 22),
                march_timestamp(1, 23),
                march_timestamp(2, 3),
                march_timestamp(2, 4),
                march_timestamp(2, 6.001),
                march_timestamp(9),
            ],
        )
        == []
    )
    unaffected_files = {
        file
        for file in list_data_files(f"{tmp_path}/stream/slots")
        if not file.parent.name.endswith("03-02")
    }
    assert run_stream("late", [march_timestamp(2, 1)]) == [
        (march_timestamp(1, 22), march_timestamp(2, 4), 5)
    ]
    assert len(unaffected_files) == 2 and unaffected_files <= list_data_files(
        f"{tmp_path}/stream/slots"
    )


def test_revision_retracts_previous_counts_exactly_once(
    spark, monkeypatch, warehouse, tmp_path
):
    def run_stream(*rows: dict) -> None:
        if rows:
            write_parquet_file(
                tmp_path / f"{FEED.name}.parquet" / f"{rows[0]['id']}.parquet",
                FEED,
                rows,
            )
        process_revision_stream(
            warehouse,
            Dataset(spark, tmp_path).stream(FEED),
            create_df(spark, GAZETTEER, PLACES),
        )

    run_stream(
        make_feed_row("stays", 3), make_feed_row("moves", 1), make_feed_row("other", 2)
    )
    unaffected_files = {
        file
        for file in list_data_files(warehouse.location)
        if file.parent.name == "event_date=2026-03-03"
    }
    revised_row = make_feed_row("moves", 2, latitude=35.5, longitude=139.5)
    ignored_rows = [
        make_feed_row("stays", 3),
        make_feed_row("stays", 1),
        make_feed_row("other", 4, mag=None),
    ]
    fail_before_batch_commit(
        monkeypatch, 1, lambda: run_stream(revised_row, revised_row, *ignored_rows)
    )
    run_stream()
    expected_counts = {
        "all_count": [(2, "all", 2), (3, "all", 1)],
        "country_count": [(2, "JP", 1), (2, "US", 1), (3, "US", 1)],
        "region_count": [(2, "California", 1), (3, "California", 1)],
    }
    expected_rows = [
        (mart, str(march_date(day)), name, count)
        for mart, counts in expected_counts.items()
        for day, name, count in counts
    ]
    assert_same_rows(union_marts(warehouse.read), expected_rows)
    assert unaffected_files <= list_data_files(warehouse.location)
