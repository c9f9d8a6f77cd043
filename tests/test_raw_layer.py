from __future__ import annotations

import os

import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.rows import (
    march_timestamp,
    list_data_files,
    make_event,
    make_feed_row,
    create_df,
    make_landed_file,
    march_date,
)
from tremorlake.jobs.corrections import restate_raw_days, upsert_revisions
from tremorlake.jobs.ingest import land, load_fetches, load_files, load_landed_days
from tremorlake.jobs.quarantine import load_with_quarantine
from tremorlake.jobs.report import RejectedDaysError
from tremorlake.schemas import (
    FEED,
    FEED_HEADER,
    LANDED_FILES,
    QUARANTINE,
    RAW,
    RAW_REJECTIONS,
)


@pytest.fixture
def stocked(spark, warehouse):
    """Return a warehouse whose raw table is seeded with one event each on March 1 and March 2."""
    warehouse.import_tables(
        {
            RAW: create_df(
                spark,
                RAW,
                [
                    make_event("one", march_timestamp(1)),
                    make_event("two", march_timestamp(2)),
                ],
            )
        }
    )
    return warehouse


def read_raw_ids_and_days(warehouse) -> list[tuple]:
    return collect_sorted_rows(warehouse.read(RAW).selectExpr("id", "day(event_date)"))


def test_validation_errors_reject_only_affected_days_and_are_reported(spark, stocked):
    # The invalid values are synthetic test data.
    files = [
        make_landed_file("a", 1, [make_feed_row("late", 1)]),
        make_landed_file(
            "a",
            3,
            [
                make_feed_row("good", 3, place="é" * 100),
                make_feed_row("stray", 3, time=march_timestamp(4, 0), mag=None),
            ],
        ),
        make_landed_file(
            "a",
            4,
            [
                make_feed_row("fine", 4),
                make_feed_row("faulty", 4, mag=None, place="é" * 101, gap="wide"),
            ],
        ),
        make_landed_file("a", 5, [make_feed_row("twice", 5)]),
        make_landed_file("b", 5, [make_feed_row("twice", 5)]),
        make_landed_file("a", 6, [make_feed_row("one", 6)]),
        make_landed_file("a", 7, [make_feed_row("good", 7), make_feed_row("freed", 7)]),
        make_landed_file("a", 8, [make_feed_row("freed", 8)]),
        make_landed_file("a", 9, [make_feed_row("complete", 9)]),
        make_landed_file("b", 9, [], [name for name in FEED_HEADER if name != "rms"]),
    ]
    report = load_files(stocked, create_df(spark, LANDED_FILES, files))

    assert read_raw_ids_and_days(stocked) == [
        ("freed", 8),
        ("good", 3),
        ("one", 1),
        ("two", 2),
    ]
    assert (report.loaded, report.skipped, report.rows_written) == (
        {march_date(3), march_date(8)},
        {march_date(1)},
        {RAW.name: 2},
    )
    reasons = {
        4: "invalid",
        5: "repeated_id",
        6: "known_id",
        7: "known_id",
        9: "invalid",
    }
    assert report.rejected == {
        march_date(day): reason for day, reason in reasons.items()
    }
    assert_same_rows(
        stocked.read(RAW_REJECTIONS).selectExpr(
            "day(event_date)", "column_name", "rule", "field_text"
        ),
        [
            (4, "mag", "missing", None),
            (4, "place", "too_long", "é" * 101),
            (4, "gap", "malformed", "wide"),
            (5, "id", "repeated_id", "twice"),
            (6, "id", "known_id", "one"),
            (7, "id", "known_id", "good"),
            (9, "rms", "absent_column", "earthquakes/2026-03-09/b.csv"),
        ],
    )
    with pytest.raises(RejectedDaysError, match=r"2026-03-05 \(repeated_id\)"):
        report.raise_if_rejected()


def test_duplicate_id_loads_earliest_day_regardless_of_landing_order(spark, warehouse):
    files = [
        make_landed_file("a", day, [make_feed_row("shared", day)])
        | {"landed_at": march_timestamp(20 - day)}
        for day in (3, 4, 5)
    ]
    report = load_files(warehouse, create_df(spark, LANDED_FILES, files))
    assert read_raw_ids_and_days(warehouse) == [("shared", 3)] and report.rejected == {
        march_date(4): "known_id",
        march_date(5): "known_id",
    }
    assert warehouse.days(RAW_REJECTIONS) == {march_date(4), march_date(5)}


def test_duplicate_id_loads_earliest_day_regardless_of_file_mtime(spark, warehouse):
    land(
        warehouse,
        create_df(spark, FEED, [make_feed_row("shared", day) for day in (3, 4, 5)]),
    )
    for i, file in enumerate(sorted(list_data_files(warehouse.landing.location))):
        os.utime(file, (9000 - 1000 * i,) * 2)
    assert load_landed_days(warehouse).loaded == {march_date(3)}


def test_load_uses_first_valid_fetch_and_is_idempotent(spark, warehouse):
    feed_df = create_df(
        spark,
        FEED,
        [
            make_feed_row("bad", 1, 0, depth=None),
            make_feed_row("first", 1, 1),
            make_feed_row("second", 1, 2),
        ],
    )
    report = load_fetches(warehouse, feed_df)
    assert (
        read_raw_ids_and_days(warehouse) == [("first", 1)]
        and report.fetched_at[march_date(1)].hour == 1
        and not report.rejected
    )
    files = list_data_files(warehouse.location)
    assert load_fetches(warehouse, feed_df).rows_written == {RAW.name: 0}
    assert list_data_files(warehouse.location) == files


def test_quarantine_stores_original_text_and_rejection_reason(spark, stocked):
    rows = [
        make_feed_row("late", 1, mag="3.0", updated=march_timestamp(5)),
        make_feed_row("late", 1, mag="+2.50"),
        make_feed_row("two", 1),
        make_feed_row("faulty", 1, mag="0,18", place=""),
        make_feed_row("stray", 1, time=march_timestamp(2, 0)),
    ]
    assert_same_rows(
        load_with_quarantine(stocked, create_df(spark, FEED, rows)),
        [(march_date(1), 5, 1, 1, 1, 1, 1)],
    )
    assert_same_rows(
        stocked.read(QUARANTINE).select("id", "mag", "reason"),
        [
            ("late", "+2.50", "id repeated"),
            ("faulty", "0,18", "mag malformed, place missing"),
        ],
    )
    assert_same_rows(
        load_with_quarantine(stocked, create_df(spark, FEED, rows)),
        [(march_date(1), 5, 1, 1, 3, 0, 0)],
    )
    assert_same_rows(
        stocked.read(RAW).select("id", "mag"),
        [("one", 2.5), ("two", 2.5), ("late", 3.0)],
    )


def test_upsert_leaves_no_stale_row_when_revision_empties_partition(spark, stocked):
    feed_df = create_df(
        spark,
        FEED,
        [
            make_feed_row("one", 3),
            make_feed_row("two", 2, mag=9),
            make_feed_row("new", 3),
        ],
    )
    unchanged_files = list_data_files(
        f"{stocked.table(RAW).path}/event_date=2026-03-02"
    )
    assert_same_rows(
        upsert_revisions(stocked, feed_df), [("one", "updated"), ("new", "inserted")]
    )
    assert read_raw_ids_and_days(stocked) == [
        ("new", 3),
        ("one", 3),
        ("two", 2),
    ] and stocked.days(RAW) == {march_date(2), march_date(3)}
    assert collect_sorted_rows(
        spark.read.parquet(stocked.table(RAW).path)
    ) == collect_sorted_rows(stocked.read(RAW))
    files = list_data_files(stocked.location)
    assert upsert_revisions(
        stocked, feed_df
    ).isEmpty() and unchanged_files < files == list_data_files(stocked.location)


def test_restatement_overwrites_valid_days_and_rejects_invalid_days(spark, stocked):
    unchanged_files = list_data_files(
        f"{stocked.table(RAW).path}/event_date=2026-03-02"
    )
    report = restate_raw_days(
        stocked,
        create_df(
            spark,
            FEED,
            [
                make_feed_row("late", 1),
                make_feed_row("one", 2),
                make_feed_row("new", 3),
            ],
        ),
    )
    assert (report.loaded, report.rejected) == (
        {march_date(1)},
        {march_date(2): "known_id"},
    )
    assert read_raw_ids_and_days(stocked) == [
        ("late", 1),
        ("two", 2),
    ] and unchanged_files <= list_data_files(stocked.location)


def test_import_into_non_empty_table_raises(spark, stocked):
    with pytest.raises(ValueError, match=RAW.name):
        stocked.import_tables(
            {RAW: create_df(spark, RAW, [make_event("other", march_timestamp(1))])}
        )
