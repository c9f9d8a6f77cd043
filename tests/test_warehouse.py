from __future__ import annotations

import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.rows import (
    OVERLONG_REGION,
    PLACES,
    march_timestamp,
    list_data_files,
    make_event,
    make_feed_row,
    create_df,
    march_date,
    make_star_rows,
)
from tremorlake.functions.times import collect_distinct_days, is_in_days
from tremorlake.jobs.corrections import restate_days
from tremorlake.jobs.marts import load_marts, merge_late_events
from tremorlake.jobs.repair import import_repaired
from tremorlake.jobs.schedule import backfill, run_day
from tremorlake.jobs.star import export_wide, load_star, regeocode_locations
from tremorlake.plans.audits import check_star_integrity
from tremorlake.plans.marts import union_marts
from tremorlake.plans.star import Star
from tremorlake.schemas import (
    ALL_COUNT,
    COUNTRY_COUNT,
    COUNTRY_COUNT_WITH_LATE,
    DIM_LOCATION,
    DIM_TIME,
    FACT,
    FEED,
    GAZETTEER,
    MART_TABLES,
    RAW,
    STAR_QUARANTINE,
    STAR_REJECTIONS,
    STAR_TABLES,
)
from tremorlake.sources.tables import PartitionedTable
from tremorlake.sources.warehouse import Warehouse

# Covers midnight, both tie cases, the antimeridian, a region name in two countries, empty and null names, and an empty day.
FEED_ROWS = [
    make_feed_row("e1", 1, time=march_timestamp(1, 0), latitude=61.5, longitude=-150),
    make_feed_row("e2", 1, time="2026-03-01T08:15:30.250Z"),
    make_feed_row("e3", 1, latitude=35, longitude=140, type="quarry blast"),
    make_feed_row("e4", 1, time="2026-03-01T23:59:59.999Z", latitude=-22, longitude=17),
    make_feed_row("e5", 1, time=march_timestamp(2, 0), latitude=60, longitude=-151),
    make_feed_row("e5", 2, time=march_timestamp(2, 0), latitude=60, longitude=-151),
    make_feed_row(
        "e6", 2, time="2026-03-01T23:30:00.000-02:00", latitude=0, longitude=11
    ),
    make_feed_row("e7", 4, time=march_timestamp(4, 1), latitude=-17, longitude=-179.5),
    make_feed_row("e8", 4, time=march_timestamp(4, 2), latitude=0, longitude=12.5),
]
EXPECTED_MARTS = {
    1: {
        "all_count": {"all": 4},
        "country_count": {"JP": 1, "NA": 1, "US": 2},
        "region_count": {"Central": 2},
    },
    2: {
        "all_count": {"all": 2},
        "country_count": {"GA": 1, "US": 1},
        "region_count": {"Alaska": 1},
    },
    4: {
        "all_count": {"all": 2},
        "country_count": {"TO": 1, "unknown": 1},
        "region_count": {"": 1},
    },
}


class SimulatedCrash(Exception):
    pass


@pytest.fixture(scope="module")
def gazetteer(spark):
    return create_df(spark, GAZETTEER, PLACES)


@pytest.fixture(scope="module")
def undisturbed(spark, gazetteer, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("undisturbed") / "ware house")
    )
    backfill(
        warehouse,
        create_df(spark, FEED, FEED_ROWS),
        gazetteer,
        march_date(1),
        march_date(5),
    )
    return warehouse


def copy(source: Warehouse, target: Warehouse, *tables, days=None) -> None:
    for table in tables:
        target.table(table).write(source.read(table, days), clustered=True)


def snapshot_tables(
    warehouse: Warehouse, tables=(RAW, *STAR_TABLES, *MART_TABLES)
) -> dict:
    return {table.name: collect_sorted_rows(warehouse.read(table)) for table in tables}


def crash_before_writing(monkeypatch, table, job) -> None:
    original_write = PartitionedTable.write

    def failing_write(self, *args, **kwargs):
        if self.path.endswith(table.name):
            raise SimulatedCrash
        original_write(self, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "write", failing_write)
        job()


def test_backfill_builds_expected_marts(undisturbed):
    expected = [
        (mart, str(march_date(day)), name, count)
        for day, marts in EXPECTED_MARTS.items()
        for mart, counts in marts.items()
        for name, count in counts.items()
    ]
    assert_same_rows(union_marts(undisturbed.read), expected)


def test_backfill_builds_expected_star_schema(undisturbed):
    star = undisturbed.star()
    assert_same_rows(
        star[FACT].select("id", "time_id", "location_id"),
        [(f"e{n}", n, n) for n in range(1, 9)],
    )
    assert star[DIM_TIME].filter("id = 2").first()[2:] == (
        2026,
        3,
        8,
        15,
        30,
        250000,
        "Sunday",
    )
    assert check_star_integrity(star).isEmpty()


def test_layers_are_queryable_with_sql(spark, undisturbed):
    for _ in range(2):
        undisturbed.open_to_sql(prefix="example_")
    join_clause = "example_pdl.raw_earthquakes JOIN example_cl.fact_earthquakes USING (id, event_date)"
    assert (
        spark.sql(
            f"SELECT count(*) FROM {join_clause} WHERE event_date = '2026-03-02'"
        ).first()[0]
        == 2
    )
    assert (
        spark.sql("SELECT sum(earthquakes_count) FROM example_dm.all_count").first()[0]
        == 8
    )
    assert spark.table("example_audit.quarantine").isEmpty()


def test_catalog_registration_does_not_overwrite_unrelated_tables(spark, undisturbed):
    spark.sql("CREATE DATABASE foreign_dm")
    spark.range(3).write.saveAsTable("foreign_dm.all_count")
    with pytest.raises(ValueError, match="foreign_dm.all_count"):
        undisturbed.open_to_sql(prefix="foreign_")
    assert spark.table("foreign_dm.all_count").count() == 3


def test_daily_runs_match_single_backfill(spark, undisturbed, warehouse, gazetteer):
    reports_by_day = {
        day: run_day(
            warehouse, create_df(spark, FEED, FEED_ROWS), gazetteer, march_date(day)
        )
        for day in range(1, 5)
    }
    assert snapshot_tables(warehouse) == snapshot_tables(undisturbed)
    assert [report.not_ready for report in reports_by_day[3][1:]] == [
        {march_date(3)}
    ] * 3


def test_rerun_writes_to_landing_zone_without_changing_tables(
    spark, undisturbed, warehouse, gazetteer
):
    copy(undisturbed, warehouse, RAW, *STAR_TABLES, *MART_TABLES)
    files_before = list_data_files(warehouse.location)
    landing_report, *load_reports = run_day(
        warehouse,
        create_df(spark, FEED, [make_feed_row("late", 1)]),
        gazetteer,
        march_date(1),
    )
    assert (
        landing_report.rows_written == {"landing": 1}
        and [report.skipped for report in load_reports] == [{march_date(1)}] * 3
    )
    assert (
        list_data_files(warehouse.location)
        - list_data_files(warehouse.landing.location)
        == files_before
    )


@pytest.mark.parametrize(
    "table", [*STAR_TABLES, *MART_TABLES], ids=lambda table: table.name
)
def test_load_recovers_from_crash_at_any_table(
    monkeypatch, undisturbed, warehouse, gazetteer, table
):
    is_star_table = table in STAR_TABLES
    layer_tables, upstream_tables = (
        (STAR_TABLES, [RAW]) if is_star_table else (MART_TABLES, STAR_TABLES)
    )

    def load_layer():
        return (
            load_star(warehouse, gazetteer) if is_star_table else load_marts(warehouse)
        )

    copy(undisturbed, warehouse, *upstream_tables)
    copy(undisturbed, warehouse, *layer_tables, days=[march_date(1)])
    committed_files = list_data_files(warehouse.location)
    crash_before_writing(monkeypatch, table, load_layer)
    assert warehouse.unfinished_days(layer_tables) == {march_date(2), march_date(4)}
    assert all(
        df.filter("event_date > '2026-03-01'").isEmpty()
        for df in warehouse.finished(layer_tables).values()
    )
    assert load_layer().loaded == {march_date(2), march_date(4)}
    assert snapshot_tables(warehouse, layer_tables) == snapshot_tables(
        undisturbed, layer_tables
    ) and committed_files <= list_data_files(warehouse.location)


def test_rejecting_partially_written_day_removes_its_rows(
    spark, monkeypatch, warehouse, gazetteer
):
    warehouse.import_tables(
        {
            RAW: create_df(
                spark,
                RAW,
                [
                    make_event("a", march_timestamp(1), **OVERLONG_REGION),
                    make_event("b", march_timestamp(2)),
                ],
            )
        }
    )
    crash_before_writing(
        monkeypatch,
        DIM_TIME,
        lambda: load_star(warehouse, gazetteer.filter("cc != 'AQ'")),
    )
    assert load_star(warehouse, gazetteer).rejected == {march_date(1): "too_long"}
    assert all(warehouse.days(table) == {march_date(2)} for table in STAR_TABLES)
    assert_same_rows(
        warehouse.read(STAR_REJECTIONS),
        [("a", "region", "too_long", "x" * 51, march_date(1))],
    )


def test_imported_star_supports_incremental_loads_and_marts(
    spark, undisturbed, warehouse, gazetteer
):
    raw_df = create_df(
        spark,
        RAW,
        [
            make_event("late", march_timestamp(1)),
            make_event("e1", march_timestamp(5)),
            make_event("new", march_timestamp(6)),
        ],
    )
    warehouse.import_tables({RAW: raw_df, **undisturbed.star().tables})
    report = load_star(warehouse, gazetteer)
    assert (report.skipped, report.rejected, report.loaded) == (
        {march_date(1)},
        {march_date(5): "known_id"},
        {march_date(6)},
    )
    assert warehouse.read(FACT, [march_date(6)]).first().time_id == 9
    assert load_marts(warehouse).rows_written == {
        "all_count": 4,
        "country_count": 8,
        "region_count": 4,
    }
    restate_days(
        warehouse, create_df(spark, FEED, [make_feed_row("other", 1)]), gazetteer
    )
    assert_same_rows(
        warehouse.read(FACT, [march_date(1)]).select("id", "time_id"), [("other", 10)]
    )
    assert_same_rows(
        warehouse.read(ALL_COUNT, [march_date(1)]), [("2026-03-01", 1, march_date(1))]
    )
    assert check_star_integrity(warehouse.star()).isEmpty()


@pytest.fixture
def broken_star(spark) -> Star:
    """Build a star where facts 1-3 share a location across two days, 4 has no magnitude row and 5 has no time row."""
    rows = make_star_rows([{"time": march_timestamp(day)} for day in (1, 1, 2, 2, 3)])
    rows[FACT][1]["location_id"] = rows[FACT][2]["location_id"] = 1
    rows[FACT][3]["magnitude_id"] = rows[FACT][4]["time_id"] = 70
    return Star.of(lambda table: create_df(spark, table, rows[table]))


def test_imported_star_reads_only_requested_day_and_null_partition(
    warehouse, broken_star
):
    warehouse.import_tables(broken_star.tables)
    expected_day_by_id = {1: None, 2: None, 3: None, 4: march_date(2), 5: None}
    assert_same_rows(
        warehouse.read(DIM_LOCATION).select("id", "event_date"),
        expected_day_by_id.items(),
    )
    for star in (
        warehouse.star([march_date(2)]),
        warehouse.star().during(is_in_days("time", [march_date(2)])),
    ):
        assert_same_rows(
            star.events("time_id", "location_id").select("id"), [("e3",), ("e4",)]
        )
        assert {
            day
            for df in star.tables.values()
            for day in collect_distinct_days(df, "event_date")
        } == {march_date(2), None}


def test_repair_yields_one_dimension_row_per_fact_and_is_idempotent(
    spark, warehouse, broken_star, tmp_path
):
    report = import_repaired(warehouse, broken_star)
    assert_same_rows(
        warehouse.read(FACT).select("id", "location_id"),
        [("e1", 1), ("e2", 6), ("e3", 7)],
    )
    assert (report.kept[DIM_LOCATION.name], report.copied[DIM_LOCATION.name]) == (1, 2)
    assert report.set_aside == {
        "fact_earthquakes": 2,
        "dim_time": 2,
        "dim_location": 4,
        "dim_magnitude": 2,
    }
    expected_reasons = [("e4", "no row in dim_magnitude"), ("e5", "no row in dim_time")]
    assert_same_rows(
        warehouse.read(STAR_QUARANTINE[FACT]).select("id", "reason"), expected_reasons
    )
    assert check_star_integrity(warehouse.star([march_date(2)])).isEmpty()

    second_warehouse = Warehouse(spark, str(tmp_path / "again"))
    report = import_repaired(second_warehouse, warehouse.star())
    assert snapshot_tables(second_warehouse, STAR_TABLES) == snapshot_tables(
        warehouse, STAR_TABLES
    ) and not any(report.set_aside.values())
    with pytest.raises(ValueError, match="already has a star"):
        import_repaired(second_warehouse, broken_star)


@pytest.mark.parametrize(
    "crash_at", [None, RAW, COUNTRY_COUNT], ids=["no crash", "raw", "marts"]
)
def test_restatement_updates_all_layers_for_affected_days_only(
    spark, monkeypatch, undisturbed, warehouse, gazetteer, crash_at
):
    copy(undisturbed, warehouse, RAW, *STAR_TABLES, *MART_TABLES)
    unaffected_files = {
        file
        for file in list_data_files(warehouse.location)
        if file.parent.name == "event_date=2026-03-02"
    }
    feed_df = create_df(
        spark,
        FEED,
        [
            make_feed_row("e2", 1),
            make_feed_row("late", 1),
            make_feed_row("e7", 4, **OVERLONG_REGION),
        ],
    )
    if crash_at:
        crash_before_writing(
            monkeypatch, crash_at, lambda: restate_days(warehouse, feed_df, gazetteer)
        )
        assert warehouse.days(ALL_COUNT) == {march_date(2)}
    restate_days(warehouse, feed_df, gazetteer)
    assert all(
        warehouse.days(table) == {march_date(1), march_date(2)}
        for table in (*STAR_TABLES, *MART_TABLES)
    )
    assert_same_rows(
        warehouse.read(COUNTRY_COUNT, [march_date(1)]),
        [("2026-03-01", "US", 2, march_date(1))],
    )
    assert check_star_integrity(
        warehouse.star()
    ).isEmpty() and unaffected_files <= list_data_files(warehouse.location)
    for table in (RAW, *STAR_TABLES, *MART_TABLES):
        assert collect_sorted_rows(
            spark.read.parquet(warehouse.table(table).path)
        ) == collect_sorted_rows(warehouse.read(table))


def test_late_events_are_merged_once(spark, undisturbed, warehouse, gazetteer):
    copy(undisturbed, warehouse, COUNTRY_COUNT)
    events = [
        make_event("e5", march_timestamp(2)),
        make_event("late", march_timestamp(2)),
        make_event("new day", march_timestamp(9)),
    ]

    def run_merge():
        return merge_late_events(
            warehouse, create_df(spark, RAW, events), undisturbed.star(), gazetteer
        ).loaded

    assert run_merge() == {march_date(2)}
    files_before = list_data_files(warehouse.location)
    assert run_merge() == set() and list_data_files(warehouse.location) == files_before
    events.append(
        make_event("later", march_timestamp(2), latitude=35.0, longitude=140.0)
    )
    assert run_merge() == {march_date(2)}
    merged_df = warehouse.read(COUNTRY_COUNT_WITH_LATE, [march_date(2)]).select(
        "country", "earthquakes_count", "late_count"
    )
    assert_same_rows(merged_df, [("GA", 1, 0), ("US", 2, 1), ("JP", 1, 1)])


def test_regeocoding_updates_only_changed_rows_within_length_limits(
    undisturbed, warehouse, gazetteer
):
    copy(undisturbed, warehouse, DIM_LOCATION)
    region_renames = {"California": "Alta California", "West": "w" * 51}
    updated_gazetteer_df = gazetteer.replace(region_renames, subset=["admin1"])
    result = regeocode_locations(warehouse, updated_gazetteer_df)
    assert_same_rows(result.updated, [(2, "California", "US", "Alta California", "US")])
    assert_same_rows(result.held_back, [(6, "West", "GA", "w" * 51, "GA")])
    expected_df = undisturbed.read(DIM_LOCATION).replace(
        "California", "Alta California"
    )
    assert_same_rows(warehouse.read(DIM_LOCATION), collect_sorted_rows(expected_df))
    assert regeocode_locations(warehouse, updated_gazetteer_df).updated.isEmpty()


def test_wide_export_is_idempotent(undisturbed, tmp_path):
    first_export_rows = collect_sorted_rows(
        export_wide(undisturbed.star(), str(tmp_path)).read()
    )
    exported_table = export_wide(undisturbed.star(), str(tmp_path))
    assert collect_sorted_rows(
        exported_table.read()
    ) == first_export_rows and collect_sorted_rows(
        exported_table.read([march_date(4)]).select("id")
    ) == [
        ("e7",),
        ("e8",),
    ]


def test_surrogate_keys_stay_sequential_after_out_of_order_load(
    spark, warehouse, gazetteer
):
    warehouse.import_tables(
        {
            RAW: create_df(
                spark,
                RAW,
                [make_event(str(day), march_timestamp(day)) for day in (1, 2, 3)],
            )
        }
    )
    for day in (2, 1, 3):
        load_star(warehouse, gazetteer, [march_date(day)])
    assert_same_rows(
        warehouse.read(FACT).select("id", "time_id"), [("2", 1), ("1", 2), ("3", 3)]
    )
