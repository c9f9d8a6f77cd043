"""Test physical plan properties that affect performance on a large cluster."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count, count_distinct, spark_partition_id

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
)
from tremorlake.jobs.ingest import land, load_landed_days
from tremorlake.jobs.schedule import run_day
from tremorlake.plans.landed_csv import parse_records
from tremorlake.queries import checks, ingest, places, reports, seismology
from tremorlake.schemas import FACT, FEED, GAZETTEER, RAW
from tremorlake.sources.scratch import shared_folder, stage, staged


@pytest.fixture
def plan_of(spark, data_dir, capsys, configure):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(query) -> str:
        query(spark, str(data_dir / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        ingest.normalize_feed,
        ingest.landed_csv_scan,
        checks.landed_header_check,
        checks.feed_violations,
        checks.implausible_events,
        places.place_text_parse,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, query):
    assert not re.search("Exchange|Python|Arrow", plan_of(query))


def test_landed_files_are_scanned_once(plan_of):
    assert (
        len(re.findall(r"\(\d+\) Scan parquet", plan_of(ingest.landed_csv_scan))) == 1
    )


def test_only_oversized_files_are_repartitioned(warehouse, tight_limits, configure):
    configure("spark.sql.files.maxPartitionBytes", 4000)
    landing_dir = local_path(f"{warehouse.landing.location}/earthquakes/2026-03-01")
    landing_dir.mkdir(parents=True)
    for name, num_rows in [("small", 10), ("large", 200)]:
        (landing_dir / f"{name}.csv").write_text(
            make_landed_file(name, 1, [make_feed_row("a", 1)] * num_rows)["body"]
        )
    parsed_df = parse_records(warehouse.landing.files()).withColumn(
        "task", spark_partition_id()
    )
    stats_df = (
        parsed_df.groupBy("object_key")
        .agg(count("*"), count_distinct("task") > 1)
        .drop("object_key")
    )
    assert sorted(stats_df.collect()) == [(10, False), (200, True)]


@pytest.mark.parametrize("table", [RAW, FACT], ids=lambda table: table.name)
def test_existing_ids_are_prefiltered_before_shuffle(
    spark, warehouse, configure, monkeypatch, table
):
    gazetteer_df = create_df(spark, GAZETTEER, PLACES)
    plans = []
    original_write = DataFrameWriter.parquet
    run_day(
        warehouse,
        create_df(spark, FEED, [make_feed_row("a", 1)]),
        gazetteer_df,
        march_date(1),
    )

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    run_day(
        warehouse,
        create_df(spark, FEED, [make_feed_row("b", 2)]),
        gazetteer_df,
        march_date(2),
    )
    scan_pattern = rf"FileScan parquet \[id#.*/{table.name}/event_date=2026-03-01"
    plan_prefixes = [
        plan[: scan.start()]
        for plan in plans
        for scan in re.finditer(scan_pattern, plan)
    ]
    assert plan_prefixes and all(
        "LeftSemi" in prefix.rpartition("Exchange")[2] for prefix in plan_prefixes
    )


def test_large_date_partition_is_written_by_multiple_tasks(
    spark, warehouse, tight_limits
):
    land(
        warehouse,
        create_df(spark, FEED, [make_feed_row(str(i), 1) for i in range(200)]),
    )
    load_landed_days(warehouse)
    for path in (warehouse.landing.location, warehouse.table(RAW).path):
        assert len({file.name.split("-")[1] for file in list_data_files(path)}) > 1


def test_geocoding_prunes_columns_and_runs_one_udf_without_shuffle(plan_of):
    plan = plan_of(places.reverse_geocode)
    assert "ReadSchema: struct<id:string,latitude:double,longitude:double>" in plan
    assert (
        "Exchange" not in plan
        and len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1
    )


@pytest.mark.parametrize("query", [reports.strongest_events, reports.map_sample])
def test_top_n_applies_partial_limit_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


def test_region_window_count_avoids_window_operator(plan_of):
    assert "Window" not in plan_of(reports.region_window_count)


def test_dimension_joins_do_not_force_broadcast(plan_of):
    assert "Broadcast" not in plan_of(reports.count_rollup)


@pytest.mark.parametrize(
    "query",
    [seismology.cross_network_twins, reports.country_daily_trend, checks.backfill_plan],
)
def test_all_joins_are_equi_joins(plan_of, query):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(query))


def test_read_lists_only_requested_date_partitions(spark, warehouse):
    warehouse.import_tables(
        {
            RAW: create_df(
                spark,
                RAW,
                [
                    make_event("a", march_timestamp(1)),
                    make_event("b", march_timestamp(2)),
                ],
            )
        }
    )
    (file,) = warehouse.read(RAW, [march_date(2), march_date(3)]).inputFiles()
    assert (
        "event_date=2026-03-02" in file
        and warehouse.has_day(RAW, march_date(1))
        and not warehouse.has_day(RAW, march_date(3))
    )


def test_staged_uses_shared_folder_and_removes_only_its_own_table(spark):
    retained_df = stage(spark.range(3))
    with staged(spark.range(5)) as temp_df:
        staging_dir = local_path(temp_df.inputFiles()[0]).parent
        assert temp_df.count() == 5 and staging_dir.parent == local_path(
            shared_folder(spark)
        )
    assert retained_df.count() == 3 and not staging_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs://cluster/shared/"
    assert shared_folder(session) == "hdfs://cluster/shared"
