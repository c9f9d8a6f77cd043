"""Incremental warehouse loads triggered by files arriving in the landing zone."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tremorlake.functions.times import collect_distinct_days, is_in_days
from tremorlake.jobs.ingest import load_files
from tremorlake.jobs.marts import load_marts
from tremorlake.jobs.report import LoadReport
from tremorlake.jobs.star import load_star
from tremorlake.operators.membership import prefilter_by_keys
from tremorlake.plans import landed_csv
from tremorlake.schemas import DATE_COLUMN, RAW, RAW_REJECTIONS
from tremorlake.sources.scratch import stage
from tremorlake.sources.tables import PartitionedTable
from tremorlake.sources.warehouse import Warehouse
from tremorlake.streaming.sinks import run_available_now

LandedFileReader = Callable[[set[date]], DataFrame]


def process_landing_stream(
    warehouse: Warehouse,
    file_stream: DataFrame,
    read_files: LandedFileReader,
    gazetteer: DataFrame,
    first_open_day: date = date.max,
) -> list[LoadReport]:
    """Load the days with newly landed files into the raw layer, star schema and marts, then stop.

    Each day is validated as a unit, but its files may span several micro-batches or runs. ``file_stream`` therefore
    only identifies the days with new files, and ``read_files`` reads all files for those days. If a processed day
    receives a new file, the day is deleted from every layer and reprocessed. The resulting tables match a single load
    of all the files.

    Days on or after ``first_open_day`` are still receiving files; they are recorded and deferred to a later run. Days
    first loaded by another job are not re-ingested. A rejected day is reported and does not block other days.
    """
    location = f"{warehouse.location}/streams/landing"
    file_keys = file_stream.select("object_key", "request_day")
    # A discovered day stays pending until it is marked as processed, so interrupted work resumes on restart.
    discovered_table, processed_table = (
        PartitionedTable(
            warehouse.spark,
            f"{location}/{name}",
            file_keys.schema,
            file_keys.schema["request_day"],
            summary=True,
        )
        for name in ("noted", "judged")
    )
    reports: list[LoadReport] = []

    def load_star_and_marts(days: set[date]) -> None:
        if days:
            reports.extend(
                [load_star(warehouse, gazetteer, days), load_marts(warehouse, days)]
            )

    def process_pending_days() -> None:
        processed_days = processed_table.partitions()
        if days := {
            day
            for day in discovered_table.partitions() - processed_days
            if day < first_open_day
        }:
            days |= _find_dependent_days(
                warehouse,
                read_files,
                days,
                later={day for day in processed_days if day > min(days)},
            )
            processed_table.withdraw(days)
            warehouse.withdraw(days)
            files = read_files(days)
            reports.append(load_files(warehouse, files))
            load_star_and_marts(days)
            processed_table.write(files.select(*file_keys.columns))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = collect_distinct_days(batch_df, "request_day")
        loaded_days = warehouse.days(RAW, days)
        externally_loaded_days = loaded_days - discovered_table.partitions(loaded_days)
        days_with_new_files = collect_distinct_days(
            batch_df.join(processed_table.read(days), "object_key", "left_anti"),
            "request_day",
        )
        pending_days = (
            days_with_new_files | (days - loaded_days)
        ) - externally_loaded_days
        discovered_table.append(
            batch_df.filter(is_in_days("request_day", pending_days))
        )
        processed_table.withdraw(pending_days)
        load_star_and_marts(externally_loaded_days)
        process_pending_days()

    run_available_now(file_keys, location, process_batch)
    process_pending_days()
    return reports


def _find_dependent_days(
    warehouse: Warehouse,
    read_files: LandedFileReader,
    days: set[date],
    later: set[date],
) -> set[date]:
    """Return the ``later`` days to revalidate with ``days``: those that were or may be rejected for a duplicate id."""
    if not later:
        return set()
    rejected_days = collect_distinct_days(
        warehouse.read(RAW_REJECTIONS, later).filter("rule = 'known_id'"), DATE_COLUMN
    )
    incoming_ids = stage(
        landed_csv.parse_records(read_files(days | rejected_days)).select("id")
    )
    conflicting_rows = prefilter_by_keys(
        warehouse.read(RAW, later), incoming_ids, "id"
    ).join(incoming_ids, "id", "left_semi")
    return rejected_days | collect_distinct_days(conflicting_rows, DATE_COLUMN)
