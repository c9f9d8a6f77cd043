"""Ingest the feed into the landing zone and load landed files into the raw layer."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit, struct

from tremorlake.concurrency import run_concurrently
from tremorlake.jobs.report import LoadReport
from tremorlake.plans import landed_csv
from tremorlake.plans.admission import (
    REJECTION_REASONS,
    FetchValidation,
    validate_new_days,
)
from tremorlake.plans.feed import (
    validate_feed,
    count_latest_fetch_rows,
    drop_out_of_window_rows,
)
from tremorlake.schemas import DATE_COLUMN, FETCH_KEYS, RAW, RAW_REJECTIONS, Table
from tremorlake.sources.frames import create_local_df
from tremorlake.sources.landing import LandingZone, landing_key
from tremorlake.sources.scratch import staged, staging_scope
from tremorlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LandingReport(LoadReport):
    """Report for the landing stage. Every landed day counts as loaded, even if it has no records."""

    @property
    def keys(self) -> dict[date, str]:
        """The object key of each landed day, relative to the landing zone."""
        return {day: landing_key(day) for day in sorted(self.loaded)}


@dataclass(frozen=True)
class RawReport(LoadReport):
    """Report for a raw layer load or restatement."""

    fetched_at: Mapping[date, datetime] = field(default_factory=dict)
    """Timestamp of the source fetch for each loaded day."""


def land(
    warehouse: Warehouse, feed: DataFrame, asked_days: Iterable[date] = ()
) -> LandingReport:
    """Land each day's latest fetch as CSV, dropping out-of-window rows and overwriting any previous copy.

    No other validation is applied. ``asked_days`` with no rows in the feed are landed as empty responses.
    """
    latest_fetches = count_latest_fetch_rows(feed).collect()
    row_counts = dict.fromkeys(asked_days, 0) | {
        fetch.request_day: fetch.kept_rows for fetch in latest_fetches
    }
    # Safe to broadcast: one row per day.
    fetch_keys = broadcast(
        create_local_df(
            warehouse.spark, feed.select(*FETCH_KEYS).schema, latest_fetches
        )
    )
    warehouse.landing.write(
        drop_out_of_window_rows(feed.join(fetch_keys, list(FETCH_KEYS), "left_semi")),
        row_counts,
    )
    return LandingReport(
        "landing", {"landing": sum(row_counts.values())}, loaded=set(row_counts)
    ).log()


def load_landed_days(
    warehouse: Warehouse,
    days: Collection[date] | None = None,
    zone: LandingZone | None = None,
) -> RawReport:
    """Read and load only the landed days missing from the raw table. ``zone`` defaults to ``warehouse.landing``."""
    zone = zone or warehouse.landing
    landed_days = zone.days(days)
    skipped_days = warehouse.days(RAW, landed_days if days is None else days)
    report = RawReport("raw layer", {RAW.name: 0})
    if landed_days - skipped_days:
        with staging_scope(warehouse.spark):
            report = _load_files(warehouse, zone.files(landed_days - skipped_days))
    return report.among(days or landed_days, skipped_days).log()


def import_landing_zone(
    spark: SparkSession, landing_location: str, warehouse_location: str
) -> RawReport:
    """Load all days from a landing zone written by another tool, without modifying its files."""
    return load_landed_days(
        Warehouse(spark, warehouse_location), zone=LandingZone(spark, landing_location)
    )


def load_files(warehouse: Warehouse, files: DataFrame) -> RawReport:
    """Load CSV files into the raw table. A day's files form one fetch, and each file must contain every feed column.

    Days are processed in date order, regardless of landing time. If two days share an id, the earlier day is loaded.
    """
    return _load_files(warehouse, files).log()


def load_fetches(warehouse: Warehouse, feed: DataFrame) -> RawReport:
    """Append each day's first valid fetch to the raw table, skipping days that are already loaded.

    A single invalid field or duplicate id rejects the entire fetch. Other fetches are unaffected.
    """
    with staged(validate_feed(feed)) as validated:
        return _load_checked(warehouse, validated).log()


def _load_files(warehouse: Warehouse, files: DataFrame) -> RawReport:
    # Safe to broadcast: one row per day.
    fetch_times = broadcast(
        files.groupBy("request_day").agg(F.max("landed_at").alias("fetched_at"))
    )
    with staged(
        validate_feed(
            landed_csv.parse_headers_and_records(files.join(fetch_times, "request_day"))
        )
    ) as csv_rows:
        missing_column_violations = csv_rows.select(
            *FETCH_KEYS,
            lit(None).cast("string").alias("id"),
            explode("absent_columns").alias("column_name"),
            lit("absent_column").alias("rule"),
            col("object_key").alias("field_text"),
        )
        return _load_checked(
            warehouse,
            csv_rows.filter("record_no > 0"),
            missing_column_violations,
            ("request_day", "fetched_at"),
        )


def _load_checked(
    warehouse: Warehouse,
    validated: DataFrame,
    file_violations: DataFrame | None = None,
    order_by: Sequence[str] = FETCH_KEYS,
) -> RawReport:
    validation = validate_new_days(
        validated, warehouse.read(RAW), warehouse.days(RAW), file_violations, order_by
    )
    write_accepted_fetches(warehouse, validated, validation)
    return build_raw_report("raw layer", validation)


def build_raw_report(stage_name: str, validation: FetchValidation) -> RawReport:
    """Build a report from each day's loaded fetch, falling back to its latest fetch if none was loaded."""
    reported_fetch = F.max(
        struct(
            expr("outcome = 'loaded' AS loaded"), "fetched_at", "outcome", "kept_rows"
        )
    )
    fetch_by_day = dict(
        validation.outcomes.groupBy("request_day").agg(reported_fetch).collect()
    )
    loaded_fetches = {day: fetch for day, fetch in fetch_by_day.items() if fetch.loaded}
    return RawReport(
        stage_name,
        {RAW.name: sum(fetch.kept_rows for fetch in loaded_fetches.values())},
        loaded=set(loaded_fetches),
        skipped={
            day for day, fetch in fetch_by_day.items() if fetch.outcome == "skipped"
        },
        not_ready={
            day for day, fetch in fetch_by_day.items() if fetch.outcome == "empty"
        },
        rejected={
            day: fetch.outcome
            for day, fetch in fetch_by_day.items()
            if fetch.outcome in REJECTION_REASONS
        },
        fetched_at={day: fetch.fetched_at for day, fetch in loaded_fetches.items()},
    )


def write_accepted_fetches(
    warehouse: Warehouse, validated: DataFrame, validation: FetchValidation
) -> None:
    """Write accepted fetches to their raw table partitions, and violations from rejected fetches to the audit layer."""
    # Safe to broadcast: at most one accepted fetch per day.
    events = validated.filter(~col("stray")).join(
        broadcast(validation.admitted), list(FETCH_KEYS), "left_semi"
    )
    dfs_by_table = {RAW: events, RAW_REJECTIONS: validation.violations}
    # A daily run writes a single partition, so no shuffle is needed.
    is_single_day = len(validation.admitted.take(2)) < 2

    def write_table(table: Table) -> None:
        df = dfs_by_table[table].withColumnRenamed("request_day", DATE_COLUMN)
        warehouse.table(table).write(df, clustered=is_single_day and table == RAW)

    run_concurrently(warehouse.spark, write_table, dfs_by_table)
