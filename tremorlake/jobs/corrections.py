"""Apply feed corrections to previously loaded days. The daily loads intentionally ignore these corrections."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, when

from tremorlake.functions.times import day_of, is_in_days
from tremorlake.jobs.ingest import RawReport, build_raw_report, write_accepted_fetches
from tremorlake.jobs.marts import load_marts
from tremorlake.jobs.report import LoadReport
from tremorlake.jobs.star import load_star
from tremorlake.operators.membership import prefilter_by_keys
from tremorlake.plans.admission import validate_replacements
from tremorlake.plans.feed import validate_feed, get_latest_fetches
from tremorlake.plans.revisions import get_latest_versions
from tremorlake.schemas import DATE_COLUMN, MART_TABLES, RAW, STAR_TABLES
from tremorlake.sources.scratch import stage, staged
from tremorlake.sources.warehouse import Warehouse


def upsert_revisions(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert the latest valid version of each id into the raw table, if the id is new or the stored version is older.

    Only partitions that gain or lose a row are rewritten. Returns each changed ``id`` with its ``action``:
    ``inserted`` or ``updated``.
    """
    raw_table = warehouse.table(RAW)
    existing = raw_table.read().select(
        "id",
        col("updated").alias("stored_updated"),
        col(DATE_COLUMN).alias("stored_day"),
    )
    existing = prefilter_by_keys(existing, feed, "id")
    newer_versions = (
        get_latest_versions(feed)
        .join(existing, "id", "left")
        .filter("stored_day IS NULL OR updated > stored_updated")
    )
    changes = stage(newer_versions.withColumn(DATE_COLUMN, day_of("time")))
    affected_days = raw_table.partitions_of(
        changes.select(
            explode(array_compact(array(DATE_COLUMN, "stored_day"))).alias(DATE_COLUMN)
        )
    )
    unchanged = raw_table.read(affected_days).join(changes, "id", "left_anti")
    raw_table.replace(
        unchanged.unionByName(changes.select(*RAW.columns, DATE_COLUMN)), affected_days
    )
    return changes.select(
        "id",
        when(col("stored_day").isNull(), "inserted")
        .otherwise("updated")
        .alias("action"),
    )


def restate_raw_days(
    warehouse: Warehouse,
    feed: DataFrame,
    before_writing: Callable[[Collection[date]], None] | None = None,
) -> RawReport:
    """Overwrite loaded raw days with their latest fetch, picking up late, revised and deleted events.

    A day is left unchanged if its latest fetch is empty or fails validation. Days not yet in the table are ignored.
    """
    refetched = feed.filter(is_in_days("request_day", warehouse.days(RAW)))
    with staged(validate_feed(get_latest_fetches(refetched))) as validated:
        validation = validate_replacements(validated, warehouse.read(RAW))
        report = build_raw_report("restatement", validation)
        if before_writing:
            before_writing(report.loaded)
        write_accepted_fetches(warehouse, validated, validation)
    return report.log()


def restate_days(
    warehouse: Warehouse, feed: DataFrame, gazetteer: DataFrame
) -> list[LoadReport]:
    """Restate raw days and rebuild them in the star schema and marts. Other days keep their rows and keys.

    The days are marked as pending downstream before the raw table is modified. If the job fails at any point, no
    layer reports stale counts as current, and a rerun completes the restatement.
    """

    def invalidate_downstream(days: Collection[date]) -> None:
        warehouse.reopen(MART_TABLES, days)
        warehouse.reopen(STAR_TABLES, days)

    raw_report = restate_raw_days(warehouse, feed, before_writing=invalidate_downstream)
    reports = [
        raw_report,
        load_star(warehouse, gazetteer, raw_report.loaded),
        load_marts(warehouse, raw_report.loaded),
    ]
    warehouse.withdraw_unfinished(MART_TABLES)
    return reports
