"""Jobs that load and maintain the star schema."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, inline

from tremorlake.functions.times import day_of, is_in_days
from tremorlake.jobs.report import LoadReport
from tremorlake.operators.constraints import Constraints
from tremorlake.operators.membership import prefilter_by_keys
from tremorlake.operators.ordering import compact_sort_ids, sort_with_ids
from tremorlake.plans import star as plan
from tremorlake.plans.geocoding import reverse_geocode
from tremorlake.plans.star import Star
from tremorlake.schemas import (
    DATE_COLUMN,
    DIM_LOCATION,
    DIM_MAGNITUDE,
    DIM_TIME,
    DIMENSIONS,
    FACT,
    RAW,
    STAR_REJECTIONS,
    STAR_TABLES,
)
from tremorlake.sources.scratch import stage, staged
from tremorlake.sources.tables import PartitionedTable, write_new_table
from tremorlake.sources.warehouse import UNDATED_PARTITION, Warehouse

_log = logging.getLogger("tremorlake")

_RAW_COLUMNS_IN_STAR = [
    name for name in RAW.columns if any(name in table.columns for table in STAR_TABLES)
]
# All other star schema columns are already validated in the raw layer.
_GEOCODED_FIELDS = DIM_LOCATION.pick("region", "country")


def load_star(
    warehouse: Warehouse, gazetteer: DataFrame, days: Collection[date] | None = None
) -> LoadReport:
    """Incrementally load the star schema from the raw layer, optionally limited to ``days``. Only missing days are read."""
    available_days = warehouse.days(RAW, days)
    skipped_days = warehouse.days(DIM_TIME, available_days if days is None else days)
    report = _build_report({}, {})
    if available_days - skipped_days:
        report = _load_pending_events(
            warehouse, warehouse.read(RAW, available_days - skipped_days), gazetteer
        )
    return report.among(days or available_days, skipped_days).log()


def load_star_from(
    warehouse: Warehouse, raw: DataFrame, gazetteer: DataFrame
) -> LoadReport:
    """Load the days in the given raw DataFrame that are missing from the star schema."""
    return _load_pending_events(
        warehouse, raw.filter(~is_in_days("time", warehouse.days(DIM_TIME))), gazetteer
    ).log()


def _load_pending_events(
    warehouse: Warehouse, pending_events: DataFrame, gazetteer: DataFrame
) -> LoadReport:
    """Reverse geocode events and write them to all four star schema tables.

    An entire day is rejected if any region or country exceeds its length limit, or any id is already in the fact table.
    """
    loaded_days = warehouse.days(DIM_TIME)
    star = _read_existing_keys(warehouse, loaded_days)
    # This is the only shuffle of full event rows. It balances the geocoding load, sets the surrogate key order, and
    # clusters rows by day, so the four writes need no further shuffle.
    sorted_events = sort_with_ids(
        pending_events.select(*_RAW_COLUMNS_IN_STAR), plan.KEY_ORDER
    ).withColumn(DATE_COLUMN, day_of("time"))
    with staged(
        reverse_geocode(sorted_events, gazetteer).drop("place_id", "distance_deg")
    ) as events:
        violations = stage(_find_violations(events, star))
        events_and_violations = events.select(DATE_COLUMN).unionByName(
            violations.select(DATE_COLUMN, "rule"), allowMissingColumns=True
        )
        daily_stats = (
            events_and_violations.groupBy(DATE_COLUMN)
            .agg(F.count("*"), F.max("rule"))
            .collect()
        )
        row_counts = {
            day: count for day, count, violated_rule in daily_stats if not violated_rule
        }
        rejected_days = {
            day: violated_rule for day, _, violated_rule in daily_stats if violated_rule
        }
        if rejected_days:
            warehouse.table(STAR_REJECTIONS).write(violations)
        numbered_events = compact_sort_ids(
            events.filter(is_in_days(DATE_COLUMN, row_counts)),
            "number",
            runs=[DATE_COLUMN],
        )
        keyed_events = plan.offset_surrogate_keys(
            numbered_events,
            plan.get_max_keys(star, _get_latest_day_max_keys(warehouse, loaded_days)),
        )
        warehouse.commit(
            STAR_TABLES,
            {
                table: plan.project_star_table(keyed_events, table)
                for table in STAR_TABLES
            },
            clustered=True,
        )
    return _build_report(row_counts, rejected_days)


def _find_violations(events: DataFrame, star: Star) -> DataFrame:
    length_violations = events.select(
        DATE_COLUMN, "id", inline(Constraints(_GEOCODED_FIELDS).violations())
    )
    existing_id_violations = events.join(
        prefilter_by_keys(star[FACT].select("id"), events, "id"), "id"
    ).selectExpr(
        DATE_COLUMN,
        "id",
        "'id' AS column_name",
        "'known_id' AS rule",
        "id AS field_text",
    )
    return length_violations.unionByName(existing_id_violations)


def _read_existing_keys(warehouse: Warehouse, loaded_days: set[date]) -> Star:
    """Read the star schema partitions needed to cover all existing ids and surrogate keys.

    Dimension partitions for natively loaded days are skipped because their keys match the fact table's exactly.
    """
    imported_days = warehouse.imported_days(loaded_days)
    return Star.of(
        lambda table: warehouse.read(
            table,
            (loaded_days if table == FACT else imported_days) | {UNDATED_PARTITION},
        )
    )


def _get_latest_day_max_keys(
    warehouse: Warehouse, loaded_days: set[date]
) -> dict[str, int] | None:
    """Return the maximum surrogate keys of the latest loaded day. These are almost always the global maximums."""
    if not loaded_days or not warehouse.has_day(FACT, max(loaded_days)):
        return None
    return (
        warehouse.read(FACT, [max(loaded_days)])
        .agg(*(F.max(key).alias(key) for key in DIMENSIONS))
        .first()
        .asDict()
    )


def _build_report(
    row_counts: dict[date, int], rejected_days: dict[date, str]
) -> LoadReport:
    rows_written = {table.name: sum(row_counts.values()) for table in STAR_TABLES}
    return LoadReport(
        "star", rows_written, loaded=set(row_counts), rejected=rejected_days
    )


@dataclass(frozen=True)
class RegeocodingResult:
    """Location rows with ``id``, ``old_region``, ``old_country`` and the new ``region`` and ``country``."""

    updated: DataFrame
    held_back: DataFrame
    """Rows left unchanged because the new region or country exceeds its length limit."""


def regeocode_locations(
    warehouse: Warehouse, gazetteer: DataFrame
) -> RegeocodingResult:
    """Re-geocode the location dimension and rewrite the partitions that contain changed rows.

    Surrogate keys are preserved. The marts are not rebuilt.
    """
    location_table = warehouse.table(DIM_LOCATION)
    existing = location_table.read().withColumnsRenamed(
        {"region": "old_region", "country": "old_country"}
    )
    changes = stage(
        reverse_geocode(existing, gazetteer)
        .filter("region != old_region OR country != old_country")
        .select("id", "old_region", "old_country", "region", "country", DATE_COLUMN)
    )
    is_valid = Constraints(_GEOCODED_FIELDS).kept()
    valid_changes = changes.filter(is_valid)
    rejected_changes = changes.filter(~is_valid)
    new_names = valid_changes.selectExpr(
        "id", "region AS new_region", "country AS new_country"
    )
    rows_to_rewrite = location_table.read(
        location_table.partitions_of(valid_changes)
    ).join(new_names, "id", "left")
    location_table.write(
        rows_to_rewrite.withColumns(
            {name: coalesce(f"new_{name}", name) for name in ("region", "country")}
        )
    )
    if rejected_count := rejected_changes.count():
        _log.warning(
            "%d locations keep their names, because the new ones are too long",
            rejected_count,
        )
    return RegeocodingResult(
        valid_changes.drop(DATE_COLUMN), rejected_changes.drop(DATE_COLUMN)
    )


def deduplicate_magnitudes(star: Star, output_path: str) -> Star:
    """Write a deduplicated magnitude dimension and a fact table with remapped keys to a new location."""
    distinct_magnitudes = write_new_table(
        plan.distinct_magnitudes(star), f"{output_path}/{DIM_MAGNITUDE.name}"
    )
    fact = write_new_table(
        plan.remap_magnitude_keys(star, distinct_magnitudes),
        f"{output_path}/{FACT.name}",
    )
    return Star({**star.tables, DIM_MAGNITUDE: distinct_magnitudes, FACT: fact})


def export_wide(star: Star, output_path: str) -> PartitionedTable:
    """Export the star schema as a denormalized table partitioned by day. Re-exported days are overwritten."""
    events = (
        plan.denormalize_star(star)
        .drop(*DIMENSIONS)
        .withColumn(DATE_COLUMN, day_of("time"))
    )
    export_table = PartitionedTable(events.sparkSession, output_path, events.schema)
    export_table.write(events)
    return export_table
