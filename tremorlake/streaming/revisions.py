"""Streaming mart updates that, unlike the daily loads, apply every revision in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, explode, lit, struct
from pyspark.sql.types import StructType

from tremorlake.functions.times import day_of, collect_distinct_days
from tremorlake.operators.membership import prefilter_by_keys
from tremorlake.plans import marts
from tremorlake.plans.feed import filter_valid_rows
from tremorlake.plans.geocoding import build_geocoder
from tremorlake.schemas import DATE_COLUMN
from tremorlake.sources.scratch import stage
from tremorlake.sources.tables import PartitionedTable
from tremorlake.sources.warehouse import Warehouse
from tremorlake.streaming.sinks import run_available_now, make_merge_sink

# Ordering columns for deduplication: the row that sorts highest is the latest version of its id.
_VERSION_COLUMNS = ("updated", "time", "latitude", "longitude")


def process_revision_stream(
    warehouse: Warehouse, feed: DataFrame, gazetteer: DataFrame
) -> None:
    """Update the three marts from the ``feed`` stream, counting only the latest valid row for each id.

    Current versions are partitioned by event date. Each micro-batch recomputes only the days that gain or lose a
    version, so an event that moves to another day, region or country is removed from its previous counts.
    """
    location = f"{warehouse.location}/streams/revisions"
    geocode = build_geocoder(gazetteer)
    versions = filter_valid_rows(feed).select(
        "id", struct(*_VERSION_COLUMNS).alias("version")
    )
    schema = StructType(
        [
            *versions.schema,
            *StructType.fromDDL("region string, country string, counts boolean"),
        ]
    )
    versions_table = PartitionedTable(warehouse.spark, f"{location}/counted", schema)

    def merge_batch(batch_df: DataFrame) -> DataFrame:
        latest_versions = stage(
            batch_df.groupBy("id").agg(F.max("version").alias("version"))
        )
        stored_versions = prefilter_by_keys(
            versions_table.read().filter("counts"), latest_versions, "id"
        ).selectExpr("id", "version AS known")
        new_versions = latest_versions.join(stored_versions, "id", "left").filter(
            "known IS NULL OR version > known"
        )
        geocoded = geocode(new_versions.select("*", "version.*"))
        changes = stage(
            geocoded.withColumns({"counts": lit(True), DATE_COLUMN: day_of("time")})
        )
        affected_times = changes.select(
            explode(array_compact(array("time", "known.time"))).alias("time")
        )
        # Soft-delete superseded rows until their partition's next write, so a day with no events left is recomputed.
        existing = (
            versions_table.read(collect_distinct_days(affected_times, "time"))
            .filter("counts")
            .drop("counts")
        )
        flagged = existing.join(
            changes.selectExpr("id", "false AS counts"), "id", "left"
        ).fillna({"counts": True})
        return flagged.unionByName(changes.select(*flagged.columns))

    def refresh_marts(merged: DataFrame) -> None:
        affected_days = collect_distinct_days(merged, DATE_COLUMN)
        counts = marts.count_by_day(
            merged.filter("counts").select("*", "version.time"), "country", "region"
        )
        for table, mart_df in marts.build_all_marts(stage(counts)).items():
            warehouse.table(table).replace(mart_df, affected_days)

    run_available_now(
        versions,
        location,
        make_merge_sink(versions_table, merge_batch, then=refresh_marts),
    )
