"""Tables maintained incrementally from the feed stream.

Late rows must never be dropped, so per-id state cannot expire. To avoid an unbounded state store, state is kept in the
tables themselves, and each micro-batch rewrites only the affected date partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tremorlake.functions.text import parse_time
from tremorlake.functions.times import format_date, day_of
from tremorlake.operators.membership import prefilter_by_keys
from tremorlake.plans.feed import filter_valid_rows
from tremorlake.schemas import ALL_COUNT, COUNT_COLUMN, DATE_COLUMN
from tremorlake.sources.tables import PartitionedTable
from tremorlake.streaming.sinks import (
    append_new_rows,
    run_available_now,
    make_merge_sink,
)


def daily_counts(feed: DataFrame, location: str) -> DataFrame:
    """Update and return the exact count of distinct ids per day."""
    daily_ids = (
        feed.filter(col("id") != "")
        .select("id", day_of(parse_time(col("time"))).alias(DATE_COLUMN))
        .dropna()
    )
    seen_ids_table = PartitionedTable(
        feed.sparkSession, f"{location}/seen_ids", daily_ids.schema
    )
    counts_table = PartitionedTable(
        feed.sparkSession, f"{location}/daily_counts", ALL_COUNT.schema, summary=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_days = append_new_rows(seen_ids_table, batch_df.distinct(), "id")
        updated_counts = (
            seen_ids_table.read(affected_days)
            .groupBy(DATE_COLUMN)
            .agg(count("*").alias(COUNT_COLUMN))
        )
        counts_table.write(updated_counts.withColumn("date", format_date(DATE_COLUMN)))

    run_available_now(daily_ids, location, process_batch)
    return counts_table.read().drop(DATE_COLUMN)


def latest_versions(feed: DataFrame, location: str) -> DataFrame:
    """Update and return the latest valid version and ``deliveries`` count for each id.

    Each id stays in the partition for the day it was first fetched. Revisions apply to recent events, so
    a micro-batch rewrites few partitions.
    """
    version_columns = ["updated", "mag", "time", "status"]
    deliveries = filter_valid_rows(feed).select(
        "id",
        *version_columns,
        lit(1).cast("long").alias("deliveries"),
        col("fetched_at").alias("first_fetched_at"),
    )
    versions_table = PartitionedTable(
        feed.sparkSession, f"{location}/latest_versions", deliveries.schema
    )

    def merge_batch(batch_df: DataFrame) -> DataFrame:
        affected_days = set()
        if versions_table.partitions():
            existing = prefilter_by_keys(versions_table.read(), batch_df, "id")
            matched_days = existing.join(
                batch_df.select("id").distinct(), "id", "left_semi"
            ).select(DATE_COLUMN)
            affected_days = versions_table.partitions_of(
                matched_days.union(batch_df.select(day_of("first_fetched_at")))
            )
        merged = (
            versions_table.read(affected_days)
            .unionByName(batch_df, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                F.max(struct(*version_columns)).alias("newest"),
                F.sum("deliveries").alias("deliveries"),
                F.min("first_fetched_at").alias("first_fetched_at"),
                coalesce(F.min(DATE_COLUMN), day_of(F.min("first_fetched_at"))).alias(
                    DATE_COLUMN
                ),
            )
        )
        return merged.select("*", "newest.*")

    run_available_now(
        deliveries, location, make_merge_sink(versions_table, merge_batch)
    )
    return versions_table.read().select(
        "id", "updated", "time", "mag", "status", "deliveries", "first_fetched_at"
    )
