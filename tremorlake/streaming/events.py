"""Streaming aggregations and alerts over raw events.

No watermarks are set because late events must still be counted. The state store holds at most one entry per window,
so it grows with the time range rather than the event count. All other state is kept in tables, and each micro-batch
reads and rewrites only the affected partitions. Every aggregation is partially computed before its shuffle.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, pmod, trunc, window
from pyspark.sql.types import DateType, StructField, StructType

from tremorlake.functions.geo import grid_cell, is_valid_position
from tremorlake.functions.times import day_of, epoch_micros, is_in_days, start_of_hour
from tremorlake.plans.geocoding import build_geocoder
from tremorlake.plans.seismicity import count_following_events
from tremorlake.schemas import COUNT_COLUMN, DATE_COLUMN
from tremorlake.sources.tables import PartitionedTable
from tremorlake.streaming.sinks import (
    append_new_rows,
    run_available_now,
    make_merge_sink,
    read_affected_partitions,
    make_upsert_sink,
)

_MONTH_PARTITION_FIELD = StructField("month", DateType())


def hourly_country_counts(
    events: DataFrame, gazetteer: DataFrame, location: str
) -> DataFrame:
    """Geocode new events, then update and return the event count and maximum magnitude per hour and country."""
    points = events.select(
        start_of_hour("time").alias("hour_start"), "latitude", "longitude", "mag"
    )
    schema = StructType.fromDDL(
        f"hour_start timestamp_ntz, country string, {COUNT_COLUMN} bigint, max_mag double"
    )
    counts_table = PartitionedTable(
        events.sparkSession,
        f"{location}/hourly_counts",
        schema,
        _MONTH_PARTITION_FIELD,
        summary=True,
    )
    geocode = build_geocoder(gazetteer)

    def merge_batch(batch_df: DataFrame) -> DataFrame:
        # Geocoding per micro-batch supports a gazetteer of any size, including one that requires a join.
        new_counts = geocode(batch_df).withColumns(
            {COUNT_COLUMN: lit(1), "max_mag": col("mag")}
        )
        combined = read_affected_partitions(counts_table, batch_df).union(
            new_counts.select(*counts_table.schema.names)
        )
        agg_exprs = [
            F.sum(COUNT_COLUMN).alias(COUNT_COLUMN),
            F.max("max_mag").alias("max_mag"),
        ]
        return combined.groupBy("hour_start", "country", "month").agg(*agg_exprs)

    run_available_now(
        points.select("*", _month("hour_start")),
        location,
        make_merge_sink(counts_table, merge_batch),
    )
    return counts_table.read().drop("month")


def burst_alerts(
    events: DataFrame,
    location: str,
    hours: int = 6,
    min_events: int = 10,
    factor: float = 3,
) -> DataFrame:
    """Return the sliding windows where a network's event count is at least ``factor`` times the preceding window's.

    An alert is retracted if late events invalidate it.
    """
    # A double-length window covers both the current and previous counts, which avoids a stream self-join.
    window_start = col("window.start") + lit(timedelta(hours=hours))
    window_counts = (
        events.select("net", "time", window("time", f"{2 * hours} hours", "1 hour"))
        .select(
            "net",
            "time",
            window_start.alias("window_start"),
            col("window.end").alias("window_end"),
        )
        .groupBy("net", "window_start", "window_end")
        .agg(
            count_if(col("time") >= col("window_start")).alias(COUNT_COLUMN),
            count_if(col("time") < col("window_start")).alias("previous_count"),
        )
    )
    # Counts only increase, so a window that reaches min_events stays in the table. The ratio is rechecked on read.
    candidates = window_counts.filter(col(COUNT_COLUMN) >= min_events).select(
        "*", _month("window_start")
    )
    table = PartitionedTable(
        events.sparkSession,
        f"{location}/busy_windows",
        candidates.schema,
        _MONTH_PARTITION_FIELD,
        summary=True,
    )
    run_available_now(
        candidates,
        location,
        make_upsert_sink(table, ["net", "window_start"]),
        mode="update",
    )
    return (
        table.read()
        .filter(col(COUNT_COLUMN) >= factor * col("previous_count"))
        .drop("month")
    )


def swarm_sessions(
    events: DataFrame,
    location: str,
    gap: timedelta = timedelta(hours=2),
    min_events: int = 5,
) -> DataFrame:
    """Return event sessions per one-degree grid cell, including open ones, split on inactivity longer than ``gap``.

    A time bucket of length ``gap`` cannot contain a session boundary, so one stored row summarizes each cell's bucket.
    Each micro-batch is merged into the buckets for its dates. Adjacent buckets are combined into sessions on read, so a
    late event can merge two sessions.
    """
    cell_columns = ["lat_cell", "lon_cell"]
    gap_micros = gap // timedelta(microseconds=1)
    agg_exprs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum(COUNT_COLUMN).alias(COUNT_COLUMN),
        F.max("max_mag").alias("max_mag"),
    ]
    gridded_events = events.filter(is_valid_position()).withColumns(
        {**grid_cell(1), DATE_COLUMN: day_of("time")}
    )
    summary_exprs = [
        "time AS first_time",
        "time AS last_time",
        f"1L AS {COUNT_COLUMN}",
        "mag AS max_mag",
    ]
    event_summaries = gridded_events.selectExpr(
        *cell_columns, *summary_exprs, DATE_COLUMN
    )
    buckets_table = PartitionedTable(
        events.sparkSession, f"{location}/slots", event_summaries.schema, summary=True
    )

    def merge_batch(batch_df: DataFrame) -> DataFrame:
        micros = epoch_micros(col("first_time"))
        bucket = (micros - pmod(micros, gap_micros)).alias("slot")
        return (
            read_affected_partitions(buckets_table, batch_df)
            .unionByName(batch_df)
            .groupBy(*cell_columns, DATE_COLUMN, bucket)
            .agg(*agg_exprs)
        )

    run_available_now(
        event_summaries, location, make_merge_sink(buckets_table, merge_batch)
    )
    cell_window = Window.partitionBy(*cell_columns).orderBy("first_time")
    inactivity_micros = epoch_micros(col("first_time")) - lag(
        epoch_micros(col("last_time"))
    ).over(cell_window)
    with_boundaries = buckets_table.read().withColumn(
        "breaks", inactivity_micros > gap_micros
    )
    sessionized = with_boundaries.withColumn(
        "run", count_if("breaks").over(cell_window)
    )
    return (
        sessionized.groupBy(*cell_columns, "run")
        .agg(*agg_exprs)
        .filter(col(COUNT_COLUMN) >= min_events)
        .drop("run")
    )


def aftershock_counts(
    events: DataFrame,
    location: str,
    min_mag: float = 6,
    hours: float = 24,
    radius_km: float = 50,
) -> DataFrame:
    """Return each mainshock with the count and maximum magnitude of its aftershocks.

    An aftershock may arrive long before its mainshock, so all events are stored, partitioned by day. Each micro-batch
    recomputes only the days whose mainshocks could have an aftershock window that includes one of its events.
    """
    points = events.filter(is_valid_position()).select(
        "id", "time", "latitude", "longitude", "mag"
    )
    schema = StructType.fromDDL(
        "id string, time timestamp_ntz, mag double, followers bigint, max_follower_mag double"
    )
    events_table = PartitionedTable(
        events.sparkSession, f"{location}/events", points.schema
    )
    counts_table = PartitionedTable(
        events.sparkSession, f"{location}/followers", schema
    )

    def expand_days(days: set[date], direction: int) -> set[date]:
        ordinals = {
            day.toordinal() + direction * offset
            for day in days
            for offset in range(math.ceil(hours / 24) + 1)
        }
        return {
            date.fromordinal(ordinal)
            for ordinal in ordinals
            if 1 <= ordinal <= date.max.toordinal()
        }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_days = expand_days(append_new_rows(events_table, batch_df, "id"), -1)
        candidates = events_table.read(expand_days(affected_days, +1))
        mainshocks = candidates.filter(
            is_in_days(DATE_COLUMN, affected_days) & (col("mag") >= min_mag)
        )
        counts_table.write(
            count_following_events(mainshocks, candidates, hours, radius_km).withColumn(
                DATE_COLUMN, day_of("time")
            )
        )

    run_available_now(
        points.withColumn(DATE_COLUMN, day_of("time")), location, process_batch
    )
    return counts_table.read().drop(DATE_COLUMN)


def _month(time_column: str) -> Column:
    return trunc(day_of(time_column), "month").alias("month")
