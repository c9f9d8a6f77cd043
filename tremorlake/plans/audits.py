"""Warehouse audit reports: load status, pending work and reconciliation between layers."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
    when,
)

from tremorlake.functions.text import parse_time
from tremorlake.functions.times import day_of, collect_distinct_days, is_in_days
from tremorlake.plans.admission import validate_new_days, find_id_conflicts
from tremorlake.plans.feed import (
    validate_feed,
    get_latest_fetches,
    drop_out_of_window_rows,
)
from tremorlake.plans.star import Star
from tremorlake.schemas import (
    DATE_COLUMN,
    DIM_TIME,
    DIMENSIONS,
    FACT,
    FEED,
    FETCH_KEYS,
    RAW,
)
from tremorlake.sources.scratch import stage


def build_backfill_plan(
    feed: DataFrame, landing_files: DataFrame, raw: DataFrame, star: Star, start: date
) -> DataFrame:
    """List each day from ``start`` to the latest known day, with the layers that contain it and the next stage to run."""
    days_by_layer = {
        "in_feed": feed.select("request_day"),
        "in_landing": landing_files.select("request_day"),
        "in_raw": raw.select(day_of("time")),
        "in_star": star[DIM_TIME].select(day_of("time")),
    }
    tagged_days = [
        days.toDF("date_from").withColumn("holder", lit(layer))
        for layer, days in days_by_layer.items()
    ]
    available_days = (
        reduce(DataFrame.union, tagged_days)
        .distinct()
        .filter(col("date_from") >= start)
    )
    calendar = available_days.agg(
        explode(sequence(lit(start), F.max("date_from"))).alias("date_from")
    )
    flags = [
        bool_or(col("holder").eqNullSafe(layer)).alias(layer) for layer in days_by_layer
    ]
    next_step = (
        when(col("in_star"), "build_marts")
        .when(col("in_raw"), "build_star")
        .when(col("in_landing"), "load_raw")
        .otherwise("land")
    )
    days = (
        calendar.unionByName(available_days, allowMissingColumns=True)
        .groupBy("date_from")
        .agg(*flags)
    )
    return days.select(
        "date_from",
        date_add("date_from", 1).alias("date_to"),
        *days_by_layer,
        next_step.alias("next_step"),
    )


def count_rows_by_day(feed: DataFrame, raw: DataFrame, star: Star) -> DataFrame:
    """Return row counts per table and day.

    Facts are dated by their event time. A location or magnitude row counts once for each day whose facts reference it.
    """
    facts = stage(
        star.events("time_id").select(
            day_of("time").alias(DATE_COLUMN), "location_id", "magnitude_id"
        )
    )
    days_by_table = {
        FEED: feed.select("request_day"),
        RAW: raw.select(day_of("time")),
        DIM_TIME: star[DIM_TIME].select(day_of("time")),
        FACT: facts.select(DATE_COLUMN),
    }
    for key in ("location_id", "magnitude_id"):
        referenced_keys = (
            facts.select(DATE_COLUMN, key)
            .distinct()
            .join(star.dimension(key), key, "left_semi")
        )
        days_by_table[DIMENSIONS[key]] = referenced_keys.select(DATE_COLUMN)
    counts = [
        df.toDF(DATE_COLUMN)
        .groupBy(lit(table.name).alias("table_name"), DATE_COLUMN)
        .agg(count("*").alias("row_count"))
        for table, df in days_by_table.items()
    ]
    return reduce(DataFrame.union, counts)


def find_duplicate_ids(feed: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the ids in each day's latest fetch that would violate the raw table's primary key."""
    return find_id_conflicts(_get_latest_rows_with_id(feed), raw).select(
        "request_day", "id", "copies", "other_days", "loaded_day"
    )


def fetch_outcomes(feed: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the outcome of each fetch in a dry run of loading the feed into ``raw``."""
    validated_feed = stage(
        validate_feed(feed).select(*FETCH_KEYS, "id", "stray", "violations")
    )
    return validate_new_days(
        validated_feed, raw, collect_distinct_days(raw, "time")
    ).outcomes


def detect_loaded_day_drift(feed: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the events that differ between a loaded day and its latest fetch: late, withdrawn, revised or stale."""
    stored = raw.select(
        day_of("time").alias("request_day"),
        "id",
        col("updated").alias("stored_updated"),
    )
    common_days = collect_distinct_days(stored, "request_day") & collect_distinct_days(
        feed, "request_day"
    )
    is_common_day = is_in_days("request_day", common_days)
    fetched = _get_latest_rows_with_id(feed.filter(is_common_day)).select(
        "request_day",
        "id",
        parse_time(col("updated")).alias("feed_updated"),
        lit(True).alias("fetched"),
    )
    drift = (
        when(col("stored_updated").isNull(), "late")
        .when(col("fetched").isNull(), "withdrawn")
        .when(col("feed_updated") > col("stored_updated"), "revised")
        .when(col("feed_updated") < col("stored_updated"), "stale")
    )
    return (
        stored.filter(is_common_day)
        .unionByName(fetched, allowMissingColumns=True)
        .groupBy("request_day", "id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("stored_updated", "feed_updated", "fetched")
            )
        )
        .select(
            "request_day", "id", drift.alias("drift"), "stored_updated", "feed_updated"
        )
        .filter(col("drift").isNotNull())
    )


def check_star_integrity(star: Star) -> DataFrame:
    """Return dimension keys that are ``missing``, ``unused`` or ``shared`` by several facts. A valid star has none."""
    violation = (
        when(col("stored").isNull(), "missing")
        .when(col("facts") == 0, "unused")
        .when(col("facts") > 1, "shared")
    )
    checks = [
        star[FACT]
        .select(key, "id")
        .unionByName(
            star.dimension(key).select(key, lit(True).alias("stored")),
            allowMissingColumns=True,
        )
        .groupBy(col(key).alias("key_value"))
        .agg(
            F.max("stored").alias("stored"),
            count("id").alias("facts"),
            F.min("id").alias("first_fact_id"),
        )
        .select(
            lit(table.name).alias("dimension"),
            "key_value",
            violation.alias("problem"),
            "facts",
            "first_fact_id",
        )
        for key, table in DIMENSIONS.items()
    ]
    return reduce(DataFrame.union, checks).filter(col("problem").isNotNull())


def _get_latest_rows_with_id(feed: DataFrame) -> DataFrame:
    """Return the in-window rows with a non-empty id from each day's latest fetch, including invalid rows."""
    return drop_out_of_window_rows(get_latest_fetches(feed)).filter(col("id") != "")
