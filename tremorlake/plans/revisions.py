"""Track event versions across repeated fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    datediff,
    desc_nulls_last,
    expr,
    lag,
    lead,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tremorlake.functions.text import parse_time
from tremorlake.functions.times import day_of
from tremorlake.operators.lookup import Lookup
from tremorlake.operators.ordering import with_neighbours
from tremorlake.plans.feed import filter_valid_rows, drop_out_of_window_rows
from tremorlake.schemas import FETCH_KEYS, RAW
from tremorlake.sources.scratch import stage


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Deduplicate valid rows by id, keeping the latest ``updated``.

    Ties are broken by the greatest attribute values, so the result does not depend on row order.
    """
    latest_first = Window.partitionBy("id").orderBy(
        *(desc_nulls_last(name) for name in ("updated", *RAW.attributes))
    )
    # Spark also applies the row number limit before the shuffle, so each task shuffles only one row per id.
    ranked = (
        filter_valid_rows(feed)
        .select(*RAW.columns)
        .withColumn("rank", row_number().over(latest_first))
    )
    return ranked.filter("rank = 1").drop("rank")


def build_revision_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per id and ``updated``, valid from then until the next version.

    Conflicting rows for a version are resolved by greatest magnitude, then time, then status.
    """
    versions = (
        filter_valid_rows(feed)
        .groupBy("id", col("updated").alias("valid_from"))
        .agg(
            F.min("fetched_at").alias("first_fetched_at"),
            F.max(struct("mag", "time", "status")).alias("content"),
        )
        .select("id", "valid_from", "first_fetched_at", "content.*")
    )
    return with_neighbours(
        stage(versions), ["id"], ["valid_from"], carry=["valid_from", "mag"]
    ).select(
        "id",
        col("position").cast("int").alias("version"),
        "valid_from",
        col("next.valid_from").alias("valid_to"),
        "first_fetched_at",
        "time",
        "mag",
        "status",
        (col("mag") - col("previous.mag")).alias("mag_change"),
    )


def diff_consecutive_fetches(feed: DataFrame) -> DataFrame:
    """Count the ids added, withdrawn and revised in each refetch of a day, compared with the previous fetch.

    Viewed by ``age_days``, this shows how long a day's data takes to stabilise, and so how far back to restate.
    """
    fetch_window = Window.partitionBy("request_day").orderBy("fetched_at")
    adjacent_times = {
        "previous_at": lag("fetched_at").over(fetch_window),
        "next_at": lead("fetched_at").over(fetch_window),
    }
    fetches = stage(feed.select(*FETCH_KEYS).distinct().withColumns(adjacent_times))
    rows = (
        drop_out_of_window_rows(feed)
        .filter(col("id") != "")
        .select(*FETCH_KEYS, "id", "updated")
    )
    is_new = col("is_new")
    updated = col("updated")
    change_types = {
        "added": bool_and(is_new),
        "withdrawn": bool_and(~is_new),
        "revised": F.max(when(is_new, updated)) > F.max(when(~is_new, updated)),
    }
    # A row is on the new side of its own fetch's diff (except in a day's first fetch) and the old side of the next.
    diff_sides = "stack(2, nvl2(previous_at, fetched_at, NULL), true, next_at, false) AS (fetched_at, is_new)"
    changes = (
        Lookup(fetches, FETCH_KEYS)
        .join(rows)
        .select(
            "request_day", "id", parse_time(updated).alias("updated"), expr(diff_sides)
        )
        .dropna(subset="fetched_at")
        .groupBy(*FETCH_KEYS, "id")
        .agg(*(condition.alias(name) for name, condition in change_types.items()))
        .groupBy(*FETCH_KEYS)
        .agg(
            count_if(~col("withdrawn")).alias("events"),
            *(count_if(name).alias(name) for name in change_types),
        )
    )
    refetches = fetches.dropna(subset="previous_at").join(
        changes, list(FETCH_KEYS), "left"
    )
    return refetches.select(
        "request_day",
        "fetched_at",
        datediff(day_of("fetched_at"), "request_day").alias("age_days"),
        *(zeroifnull(name).alias(name) for name in ("events", *change_types)),
    )
