"""Load the raw layer with row-level validation, quarantining bad rows instead of rejecting the entire day."""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from tremorlake.operators.lookup import join_lookup
from tremorlake.plans.feed import validate_feed, get_latest_fetches
from tremorlake.schemas import DATE_COLUMN, QUARANTINE, RAW
from tremorlake.sources.frames import create_local_df
from tremorlake.sources.scratch import staged
from tremorlake.sources.warehouse import Warehouse


def load_with_quarantine(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Load each day's latest fetch, even for days already loaded, and return row counts by day and outcome.

    Each row gets the first matching outcome: ``stray`` (out of window), ``invalid``, ``known`` (id already stored),
    ``loaded`` or ``repeated`` (duplicate id). Rows are deduplicated by id, preferring the earliest day and then the
    latest ``updated``. Invalid and duplicate rows are quarantined with their original values and the reason.
    """
    raw_table = warehouse.table(RAW)
    quarantine_table = warehouse.table(QUARANTINE)
    latest_rows = validate_feed(
        get_latest_fetches(feed), keep_text=True
    ).withColumnRenamed("request_day", DATE_COLUMN)
    # row_id distinguishes exact duplicates. Staging materializes it so it stays stable across actions.
    with staged(
        latest_rows.withColumn("row_id", monotonically_increasing_id())
    ) as validated:
        classified = _with_outcome(validated, raw_table.read())
        fetched_counts = _count_by_day_and_outcome(classified)
        days = sorted({day for day, _ in fetched_counts})
        existing_counts = _count_by_day_and_outcome(
            raw_table.read(days).withColumn("outcome", lit("loaded"))
        )
        quarantine_table.replace(_build_quarantine_rows(classified), days)
        raw_table.append(classified.filter("outcome = 'loaded'"))

    # Read counts back from the target tables to report what was actually written.
    loaded_counts = (
        _count_by_day_and_outcome(
            raw_table.read(days).withColumn("outcome", lit("loaded"))
        )
        - existing_counts
    )
    quarantined_counts = _count_by_day_and_outcome(quarantine_table.read(days))
    counters_by_outcome = {
        "stray": fetched_counts,
        "invalid": quarantined_counts,
        "known": fetched_counts,
        "repeated": quarantined_counts,
        "loaded": loaded_counts,
    }
    columns_ddl = ", ".join(
        f"{outcome}_rows bigint" for outcome in ("fetched", *counters_by_outcome)
    )
    summary_rows = [
        (
            day,
            sum(fetched_counts[day, outcome] for outcome in counters_by_outcome),
            *(
                counter[day, outcome]
                for outcome, counter in counters_by_outcome.items()
            ),
        )
        for day in days
    ]
    return create_local_df(
        warehouse.spark,
        StructType.fromDDL(f"request_day date, {columns_ddl}"),
        summary_rows,
    )


def _with_outcome(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Add the ``outcome`` column. Only existing or duplicate ids are joined back to the input rows."""
    is_valid = ~col("stray") & col("violations").isNull()
    preferred_row_id = F.max(
        struct((-unix_date(DATE_COLUMN)).alias("earliness"), "updated", "row_id")
    )["row_id"]
    id_stats = (
        validated.filter(is_valid)
        .groupBy("id")
        .agg(preferred_row_id.alias("winner"), F.count("*").alias("copies"))
    )
    existing_ids = existing.select("id", lit(True).alias("known"))
    conflicting_ids = (
        id_stats.join(existing_ids, "id", "left")
        .filter("known OR copies > 1")
        .drop("copies")
    )
    return join_lookup(validated, conflicting_ids, ["id"], "left").withColumn(
        "outcome",
        when(col("stray"), "stray")
        .when(~is_valid, "invalid")
        .when(col("known"), "known")
        .when(col("winner") != col("row_id"), "repeated")
        .otherwise("loaded"),
    )


def _build_quarantine_rows(classified: DataFrame) -> DataFrame:
    violation_messages = transform(
        "violations",
        lambda violation: concat_ws(" ", violation["column_name"], violation["rule"]),
    )
    reason = coalesce(array_join(violation_messages, ", "), lit("id repeated")).alias(
        "reason"
    )
    rejected_rows = classified.filter("outcome IN ('invalid', 'repeated')")
    return rejected_rows.select(
        DATE_COLUMN, "fetched_at", "row_id", "text.*", "outcome", reason
    )


def _count_by_day_and_outcome(df: DataFrame) -> Counter[tuple[date, str]]:
    return Counter(
        {
            (day, outcome): count
            for day, outcome, count in df.groupBy(DATE_COLUMN, "outcome")
            .count()
            .collect()
        }
    )
