"""Validation of fetches before they are loaded into the raw table. Each fetch is accepted or rejected as a whole."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    struct,
    when,
)

from tremorlake.functions.times import day_of, is_in_days
from tremorlake.operators.first_come import resolve_claims_in_order
from tremorlake.operators.membership import prefilter_by_keys
from tremorlake.plans.feed import explode_violations
from tremorlake.schemas import FETCH_KEYS
from tremorlake.sources.scratch import stage

REJECTION_REASONS = ("invalid", "repeated_id", "known_id")
"""The outcomes of fetches that fail validation. The other outcomes are ``loaded``, ``skipped`` and ``empty``."""

_FETCH_KEYS = list(FETCH_KEYS)


@dataclass(frozen=True)
class FetchValidation:
    """The validation result for a set of fetches. It no longer depends on the raw table, which is safe to modify."""

    admitted: DataFrame
    """The fetches to write: at most one per day."""
    outcomes: DataFrame
    """Every fetch with its ``fetched_rows``, its ``kept_rows`` (excluding out-of-window rows) and its ``outcome``."""
    violations: DataFrame
    """The ``id``, ``column_name``, ``rule`` and ``field_text`` of every violation in the rejected fetches."""


def validate_new_days(
    validated_feed: DataFrame,
    raw: DataFrame,
    loaded_days: Collection[date],
    file_violations: DataFrame | None = None,
    order_by: Sequence[str] = FETCH_KEYS,
) -> FetchValidation:
    """Validate fetches as if they were loaded into ``raw`` sequentially, sorted by ``order_by``.

    The first valid fetch of each day is admitted. Only ids shared across days make one day depend on another, so those
    are resolved in order and everything else is validated in bulk. ``validated_feed`` is read several times.
    """
    is_day_loaded = is_in_days("request_day", loaded_days)
    candidate_rows = validated_feed.filter(~col("stray") & ~is_day_loaded)
    id_counts = (
        candidate_rows.filter(col("id").isNotNull()).groupBy("id", *FETCH_KEYS).count()
    )
    id_window = Window.partitionBy("id")
    spans_multiple_days = F.min("request_day").over(id_window) < F.max(
        "request_day"
    ).over(id_window)
    checks = [
        explode_violations(candidate_rows),
        _build_id_violations(id_counts.filter("count > 1"), "repeated_id"),
        _build_id_violations(
            id_counts.join(
                prefilter_by_keys(raw.select("id"), candidate_rows, "id"), "id"
            ),
            "known_id",
        ),
        _build_id_violations(
            id_counts.withColumn("shared", spans_multiple_days).filter("shared"),
            "shared_id",
        ),
    ]
    check_results = stage(
        _union_all(checks if file_violations is None else [*checks, file_violations])
    )
    violations = check_results.filter("rule != 'shared_id'")
    shared_ids = check_results.filter("rule = 'shared_id'")
    fetches = stage(_precheck_fetches(validated_feed, violations))

    eligible = fetches.filter(~is_day_loaded & col("obstacle").isNull()).select(
        *FETCH_KEYS
    )
    claims = [
        eligible.select(
            *FETCH_KEYS,
            concat(lit("day "), col("request_day").cast("string")).alias("claim"),
        ),
        shared_ids.join(eligible, _FETCH_KEYS).select(
            *FETCH_KEYS, concat(lit("id "), "id").alias("claim")
        ),
    ]
    admitted = resolve_claims_in_order(_union_all(claims), order_by)

    outcome = (
        when(is_day_loaded | (col("admitted_at") < col("fetched_at")), "skipped")
        .when(col("admitted_at") == col("fetched_at"), "loaded")
        .otherwise(coalesce("obstacle", lit("known_id")))
    )
    outcomes = fetches.join(
        admitted.withColumnRenamed("fetched_at", "admitted_at"), "request_day", "left"
    ).select(
        "request_day",
        "fetched_at",
        "fetched_rows",
        "kept_rows",
        outcome.alias("outcome"),
    )
    admitted_ids = shared_ids.join(admitted, _FETCH_KEYS).select(
        "id", struct(*order_by).alias("taken_by")
    )
    conflicts = _build_id_violations(
        shared_ids.join(admitted_ids, "id").filter(col("taken_by") < struct(*order_by)),
        "known_id",
    )
    rejected = outcomes.filter(col("outcome").isin(*REJECTION_REASONS))
    return FetchValidation(
        admitted,
        outcomes,
        _union_all([violations, conflicts]).join(rejected, _FETCH_KEYS, "left_semi"),
    )


def validate_replacements(validated_feed: DataFrame, raw: DataFrame) -> FetchValidation:
    """Validate fetches, one per day, that will overwrite their day in ``raw``.

    An id may already exist on the same day. It must not be duplicated among the fetches or stored on another day.
    """
    candidate_rows = validated_feed.filter(~col("stray"))
    conflicts = find_id_conflicts(candidate_rows.filter(col("id").isNotNull()), raw)
    checks = [
        explode_violations(candidate_rows),
        _build_id_violations(
            conflicts.filter("copies > 1 OR other_days > 0"), "repeated_id"
        ),
        _build_id_violations(conflicts.filter("loaded_day != request_day"), "known_id"),
    ]
    violations = stage(_union_all(checks))
    fetches = stage(_precheck_fetches(validated_feed, violations))
    outcomes = fetches.withColumn("outcome", coalesce("obstacle", lit("loaded"))).drop(
        "obstacle"
    )
    return FetchValidation(
        fetches.filter(col("obstacle").isNull()).select(*FETCH_KEYS),
        outcomes,
        violations,
    )


def find_id_conflicts(feed: DataFrame, raw: DataFrame) -> DataFrame:
    """Return ids that are duplicated within a day or across days, or already in ``raw``. Expects one fetch per day."""
    id_counts = feed.groupBy("request_day", "fetched_at", "id").agg(
        count("*").alias("copies")
    )
    return (
        id_counts.withColumn(
            "other_days", count("*").over(Window.partitionBy("id")) - 1
        )
        .join(
            prefilter_by_keys(raw, feed, "id").select(
                "id", day_of("time").alias("loaded_day")
            ),
            "id",
            "left",
        )
        .filter("copies > 1 OR other_days > 0 OR loaded_day IS NOT NULL")
    )


def _precheck_fetches(validated_feed: DataFrame, violations: DataFrame) -> DataFrame:
    """Return each fetch's row counts and first failed check (``obstacle``), regardless of other fetches' outcomes."""
    rule = col("rule")
    failure_reason = (
        when(bool_or(~rule.isin("repeated_id", "known_id")), "invalid")
        .when(count_if(~col("stray")) == 0, "empty")
        .when(bool_or(rule == "repeated_id"), "repeated_id")
        .when(bool_or(rule == "known_id"), "known_id")
    )
    return (
        validated_feed.select(*FETCH_KEYS, "stray")
        .unionByName(violations.select(*FETCH_KEYS, "rule"), allowMissingColumns=True)
        .groupBy("request_day", "fetched_at")
        .agg(
            count("stray").alias("fetched_rows"),
            count_if(~col("stray")).alias("kept_rows"),
            failure_reason.alias("obstacle"),
        )
    )


def _build_id_violations(df: DataFrame, rule: str) -> DataFrame:
    details = {"column_name": lit("id"), "rule": lit(rule), "field_text": col("id")}
    return df.select(*FETCH_KEYS, "id").withColumns(details)


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    first, *rest = dfs
    return first.unionByName(_union_all(rest)) if rest else first
