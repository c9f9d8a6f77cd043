"""Seismic activity statistics per region over time. A region is keyed by country and region name."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    desc,
    first,
    floor,
    min_by,
    row_number,
    sqrt,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tremorlake.functions.times import MICROS_PER_SECOND, epoch_micros
from tremorlake.operators.ordering import with_neighbours
from tremorlake.operators.quantiles import Quantile, aggregate_with_quantiles
from tremorlake.plans.dashboards import count_by
from tremorlake.plans.marts import count_by_day
from tremorlake.plans.quality import PLAUSIBLE_RANGES
from tremorlake.plans.star import Star
from tremorlake.schemas import COUNT_COLUMN, DATE_COLUMN
from tremorlake.sources.scratch import stage

_REGION_KEYS = ["country", "region"]


def detect_rate_anomalies(
    star: Star, baseline_days: int = 28, min_events: int = 5, z_threshold: int = 3
) -> DataFrame:
    """Find days on which a region's count is more than ``z_threshold`` standard deviations above its rolling mean.

    The baseline is the preceding days, including those with no events. Days without a full baseline are skipped.
    """
    counts = stage(count_by_day(star.events("time_id", "location_id"), *_REGION_KEYS))
    baseline_window = (
        Window.partitionBy(*_REGION_KEYS)
        .orderBy(unix_date(DATE_COLUMN))
        .rangeBetween(-baseline_days, -1)
    )
    # Use exact integer arithmetic so a rounding error cannot flag a count that is exactly on the threshold.
    count = col(COUNT_COLUMN).cast("decimal(18, 0)")
    with_baseline = counts.withColumns(
        {
            "total": zeroifnull(F.sum(count).over(baseline_window)),
            "squares": zeroifnull(F.sum(count * count).over(baseline_window)),
        }
    )
    scaled_deviation = count * baseline_days - col("total")
    scaled_variance = col("squares") * baseline_days - col("total") * col("total")
    has_full_baseline = col(DATE_COLUMN) >= date_add(
        counts.agg(F.min(DATE_COLUMN)).scalar(), baseline_days
    )
    is_anomaly = (
        (count >= min_events)
        & (scaled_deviation > 0)
        & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
    )
    return with_baseline.filter(has_full_baseline & is_anomaly).select(
        *_REGION_KEYS,
        DATE_COLUMN,
        COUNT_COLUMN,
        (col("total").cast("double") / baseline_days).alias("baseline_mean"),
        (sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
    )


def find_longest_streaks(star: Star) -> DataFrame:
    """Return each region's longest streak of consecutive days with events. Ties are broken by earliest start."""
    # Gaps and islands: the date minus its row number is constant within a streak.
    streak_id = unix_date(DATE_COLUMN) - row_number().over(
        Window.partitionBy(*_REGION_KEYS).orderBy(DATE_COLUMN)
    )
    streak = struct(
        F.min(DATE_COLUMN).alias("first_day"),
        F.max(DATE_COLUMN).alias("last_day"),
        F.count("*").alias("streak_days"),
        F.sum(COUNT_COLUMN).alias("streak_events"),
    )
    longest_first = struct(-col("streak.streak_days"), "streak.first_day")
    return (
        count_by_day(star.events("time_id", "location_id"), *_REGION_KEYS)
        .withColumn("run", streak_id)
        .groupBy(*_REGION_KEYS, "run")
        .agg(streak.alias("streak"))
        .groupBy(*_REGION_KEYS)
        .agg(
            F.sum("streak.streak_days").alias("active_days"),
            F.count("*").alias("streaks"),
            min_by("streak", longest_first).alias("longest"),
        )
        .select(*_REGION_KEYS, "active_days", "streaks", "longest.*")
    )


def compute_interevent_times(star: Star) -> DataFrame:
    """Compute the mean, exact median and maximum time in seconds between consecutive events in each region."""
    events = stage(
        star.events("time_id", "location_id").select(
            *_REGION_KEYS, epoch_micros(col("time")).alias("t"), "id"
        )
    )
    gaps = with_neighbours(events, _REGION_KEYS, ["t", "id"], carry=["t"]).select(
        *_REGION_KEYS,
        "position",
        ((col("t") - col("previous.t")) / MICROS_PER_SECOND).alias("gap"),
    )
    summary = aggregate_with_quantiles(
        stage(gaps),
        _REGION_KEYS,
        {"median_gap_s": Quantile("gap", 0.5)},
        F.count("*").alias(COUNT_COLUMN),
        avg("gap").alias("mean_gap_s"),
        F.max("gap").alias("max_gap_s"),
    )
    return summary.select(
        *_REGION_KEYS, COUNT_COLUMN, "mean_gap_s", "median_gap_s", "max_gap_s"
    )


def estimate_b_values(star: Star, min_events: int = 20) -> DataFrame:
    """Estimate each region's magnitude of completeness (Mc) and maximum-likelihood b-value (Aki, 1965).

    Mc is the most frequent 0.1 magnitude bin. The b-value uses the events at or above it.
    """
    events = star.events("location_id", "magnitude_id").filter(
        col("mag").between(*PLAUSIBLE_RANGES["mag"])
    )
    counts = count_by(
        events, *_REGION_KEYS, floor(col("mag") * 10 + 0.5).alias("tenths")
    )
    modal_bin = first("tenths").over(
        Window.partitionBy(*_REGION_KEYS).orderBy(desc(COUNT_COLUMN), "tenths")
    )
    bins_above_mc = col("tenths") - col("commonest")
    complete_count = F.sum(when(bins_above_mc >= 0, col(COUNT_COLUMN)))
    mean_excess_mag = (
        F.sum(when(bins_above_mc >= 0, bins_above_mc * col(COUNT_COLUMN)))
        / complete_count
        / 10
    )
    return (
        counts.withColumn("commonest", modal_bin)
        .groupBy(*_REGION_KEYS)
        .agg(
            F.sum(COUNT_COLUMN).alias(COUNT_COLUMN),
            (F.min("commonest") / 10).alias("completeness_mag"),
            complete_count.alias("complete_count"),
            when(
                complete_count >= min_events,
                math.log10(math.e) / (mean_excess_mag + 0.05),
            ).alias("b_value"),
        )
    )
