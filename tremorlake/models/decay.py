"""Estimate the Omori-Utsu exponent of aftershock decay following strong events."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    explode,
    expm1,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    when,
)

from tremorlake.functions.geo import SPHERE_AXES, km_to_chord
from tremorlake.functions.times import MICROS_PER_DAY
from tremorlake.operators.lookup import join_lookup
from tremorlake.operators.proximity import Blocks, Reach, partner_totals
from tremorlake.plans.seismicity import (
    ORIGIN_COLUMNS,
    compact_layout,
    select_located_events,
)
from tremorlake.sources.scratch import stage

_OFFSET_DAYS = 0.05
_WINDOW_DAYS = 7
_LEAST_P, _GREATEST_P = 0.2, 3.0

# This many bins and Taylor terms keep the error in each aftershock's log delay below 1e-8.
_NUM_BINS = 32
_POWERS = range(1, 7)
_BISECTION_STEPS = 52


def fit_decay(
    events: DataFrame,
    min_mag: float = 6,
    min_aftershocks: int = 20,
    radius_km: float = 50,
) -> DataFrame:
    """Fit ``decay_p`` by maximum likelihood for each mainshock with enough aftershocks (``followers``) within a week.

    Delays t, in days, are modelled by a density proportional to (t + 0.05)^-p. The likelihood depends on them only
    through the sum of log(t + 0.05). Computing that pairwise would be quadratic in a swarm, so the week is split into
    intervals on which a low-degree polynomial approximates the logarithm. This needs only power sums of the time of
    day, which can be pre-aggregated per block of aftershocks.
    """
    reach = Reach(SPHERE_AXES, km_to_chord(radius_km), between=("t",))
    powers = {f"power_{k}": _scale_time_of_day(col("t")) ** k for k in _POWERS}
    blocks = Blocks(
        select_located_events(events).withColumns(powers),
        reach,
        compact_layout(reach, MICROS_PER_DAY // 8),
    )
    mainshocks = select_located_events(events.filter(col("mag") >= min_mag))
    # Mainshocks with the same position and time have the same aftershocks, so deduplicate them before fitting.
    intervals = stage(
        _build_time_intervals(mainshocks.select(*ORIGIN_COLUMNS).distinct())
    )
    fits = (
        partner_totals(blocks, intervals, intervals.columns, sums=list(powers))
        .groupBy(*ORIGIN_COLUMNS)
        .agg(
            F.sum("partners").alias("followers"),
            (F.sum(_approx_log_sum()) / F.sum("partners")).alias("mean_log"),
        )
        .filter(col("followers") >= min_aftershocks)
        .withColumn("decay_p", _estimate_decay_exponent(col("mean_log")))
    )
    return join_lookup(mainshocks, fits, ORIGIN_COLUMNS).select(
        "id", "followers", "decay_p"
    )


def _scale_time_of_day(micros: Column) -> Column:
    """Scale the time of day to the range [-1, 1), starting at midnight."""
    return pmod(micros, lit(MICROS_PER_DAY)) / (MICROS_PER_DAY / 2) - 1


def _build_time_intervals(mainshocks: DataFrame) -> DataFrame:
    """Split the week after each event into geometrically growing intervals that never cross midnight."""
    growth = (1 + _WINDOW_DAYS / _OFFSET_DAYS) ** (1 / _NUM_BINS)
    delays = [
        round(_OFFSET_DAYS * (growth**step - 1) * MICROS_PER_DAY)
        for step in range(_NUM_BINS)
    ]
    delays.append(_WINDOW_DAYS * MICROS_PER_DAY)
    bounds = arrays_zip(lit(delays[:-1]).alias("after"), lit(delays[1:]).alias("until"))
    start = col("t") + col("after") + 1
    end = col("t") + col("until")
    midnights = sequence(
        start - pmod(start, lit(MICROS_PER_DAY)), end, lit(MICROS_PER_DAY)
    )
    return (
        mainshocks.select("*", inline(bounds))
        .withColumn("midnight", explode(midnights))
        .withColumns(
            {
                "t_from": greatest(start, "midnight"),
                "t_to": least(end, col("midnight") + MICROS_PER_DAY - 1),
            }
        )
        .drop("after", "until", "midnight")
    )


def _approx_log_sum() -> Column:
    """Approximate an interval's sum of log delays with a Taylor series around its midpoint."""
    midpoint = expr("(t_from + t_to) DIV 2")
    delay = (midpoint - col("t")) / MICROS_PER_DAY + _OFFSET_DAYS
    shift = -_scale_time_of_day(midpoint)
    power_sums = [col("partners"), *(col(f"power_{k}") for k in _POWERS)]
    total = power_sums[0] * log(delay)
    for k in _POWERS:
        centered_sum = sum(
            math.comb(k, j) * power_sums[j] * shift ** (k - j) for j in range(k + 1)
        )
        total -= centered_sum * (-0.5 / delay) ** k / k
    return total


def _estimate_decay_exponent(mean_log: Column) -> Column:
    """Bisect for the p whose expected log delay equals ``mean_log``; the expectation decreases as p increases."""
    log_span = math.log(1 + _WINDOW_DAYS / _OFFSET_DAYS)

    def expected_log(p: Column) -> Column:
        exponent = (1 - p) * log_span
        fraction = when(F.abs(exponent) < 1e-3, 0.5 + exponent / 12).otherwise(
            -1 / expm1(-exponent) - 1 / exponent
        )
        return math.log(_OFFSET_DAYS) + log_span * fraction

    def bisect_step(p: Column, iteration: Column) -> Column:
        midpoint = p + (_GREATEST_P - _LEAST_P) * F.pow(0.5, iteration)
        return when(expected_log(midpoint) >= mean_log, midpoint).otherwise(p)

    estimate = aggregate(
        sequence(lit(1), lit(_BISECTION_STEPS)), lit(_LEAST_P), bisect_step
    )
    return when(expected_log(lit(_GREATEST_P)) >= mean_log, _GREATEST_P).otherwise(
        estimate
    )
