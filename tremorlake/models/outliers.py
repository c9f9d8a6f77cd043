"""Rank events by outlier score relative to their network and area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count,
    greatest,
    lit,
    sinh,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tremorlake.functions.geo import grid_cell, is_valid_position
from tremorlake.models.features import clip
from tremorlake.operators.lookup import join_lookup
from tremorlake.operators.ordering import add_row_numbers
from tremorlake.plans.quality import PLAUSIBLE_RANGES
from tremorlake.sources.scratch import stage

# asinh scale factors for skewed measures: the transform is roughly linear below the factor and logarithmic above it.
_LOG_SCALE_FACTORS = {
    "depth": 5.0,
    "nst": 1.0,
    "dmin": 0.01,
    "rms": 0.01,
    "horizontal_error": 0.1,
    "depth_error": 0.1,
}
_MEASURES = ("mag", "gap", *_LOG_SCALE_FACTORS)
_AREA_KEYS = ["net", "lat_cell", "lon_cell"]
_CELL_DEGREES = 5
_INVALID_CELL = 999
# Prior weight, in events, for shrinking an area towards its network and a network towards the whole catalogue.
_PRIOR_EVENTS = 20
_MIN_STDDEV = 0.05


def compute_outlier_scores(events: DataFrame) -> DataFrame:
    """Return each event's outlier ``score``, ``review_rank`` and most anomalous ``measure``.

    The score is that measure's absolute z-score; ``observed`` and ``usual`` hold its actual and baseline values.
    Implausible values are scored but excluded from the baselines.
    """
    cells = {
        name: when(is_valid_position(), cell)
        for name, cell in grid_cell(_CELL_DEGREES).items()
    }
    gridded_df = (
        events.withColumns(cells)
        .fillna(_INVALID_CELL, list(cells))
        .select("id", *_AREA_KEYS, *_MEASURES)
    )
    deviations = [
        struct(
            (
                F.abs(_scale_measure(name) - col(f"mean_{name}"))
                / col(f"spread_{name}")
            ).alias("score"),
            lit(name).alias("measure"),
            col(name).alias("observed"),
            col(f"usual_{name}").alias("usual"),
        )
        for name in _MEASURES
    ]
    joined = join_lookup(
        gridded_df, _compute_area_baselines(gridded_df), _AREA_KEYS
    ).withColumn("worst", greatest(*deviations))
    scored = stage(joined.select("id", "net", "worst.*"))
    ranked = add_row_numbers(
        scored.withColumn("ordinariness", -col("score")),
        ["ordinariness", "id"],
        "review_rank",
    )
    return ranked.select(*scored.columns, "review_rank")


def _compute_area_baselines(gridded_df: DataFrame) -> DataFrame:
    """Compute each measure's mean and stddev per area, shrunk hierarchically towards network and global estimates."""
    moments = {}
    for name in _MEASURES:
        value = when(
            col(name).between(*PLAUSIBLE_RANGES.get(name, (0, 1e6))),
            _scale_measure(name),
        )
        moments |= {
            f"n_{name}": count(value),
            f"sum_{name}": F.sum(value),
            f"square_{name}": F.sum(value * value),
        }
    area_stats = stage(
        gridded_df.groupBy(*_AREA_KEYS).agg(
            *(zeroifnull(moment).alias(key) for key, moment in moments.items())
        )
    )
    global_stats = area_stats.agg(
        *(zeroifnull(F.sum(key)).alias(key) for key in moments)
    ).first()
    network_window = Window.partitionBy("net")

    def shrink_mean(sum_col: str, count_col: str) -> Column:
        estimate = global_stats[sum_col] / max(global_stats[count_col], 1)
        for level_total in (lambda moment: F.sum(moment).over(network_window), col):
            estimate = (level_total(sum_col) + _PRIOR_EVENTS * estimate) / (
                level_total(count_col) + _PRIOR_EVENTS
            )
        return estimate

    baselines = {}
    for name in _MEASURES:
        mean, mean_square = (
            shrink_mean(f"{moment}_{name}", f"n_{name}") for moment in ("sum", "square")
        )
        stddev = sqrt(greatest(mean_square - mean * mean, lit(_MIN_STDDEV**2)))
        baselines |= {
            f"mean_{name}": mean,
            f"spread_{name}": stddev,
            f"usual_{name}": _unscale_measure(name, mean),
        }
    return area_stats.withColumns(baselines).select(*_AREA_KEYS, *baselines)


def _scale_measure(name: str) -> Column:
    value = clip(col(name), -1e3, 1e6)
    return (
        asinh(value / _LOG_SCALE_FACTORS[name]) if name in _LOG_SCALE_FACTORS else value
    )


def _unscale_measure(name: str, value: Column) -> Column:
    return (
        sinh(value) * _LOG_SCALE_FACTORS[name] if name in _LOG_SCALE_FACTORS else value
    )
