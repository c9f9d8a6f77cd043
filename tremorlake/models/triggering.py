"""A spatio-temporal triggering model in which each event increases the rate of later events.

The daily event count of a grid cell is Poisson distributed. Its mean is the cell's background rate plus a contribution
from each event of the previous week in that cell and its eight neighbours. The contribution depends on the earlier
event's magnitude class, its age and whether it was in the same cell; this kernel is non-parametric (Marsan and
Lengliné, 2008). Events are pre-aggregated by cell and day, so fitting needs no self-join of events and its cost
depends on the number of cells and days.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expm1,
    expr,
    format_string,
    lit,
    log1p,
    pmod,
    sequence,
    zeroifnull,
)

from tremorlake.functions.geo import grid_cell, is_valid_position
from tremorlake.functions.times import day_of, collect_distinct_days, is_in_days
from tremorlake.models.features import bucketize
from tremorlake.schemas import DATE_COLUMN
from tremorlake.sources.scratch import stage, staged

_CELL_KEYS = ["lat_cell", "lon_cell"]
_LOOKBACK_DAYS = 7
# Bucket boundaries for magnitude and for age in days.
_MAG_EDGES = (4, 5.5)
_AGE_EDGES = (2, 4)
_TRIGGER_CLASSES = list(
    product(range(len(_MAG_EDGES) + 1), range(len(_AGE_EDGES) + 1), ("same", "beside"))
)
_TRIGGER_COLUMNS = [f"mag{mag}_age{age}_{cell}" for mag, age, cell in _TRIGGER_CLASSES]
_FEATURE_COLUMNS = ["background", *_TRIGGER_COLUMNS]


@dataclass(frozen=True)
class TriggeringModel:
    """A fitted model with weights keyed by magnitude class, age class and cell, e.g. ``mag2_age0_same``."""

    weights: dict[str, float]
    """Expected daily events triggered by one earlier event of each class, and the background rate multiplier."""

    @classmethod
    def fit(cls, activity: DataFrame, tolerance: float = 1e-3) -> TriggeringModel:
        """Fit the model to the output of :func:`aggregate_cell_activity` by expectation-maximisation.

        Days with no events in any cell are treated as catalogue gaps and excluded. Each iteration runs one
        aggregation, and fitting stops when the log-likelihood per event improves by less than ``tolerance``.
        Convergence is guaranteed because the log-likelihood is non-decreasing and bounded above.
        """
        observed = activity.groupBy(*_CELL_KEYS, DATE_COLUMN).agg(
            F.sum("events").alias("events")
        )
        with staged(
            _build_features(
                activity, collect_distinct_days(activity, DATE_COLUMN)
            ).join(observed, [*_CELL_KEYS, DATE_COLUMN], "left")
        ) as training_df:
            exposure = training_df.agg(
                *(
                    zeroifnull(F.sum(name)).alias(name)
                    for name in ("events", *_FEATURE_COLUMNS)
                )
            ).first()
            active_features = [name for name in _FEATURE_COLUMNS if exposure[name]]
            model = cls(
                {
                    name: 0.5 if name == "background" else 0.02
                    for name in active_features
                }
            )
            log_likelihood = float("-inf")
            while active_features:
                nonzero_df = training_df.filter("events > 0").withColumn(
                    "rate", model._rate(_FEATURE_COLUMNS)
                )
                update_exprs = [
                    f"sum(events * {name} / rate) AS {name}" for name in active_features
                ]
                stats = nonzero_df.selectExpr(
                    "sum(events * ln(rate)) AS log_rate", *update_exprs
                ).first()
                expected = sum(
                    weight * exposure[name] for name, weight in model.weights.items()
                )
                prev_log_likelihood, log_likelihood = (
                    log_likelihood,
                    (stats["log_rate"] - expected) / exposure["events"],
                )
                model = cls(
                    {
                        name: weight * stats[name] / exposure[name]
                        for name, weight in model.weights.items()
                    }
                )
                if log_likelihood - prev_log_likelihood < tolerance:
                    break
        return model

    def forecast(self, activity: DataFrame, day: date) -> DataFrame:
        """Forecast event rates on ``day`` for each cell that was previously active or adjoins recent activity."""
        rates = _build_features(activity.filter(col(DATE_COLUMN) < day), [day]).select(
            col(DATE_COLUMN).alias("forecast_date"),
            *_CELL_KEYS,
            self._rate(["background"]).alias("background_rate"),
            self._rate(_TRIGGER_COLUMNS).alias("triggered_rate"),
        )
        expected = col("background_rate") + col("triggered_rate")
        return rates.withColumns(
            {"expected_events": expected, "event_probability": -expm1(-expected)}
        )

    def _rate(self, feature_cols: Collection[str]) -> Column:
        terms = [
            f"{weight!r}D * {name}"
            for name, weight in self.weights.items()
            if name in feature_cols
        ]
        return expr(" + ".join(terms) or "0D")


def aggregate_cell_activity(events: DataFrame) -> DataFrame:
    """Count ``events`` by one-degree cell, day and magnitude class, and stage the result."""
    gridded = (
        events.filter(is_valid_position())
        .withColumns(grid_cell(1))
        .withColumn("lon_cell", _wrap_longitude(col("lon_cell")))
    )
    grouped = gridded.groupBy(
        *_CELL_KEYS,
        day_of("time").alias(DATE_COLUMN),
        bucketize(col("mag"), _MAG_EDGES).alias("mag_class"),
    )
    return stage(grouped.agg(count("*").alias("events")))


def forecast_next_day(events: DataFrame) -> DataFrame:
    """Fit the model to all events and forecast the day after the latest event."""
    activity = aggregate_cell_activity(events)
    last_day = max(
        collect_distinct_days(activity, DATE_COLUMN), default=date(1970, 1, 1)
    )
    return TriggeringModel.fit(activity).forecast(
        activity, last_day + timedelta(days=1)
    )


def _build_features(activity: DataFrame, days: Collection[date]) -> DataFrame:
    """Compute each cell's ``background`` level and its recent nearby event counts by class, for each of ``days``."""
    offsets = lit([-1, 0, 1])
    trigger_class = format_string(
        "mag%d_age%d_%s",
        "mag_class",
        "age_class",
        expr("if(north = 0 AND east = 0, 'same', 'beside')"),
    )
    triggers = (
        activity.withColumn("age", explode(sequence(lit(1), lit(_LOOKBACK_DAYS))))
        .withColumn(DATE_COLUMN, date_add(DATE_COLUMN, "age"))
        .filter(is_in_days(DATE_COLUMN, days))
        .groupBy(
            *_CELL_KEYS,
            DATE_COLUMN,
            "mag_class",
            bucketize(col("age"), _AGE_EDGES).alias("age_class"),
        )
        .agg(F.sum("events").alias("amount"))
        .withColumn("north", explode(offsets))
        .withColumn("east", explode(offsets))
        .withColumn("lat_cell", col("lat_cell") + col("north"))
        .withColumn("lon_cell", _wrap_longitude(col("lon_cell") + col("east")))
        .filter(col("lat_cell").between(-90, 90))
        .select(*_CELL_KEYS, DATE_COLUMN, trigger_class.alias("cause"), "amount")
    )
    # Use the geometric mean of a cell's daily counts, which is robust to swarms.
    background_level = expm1(
        F.sum(log1p("events"))
        / lit(max(len(collect_distinct_days(activity, DATE_COLUMN)), 1))
    )
    background = (
        activity.groupBy(*_CELL_KEYS, DATE_COLUMN)
        .agg(F.sum("events").alias("events"))
        .groupBy(*_CELL_KEYS)
        .agg(background_level.alias("amount"))
        .withColumn(
            DATE_COLUMN, explode(lit([str(day) for day in days]).cast("array<date>"))
        )
        .withColumn("cause", lit("background"))
    )
    pivot_exprs = [
        expr(f"sum(if(cause = '{name}', amount, 0)) AS {name}")
        for name in _FEATURE_COLUMNS
    ]
    return (
        triggers.unionByName(background)
        .groupBy(*_CELL_KEYS, DATE_COLUMN)
        .agg(*pivot_exprs)
    )


def _wrap_longitude(lon_cell: Column) -> Column:
    return pmod(lon_cell + 180, lit(360)) - 180
