"""Predict location uncertainty for networks that do not report it.

The uncertainty grows roughly as a product of powers of the other quality metrics, so the model is a log-log
regression. Solving the normal equations takes one pass over the events. Exponentiating the prediction gives the
conditional median, which minimises absolute error.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    least,
    lit,
    log1p,
    zeroifnull,
)

from tremorlake.models.features import clip, clipped_log

_LEAST_KM, _GREATEST_KM = 0.01, 1000.0


@dataclass(frozen=True)
class LocationErrorModel:
    """Fitted linear regression coefficients, used to compute predictions inside the JVM."""

    intercept: float = 0.0
    weights: tuple[float, ...] = ()

    @classmethod
    def fit(cls, events: DataFrame) -> LocationErrorModel:
        """Train on events with a non-null ``horizontal_error``. If there are none, the model predicts 1 km."""
        labeled_df = events.filter(col("horizontal_error").isNotNull())
        if labeled_df.isEmpty():
            return cls()
        training_df = labeled_df.select(
            clipped_log("horizontal_error", _LEAST_KM, _GREATEST_KM).alias("label"),
            array_to_vector(array(*_build_features())).alias("features"),
        )
        model = LinearRegression(solver="normal", regParam=1e-3).fit(training_df)
        # Partial sums are merged in task completion order, so round the coefficients to make the fit reproducible.
        return cls(
            round(model.intercept, 6),
            tuple(model.coefficients.toArray().round(6).tolist()),
        )

    def predict(self) -> Column:
        """Predict an event's location uncertainty in km. The result is positive and finite for any input."""
        log_km = sum(
            (
                weight * feature
                for weight, feature in zip(self.weights, _build_features())
            ),
            lit(self.intercept),
        )
        return exp(
            least(
                greatest(log_km, lit(math.log(_LEAST_KM))), lit(math.log(_GREATEST_KM))
            )
        )


def _build_features() -> list[Column]:
    measures = {
        "nst": clipped_log("nst", 1, 1000),
        "gap": clipped_log("gap", 10, 360),
        "dmin": clipped_log("dmin", 0.001, 180),
        "rms": clipped_log("rms", 0.01, 10),
        "mag": clip(col("mag"), -1, 9),
        "depth": clipped_log("depth", 1, 700),
    }
    null_flags = {
        name: col(name).isNull().cast("double")
        for name in ("nst", "gap", "dmin", "rms")
    }
    # Nearest-station distance is the strongest predictor: add a nonlinear term, and interactions for when it is null.
    log1p_dmin = log1p(clip(col("dmin"), 0, 180))
    interactions = [
        null_flags["dmin"] * value for name, value in measures.items() if name != "dmin"
    ]
    return [
        zeroifnull(feature)
        for feature in (
            *measures.values(),
            *null_flags.values(),
            log1p_dmin,
            *interactions,
        )
    ]
