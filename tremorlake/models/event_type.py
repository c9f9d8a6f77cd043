"""Classify events as earthquakes or non-earthquakes, such as blasts.

Blasts are shallow, small, close to a station and set off in daylight. A logistic regression learns a weight for each
bin of those features. Events are pre-aggregated by bin combination, so training scans the catalogue once and
then iterates over a table whose size is bounded by the number of combinations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, get, hour, lit, minute, pmod, weekday

from tremorlake.functions.text import ascii_lower
from tremorlake.functions.times import day_of
from tremorlake.models.features import bucketize

# Bin edges for each feature.
_BIN_EDGES = {
    "depth": (-100, -1, 0, 0.5, 1, 2, 3, 5, 10, 30, 70),
    "mag": (-5, 0.5, 1, 1.5, 2, 2.5, 3, 4),
    "dmin": (0.05, 0.2, 1),
    "solar_hour": (6, 8, 10, 12, 14, 16, 18),
    "weekday": (5,),
}
_BINS = [
    (name, bin_index)
    for name, edges in _BIN_EDGES.items()
    for bin_index in range(len(edges) + 2)
]


def is_not_earthquake() -> Column:
    return ascii_lower(col("type")) != "earthquake"


@dataclass(frozen=True)
class EventTypeModel:
    """Fitted logistic regression coefficients, used to score events inside the JVM."""

    intercept: float
    weights: dict[str, list[float]]
    """Log-odds contribution of each bin, keyed by feature name."""

    @classmethod
    def fit(cls, events: DataFrame) -> EventTypeModel:
        """Train on raw events, using ``type`` as the label."""
        bins = [bin_index.alias(name) for name, bin_index in _bin_features().items()]
        counts = events.groupBy(
            *bins, is_not_earthquake().cast("double").alias("label")
        ).count()
        # One pseudo-observation per class, with null bins, keeps the fit finite when a class is absent.
        prior = events.sparkSession.range(2, numPartitions=1).selectExpr(
            "double(id) AS label", "1L AS count"
        )
        one_hot = array(
            *(
                col(name).eqNullSafe(bin_index).cast("double")
                for name, bin_index in _BINS
            )
        )
        counts = counts.unionByName(prior, allowMissingColumns=True)
        # With fewer than 40,000 bin combinations, one partition is enough. Sorting makes the fit exactly reproducible.
        training_df = counts.repartition(1).sortWithinPartitions(*_BIN_EDGES, "label")
        model = LogisticRegression(
            weightCol="count", regParam=1e-3, maxIter=30, tol=1e-4
        ).fit(training_df.withColumn("features", array_to_vector(one_hot)))
        bin_weights = dict(zip(_BINS, model.coefficients.toArray().tolist()))
        return cls(
            model.intercept,
            {
                name: [w for (feature, _), w in bin_weights.items() if feature == name]
                for name in _BIN_EDGES
            },
        )

    def score(self) -> Column:
        """Return the probability that an event is not an earthquake, without using the ``type`` column."""
        log_odds = sum(
            (
                get(lit(self.weights[name]), bin_index)
                for name, bin_index in _bin_features().items()
            ),
            self.intercept,
        )
        return 1 / (1 + exp(-log_odds))


def _bin_features() -> dict[str, Column]:
    derived = {
        "solar_hour": pmod(
            hour("time") + minute("time") / 60 + col("longitude") / 15, lit(24)
        ),
        "weekday": weekday(day_of("time")),
    }
    return {
        name: bucketize(derived.get(name, col(name)), edges)
        for name, edges in _BIN_EDGES.items()
    }
