"""Join conditions and ranking criteria for proximity joins.

Conditions are evaluated against *bounding boxes*: the minimum (``low``) and maximum (``high``) values of a set of
rows. A single row is a box with ``low == high``. The predicates use only operators, so that the same code builds
Spark columns and evaluates numpy arrays.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit


@dataclass(frozen=True)
class Reach:
    """The join condition that a row must satisfy to match a probe."""

    axes: tuple[str, ...]
    radius: float = math.inf
    """The maximum Euclidean distance over ``axes``."""
    between: tuple[str, ...] = ()
    """Columns that must lie in the probe's closed range from ``<column>_from`` to ``<column>_to``."""
    above: tuple[str, ...] = ()
    """Columns that must be strictly greater than the probe's."""
    unlike: tuple[str, ...] = ()
    """Columns that must differ from the probe's."""

    @property
    def columns(self) -> list[str]:
        return [*self.axes, *self.between, *self.above, *self.unlike]

    @property
    def probe_columns(self) -> list[str]:
        bounds = [
            f"{name}_{suffix}" for name in self.between for suffix in ("from", "to")
        ]
        return [*self.axes, *bounds, *self.above, *self.unlike]

    def touches(self, probe, low, high):
        """Return whether the bounding box may contain a match. The result is exact for a single row."""
        predicates = [
            (high[name] >= probe[f"{name}_from"]) & (low[name] <= probe[f"{name}_to"])
            for name in self.between
        ]
        predicates += [high[name] > probe[name] for name in self.above]
        predicates += [
            (low[name] != probe[name]) | (high[name] != probe[name])
            for name in self.unlike
        ]
        if self.radius < math.inf:
            predicates.append(
                _squared_distance_to_box(self.axes, probe, low, high) <= self.radius**2
            )
        return reduce(and_, predicates) if predicates else True

    def covers(self, probe, low, high):
        """Return True only if every row in the bounding box matches the probe."""
        max_distances = [
            _elementwise_max(probe[name] - low[name], high[name] - probe[name])
            for name in self.axes
        ]
        predicates = [
            reduce(add, [distance * distance for distance in max_distances])
            <= self.radius**2
        ]
        predicates += [
            (low[name] >= probe[f"{name}_from"]) & (high[name] <= probe[f"{name}_to"])
            for name in self.between
        ]
        predicates += [low[name] > probe[name] for name in self.above]
        predicates += [
            (low[name] > probe[name]) | (high[name] < probe[name])
            for name in self.unlike
        ]
        return reduce(and_, predicates)


@dataclass(frozen=True)
class Preference:
    """Ranking criteria for a probe's matches: keep the ``count`` nearest, breaking ties by ``order``."""

    order: tuple[str, ...]
    """Non-null tie-breaker columns, sorted ascending, that together uniquely identify a row."""
    closest_in: tuple[str, ...] = ()
    """The columns used to compute distance. If empty, matches are ranked by ``order`` alone."""
    count: int = 1
    grain: float = 0.0
    """Distances are rounded to multiples of this, so that floating-point errors cannot break a true tie."""
    home: str | None = None
    """The blocks' layout column, if probes also have it. The search then starts at the probe's position in the layout."""

    def cost(self, probe, low, high):
        """Return a lower bound on the squared distance to any row in the bounding box. Exact for a single row."""
        if not self.closest_in:
            return 0.0
        squared_distance = _squared_distance_to_box(self.closest_in, probe, low, high)
        if not self.grain:
            return squared_distance
        backend = F if isinstance(squared_distance, Column) else np
        rounded_distance = (
            backend.rint(backend.sqrt(squared_distance) / self.grain) * self.grain
        )
        return rounded_distance * rounded_distance


def _squared_distance_to_box(axes, probe, low, high):
    if low is high:
        deltas = [(probe[axis] - low[axis]) * 1.0 for axis in axes]
    else:
        deltas = [
            _elementwise_max(
                _elementwise_max(low[axis] - probe[axis], probe[axis] - high[axis]), 0.0
            )
            for axis in axes
        ]
    return reduce(add, [delta * delta for delta in deltas])


def _elementwise_max(left, right):
    return (
        greatest(left, lit(right))
        if isinstance(left, Column)
        else np.maximum(left, right)
    )
