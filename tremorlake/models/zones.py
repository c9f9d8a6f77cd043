"""Geographic zones learned by clustering event locations."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    avg,
    expr,
    get,
    lit,
    var_pop,
)

from tremorlake.functions.geo import SPHERE_AXES, unit_vector, is_valid_position
from tremorlake.sources.scratch import staged

# Grid resolutions from 4 degrees, which always has fewer than _SEEDING_CELLS cells, down to under a metre.
_GRID_DEGREES = [4.0**-level for level in range(-1, 10)]
_SEEDING_CELLS = 5000
_RESTARTS = 6


@dataclass(frozen=True)
class ZoneModel:
    """A spherical k-means model that assigns each position to the zone with the nearest centroid."""

    centres: tuple[tuple[float, float, float], ...]
    """Centroids on the unit sphere, indexed by zone number."""

    @classmethod
    def fit(
        cls, events: DataFrame, num_zones: int = 20, tolerance: float = 1e-4
    ) -> ZoneModel:
        """Run spherical k-means over all events until the relative cost improvement is within ``tolerance``.

        Each iteration runs one aggregation. Centroids are initialised from the finest grid with at most a few thousand
        occupied cells, which suits both regional and global catalogues and leaves few iterations to run.
        """
        points = (
            events.filter(is_valid_position())
            .select("latitude", "longitude")
            .withColumns(unit_vector())
        )
        with staged(points) as points:
            model, cost = (
                cls._around(_init_centroids(points, num_zones, tolerance)),
                math.inf,
            )
            while model.centres:
                inertia = sum(var_pop(axis) for axis in SPHERE_AXES) * F.count("*")
                clusters = points.groupBy(model._nearest()).agg(
                    *map(avg, SPHERE_AXES), inertia
                )
                cluster_stats = np.array(clusters.collect())
                model, prev_cost, cost = (
                    cls._around(cluster_stats[:, 1:4]),
                    cost,
                    cluster_stats[:, 4].sum(),
                )
                if cost >= prev_cost * (1 - tolerance):
                    break
        return model

    def assign(self, events: DataFrame) -> DataFrame:
        """Return the nearest ``zone`` and its centroid in degrees for each event with a valid position."""
        latitudes = [
            math.degrees(math.atan2(z, math.hypot(x, y))) for x, y, z in self.centres
        ]
        longitudes = [math.degrees(math.atan2(y, x)) for x, y, _ in self.centres]
        return (
            events.filter(is_valid_position())
            .withColumns(unit_vector())
            .select("id", self._nearest())
            .withColumn("centre_lat", get(lit(latitudes).cast("array<double>"), "zone"))
            .withColumn(
                "centre_lon", get(lit(longitudes).cast("array<double>"), "zone")
            )
        )

    @classmethod
    def _around(cls, means: np.ndarray) -> ZoneModel:
        return cls(tuple(sorted({_project_to_sphere(mean) for mean in means})))

    def _nearest(self) -> Column:
        dot_products = (
            expr(f"x * {x!r}D + y * {y!r}D + z * {z!r}D") for x, y, z in self.centres
        )
        similarities = array(*dot_products).cast("array<double>")
        return (
            (array_position(similarities, array_max(similarities)) - 1)
            .cast("int")
            .alias("zone")
        )


def _init_centroids(points: DataFrame, num_zones: int, tolerance: float) -> np.ndarray:
    """Return the lowest-cost centroids from several k-means runs on grid cell means, weighted by event count."""
    cell_keys = [
        expr(f"xxhash64(floor(latitude / {size!r}D), floor(longitude / {size!r}D))")
        for size in _GRID_DEGREES
    ]
    cell_counts = points.agg(*map(approx_count_distinct, cell_keys)).first()
    cell_key = cell_keys[
        max(
            (
                level
                for level, count in enumerate(cell_counts)
                if count <= _SEEDING_CELLS
            ),
            default=0,
        )
    ]
    means = points.groupBy(cell_key.alias("cell")).agg(
        *map(avg, SPHERE_AXES), F.count("*")
    )
    cells = np.array([row[1:] for row in sorted(means.collect())]).reshape(-1, 4)
    if not len(cells):
        return cells[:, :3]
    runs = (
        _k_means(cells[:, :3], cells[:, 3], num_zones, tolerance, seed)
        for seed in range(_RESTARTS)
    )
    return min(runs, key=lambda run: run[0])[1]


def _k_means(
    points: np.ndarray, weights: np.ndarray, k: int, tolerance: float, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means with greedy k-means++ initialisation and return the cost and centroids.

    Fewer than ``k`` centroids are returned if there are fewer than ``k`` points.
    """
    rng = np.random.default_rng(seed)
    initial_centroids = []

    def compute_costs(centroids: np.ndarray) -> np.ndarray:
        return weights * ((points - centroids[:, None]) ** 2).sum(axis=2)

    # Start from the upper bound: points on the unit sphere are at most 2 apart.
    min_costs = weights * 2**2
    while len(initial_centroids) < k and min_costs.any():
        candidates = points[rng.choice(len(points), 5, p=min_costs / min_costs.sum())]
        candidate_costs = np.minimum(min_costs, compute_costs(candidates))
        initial_centroids.append(
            candidates[best := candidate_costs.sum(axis=1).argmin()]
        )
        min_costs = candidate_costs[best]

    centroids, cost = np.array(initial_centroids), math.inf
    while True:
        labels = (cost_matrix := compute_costs(centroids)).argmin(axis=0)
        centroids = np.array(
            [
                np.average(points[labels == i], 0, weights[labels == i])
                for i in np.unique(labels)
            ]
        )
        prev_cost = cost
        cost = cost_matrix.min(axis=0).sum()
        if cost >= prev_cost * (1 - tolerance):
            return cost, centroids


def _project_to_sphere(point: np.ndarray) -> tuple[float, float, float]:
    norm = np.linalg.norm(point)
    return tuple((point / norm).tolist()) if norm else (0.0, 0.0, 1.0)
