"""Nearest-neighbour join with no distance limit."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from tremorlake.functions.geo import z_order
from tremorlake.operators.lookup import can_broadcast, join_lookup
from tremorlake.operators.proximity.best import best_partners, build_matches_type
from tremorlake.operators.proximity.blocks import Blocks
from tremorlake.operators.proximity.conditions import Preference, Reach
from tremorlake.operators.proximity.in_task import (
    to_numpy_arrays,
    find_best_matches,
    sort_block,
    build_kd_tree,
)
from tremorlake.sources.scratch import stage


def nearest_search(
    places: DataFrame, preference: Preference, span: float
) -> Callable[[DataFrame], DataFrame]:
    """Index ``places`` once and return a reusable function that adds a ``partners`` column to a DataFrame of points.

    ``partners`` holds the nearest rows of ``places`` with their squared distance ``cost``, nearest first.
    Both DataFrames must have the non-null coordinate columns ``preference.closest_in``, and the coordinates of the
    places must lie within ``span`` of each other. If ``places`` is empty, ``partners`` is null.

    If ``places`` is small enough, it is broadcast to avoid shuffling the points. Otherwise the distinct point
    positions are joined to blocks of places.
    """
    axes = list(preference.closest_in)
    if can_broadcast(places):
        matches = _nearest_by_broadcast(places, preference)
        return lambda points: points.withColumn("partners", matches)
    z_value = z_order(dict.fromkeys(axes, span))
    blocks = Blocks(
        places.withColumn("curve", z_value),
        Reach(tuple(axes)),
        [col("curve"), *map(col, preference.order)],
    )

    def join_by_blocks(points: DataFrame) -> DataFrame:
        positions = stage(points.select(*axes).distinct().withColumn("curve", z_value))
        return join_lookup(
            points,
            best_partners(blocks, positions, axes, replace(preference, home="curve")),
            axes,
            "left",
        )

    return join_by_blocks


def _nearest_by_broadcast(places: DataFrame, preference: Preference) -> Column:
    axes = preference.closest_in
    return_type = build_matches_type(places.schema, preference)
    block = sort_block(
        places.select(*return_type.elementType.names[1:]).toArrow(), preference
    )
    if not block.num_rows:
        return lit(None).cast(return_type)
    rows = to_numpy_arrays(block, axes, block) | {
        "tile": np.zeros(block.num_rows, np.int8)
    }
    broadcast_index = places.sparkSession.sparkContext.broadcast(
        (block, rows, build_kd_tree(rows, dict.fromkeys(axes, 1.0)))
    )

    def find_nearest(*coords: pa.Array) -> pa.Array:
        probes = {axis: values.to_numpy() for axis, values in zip(axes, coords)}
        return find_best_matches(
            *broadcast_index.value,
            probes | {"tile": np.zeros(len(coords[0]), np.int8)},
            Reach(axes),
            preference,
        )

    # Mark the UDF as nondeterministic so the optimiser does not re-evaluate it for each filter on its result.
    return arrow_udf(find_nearest, return_type).asNondeterministic()(*axes)
