"""Event clustering by connected components of neighbouring events and grid cells."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    zeroifnull,
)

from tremorlake.functions.geo import (
    SPHERE_AXES,
    km_to_chord,
    grid_cell,
    is_valid_position,
)
from tremorlake.functions.times import MICROS_PER_HOUR
from tremorlake.operators.graphs import connected_components
from tremorlake.operators.lookup import Lookup, join_lookup
from tremorlake.operators.proximity import Blocks, Preference, Reach, best_partners
from tremorlake.plans.seismicity import select_located_events, build_probes, time_layout
from tremorlake.schemas import COUNT_COLUMN
from tremorlake.sources.scratch import stage

_COORDINATES = ("t", *SPHERE_AXES)
_TILE_WIDTH_IN_RADII = 8
# Cells with at most this many events are compared with a neighbouring cell by brute force.
_SMALL_CELL_THRESHOLD = 32
_HOTSPOT_CELLS_PER_DEGREE = 4


def event_sequences(
    events: DataFrame, hours: float = 1, radius_km: float = 10
) -> DataFrame:
    """Return each event with the minimum id and size of its sequence: a connected component in space and time.

    Events are bucketed into space-time grid cells small enough that all events in a cell are linked. One link then
    suffices to connect two neighbouring cells, and a cell has a bounded number of neighbours regardless of its size.
    Testing one event per cell finds enough links to connect a swarm; only cells still disconnected are fully searched.
    """
    window_micros = round(hours * MICROS_PER_HOUR)
    reach = Reach(SPHERE_AXES, km_to_chord(radius_km), between=("t",))
    cell_width = 0.999 * reach.radius / math.sqrt(3)
    cell_keys = {f"cell_{axis}": floor(col(axis) / cell_width) for axis in SPHERE_AXES}
    cell_keys["cell_t"] = col("t") - pmod("t", lit(window_micros))
    points = select_located_events(events).withColumns(cell_keys)
    cells = stage(
        points.groupBy(*cell_keys)
        .agg(
            count("*").alias("size"),
            F.min("id").alias("least_id"),
            struct(*(F.min(name).alias(name) for name in _COORDINATES)).alias("low"),
            struct(*(F.max(name).alias(name) for name in _COORDINATES)).alias("high"),
            F.min(struct(*_COORDINATES)).alias("first"),
            F.max(struct(*_COORDINATES)).alias("last"),
        )
        .withColumn("cell", monotonically_increasing_id())
    )
    pairs = stage(_find_neighbouring_cells(cells, reach, window_micros))
    labels = _merge_labels(
        cells.withColumn("label", col("cell")), pairs.filter("linked")
    )

    unresolved_pairs = stage(
        _with_labels(pairs.filter("NOT linked"), labels).filter("label_a != label_b")
    )
    unresolved_cells = cells.join(
        unresolved_pairs.select(explode(array("a", "b")).alias("cell")),
        "cell",
        "left_semi",
    )
    cell_events = stage(
        join_lookup(
            points, unresolved_cells.select(*cell_keys, "cell"), cell_keys
        ).drop(*cell_keys)
    )
    edges = _search_cell_links(
        unresolved_pairs, cell_events, reach, window_micros
    ).selectExpr("label_a AS a", "label_b AS b")
    labels = stage(
        _merge_labels(labels, edges).select(*cell_keys, "size", "least_id", "label")
    )

    sequences = labels.groupBy("label").agg(
        F.min("least_id").alias("least_id"), F.sum("size").alias("size")
    )
    cell_sequences = join_lookup(
        labels.select(*cell_keys, "label"), sequences.filter("size > 1"), ["label"]
    ).drop("label")
    return join_lookup(
        points.select("id", *cell_keys), cell_sequences, cell_keys, "left"
    ).selectExpr(
        "id",
        "coalesce(least_id, id) AS sequence_id",
        "coalesce(size, 1) AS sequence_size",
    )


def _with_labels(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        pairs = pairs.join(
            labels.selectExpr(f"cell AS {endpoint}", f"label AS label_{endpoint}"),
            endpoint,
        )
    return pairs


def _merge_labels(labelled_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign the same ``label`` to all rows whose labels are connected by the edges ``(a, b)``."""
    components = Lookup(
        connected_components(edges).withColumnRenamed("node", "label"), ["label"]
    )
    return (
        components.join(labelled_df, "left")
        .withColumn("label", coalesce("component", "label"))
        .drop("component")
    )


def _find_neighbouring_cells(
    cells: DataFrame, reach: Reach, window_micros: int
) -> DataFrame:
    """Return cell pairs whose bounding boxes are within range, flagged ``linked`` if one tested event pair matches.

    ``b`` is the cell with fewer events; ``size``, ``low`` and ``high`` describe that cell.
    """
    tile_width = _TILE_WIDTH_IN_RADII * reach.radius
    tile_cols = {axis: f"tile_{axis}" for axis in SPHERE_AXES}
    summary = struct("size", "cell", "low", "high", "first", "last")
    tile_exprs = [
        floor(col("low")[axis] / tile_width).alias(name)
        for axis, name in tile_cols.items()
    ]
    replicated = cells.select(
        summary.alias("early"),
        explode(array("cell_t", col("cell_t") + window_micros)).alias("cell_t"),
    )
    early, late = col("early"), col("late")
    for axis, name in tile_cols.items():
        # A cell is assigned to a tile by its minimum corner, which can lie up to 0.6 radii below its events.
        start = early["low"][axis] - 1.6 * reach.radius
        end = early["high"][axis] + reach.radius
        replicated = replicated.withColumn(
            name, explode(sequence(floor(start / tile_width), floor(end / tile_width)))
        )

    def axis_gap(axis: str) -> Column:
        return greatest(
            early["low"][axis] - late["high"][axis],
            late["low"][axis] - early["high"][axis],
            lit(0),
        )

    in_range = (
        sum(axis_gap(axis) * axis_gap(axis) for axis in SPHERE_AXES) <= reach.radius**2
    ) & (axis_gap("t") <= window_micros)
    in_order = expr(
        "early.low.t < late.low.t OR (early.low.t = late.low.t AND early.cell < late.cell)"
    )
    probe = {axis: early["last"][axis] for axis in SPHERE_AXES}
    probe |= {
        "t_from": early["last"]["t"] - window_micros,
        "t_to": early["last"]["t"] + window_micros,
    }
    candidate = late["first"]
    larger = greatest(early, late)
    smaller = least(early, late)
    return (
        replicated.join(
            cells.select(summary.alias("late"), "cell_t", *tile_exprs),
            [*tile_cols.values(), "cell_t"],
        )
        .filter(in_order & in_range)
        .select(
            larger["cell"].alias("a"),
            smaller["cell"].alias("b"),
            *(smaller[name].alias(name) for name in ("size", "low", "high")),
            reach.touches(probe, candidate, candidate).alias("linked"),
        )
    )


def _search_cell_links(
    pairs: DataFrame, cell_events: DataFrame, reach: Reach, window_micros: int
) -> DataFrame:
    """Return the labels of the cell pairs where at least one event in ``a`` is linked to an event in ``b``."""

    def get_b_events(cell_pairs: DataFrame) -> DataFrame:
        return Lookup(cell_pairs.select("b"), ["b"]).join(
            cell_events.withColumnRenamed("cell", "b"), "left_semi"
        )

    label_cols = ["label_a", "label_b"]
    is_small = col("size") <= _SMALL_CELL_THRESHOLD
    candidate = col("other")
    probes = Lookup(pairs, ["a"]).join(
        build_probes(cell_events, -window_micros, window_micros).withColumnRenamed(
            "cell", "a"
        )
    )
    probe = {name: col(name) for name in probes.columns}
    probes = probes.filter(reach.touches(probe, col("low"), col("high")))
    candidates = get_b_events(pairs.filter(is_small)).select(
        "b", struct(*_COORDINATES).alias("other")
    )
    edges = (
        join_lookup(probes.filter(is_small), candidates, ["b"])
        .filter(reach.touches(probe, candidate, candidate))
        .select(*label_cols)
    )
    if pairs.filter(~is_small).isEmpty():
        return edges
    cell_reach = Reach(reach.axes, reach.radius, between=("b", "t"))
    large_cell_blocks = Blocks(
        get_b_events(pairs.filter(~is_small)), cell_reach, [col("b"), *time_layout()]
    )
    large_cell_probes = probes.filter(~is_small).selectExpr(
        *label_cols, "id", *reach.probe_columns, "b AS b_from", "b AS b_to"
    )
    return edges.union(
        best_partners(
            large_cell_blocks,
            large_cell_probes,
            [*label_cols, "id", "b_to"],
            Preference(("id",)),
        ).select(*label_cols)
    )


def find_density_hotspots(events: DataFrame) -> DataFrame:
    """Find zones of adjacent quarter-degree cells that each have at least twice the mean count of the non-empty cells.

    Adjacency includes diagonals and wraps at the antimeridian. A zone is identified by its cell with the most events.
    """
    num_lon_cells = 360 * _HOTSPOT_CELLS_PER_DEGREE

    def wrap_lon_cell(lon_cell: Column) -> Column:
        return (
            pmod(lon_cell + num_lon_cells // 2, lit(num_lon_cells)) - num_lon_cells // 2
        )

    def get_node_id(lat_offset: int = 0, lon_offset: int = 0) -> Column:
        return (
            (col("lat_cell") + lat_offset) * num_lon_cells
            + wrap_lon_cell(col("lon_cell") + lon_offset)
        ).cast("long")

    cells = stage(
        events.filter(is_valid_position())
        .withColumns(grid_cell(1 / _HOTSPOT_CELLS_PER_DEGREE))
        .groupBy("lat_cell", wrap_lon_cell(col("lon_cell")).alias("lon_cell"))
        .agg(count("*").alias("events"), F.max("mag").alias("max_mag"))
    )
    num_cells, total_events = cells.agg(count("*"), zeroifnull(F.sum("events"))).first()
    dense_cells = cells.filter(
        col("events") * num_cells >= 2 * total_events
    ).withColumn("node", get_node_id())
    forward_neighbours = array(
        get_node_id(0, 1), get_node_id(1, -1), get_node_id(1, 0), get_node_id(1, 1)
    )
    candidate_edges = dense_cells.select(
        col("node").alias("a"), explode(forward_neighbours).alias("b")
    )
    edges = candidate_edges.join(dense_cells.selectExpr("node AS b"), "b")
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            F.min(struct(-col("events"), "lat_cell", "lon_cell")).alias("busiest"),
            count("*").alias("cells"),
            F.sum("events").alias(COUNT_COLUMN),
            F.max("max_mag").alias("max_mag"),
        )
        .select(
            "busiest.lat_cell", "busiest.lon_cell", "cells", COUNT_COLUMN, "max_mag"
        )
    )
