"""Partition rows into blocks, build a summary tree over them, and cogroup probes with their blocks."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorlake.limits import BLOCK_ROWS
from tremorlake.operators.lookup import Lookup
from tremorlake.operators.ordering import SORT_ID, sort_with_ids
from tremorlake.operators.proximity.conditions import Reach
from tremorlake.sources.scratch import stage

_TILE_WIDTH_IN_RADII = 8
_PARTS_PER_SUMMARY = 8
_PROBES_PER_ROW_OF_BLOCK = 2


class SummaryAggregate(NamedTuple):
    """An aggregate stored in each summary. It must be able to merge its own partial results, like min or sum."""

    aggregate: Callable[[Column | str], Column]
    of: Column


class BlockSummaries(NamedTuple):
    levels: list[Lookup]
    """One lookup of child summaries (``parts``) per tree level, keyed by ``tile`` and, below the root, by ``node``.

    Each child has a ``node`` ID, the bounds ``low`` and ``high``, and the aggregates. The leaves are blocks.
    """
    most_blocks: int
    """The maximum number of blocks in any tile."""


class Blocks:
    """A block index for finding the rows within ``reach`` of each probe.

    ``layout`` is the sort key within a tile. It must be unique and should co-locate the rows that one probe needs.
    The columns used by ``reach`` must be non-null in both the indexed rows and the probes.
    """

    def __init__(self, df: DataFrame, reach: Reach, layout: Sequence[Column]):
        self.reach = reach
        self.schema = df.schema
        self._block_rows = BLOCK_ROWS.of(df)
        tile_id = _encode_tile_id([self._tile_step(col(axis)) for axis in reach.axes])
        sort_keys = {
            "tile": tile_id,
            **{f"_layout_{i}": column for i, column in enumerate(layout)},
        }
        sorted_df = sort_with_ids(df.withColumns(sort_keys), list(sort_keys))
        self._rows = stage(
            sorted_df.select(
                *df.columns, "tile", expr(f"{SORT_ID} DIV {self._block_rows} AS node")
            )
        )

    def summaries(
        self, bound_cols: Sequence[str], measures: Mapping[str, SummaryAggregate]
    ) -> BlockSummaries:
        """Build each tile's summary tree, with the min and max of ``bound_cols`` and the aggregated ``measures``."""

        def aggregate_bounds(low_prefix: str, high_prefix: str) -> list[Column]:
            return [
                struct(
                    *(F.min(low_prefix + name).alias(name) for name in bound_cols)
                ).alias("low"),
                struct(
                    *(F.max(high_prefix + name).alias(name) for name in bound_cols)
                ).alias("high"),
            ]

        def build_parent_level(nodes: DataFrame) -> DataFrame:
            children = collect_list(struct("node", "low", "high", *measures)).alias(
                "parts"
            )
            merged_measures = [
                measure.aggregate(name).alias(name)
                for name, measure in measures.items()
            ]
            grouped = nodes.groupBy(
                "tile", expr(f"number DIV {_PARTS_PER_SUMMARY} AS number")
            )
            parents = grouped.agg(
                children, *aggregate_bounds("low.", "high."), *merged_measures
            )
            return stage(parents).withColumn("node", col("number"))

        blocks = (
            self._rows.groupBy("tile", "node")
            .agg(
                *aggregate_bounds("", ""),
                *(
                    measure.aggregate(measure.of).alias(name)
                    for name, measure in measures.items()
                ),
            )
            .withColumn(
                "number",
                row_number().over(Window.partitionBy("tile").orderBy("node")) - 1,
            )
        )
        levels = [build_parent_level(blocks)]
        max_blocks = (
            levels[0]
            .selectExpr(f"max(number * {_PARTS_PER_SUMMARY} + size(parts))")
            .first()[0]
            or 0
        )
        while _PARTS_PER_SUMMARY ** len(levels) < max_blocks:
            levels.insert(0, build_parent_level(levels[0]))
        join_keys = [["tile"], *[["tile", "node"]] * (len(levels) - 1)]
        return BlockSummaries(
            [
                Lookup(level.select(*key, "parts"), key)
                for level, key in zip(levels, join_keys)
            ],
            max_blocks,
        )

    def tiles_in_reach(self, probes: DataFrame) -> DataFrame:
        """Explode each probe into one row per ``tile`` that may contain a match."""
        exploded = probes
        radius = self.reach.radius if self.reach.radius < math.inf else 0.0
        for axis in self.reach.axes:
            tile_coords = sequence(
                self._tile_step(col(axis) - radius), self._tile_step(col(axis) + radius)
            )
            exploded = exploded.withColumn(f"_step_{axis}", explode(tile_coords))
        return exploded.select(
            *probes.columns,
            _encode_tile_id([col(f"_step_{axis}") for axis in self.reach.axes]),
        )

    def search(
        self,
        routes: DataFrame,
        search_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup routed probes with block rows by ``node`` and apply ``search_fn`` to each pair of tables.

        Hot blocks are replicated and their probes salted across the replicas, which bounds the size of both tables.
        """
        num_replicas = (
            ceil(count("*") / (self._block_rows * _PROBES_PER_ROW_OF_BLOCK))
            .cast("int")
            .alias("copies")
        )
        replica_counts = Lookup(
            stage(routes.groupBy("node").agg(num_replicas)), ["node"]
        )
        salt = pmod(F.hash(*routes.columns), "copies").alias("copy")
        all_salts = explode(sequence(lit(0), col("copies") - 1)).alias("copy")
        salted_probes = replica_counts.join(routes).select(*routes.columns, salt)
        replicated_blocks = replica_counts.join(self._rows).select(
            *self._rows.columns, all_salts
        )
        cogrouped = salted_probes.groupBy("node", "copy").cogroup(
            replicated_blocks.groupBy("node", "copy")
        )
        arrow_schema = to_arrow_schema(schema.toNullable())
        return cogrouped.applyInArrow(
            lambda probes, block: search_fn(probes, block).cast(arrow_schema),
            schema.toNullable(),
        )

    def _tile_step(self, coordinate: Column) -> Column:
        return floor(coordinate / (self.reach.radius * _TILE_WIDTH_IN_RADII))


def _encode_tile_id(tile_coords: Sequence[Column]) -> Column:
    """Pack up to three grid coordinates, each under a million in magnitude, into a single tile ID."""
    return reduce(lambda acc, coord: acc * (1 << 21) + coord, tile_coords).alias("tile")
