"""Find the top-k matches for each probe."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    array_min,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tremorlake.operators.proximity.blocks import Blocks, SummaryAggregate
from tremorlake.operators.proximity.conditions import Preference
from tremorlake.operators.proximity.in_task import (
    to_numpy_arrays,
    find_best_matches,
    sort_block,
    build_kd_tree,
)
from tremorlake.sources.scratch import stage

# Up to this many blocks per probe and tile, searching every block in range is cheaper than ranking and pruning them.
_FEW_BLOCKS = 2


def best_partners(
    blocks: Blocks,
    probes: DataFrame,
    keys: Sequence[str],
    preference: Preference,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Return each matched probe's ``keys`` and ``partners``: its top-k matches with their ``cost``, best first.

    ``keys`` must uniquely identify a probe. The cost is the squared distance over ``preference.closest_in``.
    With ``keep_unmatched``, probes without a match are also returned, with an empty array.

    Dense data uses branch and bound: each probe first searches only the most promising block of each tile. Those
    matches nearly always prune the other blocks. Otherwise, a second pass searches every block that could still
    contain a better match.
    """
    router = _ProbeRouter(blocks, probes, preference)
    routes = blocks.tiles_in_reach(probes)
    if not router.is_crowded(routes):
        matches = router.visit(router.blocks_in_reach(routes), keys)
    else:
        initial_routes = stage(router.likeliest_block(routes))
        first_pass = stage(
            router.visit(initial_routes, initial_routes.columns).filter(
                "size(partners) > 0 OR rival IS NOT NULL"
            )
        )
        unresolved = (
            first_pass.withColumn("bar", router.bar_set_by("partners"))
            .filter("rival IS NOT NULL AND (bar IS NULL OR rival < bar)")
            .select(*routes.columns, "bar", col("node").alias("visited"))
        )
        remaining_routes = stage(
            router.blocks_under_bar(unresolved)
            .filter("node != visited")
            .drop("bar", "visited")
        )
        matches = first_pass.select(*keys, "partners").union(
            router.visit(remaining_routes, keys)
        )
    # The collected list stays small: at most `count` candidates from each of the few blocks searched per probe.
    top_k = F.slice(sort_array(collect_list("partner")), 1, preference.count)
    top_one = array_compact(array(F.min("partner")))
    candidates = matches.select(*keys, explode("partners").alias("partner"))
    if keep_unmatched:
        candidates = candidates.unionByName(
            probes.select(*keys), allowMissingColumns=True
        )
    return candidates.groupBy(*keys).agg(
        (top_one if preference.count == 1 else top_k).alias("partners")
    )


def build_matches_type(schema: StructType, preference: Preference) -> ArrayType:
    """Build the data type of ``partners``, with fields ordered so that better matches sort first."""
    fields = [
        schema[name] for name in dict.fromkeys([*preference.order, *schema.names])
    ]
    return ArrayType(
        StructType([StructField("cost", DoubleType()), *fields]).toNullable()
    )


class _ProbeRouter:
    """Routes probes down the summary tree. A *rank* is a struct of the cost and order columns; lower is better."""

    def __init__(self, blocks: Blocks, probes: DataFrame, preference: Preference):
        self._blocks = blocks
        self._reach = blocks.reach
        self._wanted = preference
        self._probe = {name: col(name) for name in probes.columns}
        self._tested = list(
            dict.fromkeys([*blocks.reach.columns, *preference.closest_in])
        )
        first_row = SummaryAggregate(
            F.min, struct(*dict.fromkeys([*preference.order, *self._tested]))
        )
        self._summaries = blocks.summaries(
            [*self._tested, *filter(None, [preference.home])], {"first": first_row}
        )

    def is_crowded(self, routes: DataFrame) -> bool:
        """Estimate whether probes have many blocks in range, using a sample small enough to route cheaply."""
        max_blocks = self._summaries.most_blocks
        if max_blocks <= _FEW_BLOCKS:
            return False
        sampled = self.blocks_in_reach(routes.sample(1 / max_blocks, seed=0))
        num_visits, num_routes = sampled.agg(
            count("*"), approx_count_distinct(xxhash64(*routes.columns))
        ).first()
        return num_visits > _FEW_BLOCKS * num_routes

    def blocks_in_reach(self, routes: DataFrame) -> DataFrame:
        route_cols = routes.columns
        for level in self._summaries.levels:
            children = level.join(routes).withColumn("part", explode("parts"))
            routes = children.filter(self._touches(col("part"))).select(
                *route_cols, "part.node"
            )
        return routes

    def likeliest_block(self, routes: DataFrame) -> DataFrame:
        """Select the most promising block per probe and tile, with ``rival``: a lower bound on the others' ranks."""
        route_cols = routes.columns
        skipped_bound = lit(None)

        def score_child(child: Column) -> Column:
            home_col = self._wanted.home
            distance = (
                greatest(
                    child["low"][home_col] - col(home_col),
                    col(home_col) - child["high"][home_col],
                )
                if home_col
                else lit(0)
            )
            return struct(
                distance.alias("away"),
                self._best_possible(child).alias("rank"),
                child["node"].alias("node"),
            )

        candidates = sort_array(
            transform(F.filter("parts", self._touches), score_child)
        )
        for level in self._summaries.levels:
            # A node can be in range when none of its children are. Keep descending if a skipped branch could match.
            next_nodes = when(size("hopes") > 0, col("hopes.node")).when(
                skipped_bound.isNotNull(), col("parts.node")
            )
            updated_bound = least(
                skipped_bound, array_min(F.slice("hopes.rank", 2, size("hopes")))
            ).alias("rival")
            ranked = level.join(routes).withColumn("hopes", candidates)
            routes = ranked.select(
                *route_cols,
                updated_bound,
                explode(F.slice(next_nodes, 1, 1)).alias("node"),
            )
            skipped_bound = col("rival")
        return routes

    def blocks_under_bar(self, routes: DataFrame) -> DataFrame:
        """Return the blocks that could improve on ``bar``, the upper bound on the rank of a probe's k-th match.

        The first row of each child node can tighten the bound if it matches the probe.
        """
        route_cols, child = routes.columns, col("part")

        def rank_first_row(child: Column) -> Column:
            row = child["first"]
            return when(
                lit(self._reach.touches(self._probe, row, row)),
                self._rank(row, row, row),
            )

        kth_rank = get(
            sort_array(array_compact(transform("parts", rank_first_row))),
            self._wanted.count - 1,
        )
        is_candidate = self._touches(child) & (
            col("bar").isNull() | (self._best_possible(child) <= col("bar"))
        )
        for level in self._summaries.levels:
            children = (
                level.join(routes)
                .withColumn("bar", least("bar", kth_rank))
                .withColumn("part", explode("parts"))
            )
            routes = children.filter(is_candidate).select(*route_cols, "part.node")
        return routes

    def bar_set_by(self, matches_col: str) -> Column:
        """Return the rank of the k-th match, or null if there are fewer than k matches."""
        kth = get(matches_col, self._wanted.count - 1)
        return when(
            kth.isNotNull(),
            struct(*(kth[name].alias(name) for name in ("cost", *self._wanted.order))),
        )

    def visit(self, routes: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Search each route's block and return ``passthrough_cols`` with the top-k matches as ``partners``."""
        reach = self._reach
        preference = self._wanted
        search_cols = self._tested
        matches_type = build_matches_type(self._blocks.schema, preference)
        match_cols = matches_type.elementType.names[1:]

        def search_block(probes: pa.Table, block: pa.Table) -> pa.Table:
            block = sort_block(block, preference)
            block_arrays = to_numpy_arrays(block, ["tile", *search_cols], block)
            widths = dict.fromkeys(reach.axes, min(reach.radius, 1.0)) | dict.fromkeys(
                reach.between, 0
            )
            probe_arrays = to_numpy_arrays(
                probes, ["tile", *reach.probe_columns, *preference.closest_in], block
            )
            matches = find_best_matches(
                block.select(match_cols),
                block_arrays,
                build_kd_tree(block_arrays, widths),
                probe_arrays,
                reach,
                preference,
            )
            return probes.select(passthrough_cols).append_column("partners", matches)

        return self._blocks.search(
            routes,
            search_block,
            routes.select(*passthrough_cols).schema.add("partners", matches_type),
        )

    def _touches(self, summary: Column) -> Column:
        return lit(self._reach.touches(self._probe, summary["low"], summary["high"]))

    def _best_possible(self, summary: Column) -> Column:
        return self._rank(summary["low"], summary["high"], summary["first"])

    def _rank(self, low: Column, high: Column, first_row: Column) -> Column:
        cost = lit(self._wanted.cost(self._probe, low, high)).alias("cost")
        return struct(
            cost, *(first_row[name].alias(name) for name in self._wanted.order)
        )
