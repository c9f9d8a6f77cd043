"""Aggregations over all matches of a probe."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from tremorlake.operators.proximity.blocks import Blocks, SummaryAggregate
from tremorlake.operators.proximity.in_task import (
    aggregate_matches,
    to_numpy_arrays,
    build_kd_tree,
)


def partner_totals(
    blocks: Blocks,
    probes: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str] = (),
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Aggregate matches by probe ``keys``: their count (``partners``), the sums of ``sums`` and the maxima of ``peaks``.

    ``sums`` and ``peaks`` are double columns of the blocks' rows and keep their names. Unmatched probes are omitted.
    """
    reach = blocks.reach
    probe = {name: col(name) for name in probes.columns}
    measures = {"partners": SummaryAggregate(F.sum, lit(1))}
    measures |= {name: SummaryAggregate(F.sum, col(name)) for name in sums}
    measures |= {name: SummaryAggregate(F.max, col(name)) for name in peaks}
    may_match = reach.touches(probe, col("part.low"), col("part.high"))
    is_covered = reach.covers(probe, col("part.low"), col("part.high"))

    routes = blocks.tiles_in_reach(probes)
    summary_totals = []
    for level in blocks.summaries(reach.columns, measures).levels:
        children = level.join(routes).withColumn("part", explode("parts"))
        summary_totals.append(
            children.filter(is_covered).select(
                *keys, *(f"part.{name}" for name in measures)
            )
        )
        routes = children.filter(may_match & ~is_covered).select(
            *probes.columns, "tile", "part.node"
        )

    def aggregate_block(probe_batch: pa.Table, block: pa.Table) -> pa.Table:
        rows = to_numpy_arrays(block, ["tile", *reach.columns, *sums, *peaks], block)
        probe_arrays = to_numpy_arrays(
            probe_batch, ["tile", *reach.probe_columns], block
        )
        scales = dict.fromkeys(reach.axes, reach.radius)
        for name in reach.between:
            rows[f"_{name}_cuts"] = _count_range_boundaries(
                rows[name], probe_arrays[f"{name}_from"], probe_arrays[f"{name}_to"]
            )
            scales[f"_{name}_cuts"] = 1.0
        totals = aggregate_matches(
            build_kd_tree(rows, scales, sums), probe_arrays, reach, sums, peaks
        )
        return pa.table({key: probe_batch[key] for key in keys} | totals).filter(
            totals["partners"] > 0
        )

    partial_totals = reduce(
        DataFrame.unionByName,
        summary_totals,
        blocks.search(routes, aggregate_block, summary_totals[0].schema),
    )
    return partial_totals.groupBy(*keys).agg(
        *(measure.aggregate(name).alias(name) for name, measure in measures.items())
    )


def _count_range_boundaries(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the probe range boundaries before each value, normalised by the mean number of ranges containing a value.

    A node has a large extent in this metric if many ranges partially overlap it, and only then is it worth splitting.
    """
    num_started = np.searchsorted(np.sort(starts), values, "right")
    num_ended = np.searchsorted(np.sort(ends), values)
    return (num_started + num_ended) / max(np.mean(num_started - num_ended), 1)
