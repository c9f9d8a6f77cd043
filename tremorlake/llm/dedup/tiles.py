"""Pairwise comparison of bucket members within tasks, without materializing a row per pair.

A bucket that is too large for one task is split into blocks, and each pair of blocks forms a tile. Every pair of
members is compared in exactly one tile, and a tile holds at most two blocks regardless of bucket size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tremorlake.llm.arrays import sizes_to_offsets, concat_ranges, mark_run_starts
from tremorlake.operators.graphs import label_local_components

_TILE_KEY_COLUMNS = ("bucket", "low_block", "high_block")
_PAIR_BATCH_SIZE = 1 << 16
_MIN_BLOCK_SIZE = 64


class TileBatch:
    """A batch of complete tiles. Tile ``t`` spans ``rows`` from ``starts[t]`` to ``ends[t]``.

    Its second block begins at ``splits[t]``, which is ``starts[t]`` if the tile compares a block with itself.
    """

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.starts = np.flatnonzero(_tile_starts(rows))
        self.ends = np.append(self.starts[1:], len(rows))
        in_first_block = rows["block"].to_numpy() < rows["high_block"].to_numpy()
        self.splits = self.starts + np.add.reduceat(
            in_first_block, self.starts, dtype=np.int64
        )
        self.is_diagonal = (
            rows["low_block"].to_numpy() == rows["high_block"].to_numpy()
        )[self.starts]

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of all candidate pairs in these tiles, in chunks of bounded size."""
        row_idx = np.arange(len(self.rows))
        tile_idx = np.repeat(np.arange(len(self.starts)), self.ends - self.starts)
        cross_block_starts = np.where(
            row_idx < self.splits[tile_idx], self.splits[tile_idx], self.ends[tile_idx]
        )
        right_starts = np.where(
            self.is_diagonal[tile_idx], row_idx + 1, cross_block_starts
        )
        pair_counts = self.ends[tile_idx] - right_starts
        for chunk in np.split(
            row_idx,
            np.flatnonzero(
                np.diff(sizes_to_offsets(pair_counts)[:-1] // _PAIR_BATCH_SIZE)
            )
            + 1,
        ):
            yield np.repeat(chunk, pair_counts[chunk]), concat_ranges(
                right_starts[chunk], pair_counts[chunk]
            )

    def spanning_edges(
        self, is_match: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> pa.RecordBatch:
        """Return a minimal set of edges ``(a, b)`` that connects each ``node`` to all of its matches.

        ``is_match`` is only evaluated for row pairs that are not already known to be connected.
        """
        nodes, row_components = np.unique(
            self.rows["node"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        for left, right in self.pairs():
            unconnected = np.flatnonzero(row_components[left] != row_components[right])
            matched = unconnected[is_match(left[unconnected], right[unconnected])]
            labels = label_local_components(
                len(nodes),
                np.stack(
                    [row_components[left[matched]], row_components[right[matched]]]
                ),
            )
            row_components = labels[row_components]
            roots = labels[roots]
        is_child = roots != np.arange(len(nodes))
        return pa.record_batch({"a": nodes[roots[is_child]], "b": nodes[is_child]})


def compute_block_count(
    bucket_size: Column, members_df: DataFrame, max_block_size: int
) -> Column:
    """Return a bucket's block count, capping blocks at ``max_block_size`` and one task's share of staged ``members_df``."""
    rows_per_task = max(
        members_df.count() // _get_shuffle_partitions(members_df), _MIN_BLOCK_SIZE
    )
    return ceil(bucket_size / min(max_block_size, rows_per_task))


def map_tiles(
    members_df: DataFrame, compare: Callable[[TileBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``compare`` to the tiles of all buckets.

    ``members_df`` has bigint ``bucket`` and ``node`` columns, the bucket's number of ``blocks``, and any payload columns.
    """
    blocked_df = members_df.withColumn("block", pmod(xxhash64("node"), "blocks"))
    replicated_df = blocked_df.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    tiled_df = replicated_df.withColumns(
        {"low_block": least("block", "other"), "high_block": greatest("block", "other")}
    )
    # Cost scales with pair count rather than data size, so AQE must not coalesce these partitions.
    sorted_df = (
        tiled_df.drop("other", "blocks")
        .repartition(_get_shuffle_partitions(members_df), *_TILE_KEY_COLUMNS)
        .sortWithinPartitions(*_TILE_KEY_COLUMNS, "block")
    )
    return sorted_df.mapInArrow(
        lambda batches: (
            compare(TileBatch(batch)) for batch in _rebatch_by_tile(batches)
        ),
        schema,
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    return mark_run_starts(*(batch[name].to_numpy() for name in _TILE_KEY_COLUMNS))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches on tile boundaries so that no tile spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_start = np.flatnonzero(_tile_starts(combined))[-1]
        if last_start:
            yield combined.slice(0, last_start)
        pending = [combined.slice(last_start)]
    yield from pending
