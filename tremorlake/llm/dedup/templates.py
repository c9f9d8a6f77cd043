"""Skew handling for templated lines, such as log lines and page footers.

With uniform segments, these lines all share the segments in the template's fixed text, so every pair is a candidate.
A segment-partition join is correct for any boundaries, so the lines are re-segmented to spread the variable text
evenly across segments. Boundaries are chosen from a sample. They affect the number of comparisons, never the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, length, lit, xxhash64

_SAMPLE_SIZE = 256
# Re-segmenting costs an extra join with more probes, so it must reduce candidate pairs to at most this fraction.
_WORTHWHILE_SHARE = 1 / 8


def find_skewed_bucket_boundaries(
    skewed_df: DataFrame, lines_df: DataFrame, num_segments: int
) -> DataFrame:
    """Return segment boundaries (``cuts``) for each ``bucket`` that benefits from re-segmenting.

    ``skewed_df`` holds each member's ``node`` and bucket ``size``. ``lines_df`` maps each node to its ``line``.
    """

    def choose_bucket_boundaries(sample: pa.Table) -> pa.Table:
        boundaries = choose_segment_boundaries(sample["line"].to_pylist(), num_segments)
        return pa.table(
            {
                "bucket": sample["bucket"][:1],
                "cuts": pa.array([boundaries], pa.list_(pa.int32())),
            }
        )

    sampled_df = skewed_df.filter(
        col("node") / 2.0**64 + 0.5 < _SAMPLE_SIZE / col("size")
    ).join(lines_df, "node")
    return (
        sampled_df.groupBy("bucket")
        .applyInArrow(choose_bucket_boundaries, "bucket long, cuts array<int>")
        .dropna()
    )


def choose_segment_boundaries(
    lines: Sequence[str], num_segments: int
) -> list[int] | None:
    """Return the start offsets of segments that distinguish the lines, or None if the lines vary too little.

    The last segment extends to the end of the line. A character is variable if fewer than half the lines contain it,
    at any position, between the same neighbours. This is robust to a few outliers and to variable-length fields.
    """
    contexts = [
        [line[max(pos - 1, 0) : pos + 2] for pos in range(len(line))] for line in lines
    ]
    line_counts = Counter(
        context for line_contexts in contexts for context in set(line_contexts)
    )
    variable_positions = [
        pos
        for line_contexts in contexts
        for pos, context in enumerate(line_contexts)
        if 2 * line_counts[context] < len(lines)
    ]
    if not variable_positions:
        return None
    boundaries = [
        0,
        *np.quantile(
            variable_positions,
            np.arange(1, num_segments) / num_segments,
            method="higher",
        ).tolist(),
    ]
    segment_counts = (
        Counter(line[start:end] for line in lines)
        for start, end in pairwise([*boundaries, None])
    )
    num_pairs = sum(
        math.comb(count, 2) for counts in segment_counts for count in counts.values()
    )
    return (
        boundaries
        if num_pairs <= _WORTHWHILE_SHARE * math.comb(len(lines), 2)
        else None
    )


def segment_keys_at_boundaries(num_segments: int) -> tuple[Column, Column]:
    """Return the index keys (``indexed``) and additional probe keys (``probed``) for a ``line`` split at ``cuts``.

    At least one unchanged segment i (zero-based) has at most i edits before it, so it shifts by at most i characters.
    """
    line, boundaries = col("line"), col("cuts")

    def hash_segment(segment_idx: int, shift: int) -> Column:
        segment_length = (
            boundaries[segment_idx + 1] - boundaries[segment_idx]
            if segment_idx + 1 < num_segments
            else length(line)
        )
        return xxhash64(
            boundaries,
            lit(segment_idx),
            line.substr(boundaries[segment_idx] + shift + 1, segment_length),
        )

    index_keys = [hash_segment(i, 0) for i in range(num_segments)]
    probe_keys = [
        hash_segment(i, shift)
        for i in range(num_segments)
        for shift in range(-i, i + 1)
        if shift
    ]
    return array(*index_keys).alias("indexed"), array(*probe_keys).cast(
        "array<long>"
    ).alias("probed")
