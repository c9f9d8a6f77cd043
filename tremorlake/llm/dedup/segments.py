"""Index and probe keys for matching near-duplicate lines on equal-length segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    flatten,
    floor,
    greatest,
    least,
    lit,
    sequence,
    transform,
    when,
    xxhash64,
)

LENGTH_CLASS_WIDTH = 16
"""Lengths are rounded down to a multiple of this. Lines in a class share a segmentation, and so nearly all probes."""
SHORT_LINE_CHARS = 2 * LENGTH_CLASS_WIDTH
"""Each length below this gets its own class, because rounding down would make the segments too unselective."""


def uniform_segment_keys(short_line_edits: Sequence[int], max_edits: int) -> Column:
    """Return segment hashes followed by probe hashes, computed from the ``line`` and ``length`` columns.

    A line has k + 1 segments, where k is ``short_line_edits[length]`` below ``SHORT_LINE_CHARS``, else ``max_edits``.
    Each line also probes the length classes of shorter lines that it could match.
    """
    length = col("length")
    min_length = greatest(length - max_edits, lit(SHORT_LINE_CHARS))
    keys = [_length_class_keys(length, min_length, LENGTH_CLASS_WIDTH, max_edits)]
    for edits in sorted(set(short_line_edits) - {0}, reverse=True):
        lengths = [
            num_chars
            for num_chars, threshold in enumerate(short_line_edits)
            if threshold == edits
        ]
        max_length = least(length, lit(lengths[-1]))
        min_length = greatest(length - edits, lit(lengths[0]))
        keys.append(_length_class_keys(max_length, min_length, 1, edits))
    return concat(*keys)


def _length_class_keys(
    max_length: Column, min_length: Column, class_width: int, max_edits: int
) -> Column:
    """Return a line's keys for the length classes from ``max_length`` down to ``min_length``, if there are any.

    At least one unchanged segment has no more edits than segments on either side of it. Anchoring the first half of
    the segments to the start of the line and the second half to the end therefore keeps the probe shifts small.
    """
    length = col("length")
    num_segments = max_edits + 1

    def build_keys(length_class: Column) -> Column:
        base_length = length_class * class_width
        segment_length = floor(base_length / num_segments)
        index_keys = []
        probe_keys = []
        for segment_idx in range(num_segments):
            idx_from_end = max_edits - segment_idx
            start = (
                segment_idx * segment_length
                if segment_idx <= idx_from_end
                else length - (idx_from_end + 1) * segment_length
            )
            max_shift = min(segment_idx, idx_from_end)
            for shift in range(-max_shift, max_shift + 1):
                substring = col("line").substr(
                    (start + shift + 1).cast("int"), segment_length.cast("int")
                )
                (probe_keys if shift else index_keys).append(
                    xxhash64(base_length, lit(segment_idx), substring)
                )
        return array(*index_keys, *probe_keys)

    length_classes = sequence(
        floor(max_length / class_width), floor(min_length / class_width)
    )
    return when(
        max_length >= min_length, flatten(transform(length_classes, build_keys))
    ).otherwise(array())
