"""Feature preprocessing for measurements that may be missing or out of range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, log, when


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def clipped_log(name: str, low: float, high: float) -> Column:
    return log(clip(col(name), low, high))


def bucketize(value: Column, edges: Sequence[float]) -> Column:
    """Return the bin index: the number of ascending ``edges`` at or below the value. Nulls go in an extra final bin."""
    bin_index = when(value.isNull(), len(edges) + 1)
    for i, edge in enumerate(edges):
        bin_index = bin_index.when(value < edge, i)
    return bin_index.otherwise(len(edges))
