"""Row numbers and neighbours in an order that is too long for one task.

A window sends each of its partitions to a single task. Here the rows are range-partitioned instead, and only one
count per task is needed to turn positions within tasks into positions overall.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    floor,
    lag,
    lead,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from tremorlake.limits import GROUP_ROWS
from tremorlake.operators.lookup import Lookup, join_lookup
from tremorlake.sources.frames import create_local_df
from tremorlake.sources.scratch import stage

SORT_ID = "_slot"

# monotonically_increasing_id puts the task number above this many bits and the row number below them.
_ROW_BITS = 33


def sort_with_ids(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort by ``order``, which must tell all rows apart, and add ``SLOT``, which rises with it but has gaps.

    Stage the result before using it twice: the range boundaries come from a sample.
    """
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return in_order.withColumn(SORT_ID, monotonically_increasing_id())


def compact_sort_ids(rows: DataFrame, name: str, runs: Sequence[str] = ()) -> DataFrame:
    """Replace the ``SLOT`` of staged rows by the column ``name``, which counts from 1 without gaps.

    Rows may have been filtered out since the sort, if whole runs of equal ``runs`` columns were.
    """
    keys = ["_task", *runs]
    rows = rows.withColumn("_task", shiftright(SORT_ID, _ROW_BITS))
    sizes = rows.groupBy(*keys).agg(
        F.min(SORT_ID).alias("_shift"), count("*").alias("_size")
    )
    shifts, next_number = [], 1
    for *key, first_slot, size in sorted(
        sizes.collect(), key=lambda run: run["_shift"]
    ):
        shifts.append((*key, next_number - first_slot))
        next_number += size
    # One row per task and run.
    table = broadcast(
        create_local_df(rows.sparkSession, sizes.drop("_size").schema, shifts)
    )
    return (
        rows.join(table, keys)
        .withColumn(name, col(SORT_ID) + col("_shift"))
        .drop("_task", "_shift", SORT_ID)
    )


def add_row_numbers(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number all rows from 1 in ``order``, which must tell them apart."""
    return compact_sort_ids(stage(sort_with_ids(rows, order)), name)


def with_neighbours(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Add each row's ``position`` in its group, and the ``carry`` columns of the ``previous`` and ``next`` row.

    ``groups`` must not be null and ``order`` must tell a group's rows apart. Ordinary groups use a window;
    oversized ones are spread over many tasks. ``rows`` is read more than once.
    """
    limit = GROUP_ROWS.of(rows)

    def neighbours(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous": lag(struct(*carry)).over(window),
            "next": lead(struct(*carry)).over(window),
        }

    whole_group = Window.partitionBy(*groups).orderBy(*order)
    by_window = {
        "position": row_number().over(whole_group).cast("long"),
        **neighbours(whole_group),
    }
    oversized_keys = stage(
        rows.groupBy(*groups).count().filter(col("count") > limit).drop("count")
    )
    if oversized_keys.isEmpty():
        return rows.withColumns(by_window)

    oversized = Lookup(oversized_keys, groups)
    ranked = add_row_numbers(
        oversized.join(rows, "left_semi"), [*groups, *order], "_rank"
    )
    starts = ranked.groupBy(*groups).agg(F.min("_rank").alias("_start"))
    rank = col("_rank")
    before, own, after = (floor((rank + step) / limit) for step in (-1, 0, 1))
    # A row at the edge of a chunk is lent to the adjoining chunk, where it only serves as a neighbour.
    by_chunk = (
        join_lookup(ranked, starts, groups)
        .withColumn("_chunk", explode(array_distinct(array(before, own, after))))
        .withColumns(neighbours(Window.partitionBy("_chunk", *groups).orderBy(rank)))
        .filter(col("_chunk") == own)
        .withColumn("position", rank - col("_start") + 1)
        .drop("_rank", "_start", "_chunk")
    )
    return (
        oversized.join(rows, "left_anti").withColumns(by_window).unionByName(by_chunk)
    )
