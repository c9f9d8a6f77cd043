"""The last step of a proximity join: searching one block of rows for a batch of probes, inside a task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tremorlake.operators.proximity.conditions import Preference, Reach

_LEAF_ROWS = 6
_PAIRS_PER_STEP = 1 << 15

Arrays = Mapping[str, np.ndarray]


class _LazyColumns(dict):
    """Columns at some row numbers, each fetched when it is first used."""

    def __init__(self, columns: Arrays, index: np.ndarray):
        self._columns, self._index = columns, index

    def __missing__(self, name: str) -> np.ndarray:
        return self.setdefault(name, self._columns[name].take(self._index))


def sort_block(block: pa.Table, wanted: Preference) -> pa.Table:
    return block.sort_by([(name, "ascending") for name in wanted.order])


def to_numpy_arrays(
    table: pa.Table, names: Sequence[str], block: pa.Table
) -> dict[str, np.ndarray]:
    """Columns as numbers. Text becomes the number of its first row in ``block``, or -1."""

    def numbers(name: str) -> pa.ChunkedArray:
        column = table[name]
        return (
            column
            if pa.types.is_primitive(column.type)
            else pc.index_in(column, block[name]).fill_null(-1)
        )

    return {name: numbers(name).to_numpy() for name in names}


def build_kd_tree(
    rows: Arrays, widths: Mapping[str, float], sums: Sequence[str] = ()
) -> list[SimpleNamespace]:
    """Halve each ``tile`` of a block again and again, down to single rows, and describe the boxes of every level.

    A box is cut along the column in which it is the most ``widths`` wide. A column of width 0 counts as one wide
    for as long as its values differ.
    """
    order = np.argsort(rows["tile"], kind="stable")
    starts = np.unique(rows["tile"][order], return_index=True)[1]
    levels = []
    while True:
        placed, size = _LazyColumns(rows, order), np.diff(starts, append=len(order))
        parts = np.where(size > _LEAF_ROWS, 2, size)
        level = SimpleNamespace(
            low={
                name: np.minimum.reduceat(placed[name], starts)
                for name in rows
                if name not in sums
            },
            high={
                name: np.maximum.reduceat(placed[name], starts)
                for name in rows
                if name not in sums
            },
            sum={name: np.add.reduceat(placed[name], starts) for name in sums},
            first=np.minimum.reduceat(order, starts),
            size=size,
            parts=parts,
            first_part=np.cumsum(parts) - parts,
        )
        levels.append(level)
        if len(starts) == len(order):
            level.high = level.low
            return levels
        extents = [
            (level.high[name] - level.low[name], width)
            for name, width in widths.items()
        ]
        widest = np.argmax(
            [extent / width if width else extent > 0 for extent, width in extents],
            axis=0,
        )
        box = np.repeat(np.arange(len(starts)), size)
        order = order[
            np.lexsort((np.choose(widest[box], [placed[name] for name in widths]), box))
        ]
        parent = np.repeat(np.arange(len(starts)), parts)
        starts = (
            starts[parent]
            + (np.arange(len(parent)) - level.first_part[parent])
            * size[parent]
            // parts[parent]
        )


def find_best_matches(
    block: pa.Table,
    rows: Arrays,
    levels: list[SimpleNamespace],
    probes: Arrays,
    reach: Reach,
    wanted: Preference,
) -> pa.ListArray:
    """Each probe's best partners: their cost and their row of ``block``, which must be in the wanted order.

    The first row of each box is tried as a partner. Boxes that cannot beat the best so far are dropped.
    """
    no_row = len(rows["tile"])
    found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]

    def visit(level: SimpleNamespace, probe: np.ndarray, box: np.ndarray) -> np.ndarray:
        asking = _LazyColumns(probes, probe)
        row = level.first.take(box)
        own = probe - probe[0]
        tried = _LazyColumns(rows, row)
        fits = np.broadcast_to(reach.touches(asking, tried, tried), probe.shape)
        cost = np.where(fits, wanted.cost(asking, tried, tried), np.inf)
        floor = wanted.cost(asking, *_get_box_bounds(level, box))
        bar_cost, bar_row = _kth_smallest(
            own, cost, np.where(fits, row, no_row), wanted.count, no_row
        )
        hopeful = (floor < bar_cost) | ((floor == bar_cost) & (row <= bar_row))
        settled = fits & (
            floor == cost if wanted.count == 1 else level.size.take(box) == 1
        )
        searching = np.zeros(own[-1] + 1, bool)
        searching[own[hopeful & ~settled]] = True
        goes_on = hopeful & searching[own]
        done = np.flatnonzero(hopeful & ~goes_on)
        found.append((probe[done], row[done], cost[done]))
        return goes_on

    _traverse_tree(levels, probes, reach, visit)
    probe, row, cost = map(np.concatenate, zip(*found))
    order = np.lexsort((row, cost, probe)) if wanted.count > 1 else np.argsort(probe)
    columns = [
        pa.array(cost[order]),
        *(column.combine_chunks() for column in block.take(row[order])),
    ]
    offsets = np.searchsorted(probe[order], np.arange(len(probes["tile"]) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, ["cost", *block.column_names])
    )


def aggregate_matches(
    levels: list[SimpleNamespace],
    probes: Arrays,
    reach: Reach,
    sums: Sequence[str],
    peaks: Sequence[str],
) -> dict[str, np.ndarray]:
    """Each probe's number of ``partners``, with the sums and greatest values of some of their columns.

    A box that lies wholly in reach is added in one step.
    """
    size = len(probes["tile"])
    totals = {"partners": np.zeros(size, np.int64)}
    totals |= {name: np.zeros(size) for name in sums} | {
        name: np.full(size, -np.inf) for name in peaks
    }

    def visit(level: SimpleNamespace, probe: np.ndarray, box: np.ndarray) -> np.ndarray:
        covered = reach.covers(
            _LazyColumns(probes, probe), *_get_box_bounds(level, box)
        )
        probe, box = probe[covered], box[covered]
        np.add.at(totals["partners"], probe, level.size[box])
        for name in sums:
            np.add.at(totals[name], probe, level.sum[name][box])
        for name in peaks:
            np.maximum.at(totals[name], probe, level.high[name][box])
        return ~covered

    _traverse_tree(levels, probes, reach, visit)
    return totals


def _traverse_tree(
    levels: list[SimpleNamespace],
    probes: Arrays,
    reach: Reach,
    visit: Callable[..., np.ndarray],
) -> None:
    """Walk all probes down from their tiles. ``visit`` sees the boxes in reach and says which of them to open."""
    work = [
        (
            0,
            np.arange(len(probes["tile"])),
            np.searchsorted(levels[0].low["tile"], probes["tile"]),
        )
    ]
    with np.errstate(over="ignore"):
        while work:
            depth, probe, box = work.pop()
            if len(probe) > _PAIRS_PER_STEP and probe[0] < probe[-1]:
                half = np.searchsorted(probe, (probe[0] + probe[-1] + 1) // 2)
                work += [
                    (depth, probe[half:], box[half:]),
                    (depth, probe[:half], box[:half]),
                ]
                continue
            level = levels[depth]
            touched = reach.touches(
                _LazyColumns(probes, probe), *_get_box_bounds(level, box)
            )
            if touched is not True:
                probe, box = probe[touched], box[touched]
            opened = np.flatnonzero(visit(level, probe, box)) if len(probe) else ()
            if len(opened):
                probe, box = probe.take(opened), box.take(opened)
                parts = level.parts.take(box)
                offset = np.repeat(
                    level.first_part.take(box) - (np.cumsum(parts) - parts), parts
                )
                work.append(
                    (
                        depth + 1,
                        np.repeat(probe, parts),
                        offset + np.arange(len(offset)),
                    )
                )


def _get_box_bounds(level: SimpleNamespace, box: np.ndarray) -> tuple[Arrays, Arrays]:
    low = _LazyColumns(level.low, box)
    return low, low if level.high is level.low else _LazyColumns(level.high, box)


def _kth_smallest(
    group: np.ndarray, cost: np.ndarray, row: np.ndarray, k: int, no_row: int
) -> tuple[np.ndarray, np.ndarray]:
    """The k-th least pair of cost and row in each group, repeated for all members of the group."""

    def least(values: np.ndarray, ceiling: float) -> np.ndarray:
        by_group = np.full(group[-1] + 1, ceiling)
        np.minimum.at(by_group, group, values)
        return by_group.take(group)

    least_cost = least(cost, np.inf)
    least_row = least(np.where(cost == least_cost, row, no_row), no_row)
    if k == 1:
        return least_cost, least_row
    used = row == least_row
    return _kth_smallest(
        group, np.where(used, np.inf, cost), np.where(used, no_row, row), k - 1, no_row
    )
