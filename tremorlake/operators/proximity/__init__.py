"""Spatio-temporal proximity joins that avoid enumerating all pairs in dense regions.

A naive grid join pairs each *probe* (a query row) with every row in its tiles. For an earthquake swarm, that is
quadratic and skews the work into one task. These joins instead sort rows by tile, split them into equal-sized blocks
and join probes to block *summaries*. A summary can prune a block or supply the result for the whole block, so a probe
is routed only to the few remaining blocks. In tiles with many blocks, the summaries form a tree, so each join compares
a probe with only a few of them.
"""

from tremorlake.operators.proximity.best import best_partners
from tremorlake.operators.proximity.blocks import Blocks
from tremorlake.operators.proximity.conditions import Preference, Reach
from tremorlake.operators.proximity.nearest import nearest_search
from tremorlake.operators.proximity.totals import partner_totals

__all__ = [
    "Blocks",
    "Preference",
    "Reach",
    "best_partners",
    "nearest_search",
    "partner_totals",
]
