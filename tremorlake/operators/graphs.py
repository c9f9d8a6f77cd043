"""Find connected components and forest roots in a number of passes logarithmic in the graph size."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, xxhash64

from tremorlake.limits import GROUP_ROWS
from tremorlake.operators.lookup import Lookup
from tremorlake.sources.scratch import release, restage, stage

# Broadcast joins need no shuffle, so chaining a few in one pass is cheaper than running another pass.
_HOPS_PER_BROADCAST_PASS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the bigint edge list ``(a, b)`` with a representative node of its ``component``.

    Applies randomised contraction (Bögeholz, Brand and Todor, 2020) until the remaining graph fits in one task.
    """
    edges = stage(_normalize_edges(edges))
    mappings: list[Lookup] = []
    while edges.count() > GROUP_ROWS.of(edges):
        mapping = Lookup(
            stage(_choose_representatives(edges, seed=len(mappings))), ["node"]
        )
        contracted = edges
        for endpoint in ("a", "b"):
            contracted = (
                mapping.join(contracted.withColumnRenamed(endpoint, "node"))
                .drop("node")
                .withColumnRenamed("component", endpoint)
            )
        edges = restage(edges, _normalize_edges(contracted))
        mappings.append(mapping)

    labels = stage(
        edges.groupBy(lit("rest")).applyInArrow(
            _label_small_graph, "node long, component long"
        )
    )
    release(edges)
    for mapping in reversed(mappings):
        members = mapping.table.select(
            col("node").alias("member"), col("component").alias("node")
        )
        labelled = Lookup(labels, ["node"]).join(members, "left")
        labels = restage(
            labels,
            labelled.selectExpr(
                "member AS node", "coalesce(component, node) AS component"
            ),
        )
        release(mapping.table)
    return labels


def find_roots(edges: DataFrame) -> DataFrame:
    """Add ``root_id`` and ``generation`` to the ``(id, parent_id)`` edges of a forest. Roots have no row of their own.

    Uses pointer jumping: each pass replaces a node's ancestor with that ancestor's own, which at least doubles the
    distance covered.
    """
    pending = stage(
        edges.selectExpr(
            "id",
            "parent_id",
            "parent_id AS root_id",
            "1 AS generation",
            "false AS _done",
        )
    )
    resolved: list[DataFrame] = []
    while not pending.isEmpty():
        all_nodes = reduce(DataFrame.unionByName, resolved, pending)
        ancestors = Lookup(
            all_nodes.selectExpr(
                "id AS root_id",
                "root_id AS _next",
                "generation AS _steps",
                "_done AS _next_done",
            ),
            ["root_id"],
        )
        for _ in range(_HOPS_PER_BROADCAST_PASS if ancestors.is_small else 1):
            pending = ancestors.join(pending, "left").selectExpr(
                "id",
                "parent_id",
                "coalesce(_next, root_id) AS root_id",
                "generation + coalesce(_steps, 0) AS generation",
                "coalesce(_next_done, true) AS _done",
            )
        updated = stage(pending)
        resolved.append(updated.filter("_done"))
        pending = updated.filter("NOT _done")
    return reduce(DataFrame.unionByName, resolved, pending).drop("_done")


def label_local_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node in its component. Edge ``i`` is ``edges[:, i]``."""
    labels = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        edges = labels[edges]
        edges = edges[:, edges[0] != edges[1]]
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest seeded hash among itself and its neighbours."""
    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    sort_keys = {
        name: struct(xxhash64(lit(seed), name).alias("lot"), col(name).alias("id"))
        for name in adjacency.columns
    }
    return adjacency.groupBy("node").agg(
        F.min(least(*sort_keys.values()))["id"].alias("component")
    )


def _label_small_graph(edges: pa.Table) -> pa.Table:
    nodes, indexed_edges = np.unique(
        np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()]), return_inverse=True
    )
    return pa.table(
        {
            "node": nodes,
            "component": nodes[label_local_components(len(nodes), indexed_edges)],
        }
    )
