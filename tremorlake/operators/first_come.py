"""Greedy first-come, first-served allocation, where each request's outcome depends on earlier requests."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, inline, sort_array, struct

from tremorlake.limits import GROUP_ROWS
from tremorlake.operators.lookup import join_lookup
from tremorlake.sources.frames import create_local_df
from tremorlake.sources.scratch import stage


def resolve_claims_in_order(
    claims: DataFrame, request_cols: Sequence[str]
) -> DataFrame:
    """Allocate resources to requests in key order, all or nothing, and return the keys of the accepted requests.

    In ``claims``, ``request_cols`` identify a request and ``claim`` a resource, which can be allocated only once.
    Resources claimed by the same set of requests are equivalent, so they are deduplicated first. The remaining claims
    are collected to the driver in bounded pages. After each page, Spark filters out the accepted requests and every
    request that conflicts with them.
    """
    page_size = GROUP_ROWS.of(claims)
    spark, request_cols, schema = (
        claims.sparkSession,
        list(request_cols),
        claims.select(*request_cols).schema,
    )
    claims = deduplicate_conflicts(claims, request_cols)
    all_accepted = []
    while True:
        page = (
            claims.select(*request_cols, "claim")
            .orderBy(*request_cols)
            .take(page_size + 1)
        )
        is_last_page = len(page) <= page_size
        requests = [
            (key, {row.claim for row in rows})
            for key, rows in groupby(page, key=lambda row: row[:-1])
        ]
        # Defer the page's last request, which may be truncated. If it is the only one, no earlier request can block it.
        accepted = _allocate_greedily(
            requests if is_last_page or len(requests) == 1 else requests[:-1]
        )
        all_accepted += accepted
        if is_last_page:
            return create_local_df(spark, schema, all_accepted)
        allocated = claims.join(
            broadcast(create_local_df(spark, schema, accepted)), request_cols
        ).select("claim")
        resolved = (
            claims.join(allocated, "claim", "left_semi")
            .select(*request_cols)
            .distinct()
        )
        claims = stage(join_lookup(claims, resolved, request_cols, "left_anti"))


def deduplicate_conflicts(claims: DataFrame, request_cols: Sequence[str]) -> DataFrame:
    """Keep one resource per distinct set of competing requests, which does not change the accepted requests."""
    conflicts = claims.groupBy("claim").agg(
        sort_array(collect_set(struct(*request_cols))).alias("rivals")
    )
    return (
        conflicts.groupBy("rivals")
        .agg(F.min("claim").alias("claim"))
        .select(inline("rivals"), "claim")
    )


def _allocate_greedily(requests: list[tuple[tuple, set]]) -> list[tuple]:
    accepted, allocated = [], set()
    for key, resources in requests:
        if allocated.isdisjoint(resources):
            allocated |= resources
            accepted.append(key)
    return accepted
