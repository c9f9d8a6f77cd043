"""Spatiotemporal relationships between events: cross-network duplicates, aftershocks and trigger chains.

Events without valid coordinates are excluded. Distances are great-circle, and results are exact regardless of
swarm density.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, get, sqrt, when, zeroifnull

from tremorlake.functions.geo import (
    SPHERE_AXES,
    km_to_chord,
    chord_to_km,
    unit_vector,
    is_valid_position,
    z_order,
)
from tremorlake.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND, epoch_micros
from tremorlake.operators.graphs import find_roots
from tremorlake.operators.lookup import join_lookup
from tremorlake.operators.proximity import (
    Blocks,
    Preference,
    Reach,
    best_partners,
    partner_totals,
)
from tremorlake.sources.scratch import stage

ORIGIN_COLUMNS = (*SPHERE_AXES, "t")
"""The position and time columns returned by :func:`select_located_events`."""


def select_located_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``id``, unit vector ``x, y, z``, ``t`` (epoch microseconds) and ``columns`` for events with valid coordinates."""
    located_events = events.filter(is_valid_position()).withColumns(
        {**unit_vector(), "t": epoch_micros(col("time"))}
    )
    return located_events.select("id", *ORIGIN_COLUMNS, *columns)


def build_probes(events: DataFrame, start_offset: int, end_offset: int) -> DataFrame:
    """Build proximity probes by adding a time window to located events, with offsets in microseconds from ``t``."""
    return events.withColumns(
        {"t_from": col("t") + start_offset, "t_to": col("t") + end_offset}
    )


def time_layout() -> list[Column]:
    """Return a time-ordered block layout for best-match searches, where the match is usually close in time."""
    return [col("t"), *map(col, SPHERE_AXES), col("id")]


def compact_layout(reach: Reach, window_micros: int) -> list[Column]:
    """Return a block layout that is compact in both space and time, for counting within ``window_micros``.

    Below 1/16 of the radius, blocks are split only by time, since few search boundaries cross such a small area.
    """
    periods = dict.fromkeys(SPHERE_AXES, 16 * reach.radius) | {"t": 8 * window_micros}
    return [floor(col("t") / periods["t"]), z_order(periods, bits=8), *time_layout()]


def cross_network_twins(
    events: DataFrame, seconds: float = 16, radius_km: float = 100
) -> DataFrame:
    """Find events with a likely duplicate from another network, and return the match closest in time for each."""
    points = select_located_events(events, "net")
    max_gap_micros = round(seconds * MICROS_PER_SECOND)
    blocks = Blocks(
        points,
        Reach(SPHERE_AXES, km_to_chord(radius_km), between=("t",), unlike=("net",)),
        time_layout(),
    )
    duplicates = _find_best_match(
        blocks,
        build_probes(points, -max_gap_micros, max_gap_micros),
        Preference(order=("id",), closest_in=("t",)),
    )
    return duplicates.select(
        "id",
        col("partner_id").alias("twin_id"),
        (F.abs("delay") / MICROS_PER_SECOND).alias("gap_s"),
        "distance_km",
    )


def assign_aftershocks(
    events: DataFrame, min_mag: float = 5, hours: float = 168, radius_km: float = 50
) -> DataFrame:
    """Assign each event its mainshock, if any: the largest stronger event in the lookback window, earliest on ties."""
    points = select_located_events(events, "mag")
    candidates = points.filter(col("mag") >= min_mag).withColumn(
        "weakness", -col("mag")
    )
    blocks = Blocks(
        candidates,
        Reach(SPHERE_AXES, km_to_chord(radius_km), between=("t",), above=("mag",)),
        time_layout(),
    )
    probes = build_probes(points, -round(hours * MICROS_PER_HOUR), -1)
    preference = Preference(order=("weakness", "t", "id"))
    return _find_best_match(blocks, probes, preference, keep_lone=True).select(
        "id",
        col("partner_id").alias("mainshock_id"),
        (col("delay") / MICROS_PER_HOUR).alias("delay_hours"),
        "distance_km",
    )


def trigger_chains(
    events: DataFrame, hours: float = 24, radius_km: float = 20
) -> DataFrame:
    """Return each event's parent (the latest stronger event in the lookback window), root and generation."""
    points = select_located_events(events, "mag")
    blocks = Blocks(
        points,
        Reach(SPHERE_AXES, km_to_chord(radius_km), between=("t",), above=("mag",)),
        time_layout(),
    )
    parents = _find_best_match(
        blocks,
        build_probes(points, -round(hours * MICROS_PER_HOUR), -1),
        Preference(order=("id",), closest_in=("t",)),
    )
    chains = find_roots(parents.select("id", col("partner_id").alias("parent_id")))
    return points.join(chains, "id", "left").select(
        "id",
        "parent_id",
        coalesce("root_id", "id").alias("root_id"),
        zeroifnull("generation").alias("generation"),
    )


def count_following_events(
    mainshocks: DataFrame, events: DataFrame, hours: float = 24, radius_km: float = 50
) -> DataFrame:
    """Return the count and maximum magnitude of nearby ``events`` within ``hours`` after each mainshock."""
    window_micros = round(hours * MICROS_PER_HOUR)
    reach = Reach(SPHERE_AXES, km_to_chord(radius_km), between=("t",))
    blocks = Blocks(
        select_located_events(events, "mag"),
        reach,
        compact_layout(reach, window_micros),
    )
    # Deduplicate by position and time, since mainshocks with the same origin match the same events.
    origins = stage(
        select_located_events(mainshocks).select(*ORIGIN_COLUMNS).distinct()
    )
    totals = partner_totals(
        blocks, build_probes(origins, 1, window_micros), ORIGIN_COLUMNS, peaks=["mag"]
    )
    mainshock_totals = join_lookup(
        select_located_events(mainshocks, "time", "mag"),
        totals.withColumnRenamed("mag", "peak"),
        ORIGIN_COLUMNS,
        "left",
    )
    return mainshock_totals.selectExpr(
        "id",
        "time",
        "mag",
        "zeroifnull(partners) AS followers",
        "peak AS max_follower_mag",
    )


def _find_best_match(
    blocks: Blocks, probes: DataFrame, preference: Preference, keep_lone: bool = False
) -> DataFrame:
    """Return each probe's best match as ``partner_id``, ``delay`` (microseconds since the match) and ``distance_km``."""
    best_match = get("partners", 0)
    squared_chord = sum((col(axis) - best_match[axis]) ** 2 for axis in SPHERE_AXES)
    return best_partners(
        blocks, probes, ["id", *ORIGIN_COLUMNS], preference, keep_lone
    ).select(
        "id",
        best_match["id"].alias("partner_id"),
        (col("t") - best_match["t"]).alias("delay"),
        when(best_match.isNotNull(), chord_to_km(sqrt(squared_chord))).alias(
            "distance_km"
        ),
    )
