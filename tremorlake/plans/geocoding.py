"""Reverse geocoding and proximity queries against a gazetteer of populated places."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    rint,
    sqrt,
    struct,
    zeroifnull,
)

from tremorlake.functions.geo import (
    SPHERE_AXES,
    km_to_chord,
    chord_to_km,
    unit_vector,
    is_valid_position,
    z_order,
)
from tremorlake.operators.lookup import Lookup, join_lookup
from tremorlake.operators.proximity import (
    Blocks,
    Preference,
    Reach,
    best_partners,
    nearest_search,
    partner_totals,
)
from tremorlake.plans.quality import parse_places

# Chord lengths that differ by less than this (under a micrometre on the ground) are treated as equal.
_CHORD_RESOLUTION = 1e-13


def reverse_geocode(points: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add ``place_id``, ``region``, ``country`` and ``distance_deg`` of the nearest place.

    Distance is Euclidean in degrees, with no antimeridian wrap and no limit, so offshore events get a country too.
    Ties are broken by smallest ``place_id``. A null name or an empty gazetteer yields ``unknown``.
    """
    return build_geocoder(gazetteer)(points)


def build_geocoder(gazetteer: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Size and index the gazetteer once, returning a reusable :func:`reverse_geocode`, e.g. for micro-batches."""
    places = gazetteer.selectExpr(
        "place_id", "lat AS latitude", "lon AS longitude", "admin1", "cc"
    )
    preference = Preference(order=("place_id",), closest_in=("latitude", "longitude"))
    place = col("partners")[0]
    place_cols = {
        "place_id": place["place_id"],
        "region": _fill_unknown(place["admin1"]),
        "country": _fill_unknown(place["cc"]),
        "distance_deg": sqrt(place["cost"]),
    }
    with_nearest = nearest_search(places, preference, span=360)
    return lambda points: with_nearest(points).withColumns(place_cols).drop("partners")


def reverse_geocode_by_cell(
    points: DataFrame, gazetteer: DataFrame, cells_per_degree: int = 16
) -> DataFrame:
    """Approximate :func:`reverse_geocode` by assigning each point the place nearest to its grid cell's centre.

    The search runs once per occupied cell instead of once per point, and the results are joined back to the points.
    The assigned place is at most one cell diagonal farther than the true nearest: 0.09 degrees by default.
    """
    centre = {
        name: rint(col(name) * cells_per_degree) / cells_per_degree
        for name in ("latitude", "longitude")
    }
    cells = reverse_geocode(
        points.withColumns(centre).select(*centre).distinct(), gazetteer
    )
    join_keys = {f"cell_{name}": value for name, value in centre.items()}
    geocoded = join_lookup(
        points.withColumns(join_keys),
        cells.withColumns(join_keys).select(*join_keys, "place_id"),
        join_keys,
        "left",
    )
    delta_lat = col("latitude") - col("lat")
    delta_lon = col("longitude") - col("lon")
    return (
        Lookup(gazetteer.drop("name"), ["place_id"])
        .join(geocoded, "left")
        .select(
            *points.columns,
            "place_id",
            _fill_unknown(col("admin1")).alias("region"),
            _fill_unknown(col("cc")).alias("country"),
            sqrt(delta_lat * delta_lat + delta_lon * delta_lon).alias("distance_deg"),
        )
    )


def find_nearest_places(
    events: DataFrame, gazetteer: DataFrame, count: int = 3
) -> DataFrame:
    """Return the ``count`` nearest places by great-circle distance for each event with a valid position."""
    nearest = _with_great_circle_nearest(
        events.filter(is_valid_position()), gazetteer.drop("admin1", "cc"), count
    )
    ranked = nearest.select("id", posexplode("partners").alias("rank", "place"))
    return ranked.select(
        "id",
        (col("rank") + 1).alias("place_rank"),
        "place.place_id",
        "place.name",
        chord_to_km(sqrt("place.cost")).alias("distance_km"),
    )


def place_exposure(
    events: DataFrame, gazetteer: DataFrame, min_mag: float = 4, radius_km: float = 100
) -> DataFrame:
    """Compute the event count, maximum magnitude and minimum distance for every place.

    Only events within ``radius_km`` and with a magnitude of at least ``min_mag`` are included.
    """
    search_radius = Reach(SPHERE_AXES, km_to_chord(radius_km))
    eligible_events = events.filter(
        is_valid_position() & (col("mag") >= min_mag)
    ).withColumns(unit_vector())
    sort_keys = [z_order(dict.fromkeys(SPHERE_AXES, 2)), col("id")]
    blocks = Blocks(
        eligible_events.select("id", "mag", *SPHERE_AXES), search_radius, sort_keys
    )
    places = gazetteer.withColumns(unit_vector("lat", "lon")).select(
        "place_id", *SPHERE_AXES
    )
    totals = partner_totals(
        blocks, places, ["place_id"], peaks=["mag"]
    ).withColumnRenamed("partners", "events")
    nearest = best_partners(
        blocks, places, ["place_id"], Preference(order=("id",), closest_in=SPHERE_AXES)
    )
    return (
        places.join(totals, "place_id", "left")
        .join(nearest, "place_id", "left")
        .select(
            "place_id",
            zeroifnull("events").alias("earthquakes_count"),
            col("mag").alias("max_mag"),
            chord_to_km(sqrt(col("partners")[0]["cost"])).alias("nearest_km"),
        )
    )


def find_metric_mismatches(events: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Find events whose ``region`` or ``country`` differs from that of the nearest place by great-circle distance.

    Euclidean distance in degrees overstates east-west distances near the poles and does not wrap at the antimeridian.
    """
    geocoded = reverse_geocode(
        events.filter(is_valid_position()).select("id", "latitude", "longitude"),
        gazetteer,
    )
    place = col("partners")[0]
    compared = _with_great_circle_nearest(
        geocoded, gazetteer.drop("name"), count=1
    ).select(
        "id",
        "region",
        "country",
        _fill_unknown(place["admin1"]).alias("nearest_region"),
        _fill_unknown(place["cc"]).alias("nearest_country"),
        chord_to_km(sqrt(place["cost"])).alias("nearest_km"),
    )
    return compared.filter("region != nearest_region OR country != nearest_country")


def compute_area_agreement(events: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Measure how well the geocoded countries agree with the feed's ``place`` text.

    Events with the same parsed ``area`` should geocode to one country. A low ``usual_share`` indicates a
    border, a gap in the gazetteer or wrong coordinates.
    """
    events_with_area = parse_places(
        events.select("latitude", "longitude", "place")
    ).filter(col("area").isNotNull())
    counts = (
        reverse_geocode(events_with_area, gazetteer).groupBy("area", "country").count()
    )
    return counts.groupBy("area").agg(
        F.sum("count").alias("earthquakes_count"),
        F.count("*").alias("countries"),
        F.min(struct(-col("count"), "country"))["country"].alias("usual_country"),
        (F.max("count") / F.sum("count")).alias("usual_share"),
    )


def _with_great_circle_nearest(
    points: DataFrame, places: DataFrame, count: int
) -> DataFrame:
    preference = Preference(
        order=("place_id",),
        closest_in=SPHERE_AXES,
        count=count,
        grain=_CHORD_RESOLUTION,
    )
    place_vectors = places.withColumns(unit_vector("lat", "lon")).drop("lat", "lon")
    return nearest_search(place_vectors, preference, span=2)(
        points.withColumns(unit_vector())
    )


def _fill_unknown(name: Column) -> Column:
    return coalesce(name, lit("unknown"))
