"""Geospatial helpers.

Positions are represented as points on the unit sphere. The chord length between two points increases with
their great-circle distance, so the poles and the antimeridian need no special handling.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    expr,
    floor,
    get,
    lit,
    pmod,
    radians,
    shiftright,
    sin,
    when,
)

EARTH_RADIUS_KM = 6371.0
SPHERE_AXES = ("x", "y", "z")


def is_valid_position() -> Column:
    """Check that ``latitude`` and ``longitude`` are in range. The tables do not enforce this constraint."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def unit_vector(
    lat_col: str = "latitude", lon_col: str = "longitude"
) -> dict[str, Column]:
    """Convert a position in degrees to the unit vector columns ``x``, ``y`` and ``z``."""
    lat_rad = radians(lat_col)
    lon_rad = radians(lon_col)
    return {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }


def km_to_chord(distance_km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / (2 * EARTH_RADIUS_KM), math.pi / 2))


def chord_to_km(chord_length: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in km."""
    return (
        2
        * EARTH_RADIUS_KM
        * asin(when(chord_length > 2, 1.0).otherwise(chord_length / 2))
    )


def grid_cell(cell_size_deg: float) -> dict[str, Column]:
    """Return the ``lat_cell`` and ``lon_cell`` indices of a valid position on a square grid."""
    return {
        "lat_cell": floor(col("latitude") / cell_size_deg).try_cast("int"),
        "lon_cell": floor(col("longitude") / cell_size_deg).try_cast("int"),
    }


def z_order(periods: Mapping[str, float], bits: int = 20) -> Column:
    """Build a Z-order (Morton) sort key that clusters rows with similar values in all the given columns.

    Each column is taken modulo its period and quantized to ``bits`` bits; the total must not exceed 63 bits.
    Reinterpreting the bits in a larger base spreads them out so they can be interleaved with the other columns' bits.
    """
    base = 2 ** len(periods)
    bit_spread_lookup = expr(
        "array({})".format(
            ", ".join(f"{int(f'{byte:b}', base)}L" for byte in range(256))
        )
    )
    sort_key = lit(0)
    for col_name, period in periods.items():
        bucket = pmod(floor(col(col_name) / period * 2**bits), lit(2**bits)).cast("int")
        sort_key *= 2
        for shift in range(0, bits, 8):
            sort_key += (
                get(bit_spread_lookup, shiftright(bucket, shift).bitwiseAND(255))
                * base**shift
            )
    return sort_key
