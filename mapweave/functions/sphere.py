"""Distances on a spherical Earth model. A position is a ``struct<lon, lat>`` in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

from mapweave.functions.batch import as_column

EARTH_RADIUS_M = 6371008.8
MILE_M = 1609.34
AXES = ("x", "y", "z")

# Rounding tolerance when accepting or pruning pairs by chord length; under a millimetre on the ground.
CHORD_TOLERANCE = 1e-12


def is_valid_lon_lat(lon: Column | str, lat: Column | str) -> Column:
    """Check whether longitude is in [-180, 180] and latitude is in [-90, 90]. Never true for null or NaN."""
    return as_column(lon).between(-180, 180) & as_column(lat).between(-90, 90)


def distance_m(a: str, b: str) -> Column:
    """Compute the great-circle distance in metres between two position columns, using the haversine formula."""
    haversine = (
        f"pow(sin(radians({b}.lat - {a}.lat) / 2), 2)"
        f" + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)"
    )
    both_not_null = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return expr(
        f"IF({both_not_null}, {2 * EARTH_RADIUS_M}D * asin(sqrt(least({haversine}, 1D))), NULL)"
    )


def unit_vector(position_col: str) -> Column:
    """Convert a position to a ``struct<x, y, z>`` unit vector, avoiding antimeridian and polar discontinuities."""
    lon = f"radians({position_col}.lon)"
    lat = f"radians({position_col}.lat)"
    return expr(
        f"struct(cos({lat}) * cos({lon}) AS x, cos({lat}) * sin({lon}) AS y, sin({lat}) AS z)"
    )


def chord_length(metres: float) -> float:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(min(metres / EARTH_RADIUS_M, math.pi) / 2)


def vector_bounds(low_col: str, high_col: str | None = None) -> list[Column]:
    """Aggregate a group's vectors or 3-D boxes into the ``low`` and ``high`` corners of their bounding box."""
    return [
        expr(
            f"struct({', '.join(f'{agg_func}({corner}.{axis}) AS {axis}' for axis in AXES)}) AS {name}"
        )
        for name, agg_func, corner in (
            ("low", "min", low_col),
            ("high", "max", high_col or low_col),
        )
    ]


def least_chord(a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Compute the minimum distance between two 3-D boxes, each given as its low and high corner column names."""
    return _norm(
        [
            f"greatest({a[0]}.{v} - {b[1]}.{v}, {b[0]}.{v} - {a[1]}.{v}, 0D)"
            for v in AXES
        ]
    )


def greatest_chord(a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Compute the maximum distance between two 3-D boxes, each given as its low and high corner column names."""
    return _norm(
        [f"greatest({a[1]}.{v} - {b[0]}.{v}, {b[1]}.{v} - {a[0]}.{v})" for v in AXES]
    )


def _norm(terms: list[str]) -> Column:
    return expr(f"sqrt({' + '.join(f'{term} * {term}' for term in terms)})")
