"""Joins and counts by great-circle distance between points.

Points are bucketed into a 3D grid over the unit sphere, so the antimeridian and the poles need no special handling.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from mapweave.functions import geometry
from mapweave.functions.batch import evaluate_once
from mapweave.functions.sphere import (
    AXES,
    CHORD_TOLERANCE,
    chord_length,
    distance_m,
    greatest_chord,
    least_chord,
    unit_vector,
    vector_bounds,
)
from mapweave.operators.balance import pair_join
from mapweave.operators.summaries import stack
from mapweave.storage import materialize

# Resolution of the grid used to pre-aggregate point counts, in cubes per search radius.
_CUBES_PER_RADIUS = 16


def with_position(features: DataFrame, output_col: str = "position") -> DataFrame:
    """Replace ``geometry`` with a position column, keeping only rows with a parseable, non-empty point."""
    df = features.withColumn(output_col, evaluate_once(geometry.position("geometry")))
    return df.where(col(output_col).isNotNull()).drop("geometry")


def cube(vector_col: str, cube_size: float) -> Column:
    """Return the grid coordinates of the cube, with side length ``cube_size``, that contains a vector."""
    return expr(
        f"struct({', '.join(f'floor({vector_col}.{axis} / {cube_size}D) AS {axis}' for axis in AXES)})"
    )


def join_nearby_vectors(
    left: DataFrame,
    left_vector: str,
    right: DataFrame,
    right_vector: str,
    radius: float,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join rows with equal ``on`` keys whose vectors are at most ``radius`` apart, within rounding tolerance.

    Each right row is replicated to the cubes within ``radius`` (about five), so pass the smaller side as ``right``.
    """
    radius += CHORD_TOLERANCE
    cube_size = 3 * radius
    for axis in AXES:
        first, last = (
            f"floor(({right_vector}.{axis} {sign} {radius}D) / {cube_size}D)"
            for sign in "-+"
        )
        right = right.selectExpr("*", f"explode(sequence({first}, {last})) AS _{axis}")
    left = left.selectExpr(
        "*",
        *(f"floor({left_vector}.{axis} / {cube_size}D) AS _{axis}" for axis in AXES),
    )
    cube_cols = [f"_{axis}" for axis in AXES]
    distance = least_chord((left_vector, left_vector), (right_vector, right_vector))
    return (
        pair_join(left, right, [*on, *cube_cols])
        .where(distance <= radius)
        .drop(*cube_cols)
    )


def distance_join(
    left: DataFrame,
    left_on: str,
    right: DataFrame,
    right_on: str,
    radius_m: float,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join rows with equal ``on`` keys whose positions are at most ``radius_m`` apart, and add ``distance_m``."""
    left = left.withColumn("_from", unit_vector(left_on))
    right = right.withColumn("_to", unit_vector(right_on))
    pairs = join_nearby_vectors(
        left, "_from", right, "_to", chord_length(radius_m), on
    ).drop("_from", "_to")
    return pairs.withColumn("distance_m", distance_m(left_on, right_on)).where(
        col("distance_m") <= radius_m
    )


def count_within_distance(
    centres: DataFrame, key: str, points: DataFrame, radius_m: float, is_marked: Column
) -> DataFrame:
    """Return the ``points`` and ``marked`` counts within ``radius_m`` of each centre, and ``nearest_marked_m``.

    Both tables need a ``position`` column. Centres with no points in range are omitted. Counts are pre-aggregated
    per small cube; individual points are checked only in cubes that lie on a search circle's boundary or may
    contain its nearest marked point.
    """
    radius = chord_length(radius_m)
    cube_size = max(radius, CHORD_TOLERANCE) / _CUBES_PER_RADIUS
    positions = points.groupBy("position").agg(
        count("*").alias("points"), count_if(is_marked).alias("marked")
    )
    positions = positions.withColumn("vector", unit_vector("position")).withColumn(
        "cube", cube("vector", cube_size)
    )
    positions = materialize(positions, "spots")
    totals = [F.sum(name).alias(name) for name in ("points", "marked")]
    cubes = positions.groupBy("cube").agg(*totals, *vector_bounds("vector"))

    circles = centres.select(
        key, col("position").alias("centre"), unit_vector("position").alias("axis")
    )
    min_chord, max_chord = (
        chord_fn(("low", "high"), ("axis", "axis"))
        for chord_fn in (least_chord, greatest_chord)
    )
    candidates = join_nearby_vectors(
        cubes, "low", circles, "axis", radius + cube_size * math.sqrt(3)
    )
    candidates = candidates.where(min_chord <= radius + CHORD_TOLERANCE).withColumn(
        "nearest_bound",
        F.min(when(col("marked") > 0, max_chord)).over(Window.partitionBy(key)),
    )
    # Boundary cubes need every point checked. Interior cubes need only their totals and possibly their marked points.
    detail_levels = (
        when(max_chord >= radius - CHORD_TOLERANCE, lit(["every"]))
        .when(
            min_chord <= col("nearest_bound") + CHORD_TOLERANCE,
            lit(["total", "marked"]),
        )
        .otherwise(lit(["total"]))
    )
    requests = materialize(
        candidates.select(
            key, "centre", "cube", explode(detail_levels).alias("detail")
        ),
        "requests",
    )
    contents = stack(
        positions.selectExpr(
            "cube",
            "'every' AS detail",
            "position",
            "points",
            "marked",
            "marked > 0 AS wanted",
        ),
        positions.where("marked > 0").selectExpr(
            "cube", "'marked' AS detail", "position", "true AS wanted"
        ),
        cubes.selectExpr("cube", "'total' AS detail", "points", "marked"),
    )
    distance = distance_m("centre", "position")
    matches = pair_join(contents, requests, ["cube", "detail"]).where(
        coalesce(distance <= radius_m, lit(True))
    )
    return matches.groupBy(key).agg(
        *totals, F.min(when(col("wanted"), distance)).alias("nearest_marked_m")
    )
