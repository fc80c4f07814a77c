"""Snaps points to the nearest line within a maximum distance."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    dense_rank,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    radians,
)

from mapweave.functions import geometry
from mapweave.functions.boxes import make_box
from mapweave.operators.balance import repartition_across_cores, lookup_join
from mapweave.operators.grid import box_pairs
from mapweave.operators.summaries import stack
from mapweave.storage import materialize

METRES_PER_DEGREE = 111195.0

# An extra pass over all points and edges costs about as much as evaluating this many candidates per row.
_CANDIDATES_PER_ROW = 64
_WIDENING = 4


def snap_to_lines(
    points: DataFrame,
    key: str,
    lines: DataFrame,
    line_key: str,
    metres: float,
    tie_m: float = 0.001,
) -> DataFrame:
    """Return ``key``, the nearest ``line_key`` and ``distance_m`` for each point within ``metres`` of a line.

    Points need a ``position`` and a unique key. Distance uses a local planar projection around the point, and
    longitudes do not wrap. Lines within ``tie_m`` of the minimum distance are tied; the smallest key is chosen.

    Positions are deduplicated before the search. For dense inputs, the search starts with a small radius
    and expands it only for positions that are still unmatched.
    """
    points = materialize(points.select(key, "position"), "points")
    edges = _extract_edges_with_bbox(lines, line_key)
    work = points.count() * _CANDIDATES_PER_ROW
    unmatched = repartition_across_cores(
        points.select("position").distinct(), "position", work=work
    )
    matches = []
    for level in range(_narrowings(unmatched, edges, metres), 0, -1):
        matches.append(
            materialize(
                _nearest(unmatched, edges, line_key, metres / _WIDENING**level, tie_m),
                "snaps",
            )
        )
        unmatched = unmatched.join(matches[-1], "position", "left_anti")
    matches.append(_nearest(unmatched, edges, line_key, metres, tie_m))
    return lookup_join(points, stack(*matches), "position").drop("position")


def _narrowings(positions: DataFrame, edges: DataFrame, metres: float) -> int:
    """Estimate from grid cell counts how many radius reductions are needed to stay within ``_CANDIDATES_PER_ROW``."""
    cell_size = 2 * max(metres, 1) / METRES_PER_DEGREE
    combined = positions.selectExpr("position.*", "true AS is_point").union(
        edges.selectExpr("x0", "y0", "false")
    )
    cells = combined.groupBy(
        floor(col("lon") / cell_size), floor(col("lat") / cell_size)
    )
    cells = cells.agg(
        expr("double(count_if(is_point)) * count_if(NOT is_point) AS pairs"),
        count("*").alias("own"),
    )
    pairs_per_row = cells.selectExpr("sum(pairs) / sum(own)").first()[0] or 1
    return max(
        math.ceil(math.log(pairs_per_row / _CANDIDATES_PER_ROW, _WIDENING**2)), 0
    )


def _nearest(
    positions: DataFrame, edges: DataFrame, line_key: str, metres: float, tie_m: float
) -> DataFrame:
    key, radius_m = "position", metres + tie_m
    candidates = _with_distance(
        box_pairs(_with_search_boxes(positions, radius_m), edges)
    )
    # All ties fall in the two lowest distance bands. Spark pushes this rank limit below the shuffle.
    band_rank = dense_rank().over(
        Window.partitionBy(key).orderBy(floor(col("distance_m") / (2 * tie_m)))
    )
    return (
        candidates.where(col("distance_m") <= radius_m)
        .select(key, line_key, "distance_m", band_rank.alias("band"))
        .where("band <= 2")
        .withColumn("least", F.min("distance_m").over(Window.partitionBy(key)))
        .where((col("least") <= metres) & (col("distance_m") <= col("least") + tie_m))
        .groupBy(key)
        .agg(F.min(line_key).alias(line_key), F.min("least").alias("distance_m"))
    )


def _with_search_boxes(points: DataFrame, metres: float) -> DataFrame:
    lon = col("position.lon")
    lat = col("position.lat")
    lon_scale = cos(radians(lat))
    delta_lat = 1.000001 * metres / METRES_PER_DEGREE
    delta_lon = least(delta_lat / lon_scale, lit(360.0))
    bbox = make_box(lon - delta_lon, lat - delta_lat, lon + delta_lon, lat + delta_lat)
    return points.select(
        "position", lon, lat, lon_scale.alias("squeeze"), bbox.alias("bbox")
    )


def _extract_edges_with_bbox(lines: DataFrame, line_key: str) -> DataFrame:
    """Return deduplicated edges, each with its ``bbox`` and the smallest key among the lines that share it."""
    edges = lines.select(line_key, inline(geometry.edges("geometry")))
    distinct_edges = edges.groupBy("x0", "y0", "x1", "y1").agg(
        F.min(line_key).alias(line_key)
    )
    bbox = make_box(
        least("x0", "x1"), least("y0", "y1"), greatest("x0", "x1"), greatest("y0", "y1")
    )
    return materialize(distinct_edges, "edges").withColumn("bbox", bbox)


def _with_distance(pairs: DataFrame) -> DataFrame:
    """Add the point-to-edge distance as ``distance_m``.

    With the point as origin, the edge starts at (ax, ay) and has direction vector (dx, dy). ``along`` is the
    fractional position of the closest point on the edge.
    """
    offset_x = "(ax + along * dx)"
    offset_y = "(ay + along * dy)"
    return (
        pairs.selectExpr("*", "(x0 - lon) * squeeze AS ax", "y0 - lat AS ay")
        .selectExpr("*", "(x1 - x0) * squeeze AS dx", "y1 - y0 AS dy")
        .selectExpr(
            "*",
            "least(1D, greatest(0D, try_divide(-ax * dx - ay * dy, dx * dx + dy * dy))) AS along",
        )
        .selectExpr(
            "*",
            f"{METRES_PER_DEGREE}D * sqrt({offset_x} * {offset_x} + {offset_y} * {offset_y}) AS distance_m",
        )
    )
