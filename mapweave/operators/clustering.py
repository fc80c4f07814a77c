"""Density-based clustering (DBSCAN) of points on the sphere, with work linear in the number of points.

Points are bucketed into 3D grid cells small enough that all points in a cell are neighbours (Gan and Tao, "DBSCAN
Revisited", 2015), so clusters consist of whole cells. A *dense* cell contains only core points, which are never
distance-joined to those of any dense cell. Each point has a bounded number of other neighbours.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from mapweave.functions.sphere import (
    CHORD_TOLERANCE,
    chord_length,
    distance_m,
    least_chord,
    unit_vector,
    vector_bounds,
)
from mapweave.operators.balance import lookup_join, pair_join
from mapweave.operators.components import label_groups
from mapweave.operators.proximity import cube, distance_join, join_nearby_vectors
from mapweave.operators.summaries import stack
from mapweave.storage import materialize

# Minimum number of distinct positions in a dense cell.
_DENSE_CELL_THRESHOLD = 32
# Maximum number of position pairs for which two subcells are compared by brute force.
_MAX_DIRECT_PAIRS = 1024
_MAX_SPLITS = 16


def density_clusters(
    points: DataFrame, key: str, radius_m: float, min_points: int
) -> DataFrame:
    """Cluster points by ``position`` and return each one's ``role`` (core, border or noise) and ``cluster_id``.

    A core point has at least ``min_points`` within ``radius_m``, including itself. Connected core points form a
    cluster whose ID is their smallest key. A border point joins the neighbouring cluster with the smallest ID.
    """
    cell_size = (chord_length(radius_m) - CHORD_TOLERANCE) / math.sqrt(3)
    positions = _aggregate_positions(points, key, cell_size)
    links = []
    dense_cells = (
        positions.groupBy("node")
        .count()
        .where(col("count") >= max(_DENSE_CELL_THRESHOLD, min_points))
    )
    if dense_cells.isEmpty():
        positions = positions.withColumn("crowded", lit(False))
    else:
        positions = lookup_join(
            positions, dense_cells.selectExpr("node", "true AS crowded"), "node", "left"
        )
        positions = materialize(positions.fillna(False, "crowded"), "spots")
        links = _link_dense_cells(positions.where("crowded"), radius_m, cell_size)

    positions = materialize(_with_core_flag(positions, radius_m, min_points), "spots")
    neighbours = materialize(_find_core_neighbours(positions, radius_m), "contacts")
    cells = (
        positions.where("core")
        .groupBy("node")
        .agg(F.min("first").alias("first"))
        .withColumn("b", col("node"))
    )
    clusters = label_groups(
        cells, "first", stack(neighbours.where("border IS NULL"), *links)
    )

    members = stack(
        positions.where("core").selectExpr("position", "node AS b", "'core' AS role"),
        neighbours.where("border IS NOT NULL").selectExpr(
            "border AS position", "b", "'border' AS role"
        ),
    )
    labels = (
        lookup_join(members, clusters, "b")
        .groupBy("position", "role")
        .agg(F.min("group_id").alias("cluster_id"))
    )
    labelled = lookup_join(points.select(key, "position"), labels, "position", "left")
    return labelled.select(
        key, coalesce("role", lit("noise")).alias("role"), "cluster_id"
    )


def _aggregate_positions(points: DataFrame, key: str, cell_size: float) -> DataFrame:
    """Return distinct positions with their point count (``points``), smallest key (``first``) and cell (``node``)."""
    positions = points.groupBy("position").agg(
        F.min(key).alias("first"), F.count("*").alias("points")
    )
    positions = positions.withColumn("vector", unit_vector("position")).withColumn(
        "node", cube("vector", cell_size)
    )
    # The three cell coordinates pack into one long unless the radius is below about ten metres.
    node_sql = (
        "shiftleft(node.x, 42) + shiftleft(node.y, 21) + node.z"
        if cell_size > 2**-20
        else "string(node)"
    )
    return materialize(positions.withColumn("node", expr(node_sql)), "spots")


def _with_core_flag(
    positions: DataFrame, radius_m: float, min_points: int
) -> DataFrame:
    sparse_df = positions.where("NOT crowded").select("position")
    pairs = distance_join(
        sparse_df,
        "position",
        positions.selectExpr("position AS other", "points"),
        "other",
        radius_m,
    )
    core_flags = pairs.groupBy("position").agg(
        (F.sum("points") >= min_points).alias("core")
    )
    return (
        positions.drop("vector", "points")
        .join(core_flags, "position", "left")
        .fillna(True, "core")
    )


def _find_core_neighbours(positions: DataFrame, radius_m: float) -> DataFrame:
    """Find cells ``b`` with a core point that neighbours either a core point in cell ``a`` or a ``border`` position."""
    sparse_df = positions.where("NOT crowded").selectExpr(
        "node AS a", "IF(core, NULL, position) AS border", "position"
    )
    core_df = positions.where("core").selectExpr(
        "node AS b", "position AS other", "crowded"
    )
    pairs = distance_join(sparse_df, "position", core_df, "other", radius_m)
    return (
        pairs.where("border IS NOT NULL OR a < b OR crowded")
        .select("a", "b", "border")
        .distinct()
    )


def _link_dense_cells(
    dense_df: DataFrame, radius_m: float, cell_size: float
) -> list[DataFrame]:
    """Return DataFrames of links between dense cells ``a`` and ``b`` with points within ``radius_m`` of each other.

    Most cell pairs are resolved by their bounding boxes or one representative point each. The rest are repeatedly
    subdivided, pruning out-of-range subcells, until few enough points remain to compare by brute force.
    """
    max_chord = chord_length(radius_m) + CHORD_TOLERANCE
    within_radius = distance_m("a_position", "b_position") <= radius_m
    summaries = [
        _summarize_subcells(dense_df, side, cell_size, cell_size) for side in "ab"
    ]
    pairs = join_nearby_vectors(
        summaries[0], "a_low", summaries[1], "b_low", 2 * max_chord
    ).where("a < b")
    links = []
    for depth in count():
        candidates = pairs.where(
            least_chord(("a_low", "a_high"), ("b_low", "b_high")) <= max_chord
        )
        is_leaf = (col("a_spots") <= _MAX_DIRECT_PAIRS / col("b_spots")) | lit(
            depth == _MAX_SPLITS
        )
        checked = candidates.select(
            "a",
            "b",
            "a_part",
            "b_part",
            within_radius.alias("linked"),
            is_leaf.alias("few"),
        )
        checked = materialize(checked, "crowd-pairs")
        linked = checked.where("linked").select("a", "b").distinct()
        unresolved = checked.join(linked, ["a", "b"], "left_anti")

        leaf_pairs = unresolved.where("few")
        pairs = unresolved.where("NOT few")
        for side in "ab":
            positions = dense_df.select("node", cube("vector", cell_size), "position")
            leaf_pairs = pair_join(
                leaf_pairs,
                positions.toDF(side, f"{side}_part", f"{side}_position"),
                [side, f"{side}_part"],
            )
        links += [linked, leaf_pairs.where(within_radius).select("a", "b").distinct()]
        if pairs.isEmpty():
            return links
        pairs = pairs.selectExpr("a", "b", "a_part AS a_parent", "b_part AS b_parent")
        for side in "ab":
            pairs = pairs.join(
                _summarize_subcells(dense_df, side, cell_size, cell_size / 4),
                [side, f"{side}_parent"],
            )
        cell_size /= 4


def _summarize_subcells(
    dense_df: DataFrame, prefix: str, parent_size: float, cell_size: float
) -> DataFrame:
    """Return each subcell's position count, bounding box and representative position, in ``prefix``-ed columns."""
    cell_cols = cube("vector", parent_size).alias("parent"), cube(
        "vector", cell_size
    ).alias("part")
    aggregates = (
        F.count("*").alias("spots"),
        F.min("position").alias("position"),
        *vector_bounds("vector"),
    )
    subcells = dense_df.groupBy("node", *cell_cols).agg(*aggregates)
    return subcells.toDF(prefix, *(f"{prefix}_{name}" for name in subcells.columns[1:]))
