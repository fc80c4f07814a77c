"""Spherical k-means for grouping geographic points into compact clusters around hubs."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    expr,
    lit,
    log,
    min_by,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from mapweave.functions.sphere import AXES, unit_vector
from mapweave.storage import materialize

# Convergence threshold: stop when updating the centres would reduce the total cost by less than this fraction.
_TOLERANCE = 0.002


def assign_hubs(points: DataFrame, num_hubs: int) -> DataFrame:
    """Fit hubs and replace ``position`` with the nearest one: ``hub`` (1-based), ``hub_lon`` and ``hub_lat``.

    A point's cost is its squared chord distance to the hub. No cluster is empty, so the number of hubs is capped
    at the number of distinct positions. The result does not depend on row order.
    """
    # Normalize equivalent coordinates: longitude -180 becomes 180, and the poles get longitude 0.
    lon = "CASE WHEN abs(position.lat) = 90 THEN 0D WHEN position.lon = -180 THEN 180D ELSE position.lon END"
    points = points.withColumn(
        "position", expr(f"struct({lon} AS lon, position.lat AS lat)")
    )
    points = materialize(
        points.withColumn("_vector", unit_vector("position")).drop("position"), "points"
    )
    centres = _refine_centres(points, _init_centres(points, num_hubs))
    lons = [math.degrees(math.atan2(y, x)) for x, y, _ in centres]
    lats = [math.degrees(math.atan2(z, math.hypot(x, y))) for x, y, z in centres]
    hub_cols = {
        name: element_at(lit(axis), col("hub"))
        for name, axis in (("hub_lon", lons), ("hub_lat", lats))
    }
    return (
        _assign_nearest_centre(points, centres)
        .withColumns(hub_cols)
        .drop("_vector", "_cost")
    )


def _assign_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    deltas = [
        [f"(_vector.{axis} - ({coord!r}D))" for axis, coord in zip(AXES, centre)]
        for centre in centres.tolist()
    ]
    costs_sql = ", ".join(
        " + ".join(f"{delta} * {delta}" for delta in centre_deltas)
        for centre_deltas in deltas
    )
    with_cost = points.selectExpr(
        "*", f"array({costs_sql}) AS _costs", "array_min(_costs) AS _cost"
    )
    return with_cost.selectExpr("*", "int(array_position(_costs, _cost)) AS hub").drop(
        "_costs"
    )


def _refine_centres(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm to convergence. Each iteration is one aggregation that returns a row per hub."""
    sums = array(*(F.sum(f"_vector.{axis}") for axis in AXES)).alias("sum")
    while True:
        assigned = _assign_nearest_centre(points, centres)
        cluster_stats = (
            assigned.groupBy("hub").agg(sums, F.sum("_cost").alias("cost")).collect()
        )
        if not cluster_stats:
            return centres
        cluster_ids = [row.hub - 1 for row in cluster_stats]
        if empty_clusters := sorted(set(range(len(centres))) - set(cluster_ids)):
            max_cost, farthest_point = assigned.agg(
                F.max(struct("_cost", "_vector"))
            ).first()[0]
            if max_cost == 0:
                return np.delete(centres, empty_clusters, axis=0)
            centres[empty_clusters[0]] = farthest_point
            continue
        vector_sums = np.array([row.sum for row in cluster_stats])
        new_centres = _normalize_vectors(vector_sums, centres[cluster_ids])
        cost_reduction = np.linalg.norm(vector_sums, axis=1) @ (
            (new_centres - centres[cluster_ids]) ** 2
        ).sum(axis=1)
        if (
            cost_reduction
            <= _TOLERANCE * sum(row.cost for row in cluster_stats) + 1e-15
        ):
            return centres
        centres[cluster_ids] = new_centres


def _normalize_vectors(vectors: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=fallback.copy(), where=norms > 0)


def _init_centres(points: DataFrame, num_hubs: int) -> np.ndarray:
    """Run k-means++ over all points, sampling each centre in proportion to its cost under the previous centres.

    Each sample takes one aggregation: every position gets an exponential variate derived from its hash and divided
    by its weight, and the smallest is selected. The result is therefore independent of row order and partitioning.
    """
    positions = materialize(points.groupBy("_vector").count(), "positions")
    centres = np.empty((0, len(AXES)))
    while len(centres) < num_hubs:
        with_cost = (
            _assign_nearest_centre(positions, centres)
            if len(centres)
            else positions.withColumn("_cost", lit(1.0))
        )
        uniform_hash = (
            shiftrightunsigned(xxhash64("_vector", lit(len(centres))), 12) + 0.5
        ) / 2.0**52
        sampling_key = try_divide(-log(uniform_hash), col("count") * col("_cost"))
        next_centre = with_cost.agg(min_by("_vector", sampling_key)).first()[0]
        if next_centre is None:
            break
        centres = np.vstack([centres, next_centre])
    return centres if len(centres) else np.eye(1, len(AXES))
