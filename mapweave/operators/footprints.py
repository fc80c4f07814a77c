"""Spatial relationships between geometries in a single layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, least, struct

from mapweave.functions import geometry
from mapweave.functions.batch import evaluate_once
from mapweave.operators.balance import expand_member_pairs
from mapweave.operators.components import label_groups
from mapweave.operators.grid import self_shape_pairs
from mapweave.operators.spatial_join import spatial_self_join
from mapweave.operators.summaries import stack, union_by, with_bbox
from mapweave.storage import materialize


def touching_groups(features: DataFrame, key: str) -> DataFrame:
    """Return the ``group_id`` and ``group_size`` per ``key``, grouping intersecting features into connected components.

    Identical geometries are deduplicated into one graph node, so they are never compared pairwise.
    """
    node = geometry.digest("geometry").alias("node")
    distinct_shapes = with_bbox(features.groupBy("geometry").count()).where(
        "bbox IS NOT NULL"
    )
    shapes = materialize(distinct_shapes.select(node, "*"), "shapes")
    links = spatial_self_join(shapes.drop("count"), "node").toDF("a", "b")
    self_loops = shapes.where("count > 1").selectExpr("node AS a", "node AS b")
    return label_groups(features.select(key, node), key, stack(links, self_loops))


def near_duplicates(features: DataFrame, key: str, min_iou: float) -> DataFrame:
    """Find pairs ``a < b`` of valid shapes whose planar intersection over union (``overlap``) is at least ``min_iou``.

    ``min_iou`` must be positive. Identical geometries are deduplicated before comparison.
    """
    properties = struct(
        geometry.validity("geometry")["status"].alias("status"),
        geometry.planar_area("geometry").alias("area"),
        geometry.extent("geometry").alias("bbox"),
    )
    geometry_hash = geometry.digest("geometry").alias("value")
    shapes = (
        features.groupBy("geometry")
        .count()
        .select(geometry_hash, "*", inline(array(properties)))
    )
    shapes = materialize(
        shapes.where("status = 'valid' AND area > 0").drop("status"), "shapes"
    )

    # Bounding box overlap is an upper bound on intersection area, which prunes most pairs before any geometry is read.
    sides = (
        f"(least(left_box.{v}max, right_box.{v}max) - greatest(left_box.{v}min, right_box.{v}min))"
        for v in "xy"
    )
    max_intersection = least(expr(" * ".join(sides)), "left_area", "right_area")
    total_area = col("left_area") + col("right_area")
    similar_pairs = (
        self_shape_pairs(shapes.drop("count").withColumn("box", col("bbox")), "value")
        .where(max_intersection * 1.000001 >= total_area * min_iou / (1 + min_iou))
        .withColumn(
            "shared", evaluate_once(geometry.common_area("left_shape", "right_shape"))
        )
        # Round to 12 decimals to remove floating-point noise, so equal shapes score exactly 1.
        .withColumn(
            "overlap", F.round(col("shared") / (total_area - col("shared")), 12)
        )
        .where(col("overlap") >= min_iou)
        .selectExpr("left_value AS value_a", "right_value AS value_b", "overlap")
    )
    exact_duplicates = shapes.where(f"count > 1 AND {min_iou} <= 1").selectExpr(
        "value", "value", "1D"
    )
    members = features.select(
        col(key).alias("key"), evaluate_once(geometry_hash).alias("value")
    )
    return expand_member_pairs(similar_pairs.union(exact_duplicates), members).select(
        "a", "b", "overlap"
    )


def shared_borders(areas: DataFrame, key: str) -> DataFrame:
    """For each area pair ``a < b``, merge the ``edges`` only those two share into one ``geometry`` with its ``bbox``.

    Edges are matched on exact endpoints in either direction, using an aggregation instead of a self-join of areas.
    """
    edges = areas.select(key, inline(geometry.edges("geometry"))).where(
        "x0 != x1 OR y0 != y1"
    )
    endpoints_sql = (
        "sort_array(array(struct(x0 AS x, y0 AS y), struct(x1 AS x, y1 AS y))) AS ends"
    )
    shared_edges = (
        edges.selectExpr(key, endpoints_sql)
        .distinct()
        .groupBy("ends")
        .agg(F.min(key).alias("a"), F.max(key).alias("b"), count("*").alias("owners"))
        .where("owners = 2")
    )
    lines = shared_edges.select(
        "a", "b", geometry.make_line("ends.x", "ends.y").alias("geometry")
    )
    return union_by(lines, "a", "b").withColumnRenamed("features", "edges")
