"""Joins on exact planar intersection. Touching geometries match; null, empty or unreadable ones never do."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, min_by, when

from mapweave.functions import geometry
from mapweave.functions.batch import evaluate_once
from mapweave.functions.boxes import make_box
from mapweave.layers import require_geometry
from mapweave.operators.grid import ShapeIndex, self_shape_pairs
from mapweave.operators.resident import BroadcastShapes, fits_resident_limit


def spatial_join(left: DataFrame, right: DataFrame | ShapeIndex) -> DataFrame:
    """Return one row for each pair of rows whose geometries intersect.

    The result has all left columns, plus the right columns except ``geometry`` and ``bbox``; other names must not
    collide. Both sides may be large, but put the smaller on the right and select only the columns you need.
    To join many tables with the same shapes, build a :class:`ShapeIndex` once and reuse it.
    """
    is_indexed = isinstance(right, ShapeIndex)
    require_geometry(left, right.shapes if is_indexed else right)
    return _filter_intersecting(
        (right if is_indexed else ShapeIndex(right)).pairs(left)
    )


def register_intersections(
    spark: SparkSession, name: str, left: str, right: str
) -> None:
    """Register the :func:`spatial_join` of the views ``left`` and ``right`` as the temporary view ``name``.

    Output columns are named ``<view>_<column>``; ``geometry`` and ``bbox`` are dropped. The input views are read
    eagerly, at least in part, so register the view again if they change.
    """

    def read_with_prefix(view: str) -> DataFrame:
        df = spark.table(view)
        prefix = view.rpartition(".")[2]
        return df.withColumnsRenamed(
            {c: f"{prefix}_{c}" for c in df.columns if c not in ("geometry", "bbox")}
        )

    spatial_join(read_with_prefix(left), read_with_prefix(right)).drop(
        "geometry", "bbox"
    ).createOrReplaceTempView(name)


def spatial_self_join(features: DataFrame, key: str) -> DataFrame:
    """Return each intersecting pair once, excluding self-matches, with columns prefixed ``left_`` and ``right_``."""
    require_geometry(features)
    return _filter_intersecting(self_shape_pairs(features, key))


def _filter_intersecting(candidates: DataFrame) -> DataFrame:
    return candidates.where(geometry.intersects("left_shape", "right_shape")).drop(
        "left_shape", "right_shape"
    )


def with_points(df: DataFrame, lon: Column | str, lat: Column | str) -> DataFrame:
    """Add point ``geometry`` and ``bbox`` columns so that rows can be spatially filtered and joined."""
    points = df.withColumn("geometry", evaluate_once(geometry.make_point(lon, lat)))
    return points.withColumn("bbox", make_box(lon, lat, lon, lat))


def select_join_columns(features: DataFrame, key: str) -> DataFrame:
    """Select only the columns a spatial join needs: ``key``, ``geometry`` and, if present, ``bbox``."""
    return features.select(
        [name for name in (key, "geometry", "bbox") if name in features.columns]
    )


class Locator:
    """Enriches features with area attributes. The size of ``areas`` is checked once and reused across tables.

    Every attribute of ``areas`` becomes a column of the features. Its value is the first non-null value among
    the intersecting areas, ordered by ``area_key``, or null if there is none.
    """

    def __init__(self, areas: DataFrame, area_key: str):
        require_geometry(areas)
        self.areas = areas
        self.area_key = area_key
        self.attributes = areas.drop("geometry", "bbox").schema
        self.resident = None
        if fits_resident_limit(areas.drop("bbox")):
            self.resident = BroadcastShapes(
                areas.sparkSession, areas.drop("bbox").toArrow().sort_by(area_key)
            )

    def locate(self, features: DataFrame, key: str) -> DataFrame:
        """Return all rows of ``features`` with their area attributes added. ``key`` must be unique."""
        require_geometry(features, self.areas)
        if self.resident:
            return features.select(
                "*",
                inline(array(self.resident.first_values("geometry", self.attributes))),
            )
        agg_exprs = [
            min_by(name, when(col(name).isNotNull(), col(self.area_key))).alias(name)
            for name in self.attributes.names
        ]
        return features.join(
            spatial_join(select_join_columns(features, key), self.areas)
            .groupBy(key)
            .agg(*agg_exprs),
            key,
            "left",
        )
