"""Jobs that convert and measure the geometry of whole layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, inline, lit, when

from mapweave.box import BOUNDS
from mapweave.functions import geometry
from mapweave.functions.batch import evaluate_once
from mapweave.functions.boxes import bounds, extent_agg, expand_box, is_complete
from mapweave.functions.sphere import MILE_M
from mapweave.operators.summaries import union_by, with_bbox
from mapweave.plans import inputs


def decode_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each base feature into one row per vertex, for queries on raw coordinates."""
    return inputs.table(spark, data_dir, "map_base").select(
        "id", inline(geometry.vertices("geometry"))
    )


def export_ewkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each base feature to EWKT, for tools that cannot read WKB."""
    base = inputs.read_repartitioned(spark, data_dir, "map_base")
    with_ewkt = base.withColumns(
        {"shape": geometry.describe("geometry"), "ewkt": geometry.to_ewkt(base)}
    )
    return with_ewkt.select("id", "shape.kind", "shape.vertices", "ewkt")


def derive_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact bounding box of each base feature, building and segment, and compare it to the stored one."""
    table_names = ["map_base", "map_building", "map_segment"]
    features = with_bbox(
        inputs.union_tables(
            spark, data_dir, table_names, "type", "id", "geometry", "bbox AS stored"
        )
    )
    matches_stored = expr(
        " AND ".join(f"bbox.{bound} <=> stored.{bound}" for bound in BOUNDS)
    )
    return features.select(
        "type",
        "id",
        *bounds(),
        when(is_complete(), matches_stored).alias("stored_is_tight"),
    )


def boxes_to_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each base feature's stored bounding box to a polygon."""
    return inputs.table(spark, data_dir, "map_base").select(
        "id", geometry.box_polygon("bbox").alias("geometry")
    )


BOXES_TO_POLYGONS_SQL = """
    SELECT id, ST_AsWKB(format('POLYGON (({0} {1}, {2} {1}, {2} {3}, {0} {3}, {0} {1}))',
                               bbox.xmin, bbox.ymin, bbox.xmax, bbox.ymax)::GEOMETRY) AS geometry
    FROM map_base
"""


def catchment_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer the bounding box of each place and division area by one mile and by ten miles."""
    bboxes = inputs.union_tables(
        spark, data_dir, ["map_place", "map_division_area"], "type", "id", "bbox"
    )
    with_radius = bboxes.where(is_complete()).withColumn("miles", explode(lit([1, 10])))
    return with_radius.withColumn(
        "bbox", evaluate_once(expand_box(col("miles") * MILE_M))
    ).select("type", "id", "miles", *bounds())


CATCHMENT_BOXES_SQL = """
    WITH sized AS (
        SELECT type, id, unnest([1, 10]) AS miles, bbox.*
        FROM (FROM map_place UNION ALL BY NAME FROM map_division_area)
        WHERE bbox.xmin + bbox.ymin + bbox.xmax + bbox.ymax IS NOT NULL
    ), grown AS (
        SELECT *, miles * 1609.34::DOUBLE / 6371008.8 AS a, greatest(abs(ymin), abs(ymax)) AS lat,
               CASE WHEN lat + degrees(a) < 90 THEN degrees(asin(sin(a) / cos(radians(lat)))) END AS dx,
               dx IS NULL OR xmin - dx < -180 OR xmax + dx > 180 AS wraps
        FROM sized
    )
    SELECT type, id, miles, if(wraps, -180, xmin - dx) AS xmin, greatest(ymin - degrees(a), -90) AS ymin,
           if(wraps, 180, xmax + dx) AS xmax, least(ymax + degrees(a), 90) AS ymax
    FROM grown
"""


def feature_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area of each building and base feature in square metres."""
    features = inputs.union_tables(
        spark, data_dir, ["map_building", "map_base"], "type", "id", "geometry"
    )
    return features.select("type", "id", geometry.area_m2("geometry").alias("area_m2"))


def layer_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extent of each feature type from its geometries rather than its stored bounding boxes."""
    table_names = [
        "map_base",
        "map_building",
        "map_division_area",
        "map_place",
        "map_segment",
    ]
    return (
        with_bbox(inputs.union_tables(spark, data_dir, table_names, "type", "geometry"))
        .groupBy("type")
        .agg(
            count("*").alias("features"),
            count("bbox").alias("located"),
            extent_agg().alias("extent"),
        )
        .select("type", "features", "located", *bounds("extent"))
    )


def union_building_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the parts of each building into a single geometry that covers the same area."""
    parts = inputs.table(spark, data_dir, "map_building_part").where(
        "building_id IS NOT NULL"
    )
    return union_by(parts, "building_id").select(
        "building_id", col("features").alias("parts"), "geometry", *bounds()
    )
