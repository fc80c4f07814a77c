"""Jobs that ingest user-supplied shapes and GPS fixes and join them to release data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_from_unix_date, expr, lit, try_divide

from mapweave.functions import geometry
from mapweave.functions.batch import evaluate_once
from mapweave.functions.boxes import bounds
from mapweave.functions.time import utc_day_number
from mapweave.operators.balance import lookup_join
from mapweave.operators.nearest import nearest_join
from mapweave.operators.proximity import with_position
from mapweave.operators.spatial_join import (
    select_join_columns,
    spatial_join,
    with_points,
)
from mapweave.operators.summaries import stack
from mapweave.operators.tracks import assemble_tracks
from mapweave.plans import inputs
from mapweave.sources.ingest import ACCEPTED, ingest_features
from mapweave.storage import materialize


def ingest_user_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register valid uploads as ``user_shapes``, quarantine the rest, and return every upload with its status."""
    uploads = inputs.read_repartitioned(spark, data_dir, "user_shape")
    accepted = ingest_features(
        uploads,
        "user_shapes",
        column="wkt",
        overwrite=True,
        quarantine="rejected_user_shapes",
        mode="table",
    )
    all_uploads = stack(
        accepted.withColumn("status", lit(ACCEPTED)),
        spark.table("rejected_user_shapes"),
    )
    return all_uploads.select(
        "upload_id", "layer", "label", "status", "geometry", *bounds()
    )


def reproject_user_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject Web Mercator uploads to longitude/latitude so that they can be used as spatial filters."""
    uploads = inputs.read_reprojected_uploads(spark, data_dir)
    shapes = uploads.select(
        "upload_id", evaluate_once(geometry.describe("geometry")).alias("shape")
    ).where("shape.vertices > 0")
    return shapes.select(
        "upload_id", "shape.vertices", *bounds("shape.bbox"), "shape.geometry"
    )


def user_zone_place_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise places intersecting each valid upload: count, distinct categories, top category and mean confidence.

    Shapes are deduplicated by geometry hash, so each is aggregated only once.
    """
    uploads = inputs.read_valid_uploads(spark, data_dir)
    zones = materialize(
        uploads.withColumn("shape", geometry.digest("geometry")), "zones"
    )
    places = inputs.read_repartitioned(spark, data_dir, "map_place")
    places = places.selectExpr(
        "id", "categories.primary AS category", "confidence", "geometry", "bbox"
    )
    shape_summaries = (
        spatial_join(places, select_join_columns(zones, "shape").distinct())
        .groupBy("shape", "category")
        .agg(
            count("*").alias("places"),
            F.sum("confidence").alias("total"),
            count("confidence").alias("rated"),
        )
        .groupBy("shape")
        .agg(
            F.sum("places").alias("places"),
            count("category").alias("categories"),
            expr(
                "min_by(category, (-places, category)) FILTER (WHERE category IS NOT NULL) AS top_category"
            ),
            try_divide(F.sum("total"), F.sum("rated")).alias("mean_confidence"),
        )
    )
    upload_summaries = lookup_join(
        zones.select("upload_id", "layer", "shape"), shape_summaries, "shape", "left"
    )
    return upload_summaries.drop("shape").fillna(0, ["places", "categories"])


def user_division_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join uploads to their billing counties, keeping unmatched rows from both sides.

    A full outer join cannot be salted, so this unions a left join with an anti join for the unmatched counties.
    """
    uploads, divisions = inputs.tables(spark, data_dir, "user_shape", "map_division")
    uploads = uploads.select("upload_id", "division_id", "demand")
    counties = divisions.where("subtype = 'county'")
    counties = counties.selectExpr(
        "id AS division_id", "names.primary AS county_name", "population"
    )
    enriched_uploads = lookup_join(
        uploads, counties.withColumn("side", lit("both")), "division_id", "left"
    )
    unmatched_counties = counties.join(
        uploads.select("division_id").distinct(), "division_id", "left_anti"
    )
    combined = stack(
        enriched_uploads.fillna("upload_only", "side"),
        unmatched_counties.withColumn("side", lit("county_only")),
    )
    return combined.select(
        "upload_id", "division_id", "side", "demand", "county_name", "population"
    )


USER_DIVISION_JOIN_SQL = """
    SELECT upload_id, coalesce(u.division_id, c.id) AS division_id,
           CASE WHEN c.id IS NULL THEN 'upload_only' WHEN upload_id IS NULL THEN 'county_only' ELSE 'both' END AS side,
           demand, c.names.primary AS county_name, population
    FROM user_shape u FULL JOIN (FROM map_division WHERE subtype = 'county') c ON c.id = u.division_id
"""


def nearest_hospitals_to_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest hospitals to each of the user's stores, with no distance limit."""
    stores = with_position(inputs.read_valid_uploads(spark, data_dir, "store"))
    nearest_hospitals = nearest_join(
        stores, "upload_id", inputs.read_hospitals(spark, data_dir), "place_id", 3
    )
    return nearest_hospitals.selectExpr(
        "upload_id", "rank AS position", "place_id", "distance_m"
    )


def encode_fix_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode GPS fixes as point features that can be filtered and joined like release data."""
    points = with_points(inputs.read_valid_fixes(spark, data_dir), "lon", "lat")
    return points.select("fix_id", "device_id", "geometry", *bounds())


ENCODE_FIX_POINTS_SQL = """
    SELECT DISTINCT fix_id, device_id, ST_AsWKB(format('POINT ({} {})', lon, lat)::GEOMETRY) AS geometry,
           lon AS xmin, lat AS ymin, lon AS xmax, lat AS ymax
    FROM user_fix
    WHERE isfinite(lon + lat) AND abs(lon) <= 180 AND abs(lat) <= 90
"""


def encode_daily_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one linestring per device and UTC day from its GPS fixes, and compute its length."""
    fixes = inputs.read_valid_fixes(spark, data_dir).dropna(
        subset=["device_id", "observed_at"]
    )
    fixes_with_day = fixes.withColumn(
        "day", date_from_unix_date(utc_day_number("observed_at"))
    )
    return assemble_tracks(
        fixes_with_day, ["device_id", "day"], "observed_at", "fix_id"
    ).withColumnRenamed("points", "fixes")


ENCODE_DAILY_TRACKS_SQL = """
    WITH fixes AS (
        SELECT DISTINCT *, make_timestamp(epoch_us(observed_at))::DATE AS day
        FROM user_fix
        WHERE device_id IS NOT NULL AND observed_at IS NOT NULL
          AND isfinite(lon + lat) AND abs(lon) <= 180 AND abs(lat) <= 90
    ), steps AS (
        SELECT *, lag(lon) OVER track AS lon0, lag(lat) OVER track AS lat0
        FROM fixes
        WINDOW track AS (PARTITION BY device_id, day ORDER BY observed_at, fix_id)
    )
    SELECT device_id, day, count(*) AS fixes,
           ST_AsWKB(('LINESTRING (' || string_agg(lon || ' ' || lat, ', ' ORDER BY observed_at, fix_id) || ')')
                    ::GEOMETRY) AS geometry,
           sum(2 * 6371008.8 * asin(sqrt(sin(radians(lat - lat0) / 2) ** 2
               + cos(radians(lat0)) * cos(radians(lat)) * sin(radians(lon - lon0) / 2) ** 2))) AS length_m
    FROM steps
    GROUP BY device_id, day
    HAVING count(*) > 1
"""
