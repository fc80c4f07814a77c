"""Jobs that join two layers on spatial intersection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, when

from mapweave.functions.sql import register_functions
from mapweave.operators.balance import lookup_join
from mapweave.operators.spatial_join import (
    Locator,
    register_intersections,
    spatial_join,
)
from mapweave.plans import inputs
from mapweave.sources.ingest import ingest_features

ADMINISTRATIVE_LEVELS = ("country", "region", "county", "locality", "neighborhood")


def building_county_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each building to every county it intersects."""
    buildings = inputs.read_repartitioned(spark, data_dir, "map_building").selectExpr(
        "id AS building_id", "geometry", "bbox"
    )
    pairs = spatial_join(buildings, inputs.counties(spark, data_dir, "region"))
    return pairs.select("building_id", "county_id", "region")


def segment_base_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transport segment to every water, land or infrastructure feature it intersects."""
    segments = inputs.read_repartitioned(spark, data_dir, "map_segment")
    base_features = inputs.table(spark, data_dir, "map_base")
    pairs = spatial_join(
        segments.selectExpr("id AS segment_id", "geometry", "bbox"),
        base_features.selectExpr(
            "id AS base_id",
            "type AS base_type",
            "subtype AS base_subtype",
            "geometry",
            "bbox",
        ),
    )
    return pairs.select("segment_id", "base_id", "base_type", "base_subtype")


def place_building_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buildings intersecting each place, and return the id and height of the one with the lowest id.

    Points are deduplicated before the spatial join, so a point shared by several places is matched only once.
    """
    places = inputs.table(spark, data_dir, "map_place").selectExpr(
        "id AS place_id", "geometry AS point"
    )
    buildings = inputs.read_repartitioned(spark, data_dir, "map_building").select(
        "id", "height", "geometry", "bbox"
    )
    distinct_points = (
        places.select("point").distinct().withColumn("geometry", col("point"))
    )
    building_matches = (
        spatial_join(buildings, distinct_points)
        .groupBy("point")
        .agg(
            count("*").alias("buildings"),
            F.min("id").alias("building_id"),
            min_by("height", "id").alias("building_height"),
        )
    )
    return (
        lookup_join(places, building_matches, "point", "left")
        .drop("point")
        .fillna(0, "buildings")
    )


def place_reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode each place at every administrative level, and flag mismatches with its address region."""
    level_id_columns = {
        f"{level}_id": when(col("subtype") == level, col("id"))
        for level in ADMINISTRATIVE_LEVELS
    }
    # Wrap the code in a struct so that the first region's value is used even when it is null.
    region_code_expr = "IF(subtype = 'region', struct(region), NULL) AS found"
    areas = (
        inputs.table(spark, data_dir, "map_division_area")
        .where(col("subtype").isin(*ADMINISTRATIVE_LEVELS) & (col("class") == "land"))
        .withColumns(level_id_columns)
        .selectExpr(
            "id AS area_id", *level_id_columns, region_code_expr, "geometry", "bbox"
        )
    )
    geocoded_places = Locator(areas, "area_id").locate(
        inputs.read_repartitioned(spark, data_dir, "map_place"), "id"
    )
    mismatch_expr = (
        "try_element_at(addresses.region, 1) != found.region AS region_mismatch"
    )
    return geocoded_places.selectExpr(
        "id AS place_id", *level_id_columns, mismatch_expr
    )


def spatial_sql_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area and intersecting building count of each land-use feature using Spark SQL.

    Buildings are counted once per distinct geometry, and the count is joined back to each feature.
    """
    register_functions(spark)
    inputs.table(spark, data_dir, "map_base").where(
        "type = 'land_use'"
    ).createOrReplaceTempView("land_use")
    inputs.read_repartitioned(spark, data_dir, "map_building").select(
        "geometry", "bbox"
    ).createOrReplaceTempView("footprint")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY VIEW outline AS
        SELECT sha2(geometry, 256) AS digest, geometry, max(bbox) AS bbox FROM land_use GROUP BY geometry
    """)
    register_intersections(spark, "footprint_on_outline", "footprint", "outline")
    return spark.sql("""
        WITH built AS (
            SELECT outline_digest, count(*) AS buildings FROM footprint_on_outline GROUP BY outline_digest
        ), measured AS (
            SELECT id, subtype, sha2(geometry, 256) AS outline_digest, st_area(geometry) AS area_m2 FROM land_use
        )
        SELECT id, subtype, area_m2, coalesce(buildings, 0) AS buildings
        FROM measured LEFT JOIN built USING (outline_digest)
    """)


def spatial_sql_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve delivery zones by billing county using Spark SQL, with each territory's extent and address count.

    Zones are deduplicated before the spatial join.
    """
    register_functions(spark)
    uploads, addresses = inputs.tables(spark, data_dir, "user_shape", "map_address")
    billed_zones = uploads.where(
        "layer = 'delivery_zone' AND division_id IS NOT NULL"
    ).select("division_id", "wkt")
    ingest_features(
        billed_zones, "billed_zone", column="wkt", overwrite=True, mode="table"
    )
    addresses.select("id", "geometry", "bbox").createOrReplaceTempView("address")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY VIEW zone AS SELECT DISTINCT * FROM billed_zone"
    )
    register_intersections(spark, "address_in_zone", "address", "zone")
    return spark.sql("""
        WITH territory AS (
            SELECT division_id, count(*) AS zones, st_union(sort_array(collect_set(geometry))) AS geometry,
                   min(bbox.xmin) AS xmin, min(bbox.ymin) AS ymin, max(bbox.xmax) AS xmax, max(bbox.ymax) AS ymax
            FROM billed_zone
            GROUP BY division_id
        ), served AS (
            SELECT zone_division_id AS division_id, count(DISTINCT address_id) AS addresses
            FROM address_in_zone
            GROUP BY zone_division_id
        )
        SELECT territory.*, coalesce(addresses, 0) AS addresses FROM territory LEFT JOIN served USING (division_id)
    """)
