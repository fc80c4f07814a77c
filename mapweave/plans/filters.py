"""Jobs that spatially filter a layer by bounding box, geometries or another layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from mapweave.box import Box
from mapweave.functions.geometry import shape
from mapweave.functions.sphere import MILE_M
from mapweave.operators.grid import box_pairs
from mapweave.operators.spatial_filter import NOWHERE, spatial_filter
from mapweave.operators.spatial_join import spatial_join
from mapweave.operators.summaries import extent_of, stack, with_bbox
from mapweave.plans import inputs
from mapweave.sources.export import geometry_values
from mapweave.sources.ingest import ingest_features
from mapweave.sources.release import read_features
from mapweave.storage import materialize

STUDY_SHAPES = (
    "POLYGON ((-125 30, -70 30, -70 48, -80 36, -125 44, -125 30),"
    " (-73.985 40.757, -73.9795 40.757, -73.9795 40.7615, -73.985 40.7615, -73.985 40.757))",
    "POLYGON ((-90 34, -78 34, -84 47, -90 34))",
    "LINESTRING (-73.9806 40.75, -73.9806 40.77)",
)


def filter_by_given_shapes(
    spark: SparkSession, data_dir: str, shapes: tuple[str, ...] = STUDY_SHAPES
) -> DataFrame:
    """Return the transport segments that intersect any of the given WKT geometries, without clipping them."""
    segments = spatial_filter(
        inputs.table(spark, data_dir, "map_segment"), [shape(wkt) for wkt in shapes]
    )
    return segments.select("id", "subtype", "class", "geometry")


def filter_by_reprojected_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject the shapes a user drew on a web map and return the buildings that intersect any of them."""
    shapes = materialize(
        inputs.read_reprojected_uploads(spark, data_dir), "reprojected"
    )
    buildings = spatial_filter(inputs.table(spark, data_dir, "map_building"), shapes)
    return buildings.select("id", "class", "height", "geometry")


def neighborhood_filter_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter neighborhoods by one region's counties, passed as geometries, a DataFrame, a view name and a bbox."""
    counties = inputs.table(spark, data_dir, "map_division_area").where(
        "subtype = 'county' AND region = 'US-PA'"
    )
    counties.createOrReplaceTempView("filter_counties")
    filters = {
        "geometry": geometry_values(counties),
        "table": counties,
        "name": "filter_counties",
        "box": extent_of(counties) or NOWHERE,
    }
    neighborhoods = inputs.table(spark, data_dir, "map_division").where(
        "subtype = 'neighborhood'"
    )
    matches = (
        spatial_filter(neighborhoods, area).withColumn("form", lit(form))
        for form, area in filters.items()
    )
    return stack(*matches).selectExpr("form", "id", "names.primary AS name")


def buildings_touching_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buildings that intersect any water feature, filtering one large layer by another."""
    buildings, base = inputs.tables(spark, data_dir, "map_building", "map_base")
    return spatial_filter(buildings, base.where("type = 'water'")).select(
        "id", "class", "height"
    )


def addresses_in_named_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the user's delivery zones as a geometry-only table and filter addresses using its name."""
    uploads, addresses = inputs.tables(spark, data_dir, "user_shape", "map_address")
    zones = uploads.where("layer = 'delivery_zone'")
    ingest_features(
        zones,
        "delivery_zones",
        column="wkt",
        geometry_only=True,
        overwrite=True,
        mode="table",
    )
    return spatial_filter(addresses, "delivery_zones").select(
        "id", "number", "street", "unit", "postcode"
    )


def box_versus_exact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare place counts per region between a bounding box filter and an exact spatial join."""
    places = inputs.read_repartitioned(spark, data_dir, "map_place")
    areas = inputs.table(spark, data_dir, "map_division_area")
    regions = areas.where("subtype = 'region'").withColumnRenamed("id", "area_id")
    boundaries = regions.select("area_id", "geometry", "bbox")
    matches = stack(
        box_pairs(places.select("id", "bbox"), with_bbox(boundaries)).selectExpr(
            "area_id", "false AS exact"
        ),
        spatial_join(places.select("id", "geometry", "bbox"), boundaries).selectExpr(
            "area_id", "true AS exact"
        ),
    )
    counts = matches.groupBy("area_id").agg(
        expr("count_if(NOT exact) AS box_places"),
        expr("count_if(exact) AS exact_places"),
    )
    return regions.select("area_id", "region").join(counts, "area_id", "left").fillna(0)


def transit_catchment_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a trip across four layers: a district, its airport, a venue in it, and the rail line near both.

    Each bounding box is collected from earlier results as four literals, so every scan can use it for data skipping.
    """
    root = inputs.release(
        spark, data_dir, "map_division_area", "map_place", "map_building", "map_segment"
    )

    def search(
        role: str, feature_type: str, bbox: Box | None, condition: str
    ) -> DataFrame:
        features = read_features(spark, root, feature_type, bbox or NOWHERE).withColumn(
            "name", col("names.primary")
        )
        return features.where(condition).select(
            lit(role).alias("role"), "id", "name", "geometry"
        )

    district = read_features(spark, root, "division_area").where(
        "subtype = 'region' AND region = 'US-DC'"
    )
    catchment = extent_of(district, grown_by_m=10 * MILE_M)
    stops = stack(
        search(
            "airport",
            "place",
            catchment,
            "name = 'Quillhaven National Airport' AND categories.primary = 'airport'",
        ),
        search(
            "venue",
            "building",
            extent_of(district),
            "contains(name, 'Larkmoor Center')",
        ),
    )
    blue_line_filter = (
        "subtype = 'rail' AND contains(name, 'Metro') AND contains(name, 'Blue')"
    )
    trip = stack(
        stops,
        search(
            "rail", "segment", extent_of(stops, grown_by_m=MILE_M), blue_line_filter
        ),
    )
    return trip.select("role", "id", "name", "geometry")
