"""Administrative division jobs: boundaries, adjacency, hierarchy and spatial aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, greatest, least, lit, when

from mapweave.functions import geometry
from mapweave.functions.batch import evaluate_once
from mapweave.functions.boxes import centre, is_complete
from mapweave.layers import LON_LAT_CRS, adopt_features
from mapweave.operators.ancestry import resolve_ancestry
from mapweave.operators.balance import lookup_join
from mapweave.operators.footprints import shared_borders
from mapweave.operators.grid import self_shape_pairs
from mapweave.operators.overlay import coverage_fraction
from mapweave.operators.spatial_join import Locator, spatial_join, with_points
from mapweave.operators.summaries import stack
from mapweave.plans import inputs
from mapweave.sources.extracts import snapshot
from mapweave.sources.release import read_features
from mapweave.storage import materialize


def county_area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one region's counties from the release and return their names, geometries and areas."""
    areas = read_features(
        spark,
        inputs.release(spark, data_dir, "map_division_area"),
        "division_area",
        crs=LON_LAT_CRS,
    )
    counties = areas.where("subtype = 'county' AND country = 'US' AND region = 'US-PA'")
    report = counties.selectExpr(
        "id", "division_id", "names.primary AS primary_name", "geometry"
    )
    return report.withColumn("area_m2", geometry.area_m2("geometry"))


def county_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of intersecting counties and flag those that touch only at isolated points.

    A pair is a point contact if and only if each county's boundary has zero length within the other county.
    """
    geom_cols = "left_shape", "right_shape"
    shared_length = (
        geometry.length_within(*geom_cols)["degrees"]
        + geometry.length_within(*reversed(geom_cols))["degrees"]
    )
    candidates = self_shape_pairs(
        inputs.counties(spark, data_dir, "region"), "county_id"
    )
    return candidates.where(geometry.intersects(*geom_cols)).select(
        least("left_county_id", "right_county_id").alias("county_a"),
        greatest("left_county_id", "right_county_id").alias("county_b"),
        (shared_length == 0).alias("point_contact"),
        expr("(left_region = right_region) IS TRUE AS same_region"),
    )


def derive_county_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive and write the boundary layer missing from the release: one line feature per adjacent county pair.

    Adjacent counties share their border vertices, so a border consists of the edges shared by exactly two counties.
    """
    borders = shared_borders(inputs.counties(spark, data_dir), "county_id")
    features = borders.selectExpr(
        "a || '/' || b AS id",
        "a AS county_a",
        "b AS county_b",
        "edges",
        "geometry",
        "bbox",
    )
    boundaries = snapshot(adopt_features(features, "division_boundary"))
    with_length = boundaries.withColumn("length_m", geometry.length_m("geometry"))
    return with_length.select(
        "county_a", "county_b", "edges", "length_m", "theme", "type"
    )


def county_building_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute building count, footprint area, mean height and buildings per 1,000 residents for each county.

    Each building is counted once, in the first county that contains the centre of its stored bounding box.
    """
    counties = inputs.counties(spark, data_dir, "division_id")
    buildings = inputs.read_repartitioned(spark, data_dir, "map_building")
    divisions = inputs.table(spark, data_dir, "map_division")
    area_expr = when(
        geometry.vertex_count("geometry") > 0, geometry.area_m2("geometry")
    )
    with_area = buildings.select(
        "id", "height", "bbox", evaluate_once(area_expr).alias("area")
    ).dropna(subset="area")
    county_stats = (
        Locator(counties.drop("division_id"), "county_id")
        .locate(with_points(with_area, *centre()), "id")
        .groupBy("county_id")
        .agg(
            count("*").alias("buildings"),
            F.sum("area").alias("footprint_m2"),
            avg("height").alias("mean_height"),
        )
    )
    populations = divisions.where("population > 0").selectExpr(
        "id AS division_id", "population"
    )
    return (
        lookup_join(
            counties.select("county_id", "division_id"),
            populations,
            "division_id",
            "left",
        )
        .join(county_stats, "county_id", "left")
        .fillna(0, ["buildings", "footprint_m2"])
        .selectExpr(
            *county_stats.columns, "1000 * buildings / population AS per_thousand"
        )
    )


def small_area_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count residential buildings and estimate the population of each locality and neighborhood.

    County population is allocated to residential buildings in proportion to floor area (footprint area times floors).
    Each building counts in full towards every area that contains the centre of its stored bounding box.
    """
    counties = inputs.counties(spark, data_dir, "division_id")
    buildings = inputs.read_repartitioned(spark, data_dir, "map_building").where(
        "subtype = 'residential'"
    )
    floor_area = evaluate_once(
        geometry.area_m2("geometry") * greatest("num_floors", lit(1))
    ).alias("space")
    with_floor_area = buildings.where(is_complete()).select("id", "bbox", floor_area)
    homes = with_points(with_floor_area.where("space > 0"), *centre())
    homes = materialize(
        Locator(counties.drop("division_id"), "county_id")
        .locate(homes, "id")
        .drop("id"),
        "homes",
    )

    populations = inputs.table(spark, data_dir, "map_division").selectExpr(
        "id AS division_id", "population"
    )
    county_populations = lookup_join(
        counties.select("county_id", "division_id"), populations, "division_id"
    )
    totals = (
        homes.groupBy("county_id")
        .agg(F.sum("space").alias("county_space"))
        .join(county_populations, "county_id")
    )
    levels = ("locality", "neighborhood")
    areas = stack(
        *(
            inputs.read_land_areas(spark, data_dir, level, "area_id", "subtype")
            for level in levels
        )
    )
    estimates = (
        spatial_join(homes, areas.drop("subtype"))
        .groupBy("area_id", "county_id")
        .agg(count("*").alias("homes"), F.sum("space").alias("space"))
        .join(totals, "county_id", "left")
        .groupBy("area_id")
        .agg(
            F.sum("homes").alias("homes"),
            expr("sum(space / county_space * population) AS residents"),
        )
    )
    return (
        areas.select("area_id", "subtype")
        .join(estimates, "area_id", "left")
        .fillna(0, "homes")
    )


def land_cover_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's coverage fraction per land cover subtype, without double-counting overlaps."""
    land_cover = inputs.table(spark, data_dir, "map_base").where("type = 'land_cover'")
    return coverage_fraction(
        inputs.counties(spark, data_dir), "county_id", land_cover, "subtype"
    )


def division_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each division's ancestor path and classify it as ``rooted``, ``broken`` or ``cycle``."""
    divisions = inputs.table(spark, data_dir, "map_division")
    return resolve_ancestry(
        divisions.selectExpr(
            "id", "parent_division_id AS parent", "names.primary AS name"
        )
    )


DIVISION_ANCESTRY_SQL = """
    WITH RECURSIVE climb AS (
        SELECT id, [id] AS seen, parent_division_id AS parent, coalesce(names.primary, '') AS path
        FROM map_division
        UNION ALL
        SELECT c.id, list_append(c.seen, d.id), d.parent_division_id, concat(d.names.primary, ' > ', c.path)
        FROM climb c JOIN map_division d ON d.id = c.parent
        WHERE NOT list_contains(c.seen, d.id)
    ), ended AS (
        SELECT id, if(parent IS NULL, 'rooted', 'broken') AS status, seen[-1] AS top_id,
               (len(seen) - 1)::INT AS depth, path
        FROM climb
        WHERE parent IS NULL OR parent NOT IN (SELECT id FROM map_division)
    )
    SELECT id, coalesce(status, 'cycle') AS status, top_id, depth, path
    FROM map_division LEFT JOIN ended USING (id)
"""
