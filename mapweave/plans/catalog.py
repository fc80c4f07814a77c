"""Jobs that publish releases and read their layers with different options."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, lit, substring_index

from mapweave.box import Box
from mapweave.functions.boxes import bounds, extent_agg
from mapweave.layers import LON_LAT_CRS, crs_of
from mapweave.operators.summaries import stack
from mapweave.plans import inputs
from mapweave.session import run_concurrently
from mapweave.sources.release import list_layers, read_features

CENTRAL_COAST = Box(xmin=-120.5, ymin=35.5, xmax=-120, ymax=36)
NORTH_EAST = Box(xmin=-85, ymin=35, xmax=-70, ymax=45)
LANDMARK_NAMES = "Cent(er|re)|Metro.*Blue|Air(port|field)"


def open_release_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the release, read each layer by type name, and report its feature counts and stored extent."""
    root = inputs.release(spark, data_dir, *inputs.RELEASE_TABLES)
    layer_dfs = run_concurrently(
        spark,
        lambda layer: read_features(spark, root, layer.type),
        list_layers(spark, root),
    )
    return (
        stack(*(df.select("theme", "type", "id", "bbox") for df in layer_dfs))
        .groupBy("theme", "type")
        .agg(
            count("*").alias("features"),
            count_distinct("id").alias("distinct_ids"),
            extent_agg().alias("bbox"),
        )
        .select("theme", "type", "features", "distinct_ids", *bounds())
    )


OPEN_RELEASE_CATALOG_SQL = f"""
    SELECT theme, type, count(*) AS features, count(DISTINCT id) AS distinct_ids,
           min(bbox.xmin) AS xmin, min(bbox.ymin) AS ymin, max(bbox.xmax) AS xmax, max(bbox.ymax) AS ymax
    FROM ({" UNION ALL ".join(f"SELECT theme, type, id, bbox FROM {name}" for name in inputs.RELEASE_TABLES)})
    GROUP BY theme, type
"""


def scan_theme_merged_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read divisions and division areas in a single scan, merging their schemas."""
    root = inputs.release(spark, data_dir, "map_division", "map_division_area")
    features = read_features(
        spark, root, "*", theme="divisions", options={"union_by_name": True}
    )
    type_specific_columns = "parent_division_id", "population", "division_id", "class"
    return features.selectExpr(
        "theme",
        "type",
        "id",
        "subtype",
        "names.primary AS name",
        *type_specific_columns,
    )


SCAN_THEME_MERGED_SCHEMA_SQL = """
    SELECT theme, type, id, subtype, names.primary AS name, parent_division_id, population, division_id, class
    FROM (FROM map_division UNION ALL BY NAME FROM map_division_area)
"""


def scan_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file and partition directory of every feature in the base theme."""
    root = inputs.release(spark, data_dir, "map_base")
    features = read_features(
        spark,
        root,
        "*",
        theme="base",
        options={"filename": True, "hive_partitioning": False},
    )
    partition_dir = substring_index(substring_index("filename", "/", -3), "/", 2)
    return features.select("id", "subtype", "filename", partition_dir.alias("folder"))


def scan_two_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare place counts per category between two releases."""
    roots = run_concurrently(
        spark,
        lambda name: inputs.release(spark, data_dir, name),
        ["map_place", "map_place_next"],
    )
    old_places, new_places = (read_features(spark, root, "place") for root in roots)
    combined = stack(
        old_places.selectExpr("categories.primary AS category", "false AS is_new"),
        new_places.selectExpr(
            "categories.primary AS category", "true AS is_new", "operating_status"
        ),
    )
    return combined.groupBy("category").agg(
        expr("count_if(NOT is_new) AS old_places"),
        expr("count_if(is_new) AS new_places"),
        expr("count_if(is_new) - count_if(NOT is_new) AS growth"),
        expr("count_if(operating_status = 'permanently_closed') AS new_closed"),
    )


SCAN_TWO_RELEASES_SQL = """
    WITH old AS (SELECT categories.primary AS category, count(*) AS n FROM map_place GROUP BY 1),
         new AS (SELECT categories.primary AS category, count(*) AS n,
                        count(*) FILTER (operating_status = 'permanently_closed') AS closed
                 FROM map_place_next GROUP BY 1)
    SELECT coalesce(old.category, new.category) AS category, coalesce(old.n, 0) AS old_places,
           coalesce(new.n, 0) AS new_places, new_places - old_places AS growth, coalesce(closed, 0) AS new_closed
    FROM old FULL JOIN new ON old.category IS NOT DISTINCT FROM new.category
"""


def named_view_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the north-east transport network as a lazy view and a materialized table, and count both via SQL."""
    root = inputs.release(spark, data_dir, "map_segment")
    read_features(spark, root, "segment", name="network")
    read_features(spark, root, "segment", NORTH_EAST, name="network")
    read_features(spark, root, "segment", NORTH_EAST, name="network_kept", mode="table")
    return spark.sql("""
        SELECT mode, subtype, class, count(*) AS segments
        FROM (SELECT 'view' AS mode, subtype, class FROM network
              UNION ALL
              SELECT 'table' AS mode, subtype, class FROM network_kept)
        GROUP BY mode, subtype, class
    """)


NAMED_VIEW_AND_TABLE_SQL = """
    SELECT unnest(['view', 'table']) AS mode, subtype, class, count(*) AS segments
    FROM map_segment
    WHERE bbox.xmax >= -85 AND bbox.xmin <= -70 AND bbox.ymax >= 35 AND bbox.ymin <= 45
    GROUP BY subtype, class
"""


def export_box_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter buildings by bounding box and return them with their stored WKB geometry and its CRS."""
    root = inputs.release(spark, data_dir, "map_building")
    buildings = read_features(spark, root, "building", CENTRAL_COAST, crs=LON_LAT_CRS)
    export_df = buildings.selectExpr(
        "id", "names.primary AS name", "subtype", "class", "height", "geometry"
    )
    return export_df.withColumn("crs", lit(crs_of(export_df)))


EXPORT_BOX_BUILDINGS_SQL = """
    SELECT id, names.primary AS name, subtype, class, height, geometry, 'EPSG:4326' AS crs
    FROM map_building
    WHERE bbox.xmax >= -120.5 AND bbox.xmin <= -120 AND bbox.ymax >= 35.5 AND bbox.ymin <= 36
"""


def preview_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six arbitrary places. There is no sort, so Spark stops scanning once it reaches the limit."""
    places = inputs.table(spark, data_dir, "map_place")
    return places.selectExpr(
        "id", "names.primary AS name", "categories.primary AS category", "confidence"
    ).limit(6)


def stack_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union buildings and places by column name, filling missing columns with nulls."""
    combined = stack(*inputs.tables(spark, data_dir, "map_building", "map_place"))
    common_columns = "type", "id", "names.primary AS name", "geometry"
    return combined.selectExpr(
        *common_columns,
        "class",
        "height",
        "categories.primary AS category",
        "confidence",
    )


STACK_LAYERS_SQL = """
    SELECT type, id, names.primary AS name, geometry, class, height, categories.primary AS category, confidence
    FROM (FROM map_building UNION ALL BY NAME FROM map_place)
"""


def name_search(
    spark: SparkSession, data_dir: str, pattern: str = LANDMARK_NAMES
) -> DataFrame:
    """Find buildings, places and segments whose primary name contains a match for the regex ``pattern``."""
    table_names = ["map_building", "map_place", "map_segment"]
    names = inputs.union_tables(
        spark, data_dir, table_names, "type", "id", "names.primary AS name"
    )
    return names.where(col("name").rlike(pattern))


NAME_SEARCH_SQL = """
    SELECT type, id, names.primary AS name
    FROM (FROM map_building UNION ALL BY NAME FROM map_place UNION ALL BY NAME FROM map_segment)
    WHERE regexp_matches(names.primary, 'Cent(er|re)|Metro.*Blue|Air(port|field)')
"""
