"""Readers for job input tables and the filtered subsets shared across jobs.

A data directory contains one Parquet file or directory per table, named ``TABLE.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mapweave.functions.geometry import from_wkt
from mapweave.functions.sphere import is_valid_lon_lat
from mapweave.layers import ALL_TYPES, PARTITION_COLUMNS, Layer, with_crs, with_layer
from mapweave.operators.proximity import with_position
from mapweave.operators.summaries import stack
from mapweave.session import run_concurrently
from mapweave.sources.extracts import publish_release
from mapweave.sources.ingest import (
    WEB_MERCATOR_SRID,
    extract_srid,
    to_lon_lat,
    parse_valid_shapes,
)
from mapweave.storage import glob, get_row_group_sizes, new_scratch_path

# Maps each table in a release to its layer.
RELEASE_TABLES = {
    "map_address": Layer.of("address"),
    "map_base": Layer.of(ALL_TYPES, "base"),
    "map_building": Layer.of("building"),
    "map_building_part": Layer.of("building_part"),
    "map_connector": Layer.of("connector"),
    "map_division": Layer.of("division"),
    "map_division_area": Layer.of("division_area"),
    "map_place": Layer.of("place"),
    "map_segment": Layer.of("segment"),
}
_LAYERS = RELEASE_TABLES | {"map_place_next": Layer.of("place")}

# Below this size, task and Python worker startup overhead outweighs the benefit of repartitioning.
_SMALL_TABLE_BYTES = 5 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table for a compute-intensive job, repartitioning it if needed.

    Each row group is read by a single task, so a file with few row groups would leave most cores idle. Such a
    file is repartitioned by its key (the first column) unless it is small. Filter and projection pushdown still apply.
    """
    df = table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    row_group_sizes = get_row_group_sizes(
        spark, f"{data_dir}/{name}.parquet", most=parallelism // 3
    )
    return (
        df.repartition(parallelism, df.columns[0])
        if row_group_sizes and sum(row_group_sizes) > _SMALL_TABLE_BYTES
        else df
    )


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables concurrently."""
    return run_concurrently(spark, lambda name: table(spark, data_dir, name), names)


def union_tables(
    spark: SparkSession, data_dir: str, names: list[str], *columns: str
) -> DataFrame:
    """Select the same columns from several tables and union the results."""
    return stack(*(df.selectExpr(*columns) for df in tables(spark, data_dir, *names)))


def layers(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read single-type map tables, replacing the ``theme`` and ``type`` columns with layer metadata."""
    named_dfs = zip(names, tables(spark, data_dir, *names))
    return [
        with_layer(df.drop(*PARTITION_COLUMNS), _LAYERS[name]) for name, df in named_dfs
    ]


def release(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return the root path of a release containing the layers of the given map tables.

    Uses ``DATA_DIR/release`` if it contains every layer. Otherwise publishes the tables to shared scratch storage.
    """
    if all(
        glob(spark, _LAYERS[name].folder(f"{data_dir}/release"))
        and name in RELEASE_TABLES
        for name in names
    ):
        return f"{data_dir}/release"
    root = new_scratch_path(spark, "release")
    named_dfs = zip(names, tables(spark, data_dir, *names))
    publish_release(spark, {_LAYERS[name]: df for name, df in named_dfs}, root)
    return root


def read_land_areas(
    spark: SparkSession, data_dir: str, subtype: str, id_alias: str, *columns: str
) -> DataFrame:
    """Read the land boundaries of one administrative level, renaming ``id`` to ``id_alias``."""
    areas = table(spark, data_dir, "map_division_area")
    land_areas = areas.where((col("subtype") == subtype) & (col("class") == "land"))
    return land_areas.select(col("id").alias(id_alias), *columns, "geometry", "bbox")


def counties(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read county land boundaries, keyed by ``county_id``."""
    return read_land_areas(spark, data_dir, "county", "county_id", *columns)


def read_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the road segments."""
    return read_repartitioned(spark, data_dir, "map_segment").where("subtype = 'road'")


def read_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``place_id`` and ``position`` of every hospital that has a location."""
    hospitals = table(spark, data_dir, "map_place").where(
        "categories.primary = 'hospital'"
    )
    return with_position(hospitals.selectExpr("id AS place_id", "geometry"))


def read_distinct_address_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated ``address_id`` and ``geometry`` rows. Rows sharing an id are assumed to be duplicates."""
    return (
        read_repartitioned(spark, data_dir, "map_address")
        .selectExpr("id AS address_id", "geometry")
        .distinct()
    )


def read_valid_uploads(
    spark: SparkSession, data_dir: str, layer: str | None = None
) -> DataFrame:
    """Read ``upload_id``, ``layer``, ``geometry`` and ``bbox`` for valid uploads, optionally filtered by layer."""
    uploads = read_repartitioned(spark, data_dir, "user_shape").select(
        "upload_id", "layer", "wkt"
    )
    return parse_valid_shapes(
        uploads if layer is None else uploads.where(col("layer") == layer), "wkt"
    )


def read_reprojected_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``upload_id`` and ``geometry`` for Web Mercator uploads, reprojected to longitude/latitude."""
    uploads = table(spark, data_dir, "user_shape").where(
        extract_srid(col("wkt")) == WEB_MERCATOR_SRID
    )
    return to_lon_lat(
        with_crs(
            uploads.select("upload_id", from_wkt("wkt").alias("geometry")),
            WEB_MERCATOR_SRID,
        )
    )


def read_valid_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read GPS fixes with valid coordinates, deduplicated by ``fix_id``."""
    fixes = table(spark, data_dir, "user_fix").where(is_valid_lon_lat("lon", "lat"))
    return fixes.drop("received_at").dropDuplicates(["fix_id"])
