"""Ingest user-supplied WKT, EWKT or WKB geometry as a feature table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, regexp_extract, when

from mapweave.functions import geometry
from mapweave.functions.batch import evaluate_once
from mapweave.functions.sphere import is_valid_lon_lat
from mapweave.kernels.wkt import SRID_PREFIX
from mapweave.layers import (
    LON_LAT_CRS,
    crs_of,
    named,
    require_geometry,
    require_table,
    with_crs,
)
from mapweave.operators.summaries import with_bbox
from mapweave.sources.release import Mode, apply_materialization

LON_LAT_SRID, WEB_MERCATOR_SRID = 4326, 3857
ACCEPTED = "accepted"


def extract_srid(ewkt: Column) -> Column:
    """Extract the SRID from an EWKT prefix, returning null if it is absent and -1 if it overflows an int."""
    digits = regexp_extract(ewkt, f"(?iU){SRID_PREFIX}", 1)
    return when(digits != "", coalesce(digits.try_cast("int"), lit(-1)))


def to_lon_lat(features: DataFrame) -> DataFrame:
    """Reproject an EPSG:3857 table to lon/lat. Lon/lat input is returned unchanged; any other CRS is rejected."""
    require_geometry(features)
    if (crs := crs_of(features) or LON_LAT_CRS) == LON_LAT_CRS:
        return features
    if crs != f"EPSG:{WEB_MERCATOR_SRID}":
        raise ValueError(f"cannot reproject from {crs}")
    reprojected_df = features.withColumn(
        "geometry", evaluate_once(geometry.web_mercator_to_lon_lat("geometry"))
    )
    reprojected_df = with_crs(
        reprojected_df.withMetadata("geometry", features.schema["geometry"].metadata)
    )
    return with_bbox(reprojected_df) if "bbox" in features.columns else reprojected_df


def validate_shapes(uploads: DataFrame, column: str = "geometry") -> DataFrame:
    """Add ``_shape``, a struct of ``geometry`` (WKB), ``kind``, ``vertices`` and ``bbox``, and ``_status``.

    The status is the first match among ``missing``, ``unreadable``, ``wrong_srid``, ``empty``,
    ``out_of_range`` and ``accepted``. Invalid polygons are accepted because filters and joins support them.
    """
    raw_geometry = named(column)
    if dict(uploads.dtypes).get(column) == "string":
        parsed_shape = geometry.describe_wkt(raw_geometry)
        is_missing = raw_geometry.isNull() | ~raw_geometry.rlike(r"(?U)\S")
        has_wrong_srid = extract_srid(raw_geometry) != LON_LAT_SRID
    elif dict(uploads.dtypes).get(column) == "binary":
        parsed_shape = geometry.describe(raw_geometry)
        is_missing = raw_geometry.isNull()
        has_wrong_srid = lit(crs_of(uploads, column) not in (None, LON_LAT_CRS))
    else:
        raise ValueError(
            f"expected a text or binary column {column!r} among {uploads.columns}"
        )
    corners_in_range = [
        is_valid_lon_lat(f"_shape.bbox.x{bound}", f"_shape.bbox.y{bound}")
        for bound in ("min", "max")
    ]
    status = (
        when(is_missing, "missing")
        .when(isnull("_shape.kind"), "unreadable")
        .when(has_wrong_srid, "wrong_srid")
        .when(isnull("_shape.bbox"), "empty")
        .when(corners_in_range[0] & corners_in_range[1], ACCEPTED)
        .otherwise("out_of_range")
    )
    return uploads.withColumn("_shape", evaluate_once(parsed_shape)).withColumn(
        "_status", status
    )


def parse_valid_shapes(uploads: DataFrame, column: str = "geometry") -> DataFrame:
    """Return the rows that pass validation, replacing ``column`` with ``geometry`` and ``bbox``."""
    return _select_accepted(validate_shapes(uploads, column), column)


def _select_accepted(validated_df: DataFrame, column: str) -> DataFrame:
    accepted_df = validated_df.where(col("_status") == ACCEPTED).drop(
        column, "geometry", "bbox"
    )
    return with_crs(
        accepted_df.select("*", "_shape.geometry", "_shape.bbox").drop(
            "_shape", "_status"
        )
    )


def ingest_features(
    uploads: DataFrame,
    name: str,
    *,
    column: str = "geometry",
    geometry_only: bool = False,
    overwrite: bool = False,
    quarantine: str | None = None,
    mode: Mode = "view",
) -> DataFrame:
    """Register the accepted rows of ``uploads`` as the temporary view ``name`` for filters, joins and SQL.

    :param column: the WKT, EWKT or WKB column. It is parsed into ``geometry``, with an exact ``bbox``.
    :param geometry_only: register only ``geometry``, without attributes.
    :param overwrite: replace an existing view of the same name instead of raising an error.
    :param quarantine: register the rejected rows under this name, unchanged except for a ``status`` column.
    :param mode: ``"table"`` parses once and materializes the result; ``"view"`` parses on every read.
    """
    require_table(uploads)
    spark = uploads.sparkSession
    for view in filter(None, (name, quarantine)):
        if not overwrite and spark.catalog.tableExists(view):
            raise ValueError(f"the name {view!r} is in use and overwrite is off")
    if geometry_only and quarantine is None:
        uploads = uploads.select(named(column))
    validated_df = apply_materialization(validate_shapes(uploads, column), mode)
    features = _select_accepted(validated_df, column)
    (
        features.select("geometry") if geometry_only else features
    ).createOrReplaceTempView(name)
    if quarantine is not None:
        rejected_df = validated_df.where(col("_status") != ACCEPTED).withColumn(
            "status", col("_status")
        )
        rejected_df.drop("_shape", "_status").createOrReplaceTempView(quarantine)
    return spark.table(name)


def ingest_geometries(
    spark: SparkSession,
    values: Sequence[str | bytes],
    name: str,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Register raw geometry values, all WKT or all WKB, as a view with only a ``geometry`` column."""
    dtype = "string" if all(isinstance(value, str) for value in values) else "binary"
    df = spark.createDataFrame([(value,) for value in values], f"geometry {dtype}")
    return ingest_features(df, name, geometry_only=True, overwrite=overwrite)
