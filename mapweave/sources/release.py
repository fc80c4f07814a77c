"""Read the layers of a release, mirror or extract: ``ROOT/theme=<theme>/type=<type>/*.parquet``."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mapweave import storage
from mapweave.layers import (
    PARTITION_COLUMNS,
    LON_LAT_CRS,
    Layer,
    crs_of,
    with_crs,
    with_layer,
)
from mapweave.operators.spatial_filter import Area, AreaLike

# Read options that the library handles itself, with their defaults.
DEFAULT_READ_OPTIONS = {
    "filename": False,
    "hive_partitioning": True,
    "union_by_name": False,
}

# Commit log directory of Spark's streaming file sink.
_STREAM_LOG = "_spark_metadata"

type Mode = Literal["view", "table"]


def read_features(
    spark: SparkSession,
    root: str,
    type: str | None,
    area: AreaLike = None,
    *,
    theme: str | None = None,
    name: str | None = None,
    mode: Mode = "view",
    crs: int | str | None = None,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read one feature type, or all types of a theme, as a DataFrame tagged with its layer.

    :param root: a release, mirror or extract on any file system that Spark can read.
    :param type: a feature type; ``"*"`` or ``None`` reads every type of ``theme``.
    :param area: a filter in any form that :func:`mapweave.spatial_filter` accepts.
    :param theme: required only if it cannot be inferred from the type.
    :param name: also register the result as a temporary view with this name, replacing any existing one.
    :param mode: ``"view"`` is lazy; ``"table"`` eagerly materializes the filtered rows.
    :param crs: the geometry's coordinate reference system; defaults to the stored CRS, or lon/lat if there is none.
    :param options: ``filename`` adds each row's source file, ``hive_partitioning`` exposes ``theme`` and
        ``type``, and ``union_by_name`` merges schemas across files. Other options are passed to Spark's reader.
    """
    layer = Layer.of(type, theme)
    area = Area.of(spark, area)
    features = with_layer(_scan(spark, str(root), layer, options or {}), layer)
    features = with_crs(features, crs or crs_of(features) or LON_LAT_CRS)
    features = apply_materialization(area.select(features), mode)
    if name is not None:
        features.createOrReplaceTempView(name)
    return features


def apply_materialization(df: DataFrame, mode: Mode) -> DataFrame:
    """Leave ``df`` lazy (``"view"``) or materialize it in the shared scratch space (``"table"``)."""
    if mode not in ("view", "table"):
        raise ValueError(f"mode must be 'view' or 'table', not {mode!r}")
    return storage.materialize(df, "table") if mode == "table" else df


def list_layers(spark: SparkSession, root: str) -> list[Layer]:
    """List the layers that have a partition directory under ``root``."""
    return list(map(Layer.at, storage.glob(spark, f"{root}/theme=*/type=*")))


def _scan(
    spark: SparkSession, root: str, layer: Layer, options: Mapping[str, object]
) -> DataFrame:
    spark_options = {
        key: value
        for key, value in options.items()
        if key.lower() not in DEFAULT_READ_OPTIONS
    }
    flags = {
        key.lower(): _parse_bool_option(key, value)
        for key, value in options.items()
        if key not in spark_options
    }
    flags = DEFAULT_READ_OPTIONS | flags
    reader = spark.read.options(
        basePath=root, mergeSchema=flags["union_by_name"]
    ).options(**spark_options)
    df = reader.parquet(*_resolve_scan_paths(spark, root, layer))
    if flags["filename"]:
        df = df.withColumn("filename", col("_metadata.file_path"))
    if not flags["hive_partitioning"]:
        return df.drop(*PARTITION_COLUMNS)
    # Spark infers a numeric type for partition values such as type=2024.
    columns_to_cast = [
        name
        for name, dtype in df.dtypes
        if name in PARTITION_COLUMNS and dtype != "string"
    ]
    return (
        df.withColumns({name: col(name).cast("string") for name in columns_to_cast})
        if columns_to_cast
        else df
    )


def _resolve_scan_paths(spark: SparkSession, root: str, layer: Layer) -> list[str]:
    """Return the paths to scan.

    Spark uses a streaming commit log only when reading a single directory, so committed files are resolved
    here when reading a whole theme.
    """
    pattern = layer.folder(root)
    commit_logs = (
        storage.glob(spark, f"{pattern}/{_STREAM_LOG}") if layer.is_whole_theme else []
    )
    if not commit_logs:
        return [pattern]
    paths = []
    for type_dir in storage.glob(spark, pattern):
        paths += (
            spark.read.parquet(type_dir).inputFiles()
            if f"{type_dir}/{_STREAM_LOG}" in commit_logs
            else [type_dir]
        )
    return paths


def _parse_bool_option(option: str, value: object) -> bool:
    if str(value).lower() not in ("true", "false"):
        raise ValueError(f"read option {option!r} must be true or false, not {value!r}")
    return str(value).lower() == "true"
