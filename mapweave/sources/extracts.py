"""Write feature tables in the release directory layout so that extracts can be read like releases."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, raise_error

from mapweave import storage
from mapweave.functions.boxes import centre, z_order
from mapweave.layers import (
    PARTITION_COLUMNS,
    Layer,
    get_source_layers,
    require_table,
    stating_layer,
)
from mapweave.operators.summaries import stack
from mapweave.session import run_concurrently
from mapweave.sources.release import read_features

# Aliases for Parquet writer options.
_OPTION_ALIASES = {
    "row_group_size": "parquet.block.row.count.limit",
    "row_group_size_bytes": "parquet.block.size",
}

type WriteOptions = Mapping[str, object] | None


def write_extract(
    features: DataFrame,
    root: str,
    *,
    overwrite: bool = False,
    options: WriteOptions = None,
) -> DataFrame:
    """Write ``features`` under ``root/theme=<theme>/type=<type>`` and read the extract back.

    Missing ``theme`` and ``type`` columns are restored from the layer that the table was read or adopted
    as. Executors write the files; no rows are collected to the driver.

    :param overwrite: allow a non-empty directory. The table's types, or all types of its theme if it was read
        as a whole theme, are then fully replaced, even if there are no rows. Other types are left unchanged.
        Existing files are replaced only after the new ones are fully written.
    :param options: Parquet writer options, such as ``row_group_size`` (in rows) or ``compression``.
    """
    require_table(features)
    spark, root = features.sparkSession, str(root)
    writer_options = validate_writer_options(options)
    df = with_partition_columns(features)
    if not overwrite:
        require_empty(spark, root)
    layers = get_source_layers(features)
    if _is_single_layer(features) and not storage.exists(
        spark, path := min(layers).folder(root)
    ):
        write_folder(features, path, writer_options)
    else:
        overwrite_result = _overwrite_partitions(
            df, root, PARTITION_COLUMNS, writer_options
        )
        written, untouched = (set(map(Layer.at, paths)) for paths in overwrite_result)
        # Rows outside their source layer were relabelled deliberately and overwrite only their target partitions.
        if _filter_types_in_layers(layers, written) == written:
            missing = {
                t
                for layer in layers
                if not _filter_types_in_layers({layer}, written)
                for t in layer.types()
            }
            types_to_truncate = _filter_types_in_layers(layers, untouched) | missing
            run_concurrently(
                spark,
                lambda layer: write_folder(df.limit(0), layer.folder(root)),
                types_to_truncate,
            )
        else:
            layers = written
    saved_layers = [
        layer for layer in sorted(layers) if storage.glob(spark, layer.folder(root))
    ]
    saved_dfs = [
        read_features(spark, root, layer.type, theme=layer.theme)
        for layer in saved_layers
    ]
    return stack(*saved_dfs) if saved_dfs else df.limit(0)


def snapshot(
    features: DataFrame,
    root: str | None = None,
    *,
    overwrite: bool = True,
    options: WriteOptions = None,
) -> DataFrame:
    """Call :func:`write_extract`, defaulting to overwrite mode and a new directory in the shared scratch space."""
    require_table(features)
    root = root or storage.new_scratch_path(features.sparkSession, "snapshot")
    return write_extract(features, root, overwrite=overwrite, options=options)


def publish_release(
    spark: SparkSession,
    layers: Mapping[Layer, DataFrame],
    root: str,
    *,
    options: WriteOptions = None,
) -> None:
    """Write the tables as a new release, each with its own schema. A whole theme requires a ``type`` column."""
    root, writer_options = str(root), validate_writer_options(options)
    require_empty(spark, root)

    def publish_layer(layer: Layer) -> None:
        if layer.is_whole_theme:
            df = with_partition_columns(
                layers[layer].withColumn("theme", lit(layer.theme))
            )
            _write_partitions(df, root, PARTITION_COLUMNS, writer_options)
        else:
            write_folder(layers[layer], layer.folder(root), writer_options)
        if not storage.glob(spark, layer.folder(root)):
            for empty_type in layer.types():
                write_folder(layers[layer].limit(0), empty_type.folder(root))

    run_concurrently(spark, publish_layer, layers)


def write_extracts_by(
    features: DataFrame,
    key: str,
    root: str,
    *,
    overwrite: bool = False,
    options: WriteOptions = None,
) -> DataFrame:
    """Write one extract per value of ``key`` in a single job, and return all written rows with the key column.

    Each ``root/KEY=VALUE`` can be read as a standalone release. With ``overwrite``, existing extracts for this
    key are replaced, and those that receive no rows are truncated.
    """
    spark, root = features.sparkSession, str(root)
    writer_options = validate_writer_options(options)
    df = with_partition_columns(features)
    if not overwrite:
        require_empty(spark, root)
    # Rebalancing coalesces each small extract into one file and splits large ones across several tasks.
    written, stale = _overwrite_partitions(
        df.hint("rebalance", key), root, (key, *PARTITION_COLUMNS), writer_options
    )
    run_concurrently(
        spark, lambda path: write_folder(df.drop(key).limit(0), path), stale
    )
    reader = spark.read.schema(df.schema).option("basePath", root)
    return reader.parquet(*written) if written else df.limit(0)


def cluster_by_location(features: DataFrame) -> DataFrame:
    """Z-order rows so that each file and row group covers a small area, enabling data skipping for bbox filters."""
    keyed_df = features.withColumn("_location", z_order(*centre()))
    sort_columns = ["_location", "id"] if "id" in features.columns else ["_location"]
    return (
        keyed_df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .drop("_location")
    )


def validate_writer_options(options: WriteOptions) -> dict[str, object]:
    """Resolve writer option aliases, rejecting options that would change the overwrite mode or directory layout."""
    if not isinstance(options, Mapping | None):
        raise TypeError("writer options must be a mapping from name to value")
    for key, value in (options or {}).items():
        option_text = f"{key} {value}".lower()
        if "overwrite" in option_text:
            raise ValueError(
                f"option {key!r} is not allowed; use the overwrite argument"
            )
        if "partition" in option_text or key.lower() == "path":
            raise ValueError(
                f"option {key!r} is not allowed; extracts are always laid out by theme and type"
            )
    return {
        _OPTION_ALIASES.get(key.lower(), key): value
        for key, value in (options or {}).items()
    }


def require_empty(spark: SparkSession, root: str) -> None:
    """Raise ``FileExistsError`` if ``root`` is not empty."""
    if storage.get_first_entry(spark, root) is not None:
        raise FileExistsError(f"{root} is not empty and overwrite is off")


def with_partition_columns(features: DataFrame) -> DataFrame:
    """Ensure every row has a ``theme`` and ``type``, falling back to the table's layer."""
    df = stating_layer(features)
    for name in PARTITION_COLUMNS:
        if name not in df.columns:
            raise ValueError(
                f"the table's {name} is unknown; keep that column, or use adopt_features or stack"
            )
    return df.withColumns(
        {
            name: coalesce(name, raise_error(f"a row has no {name}"))
            for name in PARTITION_COLUMNS
        }
    )


def write_folder(df: DataFrame, path: str, options: WriteOptions = None) -> None:
    """Overwrite one type's directory with ``df``. Empty input writes a schema-only file, so it stays readable."""
    df.drop(*PARTITION_COLUMNS).write.options(**options or {}).mode(
        "overwrite"
    ).parquet(path)


def _filter_types_in_layers(layers: set[Layer], types: set[Layer]) -> set[Layer]:
    return {
        feature_type
        for feature_type in types
        if any(layer.holds(feature_type) for layer in layers)
    }


def _is_single_layer(features: DataFrame) -> bool:
    """Return whether there are no partition columns, so all rows go to one directory without a partition sort."""
    return set(PARTITION_COLUMNS).isdisjoint(features.columns)


def _write_partitions(
    df: DataFrame, root: str, columns: Sequence[str], options: dict[str, object]
) -> None:
    writer = df.write.options(**options, partitionOverwriteMode="dynamic")
    writer.partitionBy(*columns).mode("overwrite").parquet(root)


class _OverwriteResult(NamedTuple):
    written: list[str]
    untouched: list[str]


def _overwrite_partitions(
    df: DataFrame, root: str, columns: Sequence[str], options: dict[str, object]
) -> _OverwriteResult:
    """Write ``df`` and report which partitions changed. File names are unique per job, so no rescan is needed."""
    spark = df.sparkSession
    pattern = "/".join([root, *(f"{column}=*" for column in columns)])
    previous_entries = {
        path: storage.get_first_entry(spark, path)
        for path in storage.glob(spark, pattern)
    }
    _write_partitions(df, root, columns, options)
    untouched = {
        path
        for path, entry in previous_entries.items()
        if storage.get_first_entry(spark, path) == entry
    }
    return _OverwriteResult(
        sorted(set(storage.glob(spark, pattern)) - untouched), sorted(untouched)
    )
