"""Copy multiple layers into one extract directory, with support for resuming interrupted runs."""

import hashlib
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from mapweave import storage
from mapweave.layers import Layer
from mapweave.operators.spatial_filter import Area, AreaLike
from mapweave.session import run_concurrently
from mapweave.sources.extracts import (
    WriteOptions,
    validate_writer_options,
    require_empty,
    write_folder,
)
from mapweave.sources.release import list_layers, read_features


class Mirror:
    """A resumable copy of a set of layers, filtered to ``area`` and stored under ``root``.

    A layer is finished once its directory contains a marker, written after its last file. Markers identify the
    run, source and area. Only the latest run can be resumed, and only with the same source and area; any other
    non-empty directory is rejected. ``overwrite`` starts a new run, which copies every layer again.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source: str,
        area: AreaLike = None,
        *,
        overwrite: bool = False,
        options: WriteOptions = None,
    ):
        self.spark = spark
        self.root = str(root)
        self.area = Area.of(spark, area)
        self.options = validate_writer_options(options)
        fingerprint = hashlib.sha256(
            f"{source} {self.area.fingerprint()}".encode()
        ).hexdigest()
        last_run = len(storage.glob(spark, f"{self.root}/_MIRROR-*"))
        is_resuming = not overwrite and storage.exists(
            spark, f"{self.root}/_MIRROR-{last_run}-{fingerprint}"
        )
        if not overwrite and not is_resuming:
            require_empty(spark, self.root)
        self.marker = (
            f"_MIRROR-{last_run if is_resuming else last_run + 1}-{fingerprint}"
        )
        storage.touch(spark, f"{self.root}/{self.marker}")

    def is_finished(self, layer: Layer) -> bool:
        """Return whether the layer already has this run's completion marker."""
        return storage.exists(self.spark, f"{layer.folder(self.root)}/{self.marker}")

    def write(self, layer: Layer, features: DataFrame) -> None:
        """Write a layer's files, overwriting any partial output from an interrupted run."""
        write_folder(self.area.select(features), layer.folder(self.root), self.options)

    def copy(self, layers: Mapping[Layer, DataFrame]) -> list[Layer]:
        """Write each unfinished layer and its completion marker, and return the layers written."""

        def copy_layer(layer: Layer) -> None:
            self.write(layer, layers[layer])
            storage.touch(self.spark, f"{layer.folder(self.root)}/{self.marker}")

        pending_layers = [layer for layer in layers if not self.is_finished(layer)]
        run_concurrently(self.spark, copy_layer, pending_layers)
        return pending_layers


def open_layers(
    spark: SparkSession, root: str, types: Iterable[str] | None = None
) -> dict[Layer, DataFrame]:
    """Read every layer under ``root``, or only the given types, each with its own schema."""
    layers = list_layers(spark, root)
    if types is not None:
        requested_types = set(types)
        layers = [layer for layer in layers if layer.type in requested_types]
        if missing_types := requested_types - {layer.type for layer in layers}:
            raise FileNotFoundError(
                f"{root} has no type {', '.join(sorted(missing_types))}"
            )
    if not layers:
        raise FileNotFoundError(f"{root} holds no theme=/type= folders")
    dfs = run_concurrently(
        spark,
        lambda layer: read_features(spark, root, layer.type, theme=layer.theme),
        layers,
    )
    return dict(zip(layers, dfs))


def mirror_release(
    spark: SparkSession,
    source: str,
    root: str,
    area: AreaLike = None,
    *,
    types: Iterable[str] | None = None,
    overwrite: bool = False,
    options: WriteOptions = None,
) -> dict[Layer, DataFrame]:
    """Copy the release at ``source`` to ``root``, filtered to ``area``, and return the mirrored layers.

    ``source`` is any URI that Spark's Hadoop configuration can read, such as ``s3a://bucket/release``.
    Rerunning after an interruption copies only the unfinished layers. With ``overwrite``, all layers
    are copied again.
    """
    layers = open_layers(spark, source, types)
    source = storage.qualify_path(spark, str(source))
    root = storage.qualify_path(spark, str(root))
    if source == root:
        raise ValueError("a release cannot be mirrored onto itself")
    Mirror(spark, root, source, area, overwrite=overwrite, options=options).copy(layers)
    return open_layers(spark, root, [layer.type for layer in layers])
