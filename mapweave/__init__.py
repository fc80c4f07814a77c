"""Read, filter, join and extract large map feature tables as plain Spark DataFrames."""

from mapweave.box import Box
from mapweave.functions.geometry import shape
from mapweave.functions.sql import register_functions
from mapweave.layers import Layer, adopt_features, crs_of, layer_of, with_crs
from mapweave.operators.grid import ShapeIndex
from mapweave.operators.spatial_filter import Area, spatial_filter
from mapweave.operators.spatial_join import (
    Locator,
    register_intersections,
    spatial_join,
    spatial_self_join,
    with_points,
)
from mapweave.operators.summaries import extent_of, stack, union_by, with_bbox
from mapweave.sources.export import collect_features, geometry_values
from mapweave.sources.extracts import (
    cluster_by_location,
    publish_release,
    snapshot,
    write_extract,
    write_extracts_by,
)
from mapweave.sources.ingest import ingest_features, ingest_geometries, to_lon_lat
from mapweave.sources.mirror import mirror_release
from mapweave.sources.refresh import refresh_extract
from mapweave.sources.release import list_layers, read_features

__all__ = [
    "Area",
    "Box",
    "Layer",
    "Locator",
    "ShapeIndex",
    "adopt_features",
    "cluster_by_location",
    "collect_features",
    "crs_of",
    "extent_of",
    "geometry_values",
    "ingest_features",
    "ingest_geometries",
    "layer_of",
    "list_layers",
    "mirror_release",
    "publish_release",
    "read_features",
    "refresh_extract",
    "register_functions",
    "register_intersections",
    "shape",
    "snapshot",
    "spatial_filter",
    "spatial_join",
    "spatial_self_join",
    "stack",
    "to_lon_lat",
    "union_by",
    "with_bbox",
    "with_crs",
    "with_points",
    "write_extract",
    "write_extracts_by",
]
