"""Computes the planar area of a zone covered by many overlapping polygons, without building their union.

Each zone starts as one tile. A tile with too much geometry is split, and each polygon is clipped to the child
tiles it intersects. A tile fully covered by one polygon needs no others, so only the boundary of the union is
refined, regardless of how many polygons overlap.

Every tile's area is exact. Splitting only distributes the work, and stops when it no longer helps, for example
along coincident boundaries.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline,
    listagg,
    struct,
    when,
)

from mapweave.box import BOX_TYPE
from mapweave.functions import geometry
from mapweave.functions.batch import batch_function, evaluate_once
from mapweave.kernels import planar
from mapweave.kernels.arrays import ranges, iter_slices, boxes_overlap
from mapweave.kernels.arrow import box_array, box_matrix, list_array, struct_array
from mapweave.kernels.shapes import Shapes
from mapweave.kernels.wkb import decode, encode
from mapweave.operators.balance import repartition_across_cores, lookup_join
from mapweave.operators.spatial_join import spatial_join
from mapweave.operators.summaries import build_geometry_collection, stack
from mapweave.settings import TILE_BYTES
from mapweave.storage import materialize

_TILES_PER_SIDE = 8
# Minimum tile width in degrees (about 0.1 mm). Rounding error would dominate in smaller tiles.
_MIN_WIDTH = 1e-9
# A dense cluster of vertices can lie on a corner shared by four tiles. If more than four child tiles each keep
# most of the parent's bytes, splitting only duplicates the data.
_MAX_TILES_PER_POINT = 4


def coverage_fraction(
    zones: DataFrame, key: str, cover: DataFrame, kind_col: str
) -> DataFrame:
    """Return the covered ``share`` of the zone's area for each intersecting zone ``key`` and cover ``kind_col``.

    Non-polygon geometries on either side and zero-area zones are ignored. A null kind forms its own group.
    """
    zones = materialize(
        _extract_polygons(zones.select(col(key).alias("zone"), "geometry")), "zones"
    )
    # The struct makes the kind a null-safe join key and distinguishes a null kind from the zone's total-area row.
    cover = _extract_polygons(cover.select(struct(kind_col).alias("kind"), "geometry"))
    cover = materialize(
        cover.withColumn("digest", geometry.digest("geometry")).distinct(), "cover"
    )
    tiled_zones = zones.withColumn("tile", col("bbox"))
    pairs = materialize(
        spatial_join(cover, tiled_zones).select("zone", "tile", "kind", "digest"),
        "cover-pairs",
    )

    # Measure each zone once per kind, and once with a null kind and full coverage to get its total area.
    cover_parts = lookup_join(pairs, cover, ["kind", "digest"])
    zone_kinds = stack(pairs.select("zone", "kind"), pairs.select("zone")).distinct()
    zone_parts = zone_kinds.join(tiled_zones, "zone")
    full_cover = zone_parts.where("kind IS NULL").withColumn(
        "geometry", geometry.box_polygon("tile")
    )
    parts = stack(
        zone_parts.selectExpr("*", "true AS is_zone", "false AS fills"),
        cover_parts.selectExpr("*", "false AS is_zone", "false AS fills"),
        full_cover.selectExpr("*", "false AS is_zone", "true AS fills"),
    )
    parts = parts.select(
        struct("zone", "kind").alias("task"), "tile", "is_zone", "fills", "geometry"
    )
    zone_area = F.max(expr("IF(kind IS NULL, area, NULL)")).over(
        Window.partitionBy("zone")
    )
    return (
        zone_kinds.select(struct("zone", "kind").alias("task"))
        .join(_covered_areas(parts), "task", "left")
        .selectExpr("task.*", "coalesce(area, 0D) AS area")
        .withColumn("whole", zone_area)
        .where("kind IS NOT NULL AND whole > 0")
        .select(
            col("zone").alias(key), "kind.*", expr("least(area / whole, 1D) AS share")
        )
    )


def _extract_polygons(features: DataFrame) -> DataFrame:
    described = features.withColumn(
        "shape", evaluate_once(geometry.describe(geometry.polygons("geometry")))
    ).drop("geometry")
    return (
        described.select("*", "shape.geometry", "shape.bbox")
        .drop("shape")
        .where("geometry IS NOT NULL")
    )


def _covered_areas(parts: DataFrame) -> DataFrame:
    """For each ``task``, compute the ``area`` of its zone part that is covered by any of its other parts."""
    max_bytes = TILE_BYTES.get(parts.sparkSession)
    parts = parts.withColumn("parent", expr("struct(tile, bigint(NULL) AS load)"))
    leaf_parts = []
    large_child_count = count_if(expr("2 * load > parent.load")).over(
        Window.partitionBy("task", "parent")
    )
    width = expr("greatest(tile.xmax - tile.xmin, tile.ymax - tile.ymin)")
    should_split = (
        (col("load") > max_bytes)
        & (large_child_count <= _MAX_TILES_PER_POINT)
        & (width > _MIN_WIDTH)
    )
    while True:
        parts = materialize(parts, "tile-parts")
        tiles = (
            parts.groupBy("task", "tile", "parent")
            .agg(
                expr("bool_or(is_zone) AND bool_or(NOT is_zone) AS shared"),
                expr("bool_or(fills AND NOT is_zone) AS filled"),
                expr("sum(IF(fills, 0, length(geometry))) AS all_bytes"),
                expr(
                    "sum(IF(fills OR NOT is_zone, 0, length(geometry))) AS zone_bytes"
                ),
            )
            .where("shared")
            .withColumn("load", expr("IF(filled, zone_bytes, all_bytes)"))
            .select("task", "tile", "filled", "load", should_split.alias("heavy"))
        )
        tiles = materialize(tiles, "tiles")
        required_parts = lookup_join(parts, tiles, ["task", "tile"]).where(
            "is_zone OR fills OR NOT filled"
        )
        leaf_parts.append(required_parts.where("NOT heavy"))
        if tiles.where("heavy").isEmpty():
            return _sum_tile_areas(stack(*leaf_parts))
        to_split = repartition_across_cores(
            required_parts.where("heavy"), "task", "tile", "geometry"
        )
        parent = struct("tile", "load").alias("parent")
        parts = to_split.select(
            "task", "is_zone", parent, inline(_split_into_tiles("geometry", "tile"))
        ).distinct()


def _sum_tile_areas(parts: DataFrame) -> DataFrame:
    """Group parts by tile, compute each tile's covered area, and sum the areas per task."""

    def collect_geometries(is_zone: bool) -> Column:
        matching = when(col("is_zone") == is_zone, col("geometry"))
        return build_geometry_collection(count(matching), listagg(matching))

    by_tile = repartition_across_cores(parts, "task", "tile").groupBy("task", "tile")
    tiles = by_tile.agg(
        collect_geometries(True).alias("zone"), collect_geometries(False).alias("cover")
    )
    area = geometry.common_area("zone", "cover", geometry.box_polygon("tile"))
    return (
        tiles.select("task", area.alias("area"))
        .groupBy("task")
        .agg(F.sum("area").alias("area"))
    )


@batch_function(f"array<struct<tile: {BOX_TYPE}, fills: boolean, geometry: binary>>")
def _split_into_tiles(values: pa.Array, tiles: pa.Array) -> pa.Array:
    """Clip each geometry to every child tile it intersects, returning the tile itself if it is fully covered."""
    shapes, tiles = decode(values), box_matrix(tiles)
    edges = np.linspace(tiles[:2], tiles[2:], _TILES_PER_SIDE + 1)
    row, tile_index = ranges(0, np.full(len(shapes), _TILES_PER_SIDE**2))
    iy, ix = np.divmod(tile_index, _TILES_PER_SIDE)
    windows = np.stack(
        [
            edges[ix, 0, row],
            edges[iy, 1, row],
            edges[ix + 1, 0, row],
            edges[iy + 1, 1, row],
        ]
    )
    overlaps = boxes_overlap(shapes.extent[:, row], windows)
    row, windows = row[overlaps], windows[:, overlaps]

    batches = list(iter_slices(shapes.vertex_counts[row])) or [slice(0)]
    pieces = pa.concat_arrays(
        [_clip_to_windows(shapes, row[batch], windows[:, batch]) for batch in batches]
    )
    return list_array(
        row[np.asarray(pieces.is_valid())], len(values), pieces.drop_null()
    )


def _clip_to_windows(shapes: Shapes, rows: np.ndarray, windows: np.ndarray) -> pa.Array:
    """Clip shapes to windows. A window that no boundary crosses is either fully covered or disjoint (null)."""
    pieces = shapes.trimmed(rows, windows)
    rectangles = Shapes.rectangles(windows)
    indices = np.arange(len(rows))
    on_boundary = planar.intersects(rectangles, indices, pieces.outlines(), indices)
    is_covered = ~on_boundary & planar.holds(
        pieces, indices, *(windows[:2] + windows[2:]) / 2
    )
    wkb = pc.if_else(is_covered, encode(rectangles), encode(pieces))
    return struct_array(
        ~(on_boundary | is_covered),
        tile=box_array(windows),
        fills=is_covered,
        geometry=wkb,
    )
