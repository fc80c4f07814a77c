"""Assigns rows to grid levels by size and subdivides complex geometries into small pieces.

Cells at level ``L`` are ``4 ** L`` degrees wide. A row's level is the finest whose cells are at least as wide as
its bounding box. A piece is a geometry clipped to one cell plus a quarter-cell margin to the north and east,
an area that contains any finer-level row starting in the cell. A building is therefore tested against a few
dozen vertices of a border instead of the entire border.

A *parts* table has one row per whole geometry and one per piece. In addition to the caller's columns, it has:

* ``_xmin``, ``_ymin``, ``_xmax``, ``_ymax`` and ``_level``;
* ``_cell_x`` and ``_cell_y``, the cell of a piece, null for a whole geometry;
* ``_leaf``, false if the part was subdivided further;
* ``_shape``, its WKB.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, expr, when

from mapweave.box import BOUNDS, BOX_TYPE
from mapweave.functions.batch import batch_function
from mapweave.functions.boxes import is_complete
from mapweave.kernels.arrays import ranges, iter_slices
from mapweave.kernels.arrow import box_array, list_array, struct_array
from mapweave.kernels.shapes import POLYGON, Shapes
from mapweave.kernels.wkb import decode, encode
from mapweave.layers import quoted

FINEST_LEVEL, COARSEST_LEVEL = -8, 3

_MARGIN = 0.25
_PIECE_VERTICES = 64
# A long line's bounding box is mostly empty, so lines at this level and above get a much lower vertex limit.
_LONG_LEVEL, _LONG_LINE_VERTICES = -2, 8
# Stop subdividing once a shape's vertex count has grown by this factor, e.g. due to many long diagonal edges.
_MAX_GROWTH = 32
# Overestimate sizes slightly so that rounding error never assigns a row to too fine a level.
_SLACK = 1.001
_MIN_SIZE = 4.0**FINEST_LEVEL / 2

_STORED_SIZE = (
    f"{_SLACK}D * greatest(bbox.xmax - bbox.xmin, bbox.ymax - bbox.ymin, {_MIN_SIZE}D)"
)
_STORED_LEVEL = f"int(least({COARSEST_LEVEL}, ceil(log2({_STORED_SIZE}) / 2)))"
# A vertex takes at least 16 bytes, so WKB this short never needs subdivision.
_IS_SHORT = f"""length(geometry) <= 16 * IF(
    {_STORED_SIZE} > {4.0 ** (_LONG_LEVEL - 1)}D, {_LONG_LINE_VERTICES}, {_PIECE_VERTICES})"""


def box_parts(
    df: DataFrame, passthrough_cols: list[str], shape_expr: str = "binary(NULL)"
) -> DataFrame:
    """Return one part per row with a complete ``bbox``, without subdividing."""
    return df.where(is_complete()).selectExpr(
        *map(quoted, passthrough_cols),
        *(f"double(bbox.{bound}) AS _{bound}" for bound in BOUNDS),
        f"{_STORED_LEVEL} AS _level",
        "bigint(NULL) AS _cell_x",
        "bigint(NULL) AS _cell_y",
        "true AS _leaf",
        f"{shape_expr} AS _shape",
    )


def shape_parts(df: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Return the parts of all geometries. Only those with long WKB or no stored bbox are sent to Python."""
    skip_udf = is_complete() & expr(_IS_SHORT)
    parts = df.withColumn(
        "_part", explode_outer(_subdivide_geometries(when(~skip_udf, col("geometry"))))
    )
    return parts.where(col("_part").isNotNull() | skip_udf).selectExpr(
        *map(quoted, passthrough_cols),
        *(f"coalesce(_part.box.{bound}, bbox.{bound}) AS _{bound}" for bound in BOUNDS),
        f"coalesce(_part.level, {_STORED_LEVEL}) AS _level",
        "_part.cell_x AS _cell_x",
        "_part.cell_y AS _cell_y",
        "coalesce(_part.leaf, true) AS _leaf",
        "coalesce(_part.wkb, geometry) AS _shape",
    )


class _ParentShapes(NamedTuple):
    """The rows of ``shapes`` to subdivide. Every other field has one element per selected row."""

    shapes: Shapes
    row: np.ndarray
    source: np.ndarray
    level: np.ndarray
    first_cell: np.ndarray
    last_cell: np.ndarray
    growth: np.ndarray


@batch_function(
    f"array<struct<level:int, cell_x:bigint, cell_y:bigint, leaf:boolean, box:{BOX_TYPE}, wkb:binary>>"
)
def _subdivide_geometries(values: pa.Array) -> pa.Array:
    """Return a part for each whole geometry (with null WKB, since Spark already has it), followed by its pieces."""
    shapes = decode(values)
    rows = np.flatnonzero(shapes.vertex_counts)
    boxes = shapes.extent[:, rows]
    size = _SLACK * (boxes[2:] - boxes[:2]).max(axis=0, initial=_MIN_SIZE)
    level = np.minimum(np.ceil(np.log2(size) / 2), COARSEST_LEVEL).astype(np.int32)
    split = _needs_subdivision(shapes, rows, level)
    null_cell = pa.nulls(len(rows), pa.int64())
    root_parts = _build_part_array(
        level, (null_cell, null_cell), ~split, boxes, pa.nulls(len(rows), pa.binary())
    )

    grid_boxes = boxes[:, split] / 4.0 ** level[split]
    first, last = np.floor([grid_boxes[:2] - _MARGIN * _SLACK, grid_boxes[2:]]).astype(
        np.int64
    )
    parents = _ParentShapes(
        shapes,
        rows[split],
        rows[split],
        level[split],
        first,
        last,
        np.ones(split.sum()),
    )
    sources, parts = zip((rows, root_parts), *_subdivide_parents(parents))
    source = np.concatenate(sources)
    order = np.argsort(source, kind="stable")
    return list_array(source[order], len(values), pa.concat_arrays(parts).take(order))


def _subdivide_parents(parents: _ParentShapes) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Clip each parent to every cell in its range, then recursively subdivide pieces with too many vertices."""
    nx, ny = parents.last_cell - parents.first_cell + 1
    vertex_counts = parents.shapes.vertex_counts[parents.row]
    for batch in iter_slices(vertex_counts * nx * ny):
        parent, cell_index = ranges(0, (nx * ny)[batch])
        parent += batch.start
        level = parents.level[parent]
        source = parents.source[parent]
        cell = parents.first_cell[:, parent] + np.stack(
            [cell_index % nx[parent], cell_index // nx[parent]]
        )
        low = cell * 4.0**level
        high = (cell + 1 + _MARGIN) * 4.0**level
        pieces = parents.shapes.trimmed(parents.row[parent], np.vstack([low, high]))

        non_empty = pieces.vertex_counts > 0
        row = np.arange(len(pieces))
        growth = (
            parents.growth[parent]
            * np.bincount(parent, pieces.vertex_counts)[parent]
            / vertex_counts[parent]
        )
        split = _needs_subdivision(pieces, row, level - 1) & (growth < _MAX_GROWTH)
        boxes = np.vstack(
            [np.maximum(pieces.extent[:2], low), np.minimum(pieces.extent[2:], high)]
        )
        yield source[non_empty], _build_part_array(
            level, cell, ~split, boxes, encode(pieces)
        ).filter(non_empty)

        corner = 4 * cell[:, split]
        yield from _subdivide_parents(
            _ParentShapes(
                pieces,
                row[split],
                source[split],
                level[split] - 1,
                corner,
                corner + 3,
                growth[split],
            )
        )


def _needs_subdivision(
    shapes: Shapes, rows: np.ndarray, level: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the rows that should be subdivided into cells at ``level``."""
    has_area = (
        np.bincount(
            shapes.path_row[shapes.path_kind == POLYGON], minlength=len(shapes)
        )[rows]
        > 0
    )
    max_vertices = np.where(
        has_area | (level < _LONG_LEVEL), _PIECE_VERTICES, _LONG_LINE_VERTICES
    )
    return (shapes.vertex_counts[rows] > max_vertices) & (level > FINEST_LEVEL)


def _build_part_array(level, cell, is_leaf, boxes, wkb) -> pa.Array:
    return struct_array(
        level=level,
        cell_x=cell[0],
        cell_y=cell[1],
        leaf=is_leaf,
        box=box_array(boxes),
        wkb=wkb,
    )
