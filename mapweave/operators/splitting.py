"""Splits transport segments at their connectors into the edges of a routable network, without a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from mapweave.functions.batch import batch_function
from mapweave.functions.geometry import edge_metres
from mapweave.kernels.arrays import ranges
from mapweave.kernels.arrow import to_float64, list_array, struct_array
from mapweave.kernels.shapes import LINESTRING, Shapes
from mapweave.kernels.wkb import decode, encode

# Both endpoints are always cut points. They sort after any connector at the same position, so its id is kept.
_CUT_POINTS_SQL = """array_sort(concat(
    transform(
        filter(coalesce(connectors, array()), c -> c.connector_id IS NOT NULL AND c.at >= 0 AND c.at <= 1),
        c -> struct(abs(c.at) AS at, false AS bare, c.connector_id AS node)),
    transform(array(0D, 1D), at -> struct(at AS at, true AS bare, string(NULL) AS node))))"""


def split_at_connectors(segments: DataFrame) -> DataFrame:
    """Return one row per piece of ``geometry`` between consecutive cut points, with the segment's other columns.

    Cut points are the two endpoints and each distinct ``at`` in ``connectors``, a fraction in [0, 1] of the
    great-circle length. Each row has a 1-based ``piece`` number, ``from_connector`` and ``to_connector`` (the
    smallest connector id at each cut point), ``length_m``, ``end_x``, ``end_y`` and ``geometry``. Empty and
    unreadable lines produce no rows.
    """
    dedup_sql = (
        "filter(_stops, (stop, n) -> NOT stop.at <=> get(_stops, n - 1).at) AS _cuts"
    )
    with_cuts = segments.selectExpr("*", f"{_CUT_POINTS_SQL} AS _stops").selectExpr(
        "*", dedup_sql
    )
    pieces = with_cuts.select(
        "*",
        posexplode(_split_lines("geometry", "_cuts.at")).alias("_number", "_stretch"),
    )
    return pieces.drop("geometry", "bbox", "connectors").selectExpr(
        "* EXCEPT (_stops, _cuts, _number, _stretch)",
        "_number + 1 AS piece",
        "_cuts[_number].node AS from_connector",
        "_cuts[_number + 1].node AS to_connector",
        "_stretch.*",
    )


@batch_function(
    "array<struct<length_m: double, end_x: double, end_y: double, geometry: binary>>"
)
def _split_lines(values: pa.Array, cuts: pa.Array) -> pa.Array:
    """Split each line at its ``cuts``: ascending length fractions that start with 0 and end with 1."""
    shapes = decode(values)
    row, _ = ranges(0, pc.list_value_length(cuts).to_numpy())
    is_line = shapes.vertex_counts[row] > 1
    row, at = row[is_line], to_float64(cuts.flatten())[is_line]
    vertex_row, fraction, lengths_m = _compute_length_fractions(shapes)

    # Complex numbers sort by their real part first, so one search finds every cut within its own line.
    left, right = (
        np.searchsorted(vertex_row + 1j * fraction, row + 1j * at, side)
        for side in ("left", "right")
    )
    upper = np.where(at < 1, left, right - 1)
    lower = np.where(fraction[upper] > at, upper - 1, upper)
    t = np.divide(
        at - fraction[lower],
        fraction[upper] - fraction[lower],
        out=np.zeros(len(at)),
        where=lower < upper,
    )
    vertices = np.stack([shapes.x, shapes.y])
    cut_xy = vertices[:, lower] + t * (vertices[:, upper] - vertices[:, lower])

    start_idx = np.flatnonzero(at < 1)
    sizes = left[start_idx + 1] - right[start_idx] + 2
    coords = vertices[:, ranges(right[start_idx] - 1, sizes)[1]]
    coords[:, sizes.cumsum() - sizes], coords[:, sizes.cumsum() - 1] = (
        cut_xy[:, start_idx],
        cut_xy[:, start_idx + 1],
    )
    pieces = struct_array(
        length_m=lengths_m[row[start_idx]] * (at[start_idx + 1] - at[start_idx]),
        end_x=cut_xy[0, start_idx + 1],
        end_y=cut_xy[1, start_idx + 1],
        geometry=encode(Shapes.simple(LINESTRING, sizes, *coords)),
    )
    return list_array(row[start_idx], len(values), pieces)


def _compute_length_fractions(
    shapes: Shapes,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vertex's row index and cumulative length fraction, and each row's length in metres."""
    row, position = ranges(0, shapes.vertex_counts)
    edge_m = edge_metres(
        np.stack([np.roll(shapes.x, 1), np.roll(shapes.y, 1), shapes.x, shapes.y])
    ) * (position > 0)
    cumulative_m = edge_m.cumsum(dtype=np.longdouble)
    cumulative_m = (cumulative_m - cumulative_m[shapes.row_vertices[row]]).astype(float)
    total_m = cumulative_m[shapes.row_vertices[row + 1] - 1]
    is_last = position + 1 == shapes.vertex_counts[row]
    fraction = np.divide(
        cumulative_m, total_m, out=is_last.astype(float), where=total_m > 0
    )
    return row, fraction, np.bincount(row, edge_m, len(shapes))
