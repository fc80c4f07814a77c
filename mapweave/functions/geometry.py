"""Functions on WKB geometry columns.

A value is *unreadable* if it cannot be fully parsed, a coordinate is not finite, a line has one point,
or a ring is unclosed or has fewer than four points. Null and unreadable values return null instead of raising.
"""

import re
import struct
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, sha2, substring, unhex

from mapweave.box import BOX_TYPE
from mapweave.functions import wkt
from mapweave.functions.batch import batch_function
from mapweave.functions.sphere import EARTH_RADIUS_M
from mapweave.kernels import planar
from mapweave.kernels.arrays import ranges, run_starts
from mapweave.kernels.arrow import (
    box_array,
    box_matrix,
    to_float64,
    list_array,
    struct_array,
)
from mapweave.kernels.shapes import (
    COLLECTION,
    KIND_NAMES,
    LINESTRING,
    MULTIPOLYGON,
    POINT,
    POLYGON,
    Shapes,
)
from mapweave.kernels.validity import find_validity_errors
from mapweave.kernels.wkb import HAS_SRID, decode, decode_distinct, encode, rewrite
from mapweave.kernels.wkt import SRID_PREFIX
from mapweave.layers import LON_LAT_CRS, crs_of, named

_GEOMETRY_INFO_TYPE = (
    f"struct<geometry: binary, kind: string, vertices: int, bbox: {BOX_TYPE}>"
)
WEB_MERCATOR_RADIUS_M = 6378137.0


def _kind_names(shapes: Shapes) -> pa.Array:
    return pa.array(KIND_NAMES).take(shapes.kind)


def _vertex_counts(shapes: Shapes) -> pa.Array:
    return pa.array(shapes.vertex_counts, pa.int32(), mask=shapes.unreadable)


def _build_geometry_info(values: pa.Array, shapes: Shapes) -> pa.Array:
    kind = _kind_names(shapes)
    count = _vertex_counts(shapes)
    return struct_array(
        geometry=values, kind=kind, vertices=count, bbox=box_array(shapes.extent)
    )


def edge_metres(edges: np.ndarray) -> np.ndarray:
    hav_lon, hav_lat = np.sin(np.radians(edges[2:] - edges[:2]) / 2) ** 2
    haversine = (
        hav_lat + np.cos(np.radians(edges[1])) * np.cos(np.radians(edges[3])) * hav_lon
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine.clip(0, 1)))


def _sum_by(groups: np.ndarray, values: np.ndarray, null_mask: np.ndarray) -> pa.Array:
    return pa.array(
        np.bincount(groups, values, len(null_mask)), pa.float64(), mask=null_mask
    )


def _compute_polygon_areas(
    shapes: Shapes, path_idx: np.ndarray, area_under_edge: np.ndarray
) -> pa.Array:
    ring_area = np.abs(np.bincount(path_idx, area_under_edge, len(shapes.path_row)))
    sign = np.where(run_starts(shapes.path_member), 1, -1) * (
        shapes.path_kind == POLYGON
    )
    return _sum_by(shapes.path_row, sign * ring_area, shapes.unreadable)


def digest(values: Column | str) -> Column:
    """Return a 128-bit hash (truncated SHA-256) for identifying equal binary values."""
    return unhex(substring(sha2(values, 256), 1, 32))


@batch_function("string")
def kind(values: pa.Array) -> pa.Array:
    """Return the upper-case WKT geometry type, without a Z or M suffix."""
    return _kind_names(decode(values))


@batch_function("int")
def vertex_count(values: pa.Array) -> pa.Array:
    """Count the stored vertices, including the closing vertex of each ring."""
    return _vertex_counts(decode(values))


@batch_function(BOX_TYPE)
def extent(values: pa.Array) -> pa.Array:
    """Return the exact bounding box, or null for an empty geometry."""
    return box_array(decode(values).extent)


@batch_function("struct<lon: double, lat: double>")
def position(values: pa.Array) -> pa.Array:
    """Return the coordinates of a single non-empty point, or null for any other geometry."""
    shapes = decode(values)
    lon, lat = shapes.extent[:2]
    return struct_array((shapes.kind != POINT) | np.isnan(lon), lon=lon, lat=lat)


@batch_function(
    "array<struct<kind: string, member: int, ring: int, vertex: int, x: double, y: double>>"
)
def vertices(values: pa.Array) -> pa.Array:
    """Return every stored vertex with its 1-based member, ring and vertex indices. Empty members are not counted."""
    shapes = decode(values)
    member_idx = (
        shapes.path_member - shapes.path_member[shapes.row_paths[shapes.path_row]]
    )
    _, ring_idx = ranges(0, np.bincount(shapes.path_member))
    path_idx, vertex_idx = ranges(0, shapes.path_size)
    indices = {
        "member": member_idx[path_idx],
        "ring": ring_idx[path_idx],
        "vertex": vertex_idx,
    }
    indices = {name: (index + 1).astype(np.int32) for name, index in indices.items()}
    row_idx = shapes.path_row[path_idx]
    items = struct_array(
        kind=_kind_names(shapes).take(row_idx), **indices, x=shapes.x, y=shapes.y
    )
    return list_array(row_idx, len(shapes), items)


@batch_function("array<struct<x0: double, y0: double, x1: double, y1: double>>")
def edges(values: pa.Array) -> pa.Array:
    """Return the straight edges between consecutive vertices. A point produces a zero-length edge."""
    row_idx, _, (x0, y0, x1, y1) = decode(values).edges_of(np.arange(len(values)))
    return list_array(row_idx, len(values), struct_array(x0=x0, y0=y0, x1=x1, y1=y1))


@batch_function("double")
def area_m2(values: pa.Array) -> pa.Array:
    """Compute the spherical polygon area in square metres, using great-circle edges and subtracting holes."""
    shapes = decode(values)
    _, path_idx, (x0, y0, x1, y1) = shapes.edges_of(np.arange(len(shapes)))
    tan_half_dx, tan_half_y0, tan_half_y1 = (
        np.tan(np.radians(degrees) / 2) for degrees in (x1 - x0, y0, y1)
    )
    spherical_excess = 2 * np.arctan2(
        tan_half_dx * (tan_half_y0 + tan_half_y1), 1 + tan_half_y0 * tan_half_y1
    )
    return _compute_polygon_areas(
        shapes, path_idx, spherical_excess * EARTH_RADIUS_M**2
    )


@batch_function("double")
def planar_area(values: pa.Array) -> pa.Array:
    """Compute the polygon area in square degrees in the longitude/latitude plane, subtracting holes."""
    shapes = decode(values)
    _, path_idx, (x0, y0, x1, y1) = shapes.edges_of(np.arange(len(shapes)))
    base_y = shapes.y[shapes.path_start[path_idx]]
    return _compute_polygon_areas(
        shapes, path_idx, (x1 - x0) * ((y0 - base_y) + (y1 - base_y)) / 2
    )


@batch_function("double")
def length_m(values: pa.Array) -> pa.Array:
    """Compute the total great-circle length of all lines and rings, in metres."""
    shapes = decode(values)
    row_idx, _, endpoints = shapes.edges_of(np.arange(len(shapes)))
    return _sum_by(row_idx, edge_metres(endpoints), shapes.unreadable)


@batch_function("struct<status: string, reason: string>")
def validity(values: pa.Array) -> pa.Array:
    """Return the validity status of a geometry, with a reason unless it is valid.

    The status is ``missing``, ``unreadable``, ``empty``, ``invalid`` or ``valid``.
    """
    shapes = decode(values)
    errors = find_validity_errors(shapes)
    null_mask = values.is_null().to_numpy(zero_copy_only=False)
    conditions = [
        null_mask,
        shapes.unreadable,
        np.isnan(shapes.extent[0]),
        np.not_equal(errors, None),
    ]
    status_idx = np.select(conditions, range(len(conditions)), len(conditions))
    status = pa.array(["missing", "unreadable", "empty", "invalid", "valid"]).take(
        status_idx
    )
    reason = pa.array(
        ["no geometry", "malformed geometry", "no points", None, None]
    ).take(status_idx)
    return struct_array(
        status=status, reason=pc.coalesce(reason, pa.array(errors, pa.string()))
    )


@batch_function("boolean")
def intersects(a: pa.Array, b: pa.Array) -> pa.Array:
    """Check whether two geometries intersect in the plane. False if either is null, empty or unreadable."""
    return pa.array(planar.intersects(*decode_distinct(a), *decode_distinct(b)))


@batch_function("struct<metres: double, degrees: double>")
def length_within(lines: pa.Array, areas: pa.Array) -> pa.Array:
    """Compute the length of the first geometry's lines and rings within the second, boundary included.

    The covered fraction of each edge is computed in the plane, then applied to its great-circle and planar lengths.
    """
    line_shapes, line_rows = decode_distinct(lines)
    area_shapes, area_rows = decode_distinct(areas)
    pair_idx, _, endpoints = line_shapes.edges_of(line_rows)
    has_length = planar.has_length(endpoints)
    pair_idx = pair_idx[has_length]
    endpoints = endpoints.compress(has_length, axis=1)
    edge_idx, fraction, is_covered = planar.stretches(
        endpoints, area_shapes, area_rows[pair_idx]
    )
    fraction = np.bincount(edge_idx[is_covered], fraction[is_covered], len(pair_idx))
    null_mask = line_shapes.unreadable[line_rows] | area_shapes.unreadable[area_rows]
    metres = fraction * edge_metres(endpoints)
    degrees = fraction * np.hypot(*(endpoints[2:] - endpoints[:2]))
    return struct_array(
        metres=_sum_by(pair_idx, metres, null_mask),
        degrees=_sum_by(pair_idx, degrees, null_mask),
    )


@batch_function("double")
def common_area(*values: pa.Array) -> pa.Array:
    """Compute the planar area of the intersection of all given geometries. Overlapping members count once."""
    return pa.array(planar.intersection_area(*map(decode_distinct, values)))


@batch_function("binary")
def make_point(x: pa.Array, y: pa.Array) -> pa.Array:
    """Build a point, or return null unless both coordinates are finite."""
    return encode(
        Shapes.simple(
            POINT, np.ones(len(x), np.int64), to_float64(x), to_float64(y)
        ).readable()
    )


@batch_function("binary")
def make_line(xs: pa.Array, ys: pa.Array) -> pa.Array:
    """Build a linestring from equal-length coordinate arrays; null unless there are two or more points, all finite."""
    sizes = pc.list_value_length(xs)
    valid_size = pc.and_(
        pc.equal(sizes, pc.list_value_length(ys)), pc.greater(sizes, 1)
    ).fill_null(False)
    x, y = (to_float64(axis.filter(valid_size).flatten()) for axis in (xs, ys))
    lines = encode(
        Shapes.simple(
            LINESTRING, sizes.filter(valid_size).to_numpy().astype(np.int64), x, y
        ).readable()
    )
    return pc.replace_with_mask(pa.nulls(len(xs), pa.binary()), valid_size, lines)


@batch_function("binary")
def box_polygon(boxes: pa.Array) -> pa.Array:
    """Convert a box to a five-point polygon, anticlockwise from its lower left corner; null if a bound is missing."""
    return encode(Shapes.rectangles(box_matrix(boxes)).readable())


@batch_function("binary")
def polygons(values: pa.Array) -> pa.Array:
    """Extract a geometry's polygons as one multipolygon, or return null if it has none."""
    shapes = decode(values)
    path_idx = np.flatnonzero(shapes.path_kind == POLYGON)
    return encode(
        shapes.take(
            path_idx, shapes.path_row[path_idx], np.full(len(shapes), MULTIPOLYGON)
        )
    )


@batch_function(f"struct<count: int, bytes: binary, bbox: {BOX_TYPE}>")
def members(values: pa.Array) -> pa.Array:
    """Return the count, concatenated WKB and extent of a geometry's points, lines and polygons; null if it has none."""
    shapes = decode(values)
    count = np.bincount(
        shapes.path_row[run_starts(shapes.path_member)], minlength=len(shapes)
    )
    collections = encode(replace(shapes, kind=np.full(len(shapes), COLLECTION)))
    member_wkb = pc.binary_replace_slice(collections, 0, 9, b"")
    return struct_array(
        count == 0,
        count=count.astype(np.int32),
        bytes=member_wkb,
        bbox=box_array(shapes.extent),
    )


@batch_function("binary")
def union(lists: pa.Array) -> pa.Array:
    """Combine an array of geometries into one collection covering exactly their points; null if they have none."""
    shapes = decode(lists.flatten())
    parent_idx, _ = ranges(0, pc.list_value_length(lists).fill_null(0).to_numpy())
    path_idx = np.arange(len(shapes.path_row))
    return encode(
        shapes.take(
            path_idx, parent_idx[shapes.path_row], np.full(len(lists), COLLECTION)
        )
    )


@batch_function("binary")
def to_wkb(values: pa.Array) -> pa.Array:
    """Re-encode a geometry as 2-D little-endian WKB without an SRID."""
    return rewrite(values, decode(values))


@batch_function("string")
def to_wkt(values: pa.Array) -> pa.Array:
    """Convert a geometry to 2-D WKT that round-trips to exactly the same members and coordinates."""
    return wkt.render(values)


def to_ewkt(df: DataFrame, column: str = "geometry") -> Column:
    """Convert a geometry column to EWKT: :func:`to_wkt` output prefixed with the SRID of the column's CRS."""
    crs = crs_of(df, column) or LON_LAT_CRS
    if not (epsg_match := re.fullmatch(r"EPSG:(\d+)", crs)):
        raise ValueError(f"the coordinate system {crs} has no SRID")
    return concat(lit(f"SRID={epsg_match[1]};"), to_wkt(named(column)))


@batch_function("binary")
def from_wkt(texts: pa.Array) -> pa.Array:
    """Parse WKT or EWKT into 2-D little-endian WKB. Any SRID is dropped without reprojecting."""
    return wkt.parse(texts)


@batch_function(_GEOMETRY_INFO_TYPE)
def describe_wkt(texts: pa.Array) -> pa.Array:
    """Return the :func:`from_wkt` result with its geometry type, vertex count and extent, in one pass."""
    values = wkt.parse(texts)
    return _build_geometry_info(values, decode(values))


@batch_function(_GEOMETRY_INFO_TYPE)
def describe(values: pa.Array) -> pa.Array:
    """Return a geometry with its type, vertex count and extent, in one pass."""
    return _build_geometry_info(values, decode(values))


@batch_function("binary")
def web_mercator_to_lon_lat(values: pa.Array) -> pa.Array:
    """Reproject every vertex from EPSG:3857 metres to degrees, without wrapping or clipping."""
    shapes = decode(values)
    with np.errstate(over="ignore"):
        lat = np.arctan(np.sinh(shapes.y / WEB_MERCATOR_RADIUS_M))
    return rewrite(
        values,
        replace(
            shapes, x=np.degrees(shapes.x / WEB_MERCATOR_RADIUS_M), y=np.degrees(lat)
        ),
    )


def shape(text: str) -> bytes:
    """Parse a WKT or EWKT literal into WKB for use as a spatial filter. Any SRID is embedded in the result."""
    value = wkt.parse(pa.array([text], pa.string()))[0].as_py()
    if value is None:
        raise ValueError(f"unreadable geometry text: {text!r}")
    if srid_match := re.match(SRID_PREFIX, text.upper()):
        return (
            struct.pack("<BIi", 1, value[1] | HAS_SRID, int(srid_match[1])) + value[5:]
        )
    return value


def embedded_srid(value: bytes) -> int | None:
    """Return the SRID embedded in an EWKB value, or None if it has none."""
    type_code, srid = struct.unpack_from(
        "<Ii" if value[:1] == b"\x01" else ">Ii", value[:9].ljust(9, b"\0"), 1
    )
    return srid if type_code & HAS_SRID else None
