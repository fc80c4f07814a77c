"""Scalar reference implementations of geometry operations, with exact rational arithmetic for predicates.

A geometry is a ``(geom_type, parts)`` tuple. For points, lines and polygons, each part is a list of (x, y)
coordinates; for other types, each part is a geometry. Null and malformed values are represented as ``None``.
"""

import io
import math
import re
import struct
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np

EARTH_RADIUS_M = 6371008.8
GEOMETRY_TYPES = "POINT LINESTRING POLYGON MULTIPOINT MULTILINESTRING MULTIPOLYGON GEOMETRYCOLLECTION".split()


def members(shape):
    """Flatten a geometry into its non-empty points, lines and polygons."""
    if shape is None or not shape[1]:
        return []
    return (
        [shape]
        if shape[0] in GEOMETRY_TYPES[:3]
        else [member for part in shape[1] for member in members(part)]
    )


def points(shape):
    return [point for _, paths in members(shape) for path in paths for point in path]


def _finite_or_none(shape):
    for geom_type, paths in members(shape):
        for path in paths:
            if len(path) < {"POINT": 1, "LINESTRING": 2, "POLYGON": 4}[geom_type]:
                return None
            if geom_type == "POLYGON" and path[0] != path[-1]:
                return None
    return shape if np.isfinite(points(shape)).all() else None


@cache
def read(value):
    stream = io.BytesIO(value or b"")

    def read_geometry():
        order = {b"\0": ">", b"\1": "<"}[stream.read(1)]

        def unpack(fmt):
            return struct.unpack(order + fmt, stream.read(struct.calcsize(order + fmt)))

        (type_code,) = unpack("I")
        if type_code & 0x20000000:
            unpack("I")
        dim_code, base_type = divmod(type_code & 0xFFFF, 1000)
        num_dims = 2 + [0, 1, 1, 2][dim_code] + (type_code >> 30).bit_count()

        def read_path():
            return [unpack(f"{num_dims}d")[:2] for _ in range(unpack("I")[0])]

        geom_type = dict(enumerate(GEOMETRY_TYPES, 1))[base_type]
        if geom_type == "POINT":
            point = unpack(f"{num_dims}d")[:2]
            return geom_type, [] if np.isnan(point).all() else [[point]]
        if geom_type == "LINESTRING":
            return geom_type, [line for line in [read_path()] if line]
        return geom_type, [
            read_path() if geom_type == "POLYGON" else read_geometry()
            for _ in range(unpack("I")[0])
        ]

    try:
        shape = read_geometry()
    except (KeyError, struct.error):
        return None
    return None if stream.read(1) else _finite_or_none(shape)


def write(shape, order="<", extra="", srid=None):
    """Encode as ISO WKB, or EWKB if ``srid`` is set, in either byte order. ``extra`` adds Z, M or ZM dimensions."""
    geom_type, parts = shape
    type_code = GEOMETRY_TYPES.index(geom_type) + 1
    if srid is None:
        header = struct.pack(
            order + "I", type_code + 1000 * ["", "Z", "M", "ZM"].index(extra)
        )
    else:
        header = struct.pack(
            order + "II",
            type_code | 1 << 29 | ("Z" in extra) << 31 | ("M" in extra) << 30,
            srid,
        )

    def pack_point(point):
        return struct.pack(f"{order}{2 + len(extra)}d", *point, *[7.5] * len(extra))

    def pack_sequence(items):
        return struct.pack(order + "I", len(items)) + b"".join(items)

    if geom_type == "POINT":
        body = pack_point(parts[0][0] if parts else (math.nan, math.nan))
    elif geom_type == "LINESTRING":
        body = pack_sequence([pack_point(point) for path in parts for point in path])
    elif geom_type == "POLYGON":
        body = pack_sequence(
            [pack_sequence([pack_point(point) for point in ring]) for ring in parts]
        )
    else:
        body = pack_sequence([write(part, order, extra, srid) for part in parts])
    return bytes([order == "<"]) + header + body


def parse_wkt(text):
    """Parse WKT or EWKT and return the declared SRID, if any, and the geometry."""
    srid, text = re.fullmatch(
        r"(?s)(?:\s*SRID\s*=\s*(\d+)\s*;)?(.*)", (text or "").upper()
    ).groups()
    tokens = re.findall(r"[(),]|[^\s(),]+", text)[::-1]

    def parse_list(parse_item):
        open_token = tokens.pop()
        if open_token == "EMPTY":
            return []
        items = [parse_item()]
        while (close_token := tokens.pop()) == ",":
            items.append(parse_item())
        if (open_token, close_token) != ("(", ")"):
            raise ValueError(text)
        return items

    def parse_position():
        x, y = float(tokens.pop()), float(tokens.pop())
        while tokens[-1] not in ",)":
            float(tokens.pop())
        return x, y

    def parse_body(geom_type):
        if geom_type == "POINT" and tokens[-1] not in ("(", "EMPTY"):
            return geom_type, [[parse_position()]]
        if geom_type in GEOMETRY_TYPES[:2]:
            return geom_type, [path for path in [parse_list(parse_position)] if path]
        if geom_type == "POLYGON":
            return geom_type, parse_list(lambda: parse_list(parse_position))
        return geom_type, parse_list(
            parse_geometry
            if geom_type == GEOMETRY_TYPES[6]
            else lambda: parse_body(geom_type.removeprefix("MULTI"))
        )

    def parse_geometry():
        geom_type = GEOMETRY_TYPES[GEOMETRY_TYPES.index(tokens.pop())]
        if tokens[-1] in ("Z", "M", "ZM"):
            tokens.pop()
        return parse_body(geom_type)

    try:
        shape = parse_geometry()
    except (ValueError, IndexError):
        shape = None
    return srid and int(srid), None if tokens else _finite_or_none(shape)


def wkb(text):
    """Convert well-formed WKT to WKB."""
    return write(parse_wkt(text)[1])


def to_degrees(x, y):
    """Convert Web Mercator (EPSG:3857) metres to longitude and latitude."""
    return math.degrees(x / 6378137), math.degrees(math.atan(math.sinh(y / 6378137)))


def map_coordinates(shape, transform):
    geom_type, parts = shape
    return geom_type, [
        (
            [transform(*point) for point in part]
            if geom_type in GEOMETRY_TYPES[:3]
            else map_coordinates(part, transform)
        )
        for part in parts
    ]


@cache
def extent(value):
    """Return the bounding box (xmin, ymin, xmax, ymax), or ``None`` for null, malformed or empty WKB."""
    coords = points(read(value))
    return (
        (*np.min(coords, axis=0).tolist(), *np.max(coords, axis=0).tolist())
        if coords
        else None
    )


def position(value):
    shape = read(value)
    return shape[1][0][0] if shape and shape[0] == "POINT" and shape[1] else None


def distance(a, b):
    """Return the great-circle distance in metres. Either argument may be an array of positions."""
    # Subtract before converting to radians so that rounding does not break exact distance ties.
    dlon, dlat = np.radians(np.subtract(b, a)).T
    haversine = (
        np.sin(dlat / 2) ** 2
        + np.cos(np.radians(a).T[1])
        * np.cos(np.radians(b).T[1])
        * np.sin(dlon / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def edges(value):
    return [
        edge
        for _, paths in members(read(value))
        for path in paths
        for edge in pairwise(path)
    ]


def area(value):
    """Return the spherical area in square metres, using fan triangulation from each ring's first vertex."""

    def ring_area(ring):
        lon, lat = np.radians(np.array(ring, dtype=np.longdouble)).T
        vectors = np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
        )
        a, b, c = vectors[0], vectors[:-1], vectors[1:]
        half_excess = np.arctan2(
            np.cross(b - a, c - a) @ a, 1 + b @ a + c @ a + (b * c).sum(axis=1)
        )
        return float(abs(2 * half_excess.sum()) * EARTH_RADIUS_M**2)

    if read(value) is None:
        return None
    polygons = [
        rings for geom_type, rings in members(read(value)) if geom_type == "POLYGON"
    ]
    return float(
        sum(ring_area(shell) - sum(map(ring_area, holes)) for shell, *holes in polygons)
    )


def _orientation(*coordinates):
    ax, ay, bx, by, cx, cy = map(Fraction, coordinates)
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


@cache
def _prepare_geometry(value):
    """Return (is_polygon, first point of each path, edges, edge bounding boxes) for each member."""
    prepared = []
    for geom_type, paths in members(read(value)):
        segments = np.array(
            [
                (*a, *b)
                for path in paths
                for a, b in pairwise(path * 2 if geom_type == "POINT" else path)
            ]
        )
        boxes = np.hstack(
            [
                np.minimum(segments[:, :2], segments[:, 2:]),
                np.maximum(segments[:, :2], segments[:, 2:]),
            ]
        )
        prepared.append(
            (geom_type == "POLYGON", [path[0] for path in paths], segments, boxes)
        )
    return prepared


def overlaps_box(boxes, box):
    """Return a boolean mask of the rows in ``boxes`` that overlap ``box``."""
    return (
        (boxes[:, 0] <= box[2])
        & (boxes[:, 2] >= box[0])
        & (boxes[:, 1] <= box[3])
        & (boxes[:, 3] >= box[1])
    )


def _contains_point(member, x, y):
    is_polygon, _, segments, _ = member
    crossing_edges = (
        segments[(segments[:, 1] > y) != (segments[:, 3] > y)].tolist()
        if is_polygon
        else []
    )
    return (
        sum(
            (_orientation(*edge, x, y) > 0) == (edge[3] > edge[1])
            for edge in crossing_edges
        )
        % 2
        == 1
    )


def intersects(a, b):
    for left in _prepare_geometry(a):
        for right in _prepare_geometry(b):
            if any(_contains_point(right, *p) for p in left[1]) or any(
                _contains_point(left, *p) for p in right[1]
            ):
                return True
            smaller, larger = sorted([left, right], key=lambda member: len(member[2]))
            for p, box in zip(smaller[2].tolist(), smaller[3]):
                for q in larger[2][overlaps_box(larger[3], box)].tolist():
                    if (
                        _orientation(*p, *q[:2]) * _orientation(*p, *q[2:]) <= 0
                        and _orientation(*q, *p[:2]) * _orientation(*q, *p[2:]) <= 0
                    ):
                        return True
    return False


def candidates(left, right):
    """Return the pairs of rows whose geometries have overlapping bounding boxes."""
    right = [row for row in right if extent(row.geometry)]
    boxes = np.array([extent(row.geometry) for row in right]).reshape(-1, 4)
    left_rows = [row for row in left if extent(row.geometry)]
    return [
        (row, right[i])
        for row in left_rows
        for i in np.flatnonzero(overlaps_box(boxes, extent(row.geometry)))
    ]


def join(left, right):
    """Return the pairs of rows whose geometries intersect (a spatial inner join)."""
    return [
        (a, b) for a, b in candidates(left, right) if intersects(a.geometry, b.geometry)
    ]


def filter_intersecting(rows, shapes):
    """Return the rows whose geometry intersects any of ``shapes`` (a spatial semi join)."""
    matched_geometries = {row.geometry for row, _ in join(rows, shapes)}
    return [row for row in rows if row.geometry in matched_geometries]
