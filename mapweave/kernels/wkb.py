"""Convert between well-known binary (WKB) and :class:`Shapes`.

The decoder accepts both byte orders, embedded SRIDs and Z or M values. Output is always 2-D little-endian.
"""

import math
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mapweave.kernels.arrays import offsets, ranges, run_starts
from mapweave.kernels.shapes import (
    COLLECTION,
    LINESTRING,
    MEMBER_KINDS,
    POINT,
    POLYGON,
    UNREADABLE,
    Shapes,
)

# Flags that extended WKB sets in the type code.
_HAS_Z = 0x80000000
_HAS_M = 0x40000000
HAS_SRID = 0x20000000


class Node(NamedTuple):
    """A geometry tree node. ``parts`` holds paths for a point, linestring or polygon, and child nodes otherwise."""

    kind: int
    parts: list


def read_layout(value: bytes) -> Node | None:
    """Parse the structure of one WKB value, or return ``None`` if it is malformed.

    Each path is described by ``(offset, vertex count, stride, byte order)``.
    """
    try:
        node, end = _read_node(value, 0)
    except (ValueError, IndexError, struct.error, RecursionError):
        return None
    return node if end == len(value) else None


def _read_node(value: bytes, at: int) -> tuple[Node, int]:
    little_endian = value[at]
    byte_order = "><"[little_endian]
    (type_code,) = struct.unpack_from(byte_order + "I", value, at + 1)
    dim_flags, kind = divmod(type_code & ~(_HAS_Z | _HAS_M | HAS_SRID), 1000)
    if dim_flags > 3 or not POINT <= kind <= COLLECTION:
        raise ValueError("unknown geometry type")
    stride = 8 * (
        2
        + bool(type_code & _HAS_Z or dim_flags & 1)
        + bool(type_code & _HAS_M or dim_flags & 2)
    )
    at += 9 if type_code & HAS_SRID else 5
    if kind == POINT:
        is_empty = all(
            map(math.isnan, struct.unpack_from(byte_order + "2d", value, at))
        )
        return (
            Node(kind, [] if is_empty else [(at, 1, stride, little_endian)]),
            at + stride,
        )
    (count,) = struct.unpack_from(byte_order + "I", value, at)
    at += 4
    if kind == LINESTRING:
        return (
            Node(kind, [(at, count, stride, little_endian)] if count else []),
            at + count * stride,
        )
    parts = []
    for _ in range(count):
        if kind == POLYGON:
            (size,) = struct.unpack_from(byte_order + "I", value, at)
            part = (at + 4, size, stride, little_endian)
            at = at + 4 + size * stride
            is_valid = size > 0
        else:
            part, at = _read_node(value, at)
            is_valid = kind == COLLECTION or part.kind == MEMBER_KINDS[kind]
        if not is_valid:
            raise ValueError("empty ring, or member of the wrong kind")
        parts.append(part)
    return Node(kind, parts), at


def _list_paths(node: Node, unit: int | None = None) -> Iterator[tuple]:
    """Yield (unit, member, kind, offset, vertex count, stride, byte order) for each path.

    Units and members are identified by byte offset.
    """
    if node.kind <= POLYGON:
        for path in node.parts:
            yield unit or node.parts[0][0], node.parts[0][0], node.kind, *path
        return
    for member in node.parts:
        if node.kind != COLLECTION and member.parts:
            unit = unit or member.parts[0][0]
        yield from _list_paths(member, unit)


def _unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of ``data`` in which element k is the number starting at byte offset k."""
    return np.ndarray((len(data) - 7,), dtype, data, strides=(1,))


def decode(values: pa.Array) -> Shapes:
    """Decode a WKB batch, using a vectorised fast path for 2-D little-endian points, linestrings and polygons."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, value_offsets, buffer = values.buffers()
    value_offsets = np.frombuffer(value_offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    # Pad the buffer so headers can be read before checking that a value is long enough to contain them.
    data = np.concatenate(
        [np.frombuffer(buffer or b"", np.uint8), np.zeros(24, np.uint8)]
    )

    kind, paths = _read_simple_paths(data, value_offsets)
    fallback_paths, buffer = [], memoryview(data)
    for row in np.flatnonzero(
        (kind == UNREADABLE) & (np.diff(value_offsets) > 0)
    ).tolist():
        if node := read_layout(buffer[value_offsets[row] : value_offsets[row + 1]]):
            kind[row] = node.kind
            fallback_paths += [(row, *path) for path in _list_paths(node)]
    if fallback_paths:
        paths = np.hstack([paths, np.array(fallback_paths).T])
    paths = paths.take(np.argsort(paths[0], kind="stable"), axis=1)

    row, unit, member, path_kind, offset, size, stride, little_endian = paths
    path, vertex = ranges(0, size)
    position = (value_offsets[row] + offset)[path] + vertex * stride[path]
    doubles = _unaligned_view(data, "<f8")
    x, y = doubles[position], doubles[position + 8]
    if not little_endian.all():
        big_endian = little_endian[path] == 0
        x[big_endian], y[big_endian] = (
            x[big_endian].byteswap(),
            y[big_endian].byteswap(),
        )
    unit, member = (
        np.cumsum(run_starts(row) | run_starts(ids)) - 1 for ids in (unit, member)
    )
    return Shapes(kind, row, unit, member, path_kind, size, x, y).readable()


def _read_simple_paths(
    data: np.ndarray, value_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the geometry types and paths of the 2-D little-endian points, linestrings and polygons.

    Each iteration reads one path from every remaining row.
    """
    start = value_offsets[:-1]
    end = value_offsets[1:]
    words = _unaligned_view(data, "<u4")
    kind, ring_counts = (words[start + offset].astype(np.int64) for offset in (1, 5))
    row = np.flatnonzero((data[start] == 1) & (kind >= POINT) & (kind <= POLYGON))
    offset, remaining = np.where(
        kind == POLYGON,
        [start + 9, ring_counts],
        [start + 5, np.ones_like(ring_counts)],
    )[:, row]
    is_parsed = np.zeros(len(start), bool)
    path_chunks = [np.empty((8, 0), np.int64)]
    while len(row):
        size, offset = np.where(
            kind[row] == POINT,
            [np.ones_like(offset), offset],
            [words[offset], offset + 4],
        )
        path_chunks.append(
            np.stack(
                np.broadcast_arrays(
                    row, 0, 0, kind[row], offset - start[row], size, 16, 1
                )
            )
        )
        is_valid = (size > 0) & ~np.isnan(_unaligned_view(data, "<f8")[offset])
        offset, remaining = offset + 16 * size, remaining - 1
        is_parsed[row] = is_valid & (remaining == 0) & (offset == end[row])
        row, offset, remaining = np.stack([row, offset, remaining])[
            :, is_valid & (remaining > 0) & (offset < end[row])
        ]
    paths = np.hstack(path_chunks)
    return np.where(is_parsed, kind, UNREADABLE), paths[:, is_parsed[paths[0]]]


def decode_distinct(values: pa.Array) -> tuple[Shapes, np.ndarray]:
    """Decode each distinct value once, returning the shapes and each input value's row index into them."""
    dict_encoded = values.dictionary_encode(null_encoding="encode")
    return decode(dict_encoded.dictionary), dict_encoded.indices.to_numpy().astype(
        np.int64
    )


def encode(shapes: Shapes) -> pa.Array:
    """Encode a batch as WKB, flattening nested collections. A row without vertices becomes null."""
    # A path's coordinates may be preceded by a row header, a member header, a ring count and a vertex count.
    starts_row = run_starts(shapes.path_row)
    starts_member = run_starts(shapes.path_member)
    starts_multi = starts_row & (shapes.kind[shapes.path_row] > POLYGON)
    is_shell = starts_member & (shapes.path_kind == POLYGON)
    has_vertex_count = shapes.path_kind != POINT
    header_size = (
        9 * starts_multi + 5 * starts_member + 4 * is_shell + 4 * has_vertex_count
    )
    path_offsets = offsets(header_size + 16 * shapes.path_size)
    # Fill with ones: the bytes not overwritten below serve as the little-endian byte order markers.
    data = np.ones(path_offsets[-1] + 8, np.uint8)
    words = _unaligned_view(data, "<u4")
    doubles = _unaligned_view(data, "<f8")

    start = path_offsets[:-1]
    body_start = path_offsets[:-1] + header_size
    words[start[starts_multi] + 1] = shapes.kind[shapes.path_row[starts_multi]]
    words[start[starts_multi] + 5] = np.bincount(shapes.path_row[starts_member])[
        shapes.path_row[starts_multi]
    ]
    words[(start + 9 * starts_multi)[starts_member] + 1] = shapes.path_kind[
        starts_member
    ]
    words[body_start[is_shell] - 8] = np.bincount(shapes.path_member)[
        shapes.path_member[is_shell]
    ]
    words[body_start[has_vertex_count] - 4] = shapes.path_size[has_vertex_count]
    path, vertex = ranges(0, shapes.path_size)
    position = body_start[path] + 16 * vertex
    doubles[position], doubles[position + 8] = shapes.x, shapes.y

    validity_bitmap = np.packbits(np.diff(shapes.row_paths) > 0, bitorder="little")
    buffers = [
        pa.py_buffer(part)
        for part in (validity_bitmap, path_offsets[shapes.row_paths], data)
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(shapes), buffers).cast(
        pa.binary()
    )


def write_node(node: Node, paths: Iterator[bytes]) -> bytes:
    """Encode one geometry, preserving nesting and empty members. ``paths`` supplies packed x, y pairs in order."""
    header = struct.pack("<BI", 1, node.kind)
    if node.kind > POLYGON:
        return header + _prefix_with_count(
            len(node.parts),
            b"".join(write_node(member, paths) for member in node.parts),
        )
    packed = [next(paths) for _ in node.parts]
    if node.kind == POLYGON:
        return header + _prefix_with_count(
            len(packed),
            b"".join(_prefix_with_count(len(ring) // 16, ring) for ring in packed),
        )
    body = b"".join(packed)
    if node.kind == LINESTRING:
        return header + _prefix_with_count(len(body) // 16, body)
    return header + (body or struct.pack("<2d", math.nan, math.nan))


def _prefix_with_count(count: int, body: bytes) -> bytes:
    return struct.pack("<I", count) + body


def rewrite(values: pa.Array, shapes: Shapes) -> pa.Array:
    """Re-encode ``shapes``, preserving the structure of the ``values`` they were decoded from.

    Only nested or empty geometries are processed row by row.
    """
    packed = np.column_stack([shapes.x, shapes.y]).astype("<f8").tobytes()
    path_offsets = 16 * offsets(shapes.path_size)
    needs_fallback = shapes.nested_or_empty
    paths = (
        packed[path_offsets[path] : path_offsets[path + 1]]
        for path in np.flatnonzero(needs_fallback[shapes.path_row])
    )
    replacements = [
        write_node(read_layout(value), paths)
        for value in values.filter(needs_fallback).to_pylist()
    ]
    return pc.replace_with_mask(
        encode(shapes), needs_fallback, pa.array(replacements, pa.binary())
    )
