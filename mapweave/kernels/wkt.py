"""Convert individual geometries between well-known text (WKT), in all its variants, and well-known binary (WKB)."""

import math
import re
import struct
from collections.abc import Iterator

from mapweave.kernels.shapes import (
    COLLECTION,
    KIND_NAMES,
    LINESTRING,
    MEMBER_KINDS,
    MULTIPOINT,
    POINT,
    POLYGON,
)
from mapweave.kernels.wkb import Node, write_node

# Matches the upper-case extended WKT prefix and captures the SRID.
SRID_PREFIX = r"^\s*SRID\s*=\s*([-+]?[0-9]+)\s*;"

_SRID = re.compile(SRID_PREFIX)
_TAG = re.compile(rf"\s*({'|'.join(KIND_NAMES[1:])})\s*(ZM|Z|M|)\b")
_EMPTY, _OPEN, _CLOSE, _COMMA = (
    re.compile(rf"\s*{token}") for token in ("EMPTY", r"\(", r"\)", ",")
)
_POSITION = re.compile(r"\s*[-+.0-9][-+.0-9E\s]*")
_POSITIONS = re.compile(r"[-+.0-9E\s,]+")


class _Reader:
    """Recursive descent parser for one upper-case WKT string. Collects each path as packed x, y pairs."""

    def __init__(self, text: str):
        self.text = text
        self.at = 0
        self.paths = []

    def accept(self, token: re.Pattern) -> re.Match | None:
        if match := token.match(self.text, self.at):
            self.at = match.end()
        return match

    def expect(self, token: re.Pattern) -> re.Match:
        if match := self.accept(token):
            return match
        raise ValueError(f"unexpected text at position {self.at}")

    def tagged(self) -> Node:
        type_name, dim_suffix = self.expect(_TAG).groups()
        return self.body(
            KIND_NAMES.index(type_name),
            {2 + len(dim_suffix)} if dim_suffix else {2, 3, 4},
        )

    def body(self, kind: int, allowed_dims: set[int]) -> Node:
        if self.accept(_EMPTY):
            return Node(kind, [])
        self.expect(_OPEN)
        parts = [self.part(kind, allowed_dims)]
        while kind > LINESTRING and self.accept(_COMMA):
            parts.append(self.part(kind, allowed_dims))
        self.expect(_CLOSE)
        return Node(kind, parts)

    def part(self, kind: int, allowed_dims: set[int]) -> Node | int:
        if kind == COLLECTION:
            return self.tagged()
        if kind == MULTIPOINT and _POSITION.match(self.text, self.at):
            return Node(POINT, [self.path(POINT, allowed_dims)])
        if kind in MEMBER_KINDS:
            return self.body(MEMBER_KINDS[kind], allowed_dims)
        if kind != POLYGON:
            return self.path(kind, allowed_dims)
        self.expect(_OPEN)
        ring = self.path(POLYGON, allowed_dims)
        self.expect(_CLOSE)
        return ring

    def path(self, kind: int, allowed_dims: set[int]) -> int:
        text = self.expect(_POSITION if kind == POINT else _POSITIONS).group()
        positions = [position.split() for position in text.split(",")]
        num_dims = len(positions[0])
        if num_dims not in allowed_dims or any(
            len(position) != num_dims for position in positions
        ):
            raise ValueError("wrong number of coordinates")
        xy = [float(coord) for position in positions for coord in position]
        if num_dims > 2:
            xy = [coord for i, coord in enumerate(xy) if i % num_dims < 2]
        too_short = len(positions) < {POINT: 1, LINESTRING: 2, POLYGON: 4}[kind]
        if (
            too_short
            or (kind == POLYGON and xy[:2] != xy[-2:])
            or not all(map(math.isfinite, xy))
        ):
            raise ValueError("short, open or unbounded path")
        self.paths.append(struct.pack(f"<{len(xy)}d", *xy))
        return len(positions)


def to_wkb(text: str | None) -> bytes | None:
    """Convert WKT to 2-D little-endian WKB without an SRID. Return ``None`` for null or malformed input."""
    if text is None:
        return None
    reader = _Reader(text.upper().rstrip())
    reader.accept(_SRID)
    try:
        node = reader.tagged()
        return (
            write_node(node, iter(reader.paths))
            if reader.at == len(reader.text)
            else None
        )
    except (ValueError, RecursionError):
        return None


def render(node: Node, paths: Iterator[str]) -> str:
    """Format one geometry as WKT. ``paths`` supplies the formatted coordinates of each path in order."""
    return f"{KIND_NAMES[node.kind]} {_format_body(node, paths)}"


def _format_body(node: Node, paths: Iterator[str]) -> str:
    if not node.parts:
        return "EMPTY"
    if node.kind <= LINESTRING:
        return f"({next(paths)})"
    if node.kind == POLYGON:
        parts = [f"({next(paths)})" for _ in node.parts]
    else:
        parts = [
            (render if node.kind == COLLECTION else _format_body)(member, paths)
            for member in node.parts
        ]
    return f"({', '.join(parts)})"
