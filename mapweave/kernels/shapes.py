"""Columnar representation of a geometry batch, backed by flat coordinate arrays."""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from mapweave.kernels.arrays import offsets, ranges, run_starts, boxes_overlap

# Simple Features type codes and names. Code 0 represents a null or malformed value.
(
    UNREADABLE,
    POINT,
    LINESTRING,
    POLYGON,
    MULTIPOINT,
    MULTILINESTRING,
    MULTIPOLYGON,
    COLLECTION,
) = range(8)
KIND_NAMES = (
    None,
    "POINT",
    "LINESTRING",
    "POLYGON",
    "MULTIPOINT",
    "MULTILINESTRING",
    "MULTIPOLYGON",
    "GEOMETRYCOLLECTION",
)
MEMBER_KINDS = {MULTIPOINT: POINT, MULTILINESTRING: LINESTRING, MULTIPOLYGON: POLYGON}


@dataclass
class Shapes:
    """A batch of geometries. Each row consists of paths: the vertices of a point, linestring or polygon ring.

    Paths are stored in row order. The rings of one polygon share ``path_member``, and the members of one
    multi-geometry share ``path_unit``.
    """

    kind: np.ndarray
    path_row: np.ndarray
    path_unit: np.ndarray
    path_member: np.ndarray
    path_kind: np.ndarray
    path_size: np.ndarray
    x: np.ndarray
    y: np.ndarray

    @classmethod
    def simple(
        cls, kind: int, sizes: np.ndarray, x: np.ndarray, y: np.ndarray
    ) -> "Shapes":
        """Build a batch with one path of the given geometry type per row."""
        rows = np.arange(len(sizes))
        kinds = np.full(len(sizes), kind)
        return cls(kinds, rows, rows, rows, kinds, sizes, x, y)

    @classmethod
    def rectangles(cls, boxes: np.ndarray) -> "Shapes":
        """Build one polygon per bounding box, wound counterclockwise from its lower left corner."""
        x = boxes[[0, 2, 2, 0, 0]].T.ravel()
        y = boxes[[1, 1, 3, 3, 1]].T.ravel()
        return cls.simple(POLYGON, np.full(boxes.shape[1], 5), x, y)

    def __len__(self) -> int:
        return len(self.kind)

    @cached_property
    def path_start(self) -> np.ndarray:
        """Index of each path's first vertex."""
        return offsets(self.path_size)[:-1]

    @cached_property
    def row_paths(self) -> np.ndarray:
        """Offsets of each row's paths."""
        return offsets(np.bincount(self.path_row, minlength=len(self)))

    @cached_property
    def row_vertices(self) -> np.ndarray:
        """Offsets of each row's vertices."""
        return offsets(self.path_size)[self.row_paths]

    @cached_property
    def vertex_counts(self) -> np.ndarray:
        """Number of vertices in each row."""
        return np.diff(self.row_vertices)

    @cached_property
    def extent(self) -> np.ndarray:
        """Bounding box of each row; NaN for a row without vertices."""
        boxes = np.full((4, len(self)), np.nan)
        has_vertices = self.vertex_counts > 0
        boxes[:, has_vertices] = self._boxes(self.row_vertices[:-1][has_vertices])
        return boxes

    def _boxes(self, starts: np.ndarray) -> np.ndarray:
        reducers = (np.minimum, np.maximum)
        return np.stack(
            [
                reducer.reduceat(coords, starts)
                for reducer in reducers
                for coords in (self.x, self.y)
            ]
        )

    @property
    def unreadable(self) -> np.ndarray:
        """Mask of the null or malformed rows."""
        return self.kind == UNREADABLE

    @property
    def nested_or_empty(self) -> np.ndarray:
        """Mask of the well-formed rows whose structure cannot be reconstructed from their paths alone."""
        return ~self.unreadable & ((self.kind > POLYGON) | (self.vertex_counts == 0))

    def paths_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (position in ``rows``, path index) for each path of the given rows."""
        return ranges(self.row_paths[rows], np.diff(self.row_paths)[rows])

    def edges_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each edge's position in ``rows``, path index and endpoints (x0, y0, x1, y1).

        A point is treated as a zero-length edge.
        """
        position, path = self.paths_of(rows)
        step = (self.path_size[path] > 1).astype(np.int64)
        edge_path, start = ranges(self.path_start[path], self.path_size[path] - step)
        end = start + step[edge_path]
        endpoints = np.stack([self.x[start], self.y[start], self.x[end], self.y[end]])
        return position[edge_path], path[edge_path], endpoints

    def take(self, path: np.ndarray, row: np.ndarray, kind: np.ndarray) -> "Shapes":
        """Build a new batch with the given geometry types, assigning ``path[k]`` to ``row[k]``."""
        _, vertex = ranges(self.path_start[path], self.path_size[path])
        unit = np.cumsum(run_starts(row) | run_starts(self.path_unit[path])) - 1
        member = np.cumsum(run_starts(row) | run_starts(self.path_member[path])) - 1
        sizes = self.path_size[path]
        return Shapes(
            kind,
            row,
            unit,
            member,
            self.path_kind[path],
            sizes,
            self.x[vertex],
            self.y[vertex],
        )

    def outlines(self) -> "Shapes":
        """Return the same rows with every polygon ring treated as a linestring."""
        return replace(self, path_kind=np.minimum(self.path_kind, LINESTRING))

    def readable(self) -> "Shapes":
        """Null out rows with a non-finite coordinate, a single-point linestring, or an unclosed or too short ring."""
        first = self.path_start
        last = self.path_start + self.path_size - 1
        closed = (
            (self.x[first] == self.x[last])
            & (self.y[first] == self.y[last])
            & (self.path_size >= 4)
        )
        malformed = ~np.logical_and.reduceat(
            np.isfinite(self.x) & np.isfinite(self.y), first
        )
        malformed |= (self.path_kind == POLYGON) & ~closed
        malformed |= (self.path_kind == LINESTRING) & (self.path_size == 1)
        if not malformed.any():
            return self
        kind = self.kind.copy()
        kind[self.path_row[malformed]] = UNREADABLE
        path = np.flatnonzero(kind[self.path_row])
        return self.take(path, self.path_row[path], kind)

    def trimmed(self, rows: np.ndarray, windows: np.ndarray) -> "Shapes":
        """For each row and window, return a pruned geometry that covers the same points inside the window.

        A vertex is dropped when it and its neighbours lie outside the same side of the window; ring endpoints are
        exempt. No new coordinates are computed, so exact predicates on the result agree with those on the original.
        """
        row, path = self.paths_of(rows)
        overlaps_window = boxes_overlap(
            self._boxes(self.path_start)[:, path], windows[:, row]
        )
        row = row[overlaps_window]
        path = path[overlaps_window]
        vertex_path, vertex = ranges(self.path_start[path], self.path_size[path])
        is_ring = self.path_kind[path] == POLYGON
        for side, is_outside in enumerate((np.less, np.less, np.greater, np.greater)):
            drop = is_outside(
                (self.y if side % 2 else self.x)[vertex],
                windows[side][row][vertex_path],
            )
            is_first = run_starts(vertex_path)
            is_open = ~is_ring[vertex_path]
            drop &= np.where(is_first, is_open, np.roll(drop, 1)) & np.where(
                np.roll(is_first, -1), is_open, np.roll(drop, -1)
            )
            vertex_path = vertex_path[~drop]
            vertex = vertex[~drop]
        sizes = np.bincount(vertex_path, minlength=len(path))
        members = self.path_member[path]
        x, y = self.x[vertex], self.y[vertex]
        pruned = Shapes(
            self.kind[rows], row, members, members, self.path_kind[path], sizes, x, y
        )
        path = np.flatnonzero(sizes >= np.where(is_ring, 4, 1))
        # Single-path results use the simple geometry type, which is the fastest to decode.
        kind = np.full(len(rows), COLLECTION)
        single_paths = path[np.bincount(row[path])[row[path]] == 1]
        kind[row[single_paths]] = pruned.path_kind[single_paths]
        return pruned.take(path, row[path], kind)
