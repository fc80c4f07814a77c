"""Exact spatial predicates and overlap measures in the longitude/latitude plane.

Functions take geometry batches together with row indices into each, so a geometry that appears in many
pairs is decoded once. A polygon covers its boundary and its interior, as defined by the even-odd rule.
"""

from fractions import Fraction

import numpy as np

from mapweave.kernels.arrays import (
    find_overlapping_pairs,
    find_self_overlapping_pairs,
    ranges,
    run_starts,
    iter_slices,
    boxes_overlap,
)
from mapweave.kernels.shapes import LINESTRING, POINT, POLYGON, Shapes


def side(edge: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the orientation of each point relative to its edge: 1 (left), 0 (collinear) or -1 (right).

    Signs within the rounding error bound (Shewchuk 1997) are recomputed with exact rational arithmetic.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        dx = edge[2] - edge[0]
        dy = edge[3] - edge[1]
        px = x - edge[0]
        py = y - edge[1]
        left, right = dx * py, dy * px
        is_reliable = (
            np.abs(left - right) > 4e-16 * (np.abs(left) + np.abs(right)) + 1e-300
        )
    is_reliable |= ((dx == 0) | (py == 0)) & ((dy == 0) | (px == 0)) | (
        x == edge[2]
    ) & (y == edge[3])
    signs = (left > right).astype(np.int8) - (left < right)
    for k in np.flatnonzero(~is_reliable):
        x0, y0, x1, y1, x2, y2 = map(Fraction, (*edge[:, k], x[k], y[k]))
        determinant = (x1 - x0) * (y2 - y0) - (y1 - y0) * (x2 - x0)
        signs[k] = (determinant > 0) - (determinant < 0)
    return signs


def edge_orientations(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each edge pair, return the orientations of b's endpoints relative to a, then a's relative to b."""
    return np.stack(
        [side(a, *b[:2]), side(a, *b[2:]), side(b, *a[:2]), side(b, *a[2:])]
    )


def edge_boxes(edges: np.ndarray) -> np.ndarray:
    """Return the bounding box of each edge."""
    return np.vstack(
        [np.minimum(edges[:2], edges[2:]), np.maximum(edges[:2], edges[2:])]
    )


def has_length(edges: np.ndarray) -> np.ndarray:
    """Return a mask of the edges with non-zero length."""
    return (edges[0] != edges[2]) | (edges[1] != edges[3])


def _find_edges_in_boxes(boxes, shapes: Shapes, rows):
    """Return (k, path, endpoints) for each edge of ``rows[k]`` whose bounding box overlaps box k."""
    unique_rows, box_group = np.unique(rows, return_inverse=True)
    edge_group, path, edges = shapes.edges_of(unique_rows)
    k, edge = find_overlapping_pairs(box_group, boxes, edge_group, edge_boxes(edges))
    return k, path[edge], edges.take(edge, axis=1)


def _find_edge_intersections(edges, shapes: Shapes, rows):
    """Return (k, endpoints, :func:`edge_orientations`) for each edge of ``rows[k]`` that intersects edge k."""
    k, _, candidates = _find_edges_in_boxes(edge_boxes(edges), shapes, rows)
    signs = edge_orientations(edges.take(k, axis=1), candidates)
    intersecting = (signs[0] * signs[1] <= 0) & (signs[2] * signs[3] <= 0)
    return k[intersecting], candidates[:, intersecting], signs[:, intersecting]


def holds(shapes: Shapes, rows: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Test whether ``rows[k]`` covers point k, boundary included, by casting a ray north and counting crossings."""
    k, path, edges = _find_edges_in_boxes(
        np.stack([x, y, x, np.full(len(x), np.inf)]), shapes, rows
    )
    sign = side(edges, x[k], y[k])
    covered = np.zeros(len(rows), dtype=bool)
    covered[k[(sign == 0) & (np.minimum(edges[1], edges[3]) <= y[k])]] = True
    eastward = edges[2] > x[k]
    crossed = (
        ((edges[0] > x[k]) != eastward)
        & ((sign < 0) == eastward)
        & (shapes.path_kind[path] == POLYGON)
    )
    key_stride = len(shapes.path_member) + 1
    keys, crossings = np.unique(
        k[crossed] * key_stride + shapes.path_member[path[crossed]], return_counts=True
    )
    covered[keys[crossings % 2 == 1] // key_stride] = True
    return covered


def intersects(
    a: Shapes, rows_a: np.ndarray, b: Shapes, rows_b: np.ndarray
) -> np.ndarray:
    """Test whether ``rows_a[k]`` and ``rows_b[k]`` share at least one point."""
    hit = boxes_overlap(a.extent.take(rows_a, axis=1), b.extent.take(rows_b, axis=1))
    a_is_simpler = a.vertex_counts[rows_a] <= b.vertex_counts[rows_b]
    forward = hit & a_is_simpler
    backward = hit & ~a_is_simpler
    hit[forward] = _test_intersection(a, rows_a[forward], b, rows_b[forward])
    hit[backward] = _test_intersection(b, rows_b[backward], a, rows_a[backward])
    return hit


def _test_intersection(
    a: Shapes, rows_a: np.ndarray, b: Shapes, rows_b: np.ndarray
) -> np.ndarray:
    """Test each geometry pair for intersecting edges or containment.

    If no edges intersect, each path is entirely inside or outside the other geometry, so testing its first
    vertex is enough. The edges of ``a`` are scanned once per pair, those of ``b`` once per batch.
    """
    hit = np.zeros(len(rows_a), dtype=bool)
    k, path = a.paths_of(rows_a)
    first_vertex = a.path_start[path]
    hit[k[holds(b, rows_b[k], a.x[first_vertex], a.y[first_vertex])]] = True

    pairs = np.flatnonzero(~hit & (a.kind[rows_a] != POINT))
    k, _, edges = a.edges_of(rows_a[pairs])
    hit[pairs[k[_find_edge_intersections(edges, b, rows_b[pairs[k]])[0]]]] = True

    pairs = pairs[~hit[pairs] & (a.kind[rows_a[pairs]] != LINESTRING)]
    x, y = b.x[b.path_start], b.y[b.path_start]
    k, path = find_overlapping_pairs(
        rows_b[pairs],
        a.extent.take(rows_a[pairs], axis=1),
        b.path_row,
        np.stack([x, y] * 2),
    )
    hit[pairs[k[holds(a, rows_a[pairs[k]], x[path], y[path])]]] = True
    return hit


def _crossing_fraction(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the fraction along a where the lines through a and b intersect; non-finite for parallel edges."""
    ax = a[2] - a[0]
    ay = a[3] - a[1]
    bx = b[2] - b[0]
    by = b[3] - b[1]
    with np.errstate(all="ignore"):
        return ((b[0] - a[0]) * by - (b[1] - a[1]) * bx) / (ax * by - ay * bx)


def stretches(
    edges: np.ndarray, shapes: Shapes, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split edge k into segments at its intersections with ``rows[k]``. Edges must have non-zero length.

    Returns each segment's edge index, its fraction of that edge's length, and whether the geometry covers it.
    """
    k, other_edges, signs = _find_edge_intersections(edges, shapes, rows)
    # Locate the other edge's endpoints along this edge, so a vertex on the edge splits it at exactly that position.
    query_edges = edges[:, k]
    pair_idx = np.arange(len(k))
    axis = (
        np.abs(query_edges[3] - query_edges[1])
        > np.abs(query_edges[2] - query_edges[0])
    ).astype(np.int64)
    origin = query_edges[axis, pair_idx]
    length = query_edges[axis + 2, pair_idx] - query_edges[axis, pair_idx]
    t_start = (other_edges[axis, pair_idx] - origin) / length
    t_end = (other_edges[axis + 2, pair_idx] - origin) / length
    collinear = (signs[0] == 0) & (signs[1] == 0)
    t_split = np.select(
        signs == 0,
        [t_start, t_end, 0.0, 1.0],
        np.nan_to_num(_crossing_fraction(query_edges, other_edges)),
    )

    # Events are (edge, fraction along it, +1 or -1 where an overlap with the boundary starts or ends).
    all_edges = np.arange(len(rows))
    events = [
        (all_edges, 0.0, 0),
        (k[collinear], np.minimum(t_start, t_end)[collinear], 1),
        (k[~collinear], t_split[~collinear], 0),
        (k[collinear], np.maximum(t_start, t_end)[collinear], -1),
        (all_edges, 1.0, 0),
    ]
    edge, t, boundary_delta = map(
        np.concatenate, zip(*(np.broadcast_arrays(*event) for event in events))
    )
    t = t.clip(0, 1)
    order = np.lexsort((t, edge))
    edge = edge[order]
    t = t[order]
    on_boundary = np.cumsum(boundary_delta[order]) > 0
    segment_starts = np.flatnonzero(np.diff(t) > 0)
    edge = edge[segment_starts]
    length_fraction = t[segment_starts + 1] - t[segment_starts]
    t_mid = (t[segment_starts + 1] + t[segment_starts]) / 2
    x, y = edges[:2, edge] + t_mid * (edges[2:, edge] - edges[:2, edge])
    return (
        edge,
        length_fraction,
        on_boundary[segment_starts] | holds(shapes, rows[edge], x, y),
    )


def intersection_area(*layers: tuple[Shapes, np.ndarray]) -> np.ndarray:
    """For each k, compute the intersection area of the polygons of ``rows[k]`` across all ``(shapes, rows)`` layers.

    Uses slab decomposition, with a vertical boundary at every vertex and edge crossing. No edges cross inside a
    slab, so the covered height at its midline times its width is the exact area. Overlapping members count once.
    """
    extents = np.stack([shapes.extent[:, rows] for shapes, rows in layers])
    origin = extents[:, :2].max(axis=0)
    width, height = extents[:, 2:].min(axis=0) - origin
    candidate_groups = np.flatnonzero((width > 0) & (height > 0))
    columns = []
    for layer_idx, (shapes, rows) in enumerate(layers):
        k, path, edges = shapes.edges_of(rows[candidate_groups])
        group = candidate_groups[k]
        # Use coordinates relative to the corner of the common bounding box to preserve precision for small shapes.
        edges = edges - np.tile(origin[:, group], (2, 1))
        x_range = edge_boxes(edges)[::2].clip(0, width[group])
        edge_mask = (shapes.path_kind[path] == POLYGON) & (x_range[0] < x_range[1])
        polygon = shapes.path_member[path] * len(layers) + layer_idx
        columns.append(
            [column[..., edge_mask] for column in (group, polygon, edges, x_range)]
        )
    group, polygon, edges, x_range = map(np.hstack, zip(*columns))
    boundary_group, boundary_x, (first, last) = _find_slab_boundaries(
        group, edges, x_range, height[group]
    )

    area = np.zeros(len(width))
    edges_per_slab = np.cumsum(
        np.bincount(first, minlength=len(boundary_x))
        - np.bincount(last, minlength=len(boundary_x))
    )
    for chunk in iter_slices(edges_per_slab):
        low = first.clip(chunk.start, chunk.stop)
        high = last.clip(chunk.start, chunk.stop)
        edge, slab = ranges(low, high - low)
        x0, y0, x1, y1 = edges.take(edge, axis=1)
        y = y0 + ((boundary_x[slab] + boundary_x[slab + 1]) / 2 - x0) / (x1 - x0) * (
            y1 - y0
        )
        slab, covered_height = _covered_heights(slab, y, polygon[edge], len(layers))
        area += np.bincount(
            boundary_group[slab],
            covered_height * (boundary_x[slab + 1] - boundary_x[slab]),
            len(area),
        )
    return area


def _find_slab_boundaries(group, edges, x_range, y_max):
    """Return the group and x of each slab boundary, sorted, and the boundary indices of each edge's ``x_range``."""
    boxes = edge_boxes(edges)
    candidates = np.flatnonzero((boxes[3] >= 0) & (boxes[1] <= y_max))
    i, j = (
        candidates[k]
        for k in find_self_overlapping_pairs(group[candidates], boxes[:, candidates])
    )
    crossing_x = edges[0, i] + _crossing_fraction(edges[:, i], edges[:, j]) * (
        edges[2, i] - edges[0, i]
    )
    in_range = (crossing_x > np.maximum(x_range[0, i], x_range[0, j])) & (
        crossing_x < np.minimum(x_range[1, i], x_range[1, j])
    )
    boundary_group = np.concatenate([group, group, group[i[in_range]]])
    boundary_x = np.concatenate([*x_range, crossing_x[in_range]])
    order = np.lexsort((boundary_x, boundary_group))
    distinct = run_starts(boundary_group[order]) | run_starts(boundary_x[order])
    boundary_idx = np.empty(len(order), dtype=np.int64)
    boundary_idx[order] = np.cumsum(distinct) - 1
    return (
        boundary_group[order[distinct]],
        boundary_x[order[distinct]],
        boundary_idx[: x_range.size].reshape(x_range.shape),
    )


def _covered_heights(slab, y, polygon, num_layers: int):
    """Sweep each slab from bottom to top and return the slab and height of each interval covered by all layers."""
    order = np.lexsort((y, slab))
    slab, y, polygon = slab[order], y[order], polygon[order]
    depth_delta = np.ones(len(y), dtype=np.int64)
    depth_delta[np.argsort(polygon, kind="stable")[1::2]] = -1
    inside = [
        np.cumsum(depth_delta * (polygon % num_layers == layer)) > 0
        for layer in range(num_layers)
    ]
    interval = np.flatnonzero(np.all(inside, axis=0))
    return slab[interval], y[interval + 1] - y[interval]
