"""Validate a batch of well-formed geometries against the OGC Simple Features rules."""

import numpy as np

from mapweave.kernels.arrays import (
    label_components,
    find_self_overlapping_pairs,
    run_starts,
)
from mapweave.kernels.planar import edge_boxes, has_length, edge_orientations, stretches
from mapweave.kernels.shapes import LINESTRING, POLYGON, Shapes


def find_validity_errors(shapes: Shapes) -> np.ndarray:
    """Return the first validity error found for each row, or ``None`` if there is none."""
    reasons = np.full(len(shapes), None, dtype=object)
    for check in (_find_edge_errors, _find_nesting_errors):
        for reason, path in check(shapes, np.flatnonzero(np.equal(reasons, None))):
            rows = shapes.path_row[path]
            reasons[rows[np.equal(reasons[rows], None)]] = reason
    return reasons


def _find_edge_errors(shapes: Shapes, rows: np.ndarray):
    """Yield (reason, paths) for degenerate paths and invalid edge intersections."""
    _, path, edges = shapes.edges_of(rows)
    edge_mask = has_length(edges)
    edge_counts = np.bincount(path[edge_mask], minlength=len(shapes.path_row))
    min_edges = np.select(
        [shapes.path_kind == LINESTRING, shapes.path_kind == POLYGON], [1, 3]
    )
    yield "too few distinct points", np.flatnonzero(edge_counts < min_edges)

    edge_mask &= shapes.path_kind[path] == POLYGON
    path = path[edge_mask]
    edges = edges.compress(edge_mask, axis=1)
    boxes = edge_boxes(edges)
    i, j = find_self_overlapping_pairs(shapes.path_unit[path], boxes)
    signs = edge_orientations(edges.take(i, axis=1), edges.take(j, axis=1))
    # Negative where the edges cross, zero where they only touch, positive where they are disjoint.
    straddle = np.maximum(signs[0] * signs[1], signs[2] * signs[3])
    yield "edges cross", path[i[straddle < 0]]

    collinear = (signs[0] == 0) & (signs[1] == 0)
    a = boxes[:, i[collinear]]
    b = boxes[:, j[collinear]]
    yield "edges overlap", path[
        i[collinear][(np.minimum(a[2:], b[2:]) > np.maximum(a[:2], b[:2])).any(axis=0)]
    ]

    same_ring = path[i] == path[j]
    consecutive = (j - i == 1) | (j - i == edge_counts[path[i]] - 1)
    yield "ring touches itself", path[i[(straddle == 0) & same_ring & ~consecutive]]

    same_polygon = shapes.path_member[path[i]] == shapes.path_member[path[j]]
    k = np.flatnonzero((straddle == 0) & ~collinear & same_polygon & ~same_ring)
    endpoints = np.stack(
        [edges[:2, j[k]], edges[2:, j[k]], edges[:2, i[k]], edges[2:, i[k]]]
    )
    touch_points = endpoints[np.argmax(signs[:, k] == 0, axis=0), :, np.arange(len(k))]
    yield "interior is disconnected", _find_rings_in_cycles(
        shapes, path[i[k]], path[j[k]], touch_points
    )


def _find_rings_in_cycles(shapes: Shapes, ring_a, ring_b, touch_points) -> np.ndarray:
    """Return the rings in cyclic components of the graph that links rings to their touch points.

    A cycle in this graph disconnects the polygon's interior.
    """
    num_paths = len(shapes.path_row)
    _, point = np.unique(
        np.column_stack([shapes.path_member[ring_a], touch_points]),
        axis=0,
        return_inverse=True,
    )
    ring, point = np.unique(
        [np.concatenate([ring_a, ring_b]), num_paths + np.tile(point.ravel(), 2)],
        axis=1,
    )
    component = label_components(num_paths + len(touch_points), ring, point)
    link_counts = np.bincount(component[ring], minlength=len(component))
    node_counts = np.bincount(component, minlength=len(component))
    return ring[(link_counts >= node_counts)[component[ring]]]


def _find_nesting_errors(shapes: Shapes, rows: np.ndarray):
    """Yield (reason, paths) for incorrectly nested rings. Assumes that no edges cross or overlap."""
    _, path = shapes.paths_of(rows)
    has_siblings = np.bincount(shapes.path_unit)[shapes.path_unit[path]] > 1
    path = path[has_siblings & (shapes.path_kind[path] == POLYGON)]
    rings = shapes.take(path, np.arange(len(path)), np.full(len(path), POLYGON))
    i, j = find_self_overlapping_pairs(shapes.path_unit[path], rings.extent)
    inner, outer = np.concatenate([i, j]), np.concatenate([j, i])
    # A containing ring must be at least as wide as the inner one, and a crossing is detectable from either ring.
    width = rings.extent[2] - rings.extent[0]
    inner, outer = (ring[width[inner] <= width[outer]] for ring in (inner, outer))

    pair, _, edges = rings.edges_of(inner)
    edge_mask = has_length(edges)
    edge, _, covered = stretches(edges[:, edge_mask], rings, outer[pair[edge_mask]])
    inside, outside = (
        np.bincount(pair[edge_mask][edge[mask]], minlength=len(inner)) > 0
        for mask in (covered, ~covered)
    )
    yield "rings cross", path[inner[inside & outside]]

    inner, outer = path[inner[inside]], path[outer[inside]]
    member = shapes.path_member
    is_shell = run_starts(shapes.path_member)
    same_polygon = member[inner] == member[outer]
    yield "hole lies outside its shell", np.setdiff1d(
        np.flatnonzero(~is_shell), inner[same_polygon & is_shell[outer]]
    )
    yield "holes are nested", inner[same_polygon & ~is_shell[outer]]
    # A shell inside an odd number of another polygon's rings lies in that polygon's interior.
    is_nested_shell = ~same_polygon & is_shell[inner]
    (ring, _), depth = np.unique(
        [inner[is_nested_shell], member[outer[is_nested_shell]]],
        axis=1,
        return_counts=True,
    )
    yield "polygons overlap", ring[depth % 2 == 1]
