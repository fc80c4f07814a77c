"""In-memory reference implementations of standard graph algorithms."""

import heapq
from collections import defaultdict

import numpy as np

from tests.support import plain


def groups(nodes, edges):
    """Map each node to the (smallest node, size) of its connected component."""
    adjacency, components = defaultdict(list), {}
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    for node in sorted(nodes):
        if node not in components:
            component, stack = {node}, [node]
            while stack:
                unvisited = set(adjacency[stack.pop()]) - component
                component |= unvisited
                stack += unvisited
            components |= dict.fromkeys(component, (node, len(component)))
    return components


def shortest_path_costs(edges, sources, limit):
    adjacency, min_costs = defaultdict(list), {}
    for a, b, cost in edges:
        adjacency[a].append((cost, b))
        adjacency[b].append((cost, a))
    queue = sorted((0.0, source) for source in sources)
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in min_costs and cost <= limit:
            min_costs[node] = cost
            for edge_cost, neighbor in adjacency[node]:
                heapq.heappush(queue, (cost + edge_cost, neighbor))
    return min_costs


def density_clusters(positions, radius_m, min_points):
    """Run DBSCAN on a mapping from key to position and return (key, role, cluster) rows."""
    keys = list(positions)
    coords = np.array(list(positions.values()))
    neighbors = {
        key: [
            keys[i]
            for i in np.flatnonzero(plain.distance(positions[key], coords) <= radius_m)
        ]
        for key in keys
    }
    core = {key for key in keys if len(neighbors[key]) >= min_points}
    components = groups(core, [(a, b) for a in core for b in neighbors[a] if b in core])
    labels = {
        key: min(
            (components[other][0] for other in neighbors[key] if other in core),
            default=None,
        )
        for key in keys
    }
    roles = {
        key: "core" if key in core else "noise" if labels[key] is None else "border"
        for key in keys
    }
    return [(key, roles[key], labels[key]) for key in keys]
