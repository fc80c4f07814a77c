"""Exact k-nearest-neighbour join between two tables of points, without a distance limit.

Targets are sorted along a space-filling curve and packed into a tree with a fan-out of sixteen, which stays
balanced regardless of spatial skew. Queries traverse the tree top-down, one join per level, pruning
nodes that cannot improve on the k-th nearest target found so far.
"""

import math
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    nth_value,
    octet_length,
    struct,
)

from mapweave.functions.boxes import z_order
from mapweave.functions.sphere import (
    AXES,
    CHORD_TOLERANCE,
    distance_m,
    least_chord,
    unit_vector,
    vector_bounds,
)
from mapweave.operators.balance import repartition_across_cores, lookup_join
from mapweave.settings import get_broadcast_limit
from mapweave.storage import materialize

_FAN_OUT = 16
# Upper bound on the broadcast size of a node, or of a target excluding its key.
_NODE_BYTES = 200
# Offset between the first IDs that monotonically_increasing_id assigns to consecutive partitions.
_IDS_PER_PARTITION = 2**33


def nearest_join(
    queries: DataFrame, query_key: str, targets: DataFrame, target_key: str, k: int
) -> DataFrame:
    """Return the ``k`` nearest targets for each query, with both keys, a 1-based ``rank`` and ``distance_m``.

    Both tables need a ``position`` column and a unique key. Ties are broken by ascending ``target_key``.
    """
    levels = _build_tree_levels(targets, target_key, k)
    broadcast_limit = get_broadcast_limit(queries.sparkSession)
    queries = materialize(queries.select(query_key, "position"), "nearest-queries")
    frontier = repartition_across_cores(
        queries, query_key, work=queries.count() * k * _FAN_OUT
    ).select(
        query_key,
        col("position").alias("origin"),
        unit_vector("position").alias("from"),
        lit(math.inf).alias("bound"),
        explode(lit(list(range(levels[0].size)))).alias("link"),
    )
    for level in levels:
        # The join key is the node's own ID at the top level and its parent's ID at all other levels.
        nodes = level.nodes.withColumn(
            "link", expr("node" if level is levels[0] else f"node DIV {_FAN_OUT}")
        )
        if level.size * _NODE_BYTES + level.key_bytes <= broadcast_limit:
            frontier = frontier.join(broadcast(nodes), "link")
        else:
            frontier = lookup_join(
                materialize(frontier, "nearest-frontier"), nodes, "link"
            )
        if level is not levels[-1]:
            frontier = _prune_candidates(frontier, query_key, k)

    candidates = frontier.select(
        query_key, target_key, distance_m("origin", "position").alias("distance_m")
    )
    rank = F.row_number().over(
        Window.partitionBy(query_key).orderBy("distance_m", target_key)
    )
    return candidates.select(
        query_key, target_key, rank.alias("rank"), "distance_m"
    ).where(col("rank") <= k)


class _Level(NamedTuple):
    """One tree level. Its ``node`` IDs are unique and less than ``size``."""

    nodes: DataFrame
    size: int
    key_bytes: int = 0


def _build_tree_levels(targets: DataFrame, target_key: str, k: int) -> list[_Level]:
    """Return the tree levels, top first. Internal nodes have a 3D bounding box and a sample target (``witness``)."""
    leaves = _build_leaf_level(targets, target_key, k)
    spans = list(
        takewhile(
            lambda span: span < leaves.size, (_FAN_OUT**height for height in count(1))
        )
    )
    if not spans:
        return [leaves]
    witness = struct(*(min_by(f"vector.{axis}", "serial").alias(axis) for axis in AXES))
    nodes = (
        leaves.nodes.withColumn("span", explode(lit(spans)))
        .groupBy("span", expr("node DIV span AS node"))
        .agg(*vector_bounds("vector"), witness.alias("witness"))
    )
    nodes = materialize(nodes, "nearest-nodes")
    internal = [
        _Level(nodes.where(col("span") == span), math.ceil(leaves.size / span))
        for span in reversed(spans)
    ]
    return [*internal, leaves]


def _build_leaf_level(targets: DataFrame, target_key: str, k: int) -> _Level:
    """Keep the first ``k`` targets at each position and assign node IDs in Z-order."""
    row_number = F.row_number().over(Window.partitionBy("position").orderBy(target_key))
    sort_cols = [z_order(col("position.lon"), col("position.lat")), "position"]
    sorted_targets = (
        targets.select(target_key, "position", row_number.alias("place"))
        .where(col("place") <= k)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"vector": unit_vector("position"), "serial": monotonically_increasing_id()}
        )
    )
    leaves = materialize(sorted_targets, "nearest-targets")
    partition = expr(f"serial DIV {_IDS_PER_PARTITION}")
    row = col("serial") - partition * _IDS_PER_PARTITION
    key_length = octet_length(col(target_key).cast("string"))
    max_partition, max_row, key_bytes = (
        leaves.agg(F.max(partition), F.max(row), F.sum(key_length)).fillna(0).first()
    )
    leaf_nodes = leaves.withColumn("node", partition * (max_row + 1) + row)
    return _Level(leaf_nodes, (max_partition + 1) * (max_row + 1), key_bytes)


def _prune_candidates(candidates: DataFrame, query_key: str, k: int) -> DataFrame:
    """Drop nodes that cannot contain any of a query's ``k`` nearest targets.

    Each ``witness`` is a distinct target, so the k-th nearest witness bounds the distance to the k-th nearest target.
    """
    origin = ("from", "from")
    distances = candidates.select(
        query_key,
        "origin",
        "from",
        "bound",
        col("node").alias("link"),
        least_chord(origin, ("low", "high")).alias("least"),
        least_chord(origin, ("witness", "witness")).alias("witnessed"),
    )
    window = Window.partitionBy(query_key).orderBy("witnessed")
    kth = nth_value("witnessed", k).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    bounded = distances.withColumn("bound", least("bound", kth))
    return bounded.where(col("least") <= col("bound") + CHORD_TOLERANCE).drop(
        "least", "witnessed"
    )
