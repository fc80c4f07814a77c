"""Connected components of a graph given as an edge list.

Each task computes local components for a bounded chunk of edges. Nodes shared between chunks connect those
components into a much smaller graph, which is contracted recursively. Each component's representative is chosen
by hash, so the graph shrinks by a steady factor even when it is one long path.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from mapweave.kernels.arrays import label_components
from mapweave.operators.balance import repartition_across_cores, lookup_join
from mapweave.settings import LINKS_PER_TASK
from mapweave.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in the non-null columns ``a`` and ``b`` with a representative node of its ``component``."""
    links = materialize(links.select("a", "b"), "links")
    # Co-located edges tend to be connected, so repartition only if cores would otherwise be idle.
    has_enough_files = (
        len(links.inputFiles()) >= links.sparkSession.sparkContext.defaultParallelism
    )
    return _contract_graph(
        links if has_enough_files else repartition_across_cores(links, "a", "b"), seed=0
    )


def _contract_graph(links: DataFrame, seed: int) -> DataFrame:
    """Contract the graph recursively. ``seed`` varies the hash used to choose component representatives."""
    # A node belongs to at most one local component per chunk, regardless of its degree.
    representative = F.min(struct(xxhash64("component", lit(seed)), "component"))[
        "component"
    ]
    groups = collect_set("component")
    local_components = _merge_locally(
        links, LINKS_PER_TASK.get(links.sparkSession), seed
    )
    nodes = materialize(
        local_components.groupBy("node").agg(
            representative.alias("a"), groups.alias("groups")
        ),
        "nodes",
    )
    remaining_links = nodes.select("a", explode("groups").alias("b")).where("a != b")
    if remaining_links.isEmpty():
        return nodes.select("node", col("a").alias("component"))
    remaining_links = materialize(
        remaining_links.distinct().hint("rebalance", "b"), "links"
    )
    merged = _contract_graph(remaining_links, seed + 1).withColumnRenamed("node", "a")
    labelled = lookup_join(nodes.select("node", "a"), merged, "a", "left")
    return labelled.select("node", coalesce("component", "a").alias("component"))


def label_groups(members: DataFrame, key: str, links: DataFrame) -> DataFrame:
    """Replace each member's ``node`` with the ``group_id`` (smallest key) and ``group_size`` of its group.

    Members are grouped by connected component. A member whose node has no edges forms a singleton group.
    """
    labelled = materialize(
        lookup_join(members, connected_components(links), "node", "left").drop("node"),
        "members",
    )
    linked = labelled.where("component IS NOT NULL")
    singletons = labelled.where("component IS NULL")
    groups = linked.groupBy("component").agg(
        F.min(key).alias("group_id"), count("*").alias("group_size")
    )
    singletons = singletons.withColumns({"group_id": col(key), "group_size": lit(1)})
    return (
        lookup_join(linked, groups, "component")
        .unionByName(singletons)
        .drop("component")
    )


def _merge_locally(links: DataFrame, limit: int, seed: int) -> DataFrame:
    node_type = links.schema["a"].dataType.simpleString()
    ranked = links.withColumns(
        {f"rank_{endpoint}": xxhash64(endpoint, lit(seed)) for endpoint in "ab"}
    )
    return ranked.mapInArrow(
        partial(_merge_chunks, limit=limit), f"node {node_type}, component {node_type}"
    )


def _merge_chunks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= limit:
            yield _merge(pa.concat_batches(chunk))
            chunk = []
    if chunk:
        yield _merge(pa.concat_batches(chunk))


def _merge(links: pa.RecordBatch) -> pa.RecordBatch:
    """Label each node in a chunk with the lowest-ranked node of its local component."""
    endpoints = pa.concat_arrays([links["a"], links["b"]]).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    rank = np.empty(len(endpoints.dictionary), dtype=np.int64)
    rank[node_indices] = np.concatenate([links["rank_a"], links["rank_b"]])
    order = np.argsort(rank)
    a, b = np.argsort(order)[node_indices].reshape(2, -1)
    nodes = endpoints.dictionary.take(order)
    return pa.record_batch(
        {"node": nodes, "component": nodes.take(label_components(len(nodes), a, b))}
    )
