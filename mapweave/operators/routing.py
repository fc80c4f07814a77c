"""Multi-source shortest paths, bounded by a cost limit.

The network is partitioned into blocks of nearby links. Each block computes its local shortest paths in one
task, and blocks exchange only improved costs at shared boundary nodes. The number of Spark jobs therefore
scales with the number of blocks a path crosses, not with its number of links.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    spark_partition_id,
    struct,
)

from mapweave.functions import geometry
from mapweave.functions.batch import evaluate_once
from mapweave.functions.boxes import centre, z_order
from mapweave.kernels.arrays import offsets, ranges
from mapweave.operators.summaries import stack
from mapweave.settings import LINKS_PER_TASK
from mapweave.storage import materialize


def build_segment_links(segments: DataFrame) -> DataFrame:
    """Build links (``a``, ``b``) between consecutive connectors of each segment, with ``cost`` in metres.

    The cost between any two connectors of a segment is the sum of the links between them. Segments without
    readable, non-empty geometry and connector entries with a null field are skipped.
    """
    stops_sql = """array_sort(transform(
        filter(connectors, c -> c.connector_id IS NOT NULL AND c.at IS NOT NULL),
        c -> struct(c.at AS at, c.connector_id AS node)))"""
    line_metrics = struct(
        geometry.length_m("geometry").alias("metres"),
        geometry.extent("geometry").alias("bbox"),
    )
    lines = segments.select(
        expr(stops_sql).alias("stops"), evaluate_once(line_metrics).alias("line")
    )
    links_sql = """inline(zip_with(slice(stops, 1, size(stops) - 1), slice(stops, 2, size(stops) - 1),
        (tail, head) -> struct(tail.node AS a, head.node AS b, line.metres * (head.at - tail.at) AS cost)))"""
    valid_lines = lines.where("line.bbox IS NOT NULL AND size(stops) > 1")
    return valid_lines.select(
        expr(links_sql), z_order(*centre("line.bbox")).alias("location")
    )


def find_shortest_paths(
    links: DataFrame, sources: DataFrame, limit: float
) -> DataFrame:
    """Return each ``node`` reachable from any source within the cost ``limit``, with its minimum ``cost``.

    ``links`` are undirected and have ``a``, ``b``, a non-negative ``cost`` and a ``location`` sort key that
    keeps nearby links together. ``sources`` has a ``node`` column.
    """
    links, blocks = _partition_links(links.where(col("cost") <= limit))
    sources = materialize(
        sources.select("node").distinct().withColumn("cost", lit(0.0)), "starts"
    )
    node_blocks = materialize(
        links.select("block", explode(array("a", "b")).alias("node")).distinct(),
        "homes",
    )
    # Per block and boundary node, ``own`` is that block's minimum cost and ``cost`` is the minimum across blocks.
    boundary = node_blocks.join(
        node_blocks.groupBy("node").count().where("count > 1"), "node", "left_semi"
    )
    seeds = materialize(sources.join(node_blocks, "node"), "seeds")
    results = []
    while not seeds.isEmpty():
        active_links = links.join(
            broadcast(seeds.select("block").distinct()), "block", "left_semi"
        )
        results.append(
            materialize(_explored(active_links, seeds, limit, blocks), "routes")
        )
        reached = (
            results[-1]
            .join(boundary, ["block", "node"], "left_semi")
            .withColumnRenamed("cost", "own")
        )
        boundary = (
            stack(boundary, reached)
            .groupBy("block", "node")
            .agg(F.min("own").alias("own"))
        )
        boundary = materialize(
            boundary.withColumn("cost", F.min("own").over(Window.partitionBy("node"))),
            "borders",
        )
        seeds = boundary.where("cost < coalesce(own, double('inf'))")
    return stack(sources, *results).groupBy("node").agg(F.min("cost").alias("cost"))


def _explored(
    links: DataFrame, seeds: DataFrame, limit: float, blocks: int
) -> DataFrame:
    """Compute shortest-path costs from ``seeds`` within each block."""

    def search_block(
        key: tuple[pa.Scalar], block_links: pa.Table, block_seeds: pa.Table
    ) -> pa.Table:
        node_costs = _relax_links(block_links, block_seeds, limit)
        return node_costs.add_column(0, "block", pa.repeat(key[0], len(node_costs)))

    links, seeds = (
        df.repartition(blocks, "block")
        for df in (links, seeds.select("block", "node", "cost"))
    )
    return (
        links.groupBy("block")
        .cogroup(seeds.groupBy("block"))
        .applyInArrow(search_block, seeds.schema)
    )


def _partition_links(links: DataFrame) -> tuple[DataFrame, int]:
    """Return deduplicated links with a ``block`` id, and the block count. Range partitioning balances block sizes."""
    links = links.groupBy("a", "b").agg(
        F.min("cost").alias("cost"), F.min("location").alias("location")
    )
    links = materialize(links, "links")
    spark = links.sparkSession
    blocks = max(
        math.ceil(links.count() / LINKS_PER_TASK.get(spark)),
        spark.sparkContext.defaultParallelism,
    )
    partitioned = links.repartitionByRange(blocks, "location", "a", "b")
    return (
        materialize(
            partitioned.select("a", "b", "cost", spark_partition_id().alias("block")),
            "blocks",
        ),
        blocks,
    )


def _relax_links(links: pa.Table, seeds: pa.Table, limit: float) -> pa.Table:
    """Relax the outgoing links of every node whose cost improved, until the costs converge."""
    node_columns = [links["a"], links["b"], seeds["node"]]
    nodes = pa.concat_arrays(
        [column.combine_chunks() for column in node_columns]
    ).dictionary_encode()
    a, b, frontier = np.split(nodes.indices.to_numpy(), [len(links), 2 * len(links)])
    src_nodes = np.concatenate([a, b])
    order = np.argsort(src_nodes)
    degree = np.bincount(src_nodes, minlength=len(nodes.dictionary))
    dst_nodes = np.concatenate([b, a])[order]
    link_costs = np.tile(links["cost"].to_numpy(), 2)[order]
    link_offsets = offsets(degree)

    cost = np.full(len(degree), np.inf)
    cost[frontier] = seeds["cost"].to_numpy()
    while len(frontier):
        frontier_idx, link_idx = ranges(link_offsets[frontier], degree[frontier])
        new_cost = cost[frontier[frontier_idx]] + link_costs[link_idx]
        neighbours = dst_nodes[link_idx]
        improved = (new_cost < cost[neighbours]) & (new_cost <= limit)
        np.minimum.at(cost, neighbours[improved], new_cost[improved])
        frontier = np.unique(neighbours[improved])
    reached = np.flatnonzero(np.isfinite(cost))
    return pa.table({"node": nodes.dictionary.take(reached), "cost": cost[reached]})
