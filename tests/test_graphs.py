"""Test connected components, shortest paths and ancestry against reference results, with few and many partitions."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from mapweave.operators import components, routing
from mapweave.operators.ancestry import resolve_ancestry
from mapweave.operators.components import label_groups
from mapweave.operators.routing import build_segment_links, find_shortest_paths
from tests.support import build, graphs, plain
from tests.support.compare import assert_same_rows
from tests.support.jobs import JOBS


def test_connected_components_of_chain_star_and_random_edges(spark, any_limits):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(700, n) for n in range(400, 600)]
        + [(5, 5), (7, 6), (7, 6)]
    )
    edges += [(rng.randrange(800, 1100), rng.randrange(800, 1100)) for _ in range(150)]
    rng.shuffle(edges)
    members_df = build.table(
        spark,
        [(n, n) for n in range(1100)] + [(2000, None), (2001, None)],
        "id long, node long",
    )
    groups_df = label_groups(
        members_df, "id", build.table(spark, edges, "a long, b long")
    )
    assert_same_rows(
        groups_df,
        [
            (key, *group)
            for key, group in graphs.groups([*range(1100), 2000, 2001], edges).items()
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "road_network_components",
        "hospital_road_reach",
        "attached_building_groups",
        "place_density_clusters",
    ],
)
def test_jobs_use_multiple_partitions_for_small_graphs(
    spark, data_folder, monkeypatch, name
):
    def stop_after(step):
        def raise_partition_count(*args):
            raise InterruptedError(
                step(*args).select(spark_partition_id()).distinct().count()
            )

        return raise_partition_count

    monkeypatch.setattr(
        components, "_merge_locally", stop_after(components._merge_locally)
    )
    monkeypatch.setattr(routing, "_explored", stop_after(routing._explored))
    with pytest.raises(InterruptedError) as exc_info:
        JOBS[name](spark, str(data_folder))
    assert exc_info.value.args[0] >= min(spark.sparkContext.defaultParallelism, 2)


def test_shortest_paths_on_street_grid(spark, any_limits):
    rng = random.Random(2)
    edges = [
        (n, n + step, rng.choice([0.0, 1.0, rng.uniform(1, 9)]))
        for n in range(144)
        for step in (1, 12)
    ]
    edges += [(0, 1, 50.0), (3, 3, 1.0), (0, 500, 12.0), (0, 501, 12.5)]
    edges_df = build.table(
        spark,
        [(*edge, edge[0]) for edge in edges],
        "a long, b long, cost double, location long",
    )
    paths_df = find_shortest_paths(
        edges_df, build.table(spark, [(0,), (0,), (100,), (999,)], "node long"), 12
    )
    assert_same_rows(
        paths_df, graphs.shortest_path_costs(edges, [0, 100, 999], 12).items()
    )


@pytest.mark.parametrize(
    ("links", "starts"), [([], []), ([], [(1,)]), ([(1, 2, 1.0, 0)], [])]
)
def test_shortest_paths_without_edges_or_source_nodes(spark, links, starts):
    edges_df = build.table(spark, links, "a long, b long, cost double, location long")
    paths_df = find_shortest_paths(
        edges_df, build.table(spark, starts, "node long"), 12
    )
    assert_same_rows(paths_df, [(*start, 0.0) for start in starts])


def test_segment_links_follow_connector_position_order(spark):
    line = plain.wkb("LINESTRING (0 0, 1 0)")
    connectors = [("c", 1.0), ("a", 0.0), (None, 0.1), ("x", None), ("b", 0.25), None]
    rows = [
        (line, connectors),
        (line, None),
        (line, []),
        (line, connectors[:1]),
        *((wkb, connectors) for wkb in build.UNUSABLE_GEOMETRIES),
    ]
    segments_df = build.table(
        spark,
        rows,
        "geometry binary, connectors array<struct<connector_id: string, at: double>>",
    )
    length_m = plain.distance((0, 0), (1, 0))
    assert_same_rows(
        build_segment_links(segments_df).drop("location"),
        [("a", "b", length_m / 4), ("b", "c", 0.75 * length_m)],
    )


@pytest.mark.parametrize("depth", [1, 37])
def test_ancestry_with_chains_orphans_and_cycles(spark, any_limits, depth):
    chain = [(n, n - 1 if n else None, str(n)) for n in range(depth)]
    leaves = [(n, 0, None) for n in range(100, 200)]
    unrooted = [
        (300, 999, "orphan"),
        (301, 300, "child"),
        (400, 400, ""),
        (401, 402, ""),
        (402, 401, ""),
        (403, 402, ""),
    ]
    resolved_df = resolve_ancestry(
        build.table(
            spark, chain + leaves + unrooted, "id long, parent long, name string"
        )
    )
    expected = [
        (n, "rooted", 0, n, " > ".join(map(str, range(n + 1)))) for n in range(depth)
    ]
    expected += [(n, "rooted", 0, 1, "0 > ") for n in range(100, 200)]
    expected += [
        (300, "broken", 300, 0, "orphan"),
        (301, "broken", 300, 1, "orphan > child"),
    ]
    assert_same_rows(
        resolved_df,
        expected + [(n, "cycle", None, None, None) for n in range(400, 404)],
    )
