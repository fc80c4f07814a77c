"""Test distance operators against brute force, covering dense clusters, duplicates, the antimeridian and a pole."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from mapweave.operators import snapping
from mapweave.operators.clustering import density_clusters
from mapweave.operators.nearest import nearest_join
from mapweave.operators.proximity import count_within_distance, distance_join
from mapweave.operators.snapping import snap_to_lines
from tests.support import build, graphs, plain
from tests.support.compare import assert_same_rows

DEGREES_PER_METRE = 1 / 111195


def test_distance_join(spark, any_limits):
    left = build.clustered_positions(1, 300, 300)
    right = build.clustered_positions(2, 200, 300)
    right_df = build.positions(spark, right).toDF("other", "there")
    pairs_df = distance_join(
        build.positions(spark, left), "position", right_df, "there", 100
    )
    all_pairs = [
        (a, b, distance_m)
        for a, point in enumerate(left)
        for b, distance_m in enumerate(plain.distance(point, right))
    ]
    assert_same_rows(
        pairs_df.select("id", "other", "distance_m"),
        [row for row in all_pairs if row[2] <= 100],
    )


def test_count_within_distance(spark, any_limits):
    centres = build.clustered_positions(3, 40, 9000) + [(20.0, 20.0)]
    points = build.clustered_positions(4, 6000, 9000)
    counts_df = count_within_distance(
        build.positions(spark, centres),
        "id",
        build.positions(spark, points),
        8000,
        col("id") < 60,
    )
    expected = []
    for centre_id, centre in enumerate(centres[:-1]):
        distances = plain.distance(centre, points)
        flagged_distances = distances[:60][distances[:60] <= 8000]
        expected.append(
            (
                centre_id,
                int((distances <= 8000).sum()),
                len(flagged_distances),
                min(flagged_distances, default=None),
            )
        )
    assert_same_rows(counts_df, expected)


@pytest.mark.parametrize("count", [0, 2, 17, 1500])
def test_nearest_join(spark, any_limits, count):
    queries = build.clustered_positions(5, 80, 30_000) + [
        (106.0, -40.7),
        (0.0, -90.0),
        (20.0, 20.0),
    ]
    targets = build.clustered_positions(6, count, 10_000)
    nearest_df = nearest_join(
        build.positions(spark, queries),
        "id",
        build.positions(spark, targets, "other"),
        "other",
        3,
    )
    expected = []
    for query_id, point in enumerate(queries):
        neighbours = sorted(
            zip(plain.distance(point, np.reshape(targets, (-1, 2))), range(count))
        )[:3]
        expected += [
            (query_id, target_id, rank, distance_m)
            for rank, (distance_m, target_id) in enumerate(neighbours, 1)
        ]
    assert_same_rows(nearest_df, expected)


def test_density_clusters(spark, any_limits):
    points = build.clustered_positions(7, 900, 350) + build.clustered_positions(
        8, 900, 60
    )
    clusters_df = density_clusters(build.positions(spark, points), "id", 100, 5)
    assert_same_rows(
        clusters_df, graphs.density_clusters(dict(enumerate(points)), 100, 5)
    )


def test_density_clusters_with_small_radius(spark):
    points = build.clustered_positions(10, 400, 8)
    clusters_df = density_clusters(build.positions(spark, points), "id", 2, 3)
    assert_same_rows(
        clusters_df, graphs.density_clusters(dict(enumerate(points)), 2, 3)
    )


def test_density_clusters_merge_only_within_radius(spark):
    rng = random.Random(9)

    def make_street_points(offset_m):
        distances = [rng.uniform(0, 60) for _ in range(700)]
        return [
            (
                (distance_m + offset_m * 0.5**0.5) * DEGREES_PER_METRE,
                (distance_m - offset_m * 0.5**0.5) * DEGREES_PER_METRE,
            )
            for distance_m in distances
        ]

    points = (
        make_street_points(0) + make_street_points(99.99) + make_street_points(200.5)
    )
    expected = graphs.density_clusters(dict(enumerate(points)), 100, 5)
    assert {cluster_id for *_, cluster_id in expected} == {0, 1400}
    assert_same_rows(
        density_clusters(build.positions(spark, points), "id", 100, 5), expected
    )


def test_snapping_handles_ties_max_distance_and_coordinate_bounds(spark, any_limits):
    def make_horizontal_line(offset_m):
        return f"LINESTRING (-5 {offset_m * DEGREES_PER_METRE}, 5 {offset_m * DEGREES_PER_METRE})"

    roads = [
        make_horizontal_line(50.0015),
        make_horizontal_line(-50.0005),
        make_horizontal_line(50),
        make_horizontal_line(50),
        "LINESTRING (-180 0, -180 0)",
    ]
    points = [
        (0.0, 0.0),
        (1.0, 249.9 * DEGREES_PER_METRE),
        (1.0, 250.1 * DEGREES_PER_METRE),
        (180.0, 0.0),
        (-180.0, DEGREES_PER_METRE),
        (0.0, 90.0),
    ]
    lines_df = build.features(spark, roads + build.UNUSABLE_GEOMETRIES, "road")
    snapped_df = snap_to_lines(
        build.positions(spark, points), "id", lines_df, "road", 200
    )
    assert_same_rows(snapped_df, [(0, 1, 50.0), (1, 0, 199.8985), (4, 4, 1.0)])


def test_snapping_dense_data_tries_smaller_radius_first_with_same_result(
    spark, monkeypatch
):
    rng = random.Random(1)
    radii = []
    original_nearest = snapping._nearest
    coords = [(rng.uniform(0, 0.001), rng.uniform(0, 0.001)) for _ in range(800)]
    lines_df = build.features(
        spark,
        [f"LINESTRING ({x} {y}, {x} {y + 1e-5})" for x, y in coords[:400]],
        "line",
    )
    points_df = build.positions(spark, coords[400:] * 2 + [(0.002, 0.0), (0.01, 0.0)])
    monkeypatch.setattr(
        snapping,
        "_nearest",
        lambda *args: radii.append(args[3]) or original_nearest(*args),
    )
    snapped_df = snapping.snap_to_lines(points_df, "id", lines_df, "line", 200)
    assert radii == [50, 200] and snapped_df.count() == 801
    monkeypatch.setattr(snapping, "_narrowings", lambda *args: 0)
    assert_same_rows(
        snapped_df, snapping.snap_to_lines(points_df, "id", lines_df, "line", 200)
    )
