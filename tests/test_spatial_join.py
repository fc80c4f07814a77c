"""Test grid joins against brute force for every join strategy that input size can select."""

import random
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, least, length, when

from mapweave import Locator, settings, spatial_join, spatial_self_join, with_crs
from mapweave.operators import balance
from mapweave.operators.grid import box_pairs, shape_pairs
from tests.support import build, plain
from tests.support.compare import assert_same_rows, get_physical_plan

LEFT_SHAPES = (
    build.mixed_shapes(1, 150)
    + build.UNUSABLE_GEOMETRIES
    + [build.rectangle(-180, -90, 180, 90)]
)
RIGHT_SHAPES = build.mixed_shapes(2, 100) + build.UNUSABLE_GEOMETRIES


@pytest.fixture(scope="module")
def intersecting():
    return [
        (a.id, b.id)
        for a, b in plain.join(
            build.geometry_table(LEFT_SHAPES), build.geometry_table(RIGHT_SHAPES)
        )
    ]


@pytest.mark.parametrize(
    ("budget", "joins"),
    [
        (64 << 20, {"BroadcastHashJoin"}),
        (200_000, {"BroadcastHashJoin", "SortMergeJoin"}),
        (0, {"SortMergeJoin"}),
    ],
)
def test_spatial_join_returns_each_pair_once(
    spark, configure, intersecting, budget, joins
):
    configure({settings.BROADCAST_BYTES.key: budget, settings.ROWS_PER_TASK.key: 10})
    pairs_df = spatial_join(
        build.features(spark, LEFT_SHAPES), build.features(spark, RIGHT_SHAPES, "other")
    )
    plan = get_physical_plan(pairs_df)
    assert {
        strategy
        for strategy in (
            "BroadcastHashJoin",
            "SortMergeJoin",
            "NestedLoop",
            "Cartesian",
        )
        if strategy in plan
    } == joins
    assert pairs_df.columns == ["id", "geometry", "bbox", "other"]
    assert_same_rows(pairs_df.select("id", "other"), intersecting)


def test_spatial_join_handles_missing_or_oversized_bbox_and_preserves_wkb(
    spark, intersecting
):
    padded_bbox = expr(
        "struct(bbox.xmin - 0.3 AS xmin, bbox.xmax, bbox.ymin, bbox.ymax + 0.01 AS ymax)"
    )
    left_df = build.features(spark, LEFT_SHAPES).withColumn(
        "bbox", when(col("id") % 2 == 0, padded_bbox)
    )
    pairs_df = spatial_join(
        left_df, build.features(spark, RIGHT_SHAPES, "other").drop("bbox")
    )
    assert_same_rows(
        pairs_df.select("id", "other", "geometry"),
        [(a, b, LEFT_SHAPES[a]) for a, b in intersecting],
    )


def test_self_join(spark, any_limits):
    geometries = RIGHT_SHAPES + RIGHT_SHAPES[:10]
    pairs_df = spatial_self_join(build.features(spark, geometries), "id")
    expected = [
        (a.id, b.id)
        for a, b in plain.join(
            build.geometry_table(geometries), build.geometry_table(geometries)
        )
        if a.id < b.id
    ]
    assert_same_rows(
        pairs_df.select(least("left_id", "right_id"), greatest("left_id", "right_id")),
        expected,
    )


def test_shuffle_self_join_counts_cells_for_both_sides_in_one_scan(spark, configure):
    configure({settings.BROADCAST_BYTES.key: 0})
    with mock.patch.object(
        balance, "hot_pairs", wraps=balance.hot_pairs
    ) as hot_pairs_spy:
        spatial_self_join(build.features(spark, RIGHT_SHAPES + RIGHT_SHAPES[:10]), "id")
    left_df, right_df, join_keys, combined_df = hot_pairs_spy.call_args.args
    assert get_physical_plan(combined_df).count("ReadSchema") == 1
    assert_same_rows(
        combined_df.where("in_left").select(join_keys), left_df.select(join_keys)
    )
    assert_same_rows(
        combined_df.where("in_right").select(join_keys), right_df.select(join_keys)
    )


def test_box_pairs(spark, any_limits):
    pairs_df = box_pairs(
        build.features(spark, LEFT_SHAPES), build.features(spark, RIGHT_SHAPES, "other")
    )
    expected = [
        (a.id, b.id)
        for a, b in plain.candidates(
            build.geometry_table(LEFT_SHAPES), build.geometry_table(RIGHT_SHAPES)
        )
    ]
    assert_same_rows(pairs_df.select("id", "other"), expected)


def test_locator_takes_first_non_null_value_per_attribute(
    spark, any_limits, intersecting
):
    areas_df = build.features(spark, RIGHT_SHAPES, "area").withColumn(
        "odd", expr("IF(area % 2 = 1, string(area), NULL)")
    )
    located_df = Locator(areas_df.orderBy(desc("area")), "area").locate(
        build.features(spark, LEFT_SHAPES), "id"
    )
    expected = []
    for feature_id in range(len(LEFT_SHAPES)):
        matched_ids = sorted(b for a, b in intersecting if a == feature_id)
        expected.append(
            (
                feature_id,
                next(iter(matched_ids), None),
                next((str(area_id) for area_id in matched_ids if area_id % 2), None),
            )
        )
    assert_same_rows(located_df.drop("geometry", "bbox"), expected)


def test_large_polygon_is_subdivided_when_joined_to_points(spark):
    rng = random.Random(3)
    coastline = [(i / 2000, rng.uniform(0, 0.002)) for i in range(20_000)]
    polygon_wkb = plain.write(
        ("POLYGON", [coastline + [(10, 5), (0, 5), coastline[0]]])
    )
    points = [
        f"POINT ({rng.uniform(0, 10)} {y})"
        for y in [0.001] * 20 + [0.0019] * 80 + [2] * 100
    ]
    left_df = build.features(spark, points)
    right_df = build.features(spark, [polygon_wkb], "other")
    assert (
        shape_pairs(left_df, right_df).agg(F.max(length("right_shape"))).first()[0]
        < len(polygon_wkb) / 100
    )
    expected = [
        (point.id,)
        for point in plain.filter_intersecting(
            build.geometry_table(points), build.geometry_table([polygon_wkb])
        )
    ]
    assert_same_rows(spatial_join(left_df, right_df).select("id"), expected)
    assert_same_rows(spatial_join(right_df, left_df).select("id"), expected)


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([], RIGHT_SHAPES),
        (LEFT_SHAPES, []),
        (build.UNUSABLE_GEOMETRIES, build.UNUSABLE_GEOMETRIES),
    ],
)
def test_spatial_join_returns_no_rows_for_empty_or_unusable_input(spark, left, right):
    assert spatial_join(
        build.features(spark, left), build.features(spark, right, "other").drop("bbox")
    ).isEmpty()


def test_spatial_join_rejects_duplicate_columns_and_mismatched_crs(spark):
    points_df = build.features(spark, ["POINT (0 0)"])
    with pytest.raises(ValueError, match="rename"):
        spatial_join(points_df, points_df)
    with pytest.raises(ValueError, match="coordinate systems"):
        spatial_join(with_crs(points_df), with_crs(points_df.drop("id"), 3857))
