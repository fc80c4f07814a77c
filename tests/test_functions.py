"""Tests for column and SQL functions."""

import math
import re

import pytest
from pyspark.sql.functions import col, lit

from mapweave import (
    Box,
    extent_of,
    register_functions,
    register_intersections,
    stack,
    union_by,
    with_bbox,
    with_crs,
)
from mapweave.functions import boxes, geometry
from mapweave.functions.sphere import distance_m
from mapweave.functions.sql import SQL_FUNCTIONS
from mapweave.functions.text import normalize
from tests.support import build, plain
from tests.support.compare import get_physical_plan, collect_rows


def test_all_sql_functions(spark):
    register_functions(spark)
    build.features(spark, [build.SQUARE_WITH_HOLE]).createOrReplaceTempView("lake")
    points = ["POINT (1 2)", "POINT (1 2)", "POINT (0 0)", *build.UNUSABLE_GEOMETRIES]
    build.features(spark, points).createOrReplaceTempView("spot")
    scalar_cases = {
        "st_geometrytype(geometry)": "POLYGON",
        "st_npoints(geometry)": 10,
        "st_isvaliddetail(geometry).status": "valid",
        "size(st_dumppoints(geometry))": 10,
        "st_astext(st_geomfromwkb(st_aswkb(geometry)))": build.SQUARE_WITH_HOLE,
        "st_intersects(geometry, st_point(5, 5))": False,
        "st_intersects(geometry, st_geomfromtext('POINT (4 5)'))": True,
        "st_asewkt(st_makeenvelope(st_extent(geometry)))": "SRID=4326;POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0))",
        "st_asewkt(st_makeline(array(1, 2), array(3, 4)), 3857)": "SRID=3857;LINESTRING (1 3, 2 4)",
        "st_area(geometry)": pytest.approx(
            plain.area(plain.wkb(build.SQUARE_WITH_HOLE))
        ),
        "st_length(st_makeline(array(0, 1), array(0, 0)))": pytest.approx(
            plain.distance((0, 0), (1, 0))
        ),
    }
    agg_cases = {
        "st_union_agg(geometry)": "GEOMETRYCOLLECTION (POINT (0 0), POINT (1 2))",
        "st_union(sort_array(collect_set(geometry)))": "GEOMETRYCOLLECTION (POINT (0 0), POINT (1 2))",
        "st_envelope_agg(geometry)": "POLYGON ((0 0, 1 0, 1 2, 0 2, 0 0))",
    }
    assert list(
        spark.sql(f"SELECT {', '.join(scalar_cases)} FROM lake").first()
    ) == list(scalar_cases.values())
    assert {
        expr: spark.sql(f"SELECT st_astext({expr}) FROM spot").first()[0]
        for expr in agg_cases
    } == agg_cases
    assert set(re.findall(r"\bst_\w+", " ".join([*scalar_cases, *agg_cases]))) == set(
        SQL_FUNCTIONS
    )


def test_sql_spatial_join_avoids_nested_loop_join(spark):
    build.features(spark, [build.SQUARE_WITH_HOLE]).createOrReplaceTempView("lake")
    build.features(
        spark, ["POINT (5 5)", "POINT (1 1)", *build.UNUSABLE_GEOMETRIES]
    ).createOrReplaceTempView("spot")
    register_intersections(spark, "spot_in_lake", "spot", "lake")
    pairs_df = spark.sql("SELECT spot_id, lake_id FROM spot_in_lake")
    assert collect_rows(pairs_df) == [(1, 0)] and "NestedLoop" not in get_physical_plan(
        pairs_df
    )


def test_ewkt_includes_srid_of_assigned_crs(spark):
    points_df = with_crs(build.features(spark, ["POINT (1 2)", None]), 3857)
    assert collect_rows(points_df.select(geometry.to_ewkt(points_df))) == [
        ("SRID=3857;POINT (1 2)",),
        (None,),
    ]


def test_spherical_octant_area_and_perimeter(spark):
    shapes = [
        "POLYGON ((0 0, 90 0, 0 90, 0 0))",
        "POLYGON ((90 0, 0 0, 0 90, 90 0))",
        "POINT (1 2)",
        *build.UNUSABLE_GEOMETRIES,
    ]
    result_df = build.features(spark, shapes).select(
        geometry.area_m2("geometry"), geometry.length_m("geometry")
    )
    areas, lengths = zip(*collect_rows(result_df))
    assert areas[:2] == pytest.approx([math.pi * plain.EARTH_RADIUS_M**2 / 2] * 2)
    assert lengths[:2] == pytest.approx([1.5 * math.pi * plain.EARTH_RADIUS_M] * 2)
    assert areas[2:] == lengths[2:] == (0, None, None, 0, 0, None)


def test_constructors_return_null_for_invalid_input(spark):
    rows = [
        (1.0, [0.0, 1.0]),
        (None, None),
        (math.nan, [0.0]),
        (math.inf, [0.0, None]),
        (None, [0.0, 1.0, 2.0]),
    ]
    result_df = build.table(spark, rows, "x double, xs array<double>").select(
        geometry.make_point("x", lit(2)), geometry.make_line("xs", lit([5.0, 6.0]))
    )
    assert (
        collect_rows(result_df)
        == [(plain.wkb("POINT (1 2)"), plain.wkb("LINESTRING (0 5, 1 6)"))]
        + [(None, None)] * 4
    )


def test_position_is_null_except_for_single_points(spark):
    shapes = [
        plain.write(("POINT", [[(1, 2)]]), ">", "Z", 4326),
        "MULTIPOINT (1 2)",
        *build.UNUSABLE_GEOMETRIES,
    ]
    positions_df = build.features(spark, shapes).select(
        geometry.position("geometry").alias("at")
    )
    assert (
        collect_rows(positions_df.select("at.*", distance_m("at", "at")))
        == [(1, 2, 0)] + [(None, None, None)] * 6
    )


@pytest.mark.parametrize(
    ("lon", "lat", "wraps"),
    [(10, 60, False), (179.99, 0, True), (0, -89.99, True), (0, 90, True)],
)
def test_buffered_bbox_tightly_bounds_circle(spark, lon, lat, wraps):
    bbox = extent_of(build.features(spark, [f"POINT ({lon} {lat})"]), grown_by_m=5000)
    assert -90 <= bbox.ymin <= lat <= bbox.ymax <= 90
    assert ((bbox.xmin, bbox.xmax) == (-180, 180)) == wraps
    if not wraps:
        east_edge = [(bbox.xmax, lat + step / 10_000) for step in range(100)]
        assert plain.distance((lon, lat), east_edge).min() == pytest.approx(5000)
        assert plain.distance((lon, lat), (lon, bbox.ymax)) == pytest.approx(5000)


def test_extents_skip_unusable_geometry(spark):
    features_df = build.features(
        spark, ["POINT (-3 1)", "LINESTRING (0 0, 2 5)", *build.UNUSABLE_GEOMETRIES]
    )
    assert extent_of(features_df.drop("bbox")) == Box(xmin=-3, ymin=0, xmax=2, ymax=5)
    assert (
        extent_of(build.features(spark, build.UNUSABLE_GEOMETRIES), grown_by_m=10)
        is None
    )
    assert collect_rows(with_bbox(features_df.drop("bbox"))) == collect_rows(
        features_df
    )


def test_union_deduplicates_members(spark):
    line = plain.write(
        plain.parse_wkt("MULTILINESTRING ((20 0, 21 0), EMPTY)")[1], ">", "Z", 4326
    )
    features_df = build.features(
        spark, [build.SQUARE_WITH_HOLE] * 300 + [line, *build.UNUSABLE_GEOMETRIES]
    )
    ((count, union_wkb, bbox),) = collect_rows(union_by(features_df))
    expected = plain.members(plain.read(line)) + [
        plain.parse_wkt(build.SQUARE_WITH_HOLE)[1]
    ]
    assert (count, sorted(plain.members(plain.read(union_wkb))), bbox["xmax"]) == (
        301,
        expected,
        21,
    )


def test_stack_matches_columns_by_name(spark):
    union_df = stack(
        build.table(spark, [(1, "x")], "a int, b string"),
        build.table(spark, [(2.5, 3)], "c double, a int"),
    )
    assert collect_rows(union_df) == [(1, "x", None), (3, None, 2.5)]


def test_normalize(spark):
    cases = {
        " Café\t\n NOIR ": "café noir",
        "ÉCOLE": "école",
        "a b": "a b",
        " \v": None,
        None: None,
    }
    normalized_df = build.table(spark, zip(cases), "text string").select(
        normalize("text")
    )
    assert collect_rows(normalized_df) == list(zip(cases.values()))


def test_z_order_keeps_quadrants_contiguous(spark):
    cells_df = build.table(
        spark, [(x, y) for x in range(4) for y in range(4)], "x double, y double"
    )
    quadrants = [
        (x // 2, y // 2)
        for x, y in collect_rows(cells_df.orderBy(boxes.z_order(col("x"), col("y"))))
    ]
    assert quadrants == [
        quadrant for quadrant in [(0, 0), (1, 0), (0, 1), (1, 1)] for _ in range(4)
    ]
