"""Tests for coverage fractions, near-duplicate footprints and groups of touching geometries."""

import random
from itertools import combinations

from pyspark.sql.functions import col, lit, when

from mapweave.operators.footprints import near_duplicates, touching_groups
from mapweave.operators.overlay import coverage_fraction
from tests.support import build, plain
from tests.support.compare import assert_same_rows, with_read_counter


def test_coverage_does_not_double_count_overlaps(spark, jts, any_limits):
    rng = random.Random(1)
    zone_rings = [
        [build.ring(rng, x, 0, 1, 200), build.ring(rng, x, 0, 0.2, 9)] for x in (0, 1.2)
    ]
    zones = [plain.write(("POLYGON", rings)) for rings in zone_rings]
    cover_rings = [
        build.ring(
            rng, rng.gauss(0.5, 0.2), rng.gauss(0, 0.2), rng.uniform(0.01, 0.4), 7
        )
        for _ in range(80)
    ]
    cover = [plain.write(("POLYGON", [ring])) for ring in cover_rings] * 2
    cover_df = build.features(spark, cover).withColumn(
        "kind", when(col("id") % 2 == 0, "forest")
    )
    expected = [
        (
            key,
            kind,
            jts.intersection(jts.read(zone), jts.covered_by(polygons)).getArea()
            / jts.read(zone).getArea(),
        )
        for key, zone in enumerate(zones)
        for kind, polygons in (("forest", cover[:80:2]), (None, cover[1:80:2]))
    ]
    assert_same_rows(
        coverage_fraction(
            build.features(spark, zones, "area"), "area", cover_df, "kind"
        ),
        expected,
    )


def test_coverage_is_exact_for_nearly_coincident_edges(spark, low_limits):
    cover = [f"POLYGON ((0 0, 1 0, {0.5 + step / 1e9} 1, 0 0))" for step in range(40)]
    zone_wkt = (
        "MULTIPOLYGON (((0 0, 0.002 0, 0 0.002, 0 0)), ((-1 0, -1 1, -0.999 1, -1 0)))"
    )
    zones_df = build.features(spark, [zone_wkt], "area")
    coverage_df = coverage_fraction(
        zones_df,
        "area",
        build.features(spark, cover).withColumn("kind", lit("forest")),
        "kind",
    )
    assert_same_rows(coverage_df, [(0, "forest", (2e-6 * 2 / 3) / (2e-6 + 0.0005))])


def test_coverage_counts_all_slivers_in_tiny_zone(spark, any_limits):
    side = 0.00002
    unit, step = side / 4096, side / 4096 / 400
    slivers = [
        build.rectangle(step * (n + 0.25), unit / 100, step * (n + 0.75), 100 * unit)
        for n in range(400)
    ]
    zones_df = build.features(spark, [build.rectangle(0, 0, side, side)], "area")
    coverage_df = coverage_fraction(
        zones_df,
        "area",
        build.features(spark, slivers).withColumn("kind", lit("forest")),
        "kind",
    )
    assert_same_rows(
        coverage_df, [(0, "forest", 0.5 * 99.99 / 4096**2)], tolerance=1e-9
    )


def test_coverage_is_zero_for_boundary_contact_and_ignores_non_polygons(spark):
    degenerate_polygons = [
        "POLYGON ((0 0, 5 5, 9 9, 0 0))",
        "POLYGON ((0 1, 5 1, 9 1, 0 1))",
    ]
    zones = [build.SQUARE_WITH_HOLE, *degenerate_polygons, *build.UNUSABLE_GEOMETRIES]
    cover = [
        build.rectangle(-5, -5, 20, 20),
        build.rectangle(10, 10, 11, 11),
        "GEOMETRYCOLLECTION (LINESTRING (0 0, 9 9), POLYGON ((0 0, 4 4, 4 0, 0 4, 0 0)))",
        "LINESTRING (0 0, 9 9)",
        build.rectangle(4.5, 4.5, 5, 5),
        *build.UNUSABLE_GEOMETRIES,
    ]
    coverage_df = coverage_fraction(
        build.features(spark, zones, "area"), "area", build.features(spark, cover), "id"
    )
    assert_same_rows(coverage_df, [(0, 0, 1.0), (0, 1, 0.0), (0, 2, 8 / 96)])


def test_near_duplicates(spark, any_limits):
    self_intersecting = "POLYGON ((0 0, 10 10, 10 0, 0 10, 0 0))"
    shapes = [
        build.SQUARE_WITH_HOLE,
        build.rectangle(10, 10, 0, 0),
        build.SQUARE_WITH_HOLE,
    ]
    shapes += [build.rectangle(0, 0, 5, 10), build.rectangle(10, 0, 20, 10)]
    shapes += [
        self_intersecting,
        self_intersecting,
        "POINT (1 1)",
        "POINT (1 1)",
        *build.UNUSABLE_GEOMETRIES * 2,
    ]
    pairs_df = near_duplicates(build.features(spark, shapes), "id", 0.5)
    assert_same_rows(pairs_df, [(0, 1, 0.96), (0, 2, 1.0), (1, 2, 0.96), (1, 3, 0.5)])


def test_near_duplicates_scans_input_once_for_geometries_and_once_for_keys(
    spark, any_limits
):
    shapes = [build.rectangle(n, 0, n + 1, 1) for n in range(30)]
    shapes += [shapes[0], build.rectangle(5, 0, 6, 0.75)]
    features_df, rows_read = with_read_counter(build.features(spark, shapes))
    assert_same_rows(
        near_duplicates(features_df, "id", 0.5), [(0, 30, 1.0), (5, 31, 0.75)]
    )
    assert rows_read.value == 2 * len(shapes)


def test_near_duplicates_with_null_and_duplicate_keys(spark, any_limits):
    full, partial = (
        [build.rectangle(x, 0, x + 1, ymax) for x in (0, 2, 4, 6)] for ymax in (1, 0.75)
    )
    rows = [(1, full[0]), (1, full[0]), (2, full[0]), (None, full[0])]
    rows += [
        (3, full[1]),
        (None, partial[1]),
        (4, full[2]),
        (4, partial[2]),
        (5, full[3]),
        (5, full[3]),
        (6, partial[3]),
    ]
    rows += [(7, None), (8, None), (None, None)]
    pairs_df = near_duplicates(
        build.table(spark, rows, "id long, geometry binary"), "id", 0.5
    )
    assert_same_rows(
        pairs_df,
        [
            (1, 2, 1.0),
            (1, 2, 1.0),
            (3, 3, 0.75),
            (4, 4, 0.75),
            (5, 6, 0.75),
            (5, 6, 0.75),
        ],
    )
    assert near_duplicates(build.features(spark, []), "id", 0.5).isEmpty()


def test_near_duplicates_with_many_identical_geometries(spark, any_limits):
    shapes = [build.rectangle(0, 0, 1, 1)] * 40 + [build.rectangle(0, 0, 1, 0.75)] * 30
    expected = [
        (a, b, 1.0 if shapes[a] == shapes[b] else 0.75)
        for a, b in combinations(range(len(shapes)), 2)
    ]
    assert_same_rows(
        near_duplicates(
            build.features(spark, shapes + build.UNUSABLE_GEOMETRIES * 100), "id", 0.5
        ),
        expected,
    )


def test_touching_groups_with_many_identical_geometries(spark, any_limits):
    isolated = [build.rectangle(4.5, 4.5, 5, 5), *build.UNUSABLE_GEOMETRIES * 2]
    connected = [build.rectangle(10, 10, 11, 11), build.rectangle(11, 10, 12, 11)] + [
        build.SQUARE_WITH_HOLE
    ] * 3000
    expected = [(n, n, 1) for n in range(len(isolated))]
    expected += [
        (len(isolated) + n, len(isolated), len(connected))
        for n in range(len(connected))
    ]
    assert_same_rows(
        touching_groups(build.features(spark, isolated + connected), "id"), expected
    )
