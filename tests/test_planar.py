"""Test exact planar predicates and measurements against rational arithmetic and JTS.

Geometries are generated on a small integer grid so that shared vertices, shared edges and invalid rings are common.
"""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from mapweave.functions import geometry
from mapweave.kernels import arrays, planar, wkb
from tests.support import build, plain


def call_udf(udf, *columns):
    return udf.function(
        *(pa.array(column, pa.binary()) for column in columns)
    ).to_pylist()


def make_lattice_shapes(seed, count, geometry_types=plain.GEOMETRY_TYPES, size=6):
    rng = random.Random(seed)

    def random_coords(num_points):
        return [(rng.randint(0, size), rng.randint(0, size)) for _ in range(num_points)]

    def random_ring():
        (x0, y0), (x1, y1) = random_coords(2)
        vertices = rng.choice(
            [
                random_coords(3),
                random_coords(3),
                random_coords(rng.randint(4, 6)),
                [(x0, y0), (x1, y0), (x1, y1), (x0, y1)],
            ]
        )
        return vertices + vertices[:1]

    def random_geometry(geom_type):
        if geom_type in ("POINT", "LINESTRING"):
            return geom_type, [
                random_coords(1 if geom_type == "POINT" else rng.randint(2, 4))
            ]
        if geom_type == "POLYGON":
            shell = [(0, 0), (size, 0), (size, size), (0, size), (0, 0)]
            return geom_type, rng.choice(
                [
                    [random_ring()],
                    [random_ring()],
                    [random_ring(), random_ring()],
                    [shell, random_ring()],
                    [shell, random_ring(), random_ring()],
                ]
            )
        member_types = (
            plain.GEOMETRY_TYPES[:6]
            if geom_type == "GEOMETRYCOLLECTION"
            else [geom_type.removeprefix("MULTI")]
        )
        return geom_type, [random_geometry(rng.choice(member_types)) for _ in range(2)]

    return [
        plain.write(random_geometry(rng.choice(geometry_types))) for _ in range(count)
    ]


@pytest.fixture(params=[arrays.SLICE_SIZE, 50], ids=["one slice", "many slices"])
def any_slice_size(request, monkeypatch):
    monkeypatch.setattr(arrays, "SLICE_SIZE", request.param)


@pytest.mark.parametrize(
    ("text", "meets"),
    [
        ("POINT (5 5)", False),
        ("POINT (4 5)", True),
        ("LINESTRING (-1 2, 11 2)", True),
        ("LINESTRING (-5 0, 15 0)", True),
        ("LINESTRING (9 12, 12 9)", False),
        ("POLYGON ((10 10, 11 10, 11 11, 10 10))", True),
        ("POLYGON ((-1 -1, 11 -1, 11 11, -1 11, -1 -1))", True),
        ("POLYGON ((4.5 4.5, 5.5 4.5, 5 5.5, 4.5 4.5))", False),
        ("MULTIPOINT ((20 20), (1 1))", True),
        ("GEOMETRYCOLLECTION (POINT (5 5), LINESTRING (1 1, 2 2))", True),
        ("POLYGON EMPTY", False),
    ],
)
def test_intersects_square_with_hole(text, meets):
    pair = [plain.wkb(text), plain.wkb(build.SQUARE_WITH_HOLE)]
    assert call_udf(geometry.intersects, pair, pair[::-1]) == [meets, meets]


def test_intersects_matches_rational_arithmetic(any_slice_size):
    left = make_lattice_shapes(1, 3000) + build.UNUSABLE_GEOMETRIES
    right = make_lattice_shapes(2, 300) * 10 + make_lattice_shapes(3, 5)
    assert call_udf(geometry.intersects, left, right) == list(
        map(plain.intersects, left, right)
    )


def test_orientation_is_exact_for_nearly_collinear_points():
    offsets = np.arange(32) * 2.0**-53
    x, y = (axis.ravel() for axis in np.meshgrid(0.5 + offsets, 0.5 + offsets))
    edges = np.stack([x, y, np.full(len(x), 12.0), np.full(len(x), 12.0)])
    expected = [np.sign(Fraction(b) - Fraction(a)) for a, b in zip(x, y)]
    assert (
        planar.side(edges, np.full(len(x), 24.0), np.full(len(x), 24.0)).tolist()
        == expected
    )


def test_validity_matches_jts(jts, any_slice_size):
    geometries = make_lattice_shapes(
        4,
        5000,
        ["LINESTRING", "POLYGON", "POLYGON", "MULTIPOLYGON", "GEOMETRYCOLLECTION"],
    )
    results = call_udf(geometry.validity, geometries)
    assert [result["status"] == "valid" for result in results] == [
        jts.read(geom).isValid() for geom in geometries
    ]


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ("POLYGON ((0 0, 0 0, 4 0, 4 4, 4 4, 0 0))", None),
        ("LINESTRING (0 0, 2 2, 2 0, 0 2)", None),
        (
            "MULTIPOLYGON (((0 0, 9 0, 0 9, 0 0), (1 1, 6 1, 1 6, 1 1)), ((2 2, 3 2, 2 3, 2 2)))",
            None,
        ),
        (
            "GEOMETRYCOLLECTION (POLYGON ((0 0, 4 0, 0 4, 0 0)), POLYGON ((0 0, 4 0, 4 4, 0 0)))",
            None,
        ),
        ("LINESTRING (1 1, 1 1)", "too few distinct points"),
        ("POLYGON ((0 0, 2 2, 2 0, 0 2, 0 0))", "edges cross"),
        (
            "MULTIPOLYGON (((0 0, 1 0, 0 1, 0 0)), ((1 1, 1 0, 0 1, 1 1)))",
            "edges overlap",
        ),
        ("POLYGON ((0 0, 4 0, 4 4, 2 0, 0 4, 0 0))", "ring touches itself"),
        (
            "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (0 2, 2 1, 4 2, 0 2))",
            "interior is disconnected",
        ),
        (
            "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 4, 0 0)), ((3 2, 4 1, 5 2, 4 3, 3 2)))",
            "rings cross",
        ),
        (
            "POLYGON ((0 0, 1 0, 0 1, 0 0), (5 5, 6 5, 5 6, 5 5))",
            "hole lies outside its shell",
        ),
        (
            "POLYGON ((0 0, 9 0, 0 9, 0 0), (1 1, 6 1, 1 6, 1 1), (2 2, 3 2, 2 3, 2 2))",
            "holes are nested",
        ),
        (
            "MULTIPOLYGON (((0 0, 9 0, 0 9, 0 0)), ((1 1, 2 1, 1 2, 1 1)))",
            "polygons overlap",
        ),
    ],
)
def test_validity_reports_failure_reason(text, reason):
    (result,) = call_udf(geometry.validity, [plain.wkb(text)])
    assert result == {"status": "invalid" if reason else "valid", "reason": reason}


def test_intersection_area_matches_jts_including_invalid_polygons(jts, any_slice_size):
    left, right = (
        make_lattice_shapes(
            seed, 120, ["POLYGON", "MULTIPOLYGON", "GEOMETRYCOLLECTION"], 40
        )
        for seed in (5, 6)
    )
    expected = [
        jts.intersection(jts.covered_by([a]), jts.covered_by([b])).getArea()
        for a, b in zip(left, right)
    ]
    assert call_udf(geometry.common_area, left, right) == pytest.approx(
        expected, abs=1e-6
    )


def test_length_within_matches_jts(jts):
    polygons = [
        geom
        for geom in make_lattice_shapes(7, 1500, ["POLYGON"])
        if jts.read(geom).isValid()
    ]
    lines = make_lattice_shapes(8, len(polygons), ["LINESTRING"])
    segments = [plain.write(("LINESTRING", plain.edges(line)[:1])) for line in lines]
    expected = [
        jts.intersection(jts.read(segment), jts.read(polygon)).getLength()
        for segment, polygon in zip(segments, polygons)
    ]
    assert [
        result["degrees"]
        for result in call_udf(geometry.length_within, segments, polygons)
    ] == pytest.approx(expected)


def test_trimming_preserves_point_containment_within_window():
    geometries = wkb.decode(pa.array(make_lattice_shapes(9, 2000, size=12)))
    rng = np.random.default_rng(0)
    indices = np.arange(len(geometries))
    window_min = rng.integers(0, 10, (2, len(geometries))).astype(float)
    trimmed = wkb.decode(
        wkb.encode(geometries.trimmed(indices, np.vstack([window_min, window_min + 3])))
    )
    assert len(trimmed.x) < len(geometries.x)
    for _ in range(20):
        x, y = window_min + rng.integers(0, 7, window_min.shape) / 2
        assert (
            planar.holds(trimmed, indices, x, y)
            == planar.holds(geometries, indices, x, y)
        ).all()
