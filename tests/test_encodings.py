"""Tests for lossless WKB and WKT round trips and the handling of malformed input."""

import math
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mapweave.functions.wkt import parse, render
from mapweave.kernels import wkb, wkt
from tests.support import plain

coordinate = st.floats(allow_nan=False, allow_infinity=False)
point = st.tuples(coordinate, coordinate)
PARTS = {
    "POINT": st.lists(st.lists(point, min_size=1, max_size=1), max_size=1),
    "LINESTRING": st.lists(st.lists(point, min_size=2, max_size=4), max_size=1),
    "POLYGON": st.lists(
        st.lists(point, min_size=3, max_size=5).map(lambda ring: ring + ring[:1]),
        max_size=2,
    ),
}
single_geometries = {
    kind: st.tuples(st.just(kind), parts) for kind, parts in PARTS.items()
}
multi_geometries = [
    st.tuples(st.just(f"MULTI{kind}"), st.lists(single, max_size=3))
    for kind, single in single_geometries.items()
]
geometries = st.recursive(
    st.one_of(*single_geometries.values(), *multi_geometries),
    lambda members: st.tuples(
        st.just("GEOMETRYCOLLECTION"), st.lists(members, max_size=3)
    ),
    max_leaves=4,
)
encoding_variants = st.tuples(
    st.sampled_from("<>"),
    st.sampled_from(["", "Z", "M", "ZM"]),
    st.sampled_from([None, 4326]),
)
fast_settings = settings(max_examples=150, deadline=None, derandomize=True)


def binary(values):
    return pa.array(values, pa.binary())


@fast_settings
@given(st.lists(st.tuples(geometries, encoding_variants), max_size=5))
def test_all_wkb_variants_round_trip_exactly(batch):
    values = binary([plain.write(shape, *variant) for shape, variant in batch])
    canonical = [plain.write(shape) for shape, _ in batch]
    decoded = wkb.decode(values)
    assert wkb.rewrite(values, decoded).to_pylist() == canonical
    assert [wkt.to_wkb(text) for text in render(values).to_pylist()] == canonical
    assert parse(render(values)).to_pylist() == canonical
    flattened = [
        plain.members(plain.read(value)) for value in wkb.encode(decoded).to_pylist()
    ]
    assert flattened == [plain.members(shape) for shape, _ in batch]


@fast_settings
@given(geometries, encoding_variants)
def test_rejects_truncated_wkb_and_trailing_bytes(shape, variant):
    value = plain.write(shape, *variant)
    assert not wkb.decode(
        binary([value[:end] for end in range(len(value))] + [value + b"\0"])
    ).kind.any()


@fast_settings
@given(geometries, st.integers(0, 60), st.integers(0, 255))
def test_corrupt_wkb_does_not_affect_adjacent_rows(shape, offset, byte):
    corrupt = bytearray(plain.write(shape))
    valid = plain.wkb("POINT (1 2)")
    corrupt[offset % len(corrupt)] = byte
    assert (
        wkb.decode(binary([valid, bytes(corrupt), valid])).extent[:, ::2].T.tolist()
        == [[1, 2, 1, 2]] * 2
    )


# Synthetic WKB values, each with one deliberate defect.
@pytest.mark.parametrize(
    "value",
    [
        plain.write(("POINT", [[(math.nan, 1)]])),
        plain.write(("POINT", [[(1, math.inf)]])),
        plain.write(("LINESTRING", [[(0, 0)]])),
        plain.write(("POLYGON", [[(0, 0), (1, 0), (0, 0)]])),
        plain.write(("POLYGON", [[(0, 0), (1, 0), (1, 1), (0, 1)]])),
        plain.write(("POLYGON", [[]])),
        plain.write(("MULTIPOLYGON", [("POINT", [[(0, 0)]])])),
        plain.write(
            ("GEOMETRYCOLLECTION", [("POINT", [[(0, 0)]]), ("LINESTRING", [[(0, 0)]])])
        ),
        struct.pack("<BII", 1, 7, 2**32 - 1),
        struct.pack("<BI2d", 2, 1, 0, 0),
        struct.pack("<BI2d", 1, 8, 0, 0),
    ],
)
def test_malformed_wkb_returns_null(value):
    assert render(binary([value])).to_pylist() == [None]


def test_sliced_and_empty_batches():
    values = binary([plain.wkb("POINT (1 2)"), None, plain.wkb("MULTIPOINT (3 4)")])
    assert render(values[1:]).to_pylist() == [None, "MULTIPOINT ((3 4))"]
    assert render(values[:0]).to_pylist() == []


@pytest.mark.parametrize(
    ("text", "meaning"),
    [
        ("  srid = 4326 ;\tpoint\n(  1   2 ) ", "POINT (1 2)"),
        ("POINT(+1.e1 -.5E-1)", "POINT (10 -0.05)"),
        ("POINT ZM (1 2 3 4)", "POINT (1 2)"),
        ("POINTM(1 2 3)", "POINT (1 2)"),
        ("LINESTRING (1 2 3, 4 5 6)", "LINESTRING (1 2, 4 5)"),
        ("MULTIPOINT (1 2, (3 4), EMPTY)", "MULTIPOINT ((1 2), (3 4), EMPTY)"),
        ("polygon z empty", "POLYGON EMPTY"),
        (
            "GEOMETRYCOLLECTION(GEOMETRYCOLLECTION EMPTY)",
            "GEOMETRYCOLLECTION (GEOMETRYCOLLECTION EMPTY)",
        ),
    ],
)
def test_parses_wkt_syntax_variants(text, meaning):
    assert (
        render(binary([wkt.to_wkb(text)])).to_pylist()
        == render(parse(pa.array([text]))).to_pylist()
        == [meaning]
    )


# Synthetic WKT strings, each with one deliberate defect.
@pytest.mark.parametrize(
    "text",
    [
        "",
        "n/a",
        "SRID=4326;",
        "POINT",
        "POINTEMPTY",
        "POINT ()",
        "POINT (1)",
        "POINT (1 2",
        "POINT (1 2) x",
        "POINT (1 2, 3 4)",
        "POINT (1 2 3 4 5)",
        "POINT (1-2 3)",
        "POINT (1_0 3)",
        "POINT (nan nan)",
        "POINT (1e999 0)",
        "POINT Z (1 2)",
        "LINESTRING (1 2)",
        "LINESTRING (1 2, 3 4,)",
        "LINESTRING (1 2 3, 4)",
        "POLYGON (0 0, 1 0, 1 1, 0 0)",
        "POLYGON ((0 0, 1 0, 0 0))",
        "POLYGON ((0 0, 1 0, 1 1, 0 1))",
        pytest.param("GEOMETRYCOLLECTION (" * 5000, id="endless nesting"),
    ],
)
def test_malformed_wkt_returns_null(text):
    assert wkt.to_wkb(text) is None
    assert parse(pa.array([text], pa.string())).to_pylist() == [None]


def test_points_lines_and_polygons_use_vectorized_path(monkeypatch):
    texts = [
        "POINT (1 -2.5)",
        "LINESTRING (0 0, 1 1e-7)",
        "POLYGON ((0 0, 9 0, 9 9, 0 0), (5 1, 8 1, 8 4, 5 1))",
        None,
    ]
    values = [text and plain.wkb(text) for text in texts]
    for module, name in ((wkt, "to_wkb"), (wkt, "render"), (wkb, "read_layout")):
        monkeypatch.setattr(
            module, name, lambda value, *_: value and pytest.fail("a row was walked")
        )
    noncanonical = [
        text and f"srid=4326; {text.lower().replace(', ', ' ,\n').replace('(', '( ')} "
        for text in texts
    ]
    assert parse(pa.array(noncanonical)).to_pylist() == values
    assert render(binary(values)).to_pylist() == texts
    assert wkb.rewrite(binary(values), wkb.decode(binary(values))).to_pylist() == values
