"""Parse and render batches of WKT. Vectorised Arrow string functions handle 2-D points, lines and polygons.

Only nested, empty, three-dimensional and malformed values fall back to row-by-row processing.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mapweave.kernels import wkt
from mapweave.kernels.arrays import offsets
from mapweave.kernels.shapes import KIND_NAMES, LINESTRING, POINT, POLYGON, Shapes
from mapweave.kernels.wkb import decode, encode, read_layout

_NUMBER = r"-?\d+(\.\d+)?(E[-+]?\d+)?"
_POSITION = rf"\s*{_NUMBER}\s+{_NUMBER}\s*"
_PATH = rf"\s*\({_POSITION}(,{_POSITION})*\)\s*"
_COMMON_WKT_PATTERN = rf"^(SRID=\d+;)?\s*(POINT\s*\({_POSITION}\)|LINESTRING{_PATH}|POLYGON\s*\({_PATH}(,{_PATH})*\))\s*$"


def parse(texts: pa.Array) -> pa.Array:
    """Parse WKT into 2-D little-endian WKB without an SRID. Return null for unreadable text."""
    upper = pc.ascii_upper(texts)
    is_common = pc.match_substring_regex(upper, _COMMON_WKT_PATTERN).fill_null(False)
    fallback = pc.invert(is_common)
    wkb = pc.replace_with_mask(
        pa.nulls(len(texts), pa.binary()),
        is_common,
        _parse_common(upper.filter(is_common)),
    )
    return pc.replace_with_mask(
        wkb,
        fallback,
        pa.array(map(wkt.to_wkb, texts.filter(fallback).to_pylist()), pa.binary()),
    )


def _parse_common(texts: pa.Array) -> pa.Array:
    parts = pc.split_pattern(texts, "(", max_splits=1)
    tags = pc.list_element(parts, 0)
    bodies = pc.list_element(parts, 1)
    kinds = sum(
        kind * np.asarray(pc.match_substring(tags, KIND_NAMES[kind]))
        for kind in (POINT, LINESTRING, POLYGON)
    )
    paths = pc.split_pattern(pc.ascii_ltrim(bodies, "( \t\n\f\r"), "(")
    coord_texts = pc.replace_substring(
        pc.ascii_trim(paths.flatten(), "), \t\n\f\r"), ",", " "
    )
    coords = pc.ascii_split_whitespace(coord_texts)
    x, y = coords.flatten().cast(pa.float64()).to_numpy().reshape(-1, 2).T
    row_idx = pc.list_parent_indices(paths).to_numpy()
    sizes = pc.list_value_length(coords).to_numpy().astype(np.int64) // 2
    return encode(
        Shapes(kinds, row_idx, row_idx, row_idx, kinds[row_idx], sizes, x, y).readable()
    )


def render(values: pa.Array) -> pa.Array:
    """Render WKB as 2-D WKT whose coordinates round-trip exactly. Return null for unreadable values."""
    shapes = decode(values)
    x, y = (pa.array(axis).cast(pa.string()) for axis in (shapes.x, shapes.y))
    positions = pa.LargeListArray.from_arrays(
        offsets(shapes.path_size), pc.binary_join_element_wise(x, y, " ")
    )
    paths = pc.binary_join(positions, ", ")
    bodies = pc.binary_join(
        pa.LargeListArray.from_arrays(shapes.row_paths, paths), "), ("
    )
    opening, closing = (
        pc.if_else(shapes.kind == POLYGON, *brackets)
        for brackets in ((" ((", " ("), ("))", ")"))
    )
    texts = pc.binary_join_element_wise(
        pa.array(KIND_NAMES).take(shapes.kind), opening, bodies, closing, ""
    )
    fallback = shapes.nested_or_empty
    fallback_paths = iter(paths.filter(fallback[shapes.path_row]).to_pylist())
    rendered = [
        wkt.render(read_layout(value), fallback_paths)
        for value in values.filter(fallback).to_pylist()
    ]
    return pc.replace_with_mask(texts, fallback, pa.array(rendered, pa.string()))
