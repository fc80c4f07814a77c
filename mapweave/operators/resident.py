"""Shuffle-free intersection tests against a set of shapes small enough to broadcast.

Used by operators that return one result per feature: spatial filtering and area lookup. Callers
check :func:`fits_resident_limit` first and fall back to the grid join for larger inputs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from mapweave.box import BOUNDS, Box
from mapweave.functions.batch import WorkerResource
from mapweave.kernels.arrays import iter_overlapping_pairs, boxes_overlap
from mapweave.kernels.planar import intersects
from mapweave.kernels.shapes import Shapes
from mapweave.kernels.wkb import decode
from mapweave.operators.balance import row_bytes
from mapweave.settings import RESIDENT_BYTES

# Size multiplier for complex geometries: every batch scans all their edges, whereas a join would subdivide them.
DETAIL_WEIGHT = 8

_NO_MATCH = np.iinfo(np.int32).max


def fits_resident_limit(shapes: DataFrame) -> bool:
    """Return whether the table's weighted size, across all columns, is within the ``RESIDENT_BYTES`` limit."""
    penalty_sql = (
        f"IF(length(geometry) > 1024, {DETAIL_WEIGHT - 1}L * length(geometry), 0)"
    )
    weighted_bytes = shapes.selectExpr(
        f"sum({row_bytes(shapes, shapes.columns)} + {penalty_sql})"
    ).first()[0]
    return (weighted_bytes or 0) <= RESIDENT_BYTES.get(shapes.sparkSession)


class BroadcastShapes:
    """A broadcast Arrow table with a ``geometry`` column, decoded once per Python worker."""

    def __init__(self, spark: SparkSession, table: pa.Table):
        self.table = table
        self.shared = WorkerResource(
            spark, table, lambda rows: (rows, _decode_geometry_column(rows))
        )

    def extent(self) -> Box | None:
        """Return the bounding box of all shapes, or ``None`` if they have no vertices."""
        bounds = _compute_extent(_decode_geometry_column(self.table)).tolist()
        return Box(**dict(zip(BOUNDS, bounds))) if bounds[0] <= bounds[2] else None

    def meets(self, geometry_col: str) -> Column:
        """Return a boolean column that is true where the geometry intersects any broadcast shape."""
        shared = self.shared

        def intersects_any(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            _, shapes = shared.get()
            ranks = np.zeros((1, len(shapes)), dtype=np.int32)
            for batch in batches:
                yield pa.array(
                    _min_intersecting_ranks(decode(batch), shapes, ranks)[0] == 0
                )

        return arrow_udf(intersects_any, "boolean")(geometry_col)

    def first_values(self, geometry_col: str, fields: StructType) -> Column:
        """Return a struct with the first non-null value of each of ``fields`` among the intersecting rows."""
        shared, field_names = self.shared, fields.names

        def lookup_first_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table, shapes = shared.get()
            columns = [table[name].combine_chunks() for name in field_names]
            row_indices = np.arange(len(shapes), dtype=np.int32)
            ranks = np.stack(
                [
                    np.where(column.is_valid(), row_indices, _NO_MATCH)
                    for column in columns
                ]
            )
            for batch in batches:
                matches = _min_intersecting_ranks(decode(batch), shapes, ranks)
                values = [
                    column.take(pa.array(idx, mask=idx == _NO_MATCH))
                    for column, idx in zip(columns, matches)
                ]
                yield pa.StructArray.from_arrays(values, field_names)

        return arrow_udf(lookup_first_values, fields.toNullable())(geometry_col)


def _decode_geometry_column(table: pa.Table) -> Shapes:
    return decode(table["geometry"].combine_chunks())


def _compute_extent(shapes: Shapes) -> np.ndarray:
    lower_bounds = [axis.min(initial=np.inf) for axis in (shapes.x, shapes.y)]
    return np.array(
        lower_bounds + [axis.max(initial=-np.inf) for axis in (shapes.x, shapes.y)]
    )


def _min_intersecting_ranks(
    features: Shapes, shapes: Shapes, ranks: np.ndarray
) -> np.ndarray:
    """For each ranking in ``ranks``, return the minimum rank among the shapes that each feature intersects."""
    min_ranks = np.full((len(ranks), len(features)), _NO_MATCH, dtype=np.int32)
    rows = np.flatnonzero(~np.isnan(features.extent[0]))
    candidates = np.flatnonzero(boxes_overlap(shapes.extent, _compute_extent(features)))
    for i, j in iter_overlapping_pairs(
        0 * rows, features.extent[:, rows], 0 * candidates, shapes.extent[:, candidates]
    ):
        # When many shapes overlap, test a small sample of pairs first; its matches prune most of the rest.
        in_sample = (
            np.arange(len(i)) % (1 + len(i) // (4 * len(ranks) * len(rows))) == 0
        )
        for feature_idx, shape_idx in (
            (rows[i[mask]], candidates[j[mask]]) for mask in (in_sample, ~in_sample)
        ):
            can_improve = (ranks[:, shape_idx] < min_ranks[:, feature_idx]).any(axis=0)
            feature_idx = feature_idx[can_improve]
            shape_idx = shape_idx[can_improve]
            is_match = intersects(features, feature_idx, shapes, shape_idx)
            for min_rank, rank in zip(min_ranks, ranks):
                np.minimum.at(
                    min_rank, feature_idx[is_match], rank[shape_idx[is_match]]
                )
    return min_ranks
