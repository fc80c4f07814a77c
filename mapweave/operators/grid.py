"""Finds row pairs with overlapping bounding boxes using an equi-join on the cells of a multi-level grid.

Two rows are joined at the grid level of the larger one, the *host*; the smaller one is the *visitor* (Koudas
and Sevcik, "Size Separation Spatial Join", 1997). Cells are therefore never much larger than their hosts, so a
dense city does not degrade into a cross join, and a row spans only a few cells per level. A *join level*
(``_lane``) is a grid level with one side as host. Each is broadcast or shuffled based on its measured size.

Pairs are deduplicated without a ``distinct``: a pair is kept only in the cell where, along each axis,
at least one of the two boxes starts.

A side that needs size statistics is read and subdivided once into a parts table. Sizes and hot cells are then
computed from that table's narrow columns.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from mapweave.box import BOUNDS, BOX_TYPE, Box
from mapweave.functions.boxes import prefilter_by_bbox
from mapweave.layers import quoted
from mapweave.operators.balance import pair_join, row_bytes
from mapweave.operators.pieces import (
    COARSEST_LEVEL,
    FINEST_LEVEL,
    box_parts,
    shape_parts,
)
from mapweave.settings import get_broadcast_limit
from mapweave.storage import materialize

# Per-row join overhead (cell, box, mask, hash table), excluding the geometry and the caller's columns.
_ENTRY_OVERHEAD_BYTES = 80

_MATCH = """
    _left_mask & _right_mask = 0
    AND _left_xmin <= _right_xmax AND _right_xmin <= _left_xmax
    AND _left_ymin <= _right_ymax AND _right_ymin <= _left_ymax
"""

_IS_VISITOR = "_cell_x IS NULL AND _level <= _serves"


class ShapeIndex:
    """The right side of a spatial join, subdivided and measured once for reuse across joins."""

    def __init__(self, shapes: DataFrame):
        self.shapes = shapes
        self._side = _Side.of_shapes(
            "right", shapes, _attribute_columns(shapes)
        ).measured()

    def pairs(self, left: DataFrame) -> DataFrame:
        """Return candidate pairs between ``left`` and the indexed shapes. See :func:`shape_pairs`."""
        return _find_candidate_pairs(left, self._side, _Side.of_shapes)


def shape_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return unique candidate pairs: a superset of the row pairs whose geometries intersect.

    The result has the left columns, the right columns except ``geometry`` and ``bbox``, and ``left_shape`` and
    ``right_shape``. These two have the same intersection as the original geometries, but one may be clipped.
    """
    return ShapeIndex(right).pairs(left)


def box_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return row pairs whose ``bbox`` columns overlap or touch. The right ``bbox`` is dropped.

    No subdivision is needed, so the inputs are rescanned instead of materialized and must be deterministic.
    """
    right_side = _Side.of_boxes("right", right, _attribute_columns(right)).measured()
    return _find_candidate_pairs(left, right_side, _Side.of_boxes).drop(
        "left_shape", "right_shape"
    )


def self_shape_pairs(features: DataFrame, key: str) -> DataFrame:
    """Self-join variant of :func:`shape_pairs`. Return each pair of distinct rows once, in arbitrary order.

    Columns other than ``geometry`` and ``bbox`` appear twice, prefixed with ``left_`` and ``right_``.
    """
    shared_side = _Side.of_shapes(
        "both", features, _attribute_columns(features)
    ).measured()
    left = shared_side.renamed("left")
    right = shared_side.renamed("right")
    join_levels = [
        join_level
        for join_level in _plan_join_levels(left, right)
        if join_level.host == "right"
    ]
    # Rows on the same level match in both directions, so deduplicate those pairs by key order.
    dedup_condition = f"_left_mask < {_level_bit('_at')} OR {quoted('left_' + key)} < {quoted('right_' + key)}"
    return _join(
        left, right, join_levels, f"{_MATCH} AND ({dedup_condition})", same_parts=True
    )


class _JoinLevel(NamedTuple):
    """A grid level and the host side, whose rows at that level are joined to the other side's finer rows."""

    host: str
    level: int

    @property
    def coarsest_visitor(self) -> int:
        """The coarsest visitor level. Rows on the same level are joined only when the right side is the host."""
        return self.level - (self.host == "left")

    @property
    def number(self) -> int:
        """A unique integer ID for this join level."""
        return self.level + self.coarsest_visitor


class _LevelBytes(NamedTuple):
    """Estimated bytes for one level of a side: as host, as same-level visitor, and as visitor of a coarser level."""

    host: float
    peer: float
    visitor: float


_UNBOUNDED = dict.fromkeys(
    range(FINEST_LEVEL, COARSEST_LEVEL + 1), _LevelBytes(math.inf, math.inf, math.inf)
)


@dataclass(frozen=True)
class _Side:
    """One join input as a parts table. Its size on every level is treated as unbounded until measured."""

    name: str
    carried: list[str]
    parts: DataFrame
    is_cut: bool
    loads: dict[int, _LevelBytes] = field(default_factory=_UNBOUNDED.copy)
    extent: Box | None = None

    @classmethod
    def of_shapes(
        cls, name: str, df: DataFrame, passthrough_cols: list[str]
    ) -> "_Side":
        if "bbox" not in df.columns:
            df = df.withColumn("bbox", lit(None).cast(BOX_TYPE))
        return cls(
            name, passthrough_cols, shape_parts(df, passthrough_cols), is_cut=True
        )

    @classmethod
    def of_boxes(cls, name: str, df: DataFrame, passthrough_cols: list[str]) -> "_Side":
        return cls(
            name, passthrough_cols, box_parts(df, passthrough_cols), is_cut=False
        )

    def measured(self) -> "_Side":
        """Return a copy with per-level size statistics and the overall extent, computed in a single scan."""
        size_expr = f"{_ENTRY_OVERHEAD_BYTES} + {row_bytes(self.parts, [*self.carried, '_shape'])}"
        sized_parts = self.parts.selectExpr("*", f"{size_expr} AS _bytes")
        sized_parts = materialize(sized_parts, "parts") if self.is_cut else sized_parts
        agg_exprs = [
            f"sum(_bytes * IF(_cell_x IS NULL, {_cells_spanned('_level')}, 1)) AS host",
            f"sum(_bytes * IF(_cell_x IS NULL, {_cells_spanned('_level')}, 0)) AS peer",
            f"sum(_bytes * IF(_cell_x IS NULL, {_cells_spanned('_level + 1')}, 0)) AS visitor",
            *(f"{bound[1:]}(_{bound}) AS {bound}" for bound in BOUNDS),
        ]
        stats = sized_parts.groupBy("_level").agg(*map(expr, agg_exprs)).collect()
        bytes_by_level = {
            row["_level"]: _LevelBytes(row.host, row.peer, row.visitor) for row in stats
        }
        bound_aggs = zip(BOUNDS, (min, min, max, max))
        extent = (
            Box(
                **{bound: agg(row[bound] for row in stats) for bound, agg in bound_aggs}
            )
            if stats
            else None
        )
        return replace(
            self, parts=sized_parts.drop("_bytes"), loads=bytes_by_level, extent=extent
        )

    def renamed(self, name: str) -> "_Side":
        """Return a copy named ``name``, with that name prefixed to its passthrough columns."""
        renames = {column: f"{name}_{column}" for column in self.carried}
        return replace(
            self,
            name=name,
            carried=list(renames.values()),
            parts=self.parts.withColumnsRenamed(renames),
        )

    def bytes_in(self, join_level: _JoinLevel) -> float:
        """Return an upper bound on the bytes this side contributes to a join level."""
        if join_level.host == self.name:
            return self.loads[join_level.level].host
        visitor_sizes = {
            level: size
            for level, size in self.loads.items()
            if level <= join_level.coarsest_visitor
        }
        return sum(
            size.peer if level == join_level.level else size.visitor
            for level, size in visitor_sizes.items()
        )


def _attribute_columns(features: DataFrame) -> list[str]:
    return [name for name in features.columns if name not in ("geometry", "bbox")]


def _cells_spanned(level: str) -> str:
    """Return SQL for the number of cells at ``level`` that a part's bounding box touches."""
    width = f"(shiftleft(1L, 2 * ({level} - {FINEST_LEVEL})) * {4.0**FINEST_LEVEL}D)"
    return " * ".join(
        f"(floor(_{axis}max / {width}) - floor(_{axis}min / {width}) + 1)"
        for axis in "xy"
    )


def _find_candidate_pairs(
    left_df: DataFrame, right: _Side, build_side: Callable[..., _Side]
) -> DataFrame:
    if duplicate_cols := sorted(set(left_df.columns) & set(right.carried)):
        raise ValueError(f"rename the columns that both sides have: {duplicate_cols}")
    left = build_side(
        "left",
        prefilter_by_bbox(left_df, right.extent) if right.extent else left_df,
        left_df.columns,
    )
    # A small right side can be replicated to every level, which avoids scanning the left side for statistics.
    if (
        sum(map(right.bytes_in, _plan_join_levels(left, right)))
        > get_broadcast_limit(left_df.sparkSession) / 2
    ):
        left = left.measured()
    return _join(left, right, _plan_join_levels(left, right), _MATCH)


def _plan_join_levels(left: _Side, right: _Side) -> list[_JoinLevel]:
    """Return the join levels that have both hosts and visitors."""
    candidates = [
        _JoinLevel(side.name, level)
        for side in (right, left)
        for level in sorted(side.loads)
    ]
    return [
        join_level
        for join_level in candidates
        if left.bytes_in(join_level) and right.bytes_in(join_level)
    ]


def _select_broadcast_levels(
    side: _Side, join_levels: list[_JoinLevel], budget_bytes: float
) -> list[_JoinLevel]:
    """Select as many join levels as fit in one broadcast of ``side``, smallest first."""
    selected = []
    for join_level in sorted(join_levels, key=side.bytes_in):
        budget_bytes -= side.bytes_in(join_level)
        if budget_bytes >= 0:
            selected.append(join_level)
    return selected


def _join(
    left: _Side,
    right: _Side,
    levels: list[_JoinLevel],
    condition: str,
    same_parts: bool = False,
) -> DataFrame:
    """Union up to three joins: a broadcast join for each side and a shuffle join for the remaining levels."""
    limit = get_broadcast_limit(left.parts.sparkSession)
    small, large = sorted(
        (right, left), key=lambda side: sum(map(side.bytes_in, levels))
    )
    small_broadcast = _select_broadcast_levels(small, levels, limit)
    large_broadcast = _select_broadcast_levels(
        large, [lvl for lvl in levels if lvl not in small_broadcast], limit
    )
    shuffled = [lvl for lvl in levels if lvl not in small_broadcast + large_broadcast]
    small_df = _build_join_entries(small, large, levels)
    large_df = _build_join_entries(large, small, levels).drop("_at")

    def at_levels(selected: list[_JoinLevel], entries: DataFrame) -> DataFrame:
        return entries.where(col("_lane").isin([lvl.number for lvl in selected])).drop(
            "_lane"
        )

    joins = []
    if small_broadcast or not levels:
        joins.append(
            at_levels(small_broadcast, large_df).join(
                broadcast(at_levels(small_broadcast, small_df)), "_cell"
            )
        )
    if large_broadcast:
        joins.append(
            at_levels(large_broadcast, small_df).join(
                broadcast(at_levels(large_broadcast, large_df)), "_cell"
            )
        )
    if shuffled:
        cells = _explode_self_join_cells(large, shuffled) if same_parts else None
        # The hint stops Spark from broadcasting based on a file-size estimate that ignores per-cell replication.
        joins.append(
            pair_join(
                at_levels(shuffled, large_df).hint("merge"),
                at_levels(shuffled, small_df),
                "_cell",
                cells,
            )
        )
    columns = *map(quoted, left.carried + right.carried), "left_shape", "right_shape"
    return reduce(DataFrame.unionByName, joins).where(condition).select(*columns)


def _level_bit(level: str | int) -> str:
    """Return SQL for a level's bit in the bitmask. The two lowest bits are reserved for the axes."""
    return f"shiftleft(4, {level} - {FINEST_LEVEL})"


def _served_levels_mask() -> str:
    """Return SQL for the bitmask of visitor levels that a part can match as host in a join level."""
    return f"""CASE
        WHEN _leaf THEN {_level_bit("IF(_cell_x IS NULL, _serves + 1, _level)")} - 4
        WHEN _cell_x IS NOT NULL THEN {_level_bit("_level - 1")}
        ELSE IF(_serves = _level, {_level_bit("_level")}, 0)
    END"""


def _is_host(other: _Side) -> str:
    """Return a SQL predicate for whether a part can match any visitors from ``other`` in a join level."""
    visitor_mask = " + ".join(
        ["0", *(_level_bit(level) for level, size in other.loads.items() if size.peer)]
    )
    return f"_level = _at AND {_served_levels_mask()} & ({visitor_mask}) != 0"


def _explode_cells(
    side: _Side, join_levels: list[_JoinLevel], predicate: str
) -> DataFrame:
    """Explode each part into one row per ``_cell`` it touches in each join level that satisfies ``predicate``."""
    level_structs = [
        f"struct({join_level.number} AS _lane, {join_level.host == side.name} AS _hosts, {join_level.level} AS _at,"
        f" {4.0**-join_level.level}D AS _scale, {join_level.coarsest_visitor} AS _serves)"
        for join_level in join_levels or [_JoinLevel("right", 0)]
    ]
    cells = side.parts.selectExpr(
        "*", f"inline(array({', '.join(level_structs)}))"
    ).where(predicate)
    for axis in "xy":
        first, last = (
            f"coalesce(_cell_{axis}, floor(_{axis}{end} * _scale))"
            for end in ("min", "max")
        )
        cells = cells.selectExpr(
            "*", f"posexplode(sequence({first}, {last})) AS (_step_{axis}, _{axis})"
        )
    return cells.selectExpr("*", "xxhash64(_lane, _x, _y) AS _cell")


def _explode_self_join_cells(side: _Side, join_levels: list[_JoinLevel]) -> DataFrame:
    """Return a self-join's cells in one scan, flagged ``in_left`` for ``side`` and ``in_right`` for the other side."""
    is_host = _is_host(side)
    return _explode_cells(side, join_levels, f"{is_host} OR {_IS_VISITOR}").selectExpr(
        "_cell",
        f"IF(_hosts, {is_host}, {_IS_VISITOR}) AS in_left",
        f"IF(_hosts, {_IS_VISITOR}, {is_host}) AS in_right",
    )


def _build_join_entries(
    side: _Side, other: _Side, join_levels: list[_JoinLevel]
) -> DataFrame:
    """Build one row per part, join level and cell. Two rows in a cell match if their bitmasks are disjoint.

    A visitor sets the bit for its level, and a host sets the bits for the levels it does not match: a subdivided
    part matches one level, and its pieces match the finer ones. Each row also sets the bit for any axis on
    which it starts in an earlier cell. Pieces set both axis bits, so they match only in a visitor's first cell.
    """
    entries = _explode_cells(
        side, join_levels, f"IF(_hosts, {_is_host(other)}, {_IS_VISITOR})"
    )
    axis_bits = "IF(_cell_x IS NULL, least(_step_x, 1) + 2 * least(_step_y, 1), 3)"
    return entries.selectExpr(
        "_lane",
        "_at",
        "_cell",
        f"IF(_hosts, ~({_served_levels_mask()} | 3), {_level_bit('_level')}) | {axis_bits} AS _{side.name}_mask",
        *(f"_{bound} AS _{side.name}_{bound}" for bound in BOUNDS),
        f"_shape AS {side.name}_shape",
        *map(quoted, side.carried),
    )
