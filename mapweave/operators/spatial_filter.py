"""Filters a feature table to an area without duplicating rows, clipping geometries or adding columns."""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import chain, islice
from operator import xor

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mapweave.box import Box
from mapweave.functions import geometry
from mapweave.functions.boxes import prefilter_by_bbox, overlaps
from mapweave.layers import LON_LAT_CRS, crs_of, require_geometry, with_crs
from mapweave.operators.balance import adaptive_join
from mapweave.operators.grid import ShapeIndex
from mapweave.operators.occupancy import OccupiedCells
from mapweave.operators.resident import (
    DETAIL_WEIGHT,
    BroadcastShapes,
    fits_resident_limit,
)
from mapweave.operators.spatial_join import select_join_columns, spatial_join
from mapweave.operators.summaries import extent_of, with_bbox
from mapweave.settings import RESIDENT_BYTES
from mapweave.storage import materialize, new_scratch_path

# A filter that matches no rows. Use it when a derived box is missing, since ``None`` would match every row.
NOWHERE = ()

# Hex digits of each shape's SHA-256 used in a fingerprint; few enough to fit a signed 64-bit integer.
_HASH_DIGITS = 15


class Area(ABC):
    """A validated, prepared spatial filter that can be reused across tables."""

    @staticmethod
    def of(spark: SparkSession, area: "AreaLike") -> "Area":
        """Build an area from any input that :func:`spatial_filter` accepts."""
        match area:
            case Area():
                return area
            case None:
                return _UnboundedArea()
            case Box():
                return _BoxArea(area)
            case Mapping():
                return _BoxArea(Box.from_bounds(area))
            case str():
                return _area_from_table(_resolve_table(spark, area))
            case DataFrame():
                return _area_from_table(area)
            case list() | tuple() | set() | Iterator():
                return _area_from_values(spark, map(_coerce_to_wkb, area))
        return _area_from_values(spark, [_coerce_to_wkb(area)])

    @abstractmethod
    def select(self, features: DataFrame) -> DataFrame:
        """Return the rows of ``features`` that match this area."""

    @abstractmethod
    def fingerprint(self) -> str:
        """Return a stable identifier for the box or set of shapes, independent of the input format."""


type AreaLike = Area | Box | Mapping[str, float] | bytes | Iterable[
    bytes
] | DataFrame | str | None


def spatial_filter(features: DataFrame, area: AreaLike) -> DataFrame:
    """Filter ``features`` to the rows that match ``area``.

    * ``None`` keeps every row.
    * A :class:`Box`, or a mapping with its four bounds, keeps the rows whose stored ``bbox`` overlaps it,
      edges included. Geometry is not read, and the predicate is pushed down to the Parquet reader.
    * WKB values (see :func:`mapweave.shape`), a DataFrame with a ``geometry`` column, or the name of such a
      table or view keep the rows that exactly intersect any of the geometries. An empty input keeps no rows.

    A filter table is read when the filter is applied; later changes to it have no effect. A table or value
    that declares a different CRS from ``features`` is rejected; see :func:`mapweave.to_lon_lat`.
    """
    return Area.of(features.sparkSession, area).select(features)


class _UnboundedArea(Area):
    """A no-op filter that keeps every row."""

    def select(self, features: DataFrame) -> DataFrame:
        return features

    def fingerprint(self) -> str:
        return "everywhere"


class _BoxArea(Area):
    """Filters by bounding box overlap, deriving boxes from the geometry if there is no ``bbox`` column."""

    def __init__(self, box: Box):
        self.box = box

    def select(self, features: DataFrame) -> DataFrame:
        if "bbox" in features.columns:
            return features.where(overlaps(features, self.box))
        require_geometry(features)
        features_with_box = features.withColumn("_box", geometry.extent("geometry"))
        return features_with_box.where(
            overlaps(features_with_box, self.box, "_box")
        ).drop("_box")

    def fingerprint(self) -> str:
        return repr(self.box)


class _ExactArea(Area):
    """Prefilters the scan by the extent of the shapes before running exact intersection tests."""

    def __init__(self, extent: Box | None, declared_crs: set[str]):
        self.extent = extent
        self.stated_crs = declared_crs

    def select(self, features: DataFrame) -> DataFrame:
        require_geometry(features, stated=self.stated_crs)
        if self.extent is None:
            return features.where(lit(False))
        return self.intersecting(prefilter_by_bbox(features, self.extent))

    @abstractmethod
    def intersecting(self, features: DataFrame) -> DataFrame:
        """Return the rows that intersect any of the shapes."""


class _BroadcastArea(_ExactArea):
    """Broadcasts shapes already known to fit the size limit, which avoids shuffling the features."""

    def __init__(
        self, spark: SparkSession, values: list[bytes], declared_crs: set[str]
    ):
        self.values = sorted(set(values))
        self.shapes = BroadcastShapes(spark, _to_arrow_table(self.values))
        super().__init__(self.shapes.extent(), declared_crs)

    def intersecting(self, features: DataFrame) -> DataFrame:
        return features.where(self.shapes.meets("geometry"))

    def fingerprint(self) -> str:
        hashes = (
            int(hashlib.sha256(value).hexdigest()[:_HASH_DIGITS], 16)
            for value in self.values
        )
        return f"{len(self.values)} {reduce(xor, hashes, 0)}"


class _GridJoinArea(_ExactArea):
    """Handles shapes of any size: a grid join finds the matching geometries, then a semi-join selects their rows.

    Features in cells without a shape are dropped during the scan. Joining on a geometry hash instead of an id
    needs no key column, tests duplicate geometries once, and preserves duplicate rows.
    """

    def __init__(self, shapes: DataFrame, declared_crs: set[str]):
        self.shapes = materialize(with_bbox(shapes.distinct()), "filter-shapes")
        super().__init__(extent_of(self.shapes, stored=True), declared_crs)
        self.cells = OccupiedCells(self.shapes)
        # CRS compatibility is validated before the join, so both sides are tagged with the same CRS.
        self.index = ShapeIndex(with_crs(self.shapes))

    def intersecting(self, features: DataFrame) -> DataFrame:
        candidates = self.cells.narrow(features).withColumn(
            "_digest", geometry.digest("geometry")
        )
        matched = spatial_join(
            with_crs(select_join_columns(candidates, "_digest").distinct()), self.index
        )
        return adaptive_join(
            candidates, matched.select("_digest").distinct(), "_digest", "left_semi"
        ).drop("_digest")

    def fingerprint(self) -> str:
        hash_sql = f"bigint(conv(left(sha2(geometry, 256), {_HASH_DIGITS}), 16, 10))"
        return self.shapes.selectExpr(
            f"concat_ws(' ', count(*), coalesce(bit_xor({hash_sql}), 0))"
        ).first()[0]


def _coerce_to_wkb(value: object) -> bytes:
    """Return WKB bytes from raw bytes or an object with a ``wkb`` attribute."""
    wkb = getattr(value, "wkb", value)
    if not isinstance(wkb, bytes | bytearray):
        raise TypeError(
            "a spatial filter is a box, WKB geometry values, a DataFrame or one table name;"
            f" got {type(value).__name__}"
        )
    return bytes(wkb)


def _resolve_table(spark: SparkSession, name: str) -> DataFrame:
    try:
        return spark.table(name)
    except AnalysisException as error:
        raise ValueError(
            f"a text filter must name a table or view; {name!r} does not"
        ) from error


def _to_arrow_table(values: list[bytes]) -> pa.Table:
    return pa.table({"geometry": pa.array(values, pa.binary())})


def _area_from_table(df: DataFrame) -> Area:
    require_geometry(df)
    shapes = df.select("geometry").dropna()
    declared_crs = {crs_of(df) or LON_LAT_CRS}
    if fits_resident_limit(shapes):
        return _BroadcastArea(
            df.sparkSession, shapes.toArrow()["geometry"].to_pylist(), declared_crs
        )
    return _GridJoinArea(shapes, declared_crs)


def _area_from_values(spark: SparkSession, values: Iterable[bytes]) -> Area:
    """Build an area from WKB values, spilling them to shared storage in bounded batches if too large to broadcast."""
    declared_crs = set()
    broadcast_limit = RESIDENT_BYTES.get(spark) // DETAIL_WEIGHT
    batches = _batch_by_size(values, max(broadcast_limit, 1 << 20), declared_crs)
    first_batches = list(islice(batches, 2))
    if sum(len(value) for batch in first_batches for value in batch) <= broadcast_limit:
        return _BroadcastArea(spark, list(chain(*first_batches)), declared_crs)
    scratch_path = new_scratch_path(spark, "filter-values")
    for batch in chain(first_batches, batches):
        spark.createDataFrame(_to_arrow_table(batch)).write.mode("append").parquet(
            scratch_path
        )
    return _GridJoinArea(spark.read.parquet(scratch_path), declared_crs)


def _batch_by_size(
    values: Iterable[bytes], limit: int, declared_crs: set[str]
) -> Iterator[list[bytes]]:
    """Lists of just over ``limit`` bytes. The coordinate systems that values state are added to ``stated_crs``."""
    batch, batch_bytes = [], 0
    for value in values:
        if srid := geometry.embedded_srid(value):
            declared_crs.add(f"EPSG:{srid}")
        batch.append(value)
        if (batch_bytes := batch_bytes + len(value)) > limit:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
