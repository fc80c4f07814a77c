"""Expose geometry functions under their conventional ``st_*`` SQL names."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from mapweave.functions import geometry, wkt
from mapweave.functions.batch import batch_function


@batch_function("string")
def _as_ewkt(*columns: pa.Array) -> pa.Array:
    """Format a geometry and optional SRID as EWKT. The default is 4326, as SQL cannot read a column's CRS metadata."""
    values, *srid_args = columns
    srid = srid_args[0].cast(pa.string()) if srid_args else "4326"
    return pc.binary_join_element_wise("SRID=", srid, ";", wkt.render(values), "")


@batch_function("binary")
def _union_agg(values: pa.Array) -> bytes:
    distinct = pc.unique(values).sort()
    return geometry.union.function(
        pa.ListArray.from_arrays([0, len(distinct)], distinct)
    )[0].as_py()


@batch_function("binary")
def _envelope_agg(values: pa.Array) -> bytes:
    unioned = pa.array([_union_agg.function(values)], pa.binary())
    return geometry.box_polygon.function(geometry.extent.function(unioned))[0].as_py()


SQL_FUNCTIONS = {
    "st_area": geometry.area_m2,
    "st_asewkt": _as_ewkt,
    "st_astext": geometry.to_wkt,
    "st_aswkb": geometry.to_wkb,
    "st_dumppoints": geometry.vertices,
    "st_envelope_agg": _envelope_agg,
    "st_extent": geometry.extent,
    "st_geometrytype": geometry.kind,
    "st_geomfromtext": geometry.from_wkt,
    "st_geomfromwkb": geometry.to_wkb,
    "st_intersects": geometry.intersects,
    "st_isvaliddetail": geometry.validity,
    "st_length": geometry.length_m,
    "st_makeenvelope": geometry.box_polygon,
    "st_makeline": geometry.make_line,
    "st_npoints": geometry.vertex_count,
    "st_point": geometry.make_point,
    "st_union": geometry.union,
    "st_union_agg": _union_agg,
}


def register_functions(spark: SparkSession) -> None:
    """Register :data:`SQL_FUNCTIONS` in this session. Geometry is plain WKB, so it needs no decoding.

    ``st_union_agg`` and ``st_envelope_agg`` do not support partial aggregation and cannot be mixed with built-in
    aggregates. For large groups, use ``st_union(collect_set(geometry))`` and ``min(st_extent(geometry).xmin)``,
    which are partially aggregated before the shuffle. To join two views, use
    :func:`mapweave.register_intersections`: a join on ``st_intersects`` alone would test the full Cartesian product.
    """
    for name, function in SQL_FUNCTIONS.items():
        function.register(spark, name)
