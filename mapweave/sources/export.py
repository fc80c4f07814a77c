"""Collect small final results to the driver for use with single-machine tools."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from mapweave.layers import LON_LAT_CRS, crs_of, with_crs
from mapweave.operators.balance import row_bytes


def collect_features(
    features: DataFrame,
    *,
    column: str = "geometry",
    crs: int | str | None = None,
    max_bytes: int = 256 << 20,
) -> pa.Table:
    """Collect features into an Arrow table with the geometry column tagged as GeoArrow WKB, e.g. for plotting.

    ``crs`` defaults to the column's CRS metadata, then to longitude/latitude. A table without the column is
    returned untagged. The size is checked before collecting, and ``ValueError`` is raised if it exceeds ``max_bytes``.
    """
    if features.selectExpr(
        f"sum({row_bytes(features, features.columns)}) > {max_bytes}"
    ).first()[0]:
        raise ValueError(
            f"the result exceeds {max_bytes} bytes; keep it as a table or write it as an extract"
        )
    table = features.toArrow()
    if column not in features.columns:
        return table
    resolved_crs = (
        crs_of(with_crs(features, crs, column) if crs else features, column)
        or LON_LAT_CRS
    )
    metadata = {
        "ARROW:extension:name": "geoarrow.wkb",
        "ARROW:extension:metadata": json.dumps({"crs": resolved_crs}),
    }
    column_index = features.columns.index(column)
    return table.set_column(
        column_index, table.field(column_index).with_metadata(metadata), table[column]
    )


def geometry_values(shapes: DataFrame) -> Iterator[bytes]:
    """Iterate over non-null geometries as WKB, fetching one partition at a time to limit driver memory use."""
    return (
        bytes(wkb)
        for (wkb,) in shapes.select("geometry")
        .dropna()
        .hint("rebalance")
        .toLocalIterator()
    )
