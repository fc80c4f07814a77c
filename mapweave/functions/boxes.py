"""Functions on ``struct<xmin, xmax, ymin, ymax>`` bounding box columns. All run in the JVM, without Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    conv,
    cos,
    expr,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    struct,
    when,
)

from mapweave.box import BOUNDS, Box
from mapweave.functions.batch import as_column
from mapweave.functions.sphere import EARTH_RADIUS_M


def make_box(
    xmin: Column | str, ymin: Column | str, xmax: Column | str, ymax: Column | str
) -> Column:
    """Build a bounding box struct whose field order matches the release schema."""
    fields = {"xmin": xmin, "xmax": xmax, "ymin": ymin, "ymax": ymax}
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def bounds(box: str = "bbox") -> list[str]:
    """Return the four field paths of a bounding box column, for use in ``select``."""
    return [f"{box}.{name}" for name in BOUNDS]


def is_complete(box: str = "bbox") -> Column:
    """Check whether all four bounds are non-null."""
    return expr(" AND ".join(f"{field} IS NOT NULL" for field in bounds(box)))


def overlaps(df: DataFrame, area: Box, box: str = "bbox") -> Column:
    """Check whether a bounding box column of ``df`` overlaps ``area``, boundaries included.

    The literals are cast to the field type, never the reverse, so the predicate is pushed down to Parquet.
    """
    field_type = df.schema[box].dataType["xmin"].dataType.simpleString()
    xmin, ymin, xmax, ymax = (
        f"CAST(double('{float(getattr(area, b))!r}') AS {field_type})" for b in BOUNDS
    )
    return expr(
        f"{box}.xmax >= {xmin} AND {box}.xmin <= {xmax} AND {box}.ymax >= {ymin} AND {box}.ymin <= {ymax}"
    )


def prefilter_by_bbox(features: DataFrame, area: Box) -> DataFrame:
    """Use Parquet predicate pushdown to skip rows whose stored bounding box is complete and outside ``area``."""
    return (
        features.where(overlaps(features, area) | ~is_complete())
        if "bbox" in features.columns
        else features
    )


def centre(box: str = "bbox") -> tuple[Column, Column]:
    """Return the longitude and latitude of a bounding box's centre."""
    return expr(f"({box}.xmin + {box}.xmax) / 2"), expr(
        f"({box}.ymin + {box}.ymax) / 2"
    )


def grid_cell(cells_per_degree: int, box: str = "bbox") -> list[Column]:
    """Return ``cell_x`` and ``cell_y`` columns for the grid cell containing a bounding box's centre."""
    axes = zip(("cell_x", "cell_y"), centre(box))
    return [
        floor(degrees * cells_per_degree).cast("int").alias(name)
        for name, degrees in axes
    ]


def extent_agg(box: str = "bbox") -> Column:
    """Aggregate a group's bounding boxes into their overall extent. The bounds are null if there are no boxes."""
    xmin, ymin, xmax, ymax = bounds(box)
    return make_box(F.min(xmin), F.min(ymin), F.max(xmax), F.max(ymax))


def expand_box(metres: Column | float, box: str = "bbox") -> Column:
    """Expand a bounding box to contain every point within ``metres`` of it.

    The result spans all longitudes if it would reach a pole or cross the antimeridian.
    """
    xmin, ymin, xmax, ymax = map(col, bounds(box))
    angle = lit(metres) / EARTH_RADIUS_M
    lat_delta = F.degrees(angle)
    max_abs_lat = greatest(F.abs(ymin), F.abs(ymax))
    lon_delta = F.degrees(asin(sin(angle) / cos(radians(max_abs_lat))))
    west, east = xmin - lon_delta, xmax + lon_delta
    wraps = (max_abs_lat + lat_delta >= 90) | (west < -180) | (east > 180)
    expanded = make_box(
        when(wraps, -180.0).otherwise(west),
        greatest(ymin - lat_delta, lit(-90.0)),
        when(wraps, 180.0).otherwise(east),
        least(ymax + lat_delta, lit(90.0)),
    )
    return when(is_complete(box), expanded)


def z_order(lon: Column, lat: Column) -> Column:
    """Compute a Z-order (Morton) sort key that clusters nearby positions by interleaving their cell index bits."""

    def spread_bits(degrees: Column) -> Column:
        cell = floor((greatest(least(degrees, lit(180.0)), lit(-180.0)) + 180) * 2**14)
        # Parsing the binary digits as base 4 inserts a zero between adjacent bits.
        return conv(F.bin(cell), 4, 10).cast("long")

    return spread_bits(lon) + 2 * spread_bits(lat)
