"""Builders for small test feature tables. All rows, including corrupt ones, are synthetic."""

import math
import random
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mapweave.box import BOX_TYPE
from tests.support import plain

SQUARE_WITH_HOLE = "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))"

# Null, empty and deliberately truncated geometries, which must never match anything.
UNUSABLE_GEOMETRIES = [
    None,
    b"",
    plain.wkb("POLYGON EMPTY"),
    plain.wkb("POINT EMPTY"),
    plain.wkb(SQUARE_WITH_HOLE)[:-3],
]


def table(spark, rows, schema):
    """Create a DataFrame as a local relation, which needs no Python worker to read, unlike a parallelised list."""
    spark_schema = StructType.fromDDL(schema)
    struct_array = pa.array(
        [tuple(row) for row in rows], pa.struct(to_arrow_schema(spark_schema))
    )
    return spark.createDataFrame(pa.Table.from_struct_array(struct_array), spark_schema)


def stored_box(geometry):
    bbox = plain.extent(geometry)
    return bbox and (bbox[0], bbox[2], bbox[1], bbox[3])


def geometry_table(geometries):
    """Build rows with a zero-based ``id`` and a ``geometry`` from WKT or WKB values."""
    return [
        SimpleNamespace(id=i, geometry=plain.wkb(g) if isinstance(g, str) else g)
        for i, g in enumerate(geometries)
    ]


def features(spark, geometries, key="id"):
    rows = [
        (row.id, row.geometry, stored_box(row.geometry))
        for row in geometry_table(geometries)
    ]
    return table(spark, rows, f"{key} long, geometry binary, bbox {BOX_TYPE}")


def positions(spark, coordinates, key="id"):
    return table(
        spark,
        enumerate(coordinates),
        f"{key} long, position struct<lon: double, lat: double>",
    )


def rectangle(xmin, ymin, xmax, ymax):
    return plain.write(
        (
            "POLYGON",
            [[(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax), (xmin, ymin)]],
        )
    )


def ring(rng, x, y, radius, num_vertices):
    angles = [2 * math.pi * i / num_vertices for i in range(num_vertices)]
    radii = [radius * rng.uniform(0.7, 1) for _ in angles]
    points = [
        (x + r * math.cos(angle), y + r * math.sin(angle))
        for angle, r in zip(angles, radii)
    ]
    return points + points[:1]


def mixed_shapes(seed, count):
    """Generate WKB geometries of mixed types and sizes around (0, 0).

    Some have many vertices, and some lie exactly on grid cell boundaries.
    """
    rng = random.Random(seed)

    def make_shape():
        x, y = (
            rng.choice([rng.gauss(0, 0.02), rng.gauss(0, 1), rng.randint(-4, 4) / 4])
            for _ in "xy"
        )
        radius = 10 ** rng.uniform(-3, 0.5)
        num_vertices = rng.choice([3, 5, 9, 300])
        side_length = rng.choice([1 / 16, 1 / 4, 1])
        return rng.choice(
            [
                ("POINT", [[(x, y)]]),
                ("LINESTRING", [ring(rng, x, y, radius, num_vertices)[:-1]]),
                ("POLYGON", [ring(rng, x, y, radius, num_vertices)]),
                (
                    "POLYGON",
                    [
                        ring(rng, x, y, radius, num_vertices),
                        ring(rng, x, y, radius / 2, num_vertices),
                    ],
                ),
                plain.read(rectangle(x, y, x + side_length, y + side_length)),
            ]
        )

    shapes = [
        (
            make_shape()
            if rng.random() < 0.8
            else ("GEOMETRYCOLLECTION", [make_shape(), make_shape()])
        )
        for _ in range(count)
    ]
    return [
        plain.write(shape, rng.choice("<<<>"), rng.choice(["", "", "Z"]))
        for shape in shapes
    ]


def clustered_positions(seed, count, spread_m):
    """Generate (lon, lat) positions in clusters with a spread of about ``spread_m`` metres.

    The clusters are in a city, across the antimeridian, at the North Pole, and at a single repeated point.
    """
    rng = random.Random(seed)
    spread_deg = spread_m / 111_000

    def sample_position():
        return rng.choice(
            [
                (rng.gauss(-74, spread_deg), rng.gauss(40.7, spread_deg)),
                (rng.gauss(0, spread_deg) % 360 - 180, rng.gauss(-17, spread_deg)),
                (rng.uniform(-180, 180), 90 - abs(rng.gauss(0, spread_deg))),
                (-74.0, 40.7),
            ]
        )

    return [sample_position() for _ in range(count)]
