"""Small synthetic versions of all input tables, designed to exercise edge cases.

Coordinates lie on a coarse grid, so geometries often share edges and vertices, roads follow boundaries, and
distances tie. The data includes duplicate rows, dangling foreign keys, deliberately invalid geometry and random nulls.
"""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from mapweave import Layer
from tests.support import build, plain

_STEP, _SIZE = 1 / 2048, 24
_WEST, _SOUTH = -73.9921875, 40.75390625
_EDGE_CASE_POSITIONS = [
    (180.0, 10.0),
    (-180.0, 10.0),
    (-179.9998, 10.0),
    (0.0, 0.0),
    (30.0, 89.9999),
    (-150.0, 89.9999),
]
_NAMES = [
    "Café Nord",
    "café  NORD ",
    "Larkmoor Center",
    "Metro Blue",
    "Metro\nBlue",
    "Банк",
    "",
    " ",
]
_NON_NULLABLE_COLUMNS = {
    "id",
    "theme",
    "type",
    "version",
    "upload_id",
    "fix_id",
    "received_at",
}


def _at(x, y):
    return _WEST + x * _STEP, _SOUTH + y * _STEP


def _ring(x0, y0, x1, y1):
    return [_at(x0, y0), _at(x1, y0), _at(x1, y1), _at(x0, y1), _at(x0, y0)]


def _text(path):
    return "(" + ", ".join(f"{x!r} {y!r}" for x, y in path) + ")"


def _to_web_mercator(polygon):
    """Return the polygon as Web Mercator EWKT, offset from the grid so rounding cannot affect intersection tests."""

    def project(lon, lat):
        lon = math.radians(lon + _STEP / math.pi)
        lat = math.radians(lat + _STEP / math.e)
        return 6378137 * lon, 6378137 * math.asinh(math.tan(lat))

    return f"SRID=3857;POLYGON ({', '.join(map(_text, plain.map_coordinates(polygon, project)[1]))})"


class DatasetGenerator:
    def __init__(self, seed):
        self.draw = random.Random(seed)

    def write(self, output_dir, schemas_from):
        places = [self.place(n) for n in range(120)]
        updated_places = [
            place | {"confidence": 0.5, "version": 2} for place in places[60:70]
        ]
        addresses = [self.address(n) for n in range(60)]
        fixes = [self.fix(n) for n in range(150)]
        tables = {
            "map_division_area": self.areas(),
            "map_division": [self.division(n) for n in range(30)],
            "map_building": [self.building(n) for n in range(130)],
            "map_building_part": [self.part(n) for n in range(40)],
            "map_base": [self.base(n) for n in range(40)],
            "map_place": places,
            "map_place_next": places[10:60]
            + updated_places
            + [self.place(n) for n in range(70, 130)],
            "map_address": addresses + addresses[:9],
            "map_segment": [self.segment(n) for n in range(70)],
            "map_connector": [
                self.connector(x, y)
                for x in range(0, 20, 4)
                for y in range(0, _SIZE + 1, 4)
            ],
            "user_shape": [self.upload(n) for n in range(70)],
            "user_fix": fixes + fixes[:20],
        }
        tables["map_place"] += [
            place | {"id": f"copy-{n}"} for n, place in enumerate(places[:3] * 6)
        ]
        tables["user_shape"] += [
            self.upload(70 + n) | {"wkt": _to_web_mercator(self.polygon(9))}
            for n in range(4)
        ]
        for name, rows in tables.items():
            schema = pq.read_schema(schemas_from / f"{name}.parquet")
            pq.write_table(
                pa.Table.from_pylist(list(map(_inject_nulls, rows)), schema),
                output_dir / f"{name}.parquet",
            )

    def any(self, *choices):
        return self.draw.choice(choices)

    def corner(self, spacing=1):
        return [self.draw.randrange(0, _SIZE + 1, spacing) for _ in "xy"]

    def point(self):
        return "POINT", [
            [self.any(*[_at(*self.corner(2))] * 5, self.any(*_EDGE_CASE_POSITIONS))]
        ]

    def polygon(self, max_size):
        x, y = self.corner()
        ring = _ring(
            x, y, x + self.draw.randint(1, max_size), y + self.draw.randint(1, max_size)
        )
        with_hole = [_ring(x, y, x + 3, y + 3), _ring(x + 1, y + 1, x + 2, y + 2)]
        self_intersecting = [[ring[i] for i in (0, 2, 1, 3, 0)]]
        return "POLYGON", self.any(
            *[[ring], [ring[::-1]]] * 4,
            with_hole,
            self_intersecting,
            [_ring(1, 1, 2, 2)],
        )

    def time(self):
        return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(
            minutes=self.any(0, 59, 60, 1439, 1440, 6000, 9000)
        )

    def feature(self, type, key, shape, **columns):
        wkb = self.any(
            *[plain.write(shape)] * 20,
            plain.write(shape, ">", "Z", 4326),
            self.any(*build.UNUSABLE_GEOMETRIES),
        )
        bbox = plain.extent(wkb)
        sources = [
            {"dataset": self.any("a", "b"), "update_time": self.time()}
            for _ in range(self.any(0, 1, 3))
        ]
        return {
            "id": f"{type}-{key}",
            "geometry": wkb,
            "bbox": bbox and dict(zip(("xmin", "ymin", "xmax", "ymax"), bbox)),
            "version": self.any(1, 2, 3),
            "sources": sources,
            "names": {
                "primary": self.any(*_NAMES),
                "common": self.any([], [("fr", None), ("en", "")], [("fr", "x")]),
            },
            "theme": Layer.of(type).theme,
            "type": type,
        } | columns

    def areas(self):
        boundaries = [
            ("county", "US-PA", [_ring(x, y, x + 8, y + 8)])
            for x in (0, 8)
            for y in (0, 8, 16)
        ]
        boundaries += [
            ("county", "US-DC", [_ring(12, 12, 20, 20)]),
            ("country", None, [_ring(0, 0, 20, 24)]),
        ]
        boundaries += [("region", "US-PA", [_ring(0, 0, 20, 24), _ring(4, 4, 16, 16)])]
        boundaries += [
            ("region", "US-DC", [_ring(4, 4, 16, 16)]),
            ("region", "US-XX", [_ring(90, 90, 91, 91)]),
        ]
        for level in ("locality", "neighborhood"):
            boundaries += [
                (level, "US-PA", [_ring(x, x, x + 6, x + 6)]) for x in (0, 4)
            ]
        return [
            self.feature(
                "division_area",
                n,
                ("POLYGON", rings),
                subtype=subtype,
                region=region,
                country="US",
            )
            | {
                "class": self.any(*["land"] * 9, "maritime"),
                "division_id": f"division-{3 * n}",
            }
            for n, (subtype, region, rings) in enumerate(boundaries)
        ]

    def division(self, n):
        return self.feature("division", n, self.point()) | {
            "subtype": self.any("county", "neighborhood"),
            "parent_division_id": self.any(
                None, *(f"division-{parent}" for parent in (n // 2, n - 1, n ^ 1, 99))
            ),
            "population": self.any(0, -1, 700),
        }

    def building(self, n):
        return self.feature("building", n, self.polygon(2)) | {
            "subtype": "residential",
            "class": self.any("house", "House", "shed"),
            "height": self.any(2.5, 3.5, 20.0, 20.5, 0.0, -1.0, 999.0),
            "num_floors": self.any(1, 7),
        }

    def part(self, n):
        building_id = self.any("building-0", "building-999", f"building-{n}")
        return self.feature(
            "building_part",
            n,
            self.polygon(12),
            building_id=building_id,
            height=self.any(3.0, 9.0),
        )

    def base(self, n):
        line = "LINESTRING", [[_at(*self.corner()) for _ in range(3)]]
        collection = "GEOMETRYCOLLECTION", [
            self.point(),
            ("POLYGON", []),
            ("MULTIPOLYGON", [self.polygon(6)] * 2),
        ]
        shape = self.any(self.polygon(9), self.polygon(9), line, collection)
        return self.feature(
            self.any("water", "land_use", "land_cover"),
            n,
            shape,
            subtype=self.any("forest", "grass"),
        )

    def place(self, n):
        address_line = self.any("1 Rue É", " 2  rue é", "1")
        address = {
            "freeform": address_line,
            "postcode": "A1",
            "region": "US-PA",
            "country": "us",
        }
        return self.feature("place", n, self.point()) | {
            "categories": {
                "primary": self.any(
                    "hospital", "airport", "theatre", "mountain", "cafe", "Cafe"
                )
            },
            "confidence": self.any(0.9, 0.91),
            "addresses": self.any([address], [address], []),
            "operating_status": self.any("open", "permanently_closed"),
        }

    def address(self, n):
        fields = {
            "street": self.any("Rue É", "RUE\tÉ ", "Rue E"),
            "number": self.any("1", "01", "2", " "),
        }
        return self.feature(
            "address",
            n,
            self.point(),
            country="US",
            postcode="a1",
            unit=self.any("", "b"),
            **fields,
        )

    def connector(self, x, y):
        return self.feature("connector", f"{x}-{y}", ("POINT", [[_at(x, y)]]))

    def segment(self, n):
        x, y = self.corner(4)
        dx, dy = self.any((4, 0), (0, 4), (4, 4))
        vertices = [(x + k * dx, y + k * dy) for k in range(3)]
        connectors = [
            {"connector_id": f"connector-{a}-{b}", "at": k / 2}
            for k, (a, b) in enumerate(vertices)
        ]
        return self.feature(
            "segment",
            n,
            ("LINESTRING", [[_at(*vertex) for vertex in vertices[:1] + vertices]]),
        ) | {
            "subtype": self.any("road", "road", "road", "rail"),
            "class": self.any("primary", "service"),
            "connectors": self.draw.sample(connectors, self.any(0, 1, 2, 3)),
        }

    def upload(self, n):
        point = f"point {_text(self.point()[1][0])}"
        polygon = f"POLYGON ({', '.join(map(_text, self.polygon(9)[1]))})"
        wkt = self.any(
            *[point, polygon] * 6, polygon[:-4], " ", "POINT EMPTY", "POINT (181 0)"
        )
        return {
            "upload_id": n,
            "site_id": n % 20,
            "layer": self.any("store", "delivery_zone"),
            "label": f"upload {n}",
            "division_id": self.any("division-0", "DIVISION-0", f"division-{n}"),
            "demand": n,
            "edited_at": self.time(),
            "deleted": self.any(True, False, False, False),
            "wkt": self.any("", "", "", "SRID=4326;", "srid = 4326 ; ", "SRID=3857;")
            + wkt,
        }

    def fix(self, n):
        lon, lat = self.any(*self.point()[1][0] * 12, (math.nan, 0.0), (0.0, 91.0))
        timestamps = {"observed_at": self.time(), "received_at": self.time()}
        return {
            "fix_id": n,
            "device_id": self.any(0, 0, 0, 1, n),
            "lon": lon,
            "lat": lat,
        } | timestamps


def _inject_nulls(row):
    """Randomly set nullable fields to null, seeding on the whole row so that duplicate rows stay identical."""
    rng = random.Random(repr(row))

    def maybe_nullify(value):
        if rng.random() < 0.03:
            return None
        if isinstance(value, dict):
            return {name: maybe_nullify(field) for name, field in value.items()}
        if isinstance(value, list) and not any(
            isinstance(item, tuple) for item in value
        ):
            return [maybe_nullify(item) for item in value]
        return value

    return {
        name: value if name in _NON_NULLABLE_COLUMNS else maybe_nullify(value)
        for name, value in row.items()
    }
