"""Property checks for jobs whose exact output is unspecified. Each function is named after its job."""

import math
from collections import Counter, defaultdict
from itertools import pairwise
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow.parquet as pq
from pytest import approx

from tests.support import expected, plain
from tests.support.compare import assert_same_rows


def _read_ids(filename):
    return pq.ParquetFile(unquote(urlparse(filename).path)).read()["id"].to_pylist()


def clustered_extract_index(rows, tables, jts):
    boxes = {row.id: row.box for row in tables.map_building}
    assert sorted(
        key for filename, *_ in rows for key in _read_ids(filename)
    ) == sorted(boxes)
    for filename, feature_count, xmin, ymin, xmax, ymax in rows:
        file_boxes = [boxes[key] for key in _read_ids(filename)]
        assert len(file_boxes) == feature_count
        assert all(
            xmin <= b[0] and ymin <= b[1] and b[2] <= xmax and b[3] <= ymax
            for b in file_boxes
            if b
        )

    def encode_z_order(box):
        x, y = (
            f"{math.floor(((box[axis] + box[axis + 2]) / 2 + 180) * 2**14):024b}"
            for axis in (0, 1)
        )
        return "".join(y_bit + x_bit for y_bit, x_bit in zip(y, x))

    z_values = [
        encode_z_order(boxes[key])
        for filename, *_ in sorted(rows)
        for key in _read_ids(filename)
        if boxes[key]
    ]
    assert z_values == sorted(z_values)


def preview_places(rows, tables, jts):
    assert len(set(rows)) == len(rows) == min(6, len(tables.map_place))
    assert set(rows) <= {
        (place.id, place.name, place.category, place.confidence)
        for place in tables.map_place
    }


def scan_source_files(rows, tables, jts):
    expected_rows = [
        (row.id, row.subtype, f"theme=base/type={row.type}") for row in tables.map_base
    ]
    assert_same_rows(
        [(key, subtype, partition_dir) for key, subtype, _, partition_dir in rows],
        expected_rows,
    )
    for filename in {row[2] for row in rows}:
        ids_in_file = _read_ids(filename)
        assert sorted(ids_in_file) == sorted(
            row[0] for row in rows if row[2] == filename
        )


def export_ewkt(rows, tables, jts):
    shapes = {row.id: plain.read(row.geometry) for row in tables.map_base}
    assert sorted(row[0] for row in rows) == sorted(shapes)
    for key, geom_type, vertex_count, ewkt in rows:
        shape = shapes[key]
        expected_values = (
            (shape[0], len(plain.points(shape)), (4326, shape))
            if shape
            else (None, None, None)
        )
        assert (
            geom_type,
            vertex_count,
            ewkt and plain.parse_wkt(ewkt),
        ) == expected_values


def reproject_user_shapes(rows, tables, jts):
    parsed = [(row.upload_id, *plain.parse_wkt(row.wkt)) for row in tables.user_shape]
    projected = [
        (key, shape)
        for key, srid, shape in parsed
        if srid == 3857 and plain.points(shape)
    ]
    shapes = {
        key: plain.map_coordinates(shape, plain.to_degrees) for key, shape in projected
    }
    assert sorted(row[0] for row in rows) == sorted(shapes)
    for key, vertex_count, *box, wkb in rows:
        actual_shape = plain.read(wkb)
        expected_shape = shapes[key]
        assert plain.map_coordinates(
            actual_shape, lambda x, y: None
        ) == plain.map_coordinates(expected_shape, lambda x, y: None)
        assert np.array(plain.points(actual_shape)) == approx(
            np.array(plain.points(expected_shape)), abs=1e-11
        )
        assert (vertex_count, tuple(box), wkb) == (
            len(plain.points(actual_shape)),
            plain.extent(wkb),
            plain.write(actual_shape),
        )


def union_building_parts(rows, tables, jts):
    parts_by_building = defaultdict(list)
    for part in tables.map_building_part:
        if part.building_id is not None and plain.extent(part.geometry):
            parts_by_building[part.building_id].append(plain.read(part.geometry))
    assert sorted(row[0] for row in rows) == sorted(parts_by_building)
    for key, part_count, wkb, *box in rows:
        expected_members = {
            plain.write(member)
            for part in parts_by_building[key]
            for member in plain.members(part)
        }
        assert set(map(plain.write, plain.members(plain.read(wkb)))) == expected_members
        assert (part_count, tuple(box)) == (
            len(parts_by_building[key]),
            plain.extent(wkb),
        )


def spatial_sql_territories(rows, tables, jts):
    expected_territories = expected.territories(tables)
    assert sorted(row[0] for row in rows) == sorted(expected_territories)
    for key, zone_count, wkb, *box, address_count in rows:
        zones, expected_address_count = expected_territories[key]
        expected_members = {
            plain.write(member)
            for zone in zones
            for member in plain.members(plain.read(zone.geometry))
        }
        assert set(map(plain.write, plain.members(plain.read(wkb)))) == expected_members
        assert (zone_count, tuple(box), address_count) == (
            len(zones),
            plain.extent(wkb),
            expected_address_count,
        )


def split_segments_at_connectors(rows, tables, jts):
    subsegments = {(row[0], row[1]): row[2:] for row in rows}
    assert len(subsegments) == len(rows)
    for segment in tables.map_segment:
        if not (points := plain.points(plain.read(segment.geometry))):
            continue
        cumulative_m = np.cumsum([0, *map(plain.distance, points, points[1:])])
        fractions = (
            cumulative_m / cumulative_m[-1]
            if cumulative_m[-1]
            else np.linspace(0, 1, len(points))
        )
        connectors = [
            (c["at"], c["connector_id"]) for c in segment.connectors or () if c
        ]
        connector_by_fraction = dict(
            sorted(
                (c for c in connectors if None not in c and 0 <= c[0] <= 1),
                reverse=True,
            )
        )
        for index, bounds in enumerate(
            pairwise(sorted({0, 1, *connector_by_fraction})), 1
        ):
            *attributes, length_m, end_x, end_y, wkb = subsegments.pop(
                (segment.id, index)
            )
            start, end = (
                tuple(np.interp(bound, fractions, axis) for axis in zip(*points))
                for bound in bounds
            )
            geom_type, (line,) = plain.read(wkb)
            assert (geom_type, *attributes) == (
                "LINESTRING",
                segment.subtype,
                vars(segment)["class"],
                *map(connector_by_fraction.get, bounds),
            )
            assert length_m == approx(cumulative_m[-1] * (bounds[1] - bounds[0]))
            assert [*line[0], *line[-1], end_x, end_y] == approx(
                [*start, *end, *end], abs=1e-9
            )
            margins = np.minimum(fractions - bounds[0], bounds[1] - fractions)
            required, allowed = (
                [p for p, margin in zip(points, margins) if margin > threshold]
                for threshold in (1e-9, -1e-9)
            )
            assert [
                point for point in line[1:-1] if point in required
            ] == required and set(line[1:-1]) <= set(allowed)
    assert not subsegments


def validity_audit(rows, tables, jts):
    assert_same_rows([row[:3] for row in rows], expected.validity_statuses(tables, jts))
    assert all((reason is None) == (status == "valid") for *_, status, reason in rows)


def approx_height_quantiles(rows, tables, jts):
    heights_by_class = defaultdict(list)
    for building in tables.map_building:
        if building.height is not None:
            heights_by_class[vars(building)["class"]].append(building.height)
    assert_same_rows(
        [row[:2] for row in rows],
        [(name, len(heights)) for name, heights in heights_by_class.items()],
    )
    for name, count, *quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = np.flatnonzero(np.sort(heights_by_class[name]) == value) + 1
            assert np.abs(ranks - probability * count).min() <= 0.005 * count + 1


def approx_address_coverage(rows, tables, jts):
    assert_same_rows(
        [row[:2] for row in rows],
        Counter(row.country for row in tables.map_address).items(),
    )
    for country, _, postcode_count, street_count in rows:
        distinct_pairs = {
            (a.postcode, a.street)
            for a in tables.map_address
            if a.country == country and a.postcode is not None
        }
        assert postcode_count == approx(
            len({postcode for postcode, _ in distinct_pairs}), rel=0.05
        )
        assert street_count == approx(
            sum(street is not None for _, street in distinct_pairs), rel=0.05
        )


def frequent_place_names(rows, tables, jts):
    counts = Counter(place.name for place in tables.map_place if place.name is not None)
    estimates = dict(rows)
    tolerance = 0.001 * counts.total()
    assert len(estimates) == len(rows)
    assert all(
        name in estimates for name, count in counts.items() if count >= 2 * tolerance
    )
    assert all(
        counts[name] >= tolerance and abs(estimate - counts[name]) <= tolerance
        for name, estimate in rows
    )


def map_sample_by_cell(rows, tables, jts):
    boxes = {row.id: row.box for row in tables.map_building if row.box}
    cells = {
        key: (math.floor((b[0] + b[2]) * 8), math.floor((b[1] + b[3]) * 8))
        for key, b in boxes.items()
    }
    sizes = Counter(cells.values())
    assert len({row[0] for row in rows}) == len(rows)
    assert Counter(row[1:3] for row in rows) == {
        cell: min(size, 20) for cell, size in sizes.items()
    }
    assert all(
        cells[key] == (x, y) and weight == sizes[x, y] / min(sizes[x, y], 20)
        for key, x, y, weight in rows
    )


def _split_train_holdout(rows, is_labelled, min_samples):
    """Return training labels and holdout (label, prediction) pairs (``None`` below ``min_samples`` labelled rows)."""
    assert all(
        (role != "unlabelled") == is_labelled(label) for _, label, role, _ in rows
    )
    train = [label for _, label, role, _ in rows if role == "train"]
    test = [
        (label, prediction) for _, label, role, prediction in rows if role == "test"
    ]
    assert all((prediction is None) == (not train) for *_, prediction in rows)
    if len(train) + len(test) < min_samples:
        return train, None
    assert 0.15 <= len(test) / (len(train) + len(test)) <= 0.25
    return train, test


def building_height_model(rows, tables, jts):
    assert_same_rows(
        [row[:2] for row in rows], [(row.id, row.height) for row in tables.map_building]
    )
    train, test = _split_train_holdout(rows, lambda height: (height or 0) > 0, 1000)
    assert all(0 < prediction < math.inf for *_, prediction in rows if train)
    if test:
        heights, predictions = np.array(test).T
        assert np.median(np.abs(heights - predictions)) <= 0.6 * np.median(
            np.abs(heights - np.median(train))
        )


def place_category_model(rows, tables, jts):
    assert_same_rows(
        [row[:2] for row in rows], [(row.id, row.category) for row in tables.map_place]
    )
    train, test = _split_train_holdout(rows, lambda category: category is not None, 700)
    assert {prediction for *_, prediction in rows} <= set(train or [None])
    if test:
        ((majority_class, _),) = Counter(train).most_common(1)
        assert (
            np.mean(
                [
                    (label == prediction) - (label == majority_class)
                    for label, prediction in test
                ]
            )
            >= 0.3
        )


def address_service_hubs(rows, tables, jts):
    positions = {
        row.id: plain.position(row.geometry)
        for row in tables.map_address
        if plain.position(row.geometry)
    }
    assert_compact_territories(rows, positions, min(12, len(set(positions.values()))))


def assert_compact_territories(rows, positions, hub_count):
    def to_unit_vectors(degrees):
        lon, lat = np.radians(degrees).reshape(-1, 2).T
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
        )

    hubs = sorted({row[1:] for row in rows})
    assert sorted(row[0] for row in rows) == sorted(positions)
    assert [hub[0] for hub in hubs] == list(range(1, hub_count + 1))
    points = to_unit_vectors([positions[row[0]] for row in rows])
    assignments = np.array([row[1] - 1 for row in rows], dtype=int)
    costs = ((points[:, None] - to_unit_vectors([hub[1:] for hub in hubs])) ** 2).sum(
        axis=2
    )
    assigned_costs = costs[np.arange(len(assignments)), assignments]
    assert (assigned_costs[:, None] <= costs + 1e-9).all()
    centroids = np.array(
        [points[assignments == hub].sum(axis=0) for hub in range(hub_count)]
    ).reshape(-1, 3)
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    assert (
        assigned_costs.sum() - ((points - centroids[assignments]) ** 2).sum()
        <= 0.01 * assigned_costs.sum() + 1e-9
    )
