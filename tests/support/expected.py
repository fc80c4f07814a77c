"""Brute-force reference implementations of jobs with no SQL equivalent. Each function is named after its job."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from statistics import fmean
from types import SimpleNamespace

import numpy as np

from mapweave.plans.filters import STUDY_SHAPES
from mapweave.plans.inputs import RELEASE_TABLES
from tests.support import graphs, plain

NO_BOX = (None,) * 4


def _group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def _drop_nulls(values):
    return [value for value in values if value is not None]


def _mean(values):
    return fmean(values) if (values := _drop_nulls(values)) else None


def _where(rows, **filters):
    return [
        row
        for row in rows
        if all(getattr(row, name) == value for name, value in filters.items())
    ]


def _land_areas(tables, subtype):
    return _where(tables.map_division_area, subtype=subtype, **{"class": "land"})


def _extent(rows):
    boxes = _drop_nulls(plain.extent(row.geometry) for row in rows)
    return (
        tuple(agg(bounds) for agg, bounds in zip((min, min, max, max), zip(*boxes)))
        or None
    )


def _filter_by_box(rows, box):
    candidates = [row for row in rows if row.box and box]
    return [
        r
        for r in candidates
        if r.box[0] <= box[2]
        and r.box[2] >= box[0]
        and r.box[1] <= box[3]
        and r.box[3] >= box[1]
    ]


def _positions(rows):
    return {
        row.id: plain.position(row.geometry)
        for row in rows
        if plain.position(row.geometry)
    }


def _position_array(positions):
    return np.array(list(positions.values())).reshape(-1, 2)


def _with_point_geometry(row, lon, lat):
    return SimpleNamespace(
        **vars(row) | {"geometry": plain.write(("POINT", [[(lon, lat)]]))}
    )


def _distance_or_none(a, b):
    a, b = plain.position(a), plain.position(b)
    return plain.distance(a, b) if a and b else None


def _normalize_text(text):
    return (
        re.sub(
            r"[ \t\n\v\f\r]+", " ", unicodedata.normalize("NFC", text or "").lower()
        ).strip(" ")
        or None
    )


def _upload_status(upload):
    srid, shape = plain.parse_wkt(upload.wkt)
    checks = {
        "missing": not (upload.wkt or "").strip(),
        "unreadable": shape is None,
        "wrong_srid": srid not in (None, 4326),
        "empty": not plain.points(shape),
        "out_of_range": any(
            abs(x) > 180 or abs(y) > 90 for x, y in plain.points(shape)
        ),
    }
    return next((status for status, failed in checks.items() if failed), "accepted")


def _valid_uploads(tables, **filters):
    accepted = [
        row
        for row in _where(tables.user_shape, **filters)
        if _upload_status(row) == "accepted"
    ]
    return [
        SimpleNamespace(**vars(row), geometry=plain.wkb(row.wkt)) for row in accepted
    ]


def _valid_fixes(rows):
    complete_fixes = [
        fix for fix in rows if None not in (fix.observed_at, fix.lon, fix.lat)
    ]
    valid_by_id = {
        fix.fix_id: fix
        for fix in complete_fixes
        if abs(fix.lon) <= 180 and abs(fix.lat) <= 90
    }
    return [_with_point_geometry(fix, fix.lon, fix.lat) for fix in valid_by_id.values()]


def _validity_status(value, jts):
    if plain.extent(value) is None:
        return (
            "missing"
            if value is None
            else "empty" if plain.read(value) else "unreadable"
        )
    return "valid" if jts.read(plain.write(plain.read(value))).isValid() else "invalid"


def _summarize_mirror(tables, boundaries):
    features = [
        row
        for name in RELEASE_TABLES
        for row in plain.filter_intersecting(getattr(tables, name), boundaries)
    ]
    return [
        (
            *layer,
            len(rows),
            len({row.id for row in rows}),
            sum(len(row.geometry) for row in rows),
        )
        for layer, rows in _group_by_key(
            ((row.theme, row.type), row) for row in features
        ).items()
    ]


def county_extract_reconcile(tables, jts):
    counties = _where(tables.map_division_area, subtype="county", country="US")
    areas_by_region = _group_by_key(
        (row.region, plain.area(row.geometry) or 0.0) for row in counties
    )
    return [
        (region, len(areas), len(areas), sum(areas), sum(areas), True)
        for region, areas in areas_by_region.items()
    ]


def extracts_per_region(tables, jts):
    regions = _land_areas(tables, "region")
    heights = _group_by_key(
        (region.id, building.height)
        for building, region in plain.join(tables.map_building, regions)
    )
    return [
        (
            r.id,
            r.region,
            len(heights[r.id]),
            max(_drop_nulls(heights[r.id]), default=None),
        )
        for r in regions
    ]


def mirror_country_with_restart(tables, jts):
    return _summarize_mirror(
        tables, _where(tables.map_division_area, subtype="country", country="US")
    )


def open_remote_release(tables, jts):
    return _summarize_mirror(
        tables, _where(tables.map_division_area, subtype="region", region="US-DC")
    )


def filter_by_given_shapes(tables, jts):
    shapes = [SimpleNamespace(geometry=plain.wkb(wkt)) for wkt in STUDY_SHAPES]
    return [
        (row.id, row.subtype, vars(row)["class"], row.geometry)
        for row in plain.filter_intersecting(tables.map_segment, shapes)
    ]


def neighborhood_filter_forms(tables, jts):
    counties = _where(tables.map_division_area, subtype="county", region="US-PA")
    neighborhoods = _where(tables.map_division, subtype="neighborhood")
    rows_by_form = dict.fromkeys(
        ["geometry", "table", "name"],
        plain.filter_intersecting(neighborhoods, counties),
    )
    rows_by_form["box"] = _filter_by_box(neighborhoods, _extent(counties))
    return [
        (form, row.id, row.name) for form, rows in rows_by_form.items() for row in rows
    ]


def buildings_touching_water(tables, jts):
    buildings = plain.filter_intersecting(
        tables.map_building, _where(tables.map_base, type="water")
    )
    return [(row.id, vars(row)["class"], row.height) for row in buildings]


def addresses_in_named_shapes(tables, jts):
    addresses = plain.filter_intersecting(
        tables.map_address, _valid_uploads(tables, layer="delivery_zone")
    )
    return [
        (row.id, row.number, row.street, row.unit, row.postcode) for row in addresses
    ]


def box_versus_exact_counts(tables, jts):
    regions = _where(tables.map_division_area, subtype="region")
    exact_counts = Counter(
        region.id for _, region in plain.join(tables.map_place, regions)
    )
    return [
        (
            r.id,
            r.region,
            len(_filter_by_box(tables.map_place, _extent([r]))),
            exact_counts[r.id],
        )
        for r in regions
    ]


def transit_catchment_trip(tables, jts):
    def buffer_box(box, metres):
        angle = metres / plain.EARTH_RADIUS_M
        dlon = math.degrees(
            math.asin(
                math.sin(angle) / math.cos(math.radians(max(abs(box[1]), abs(box[3]))))
            )
        )
        return (
            box[0] - dlon,
            box[1] - math.degrees(angle),
            box[2] + dlon,
            box[3] + math.degrees(angle),
        )

    district_box = _extent(
        _where(tables.map_division_area, subtype="region", region="US-DC")
    )
    airports = _where(
        tables.map_place, name="Quillhaven National Airport", category="airport"
    )
    by_role = {
        "airport": _filter_by_box(
            airports, district_box and buffer_box(district_box, 16093.4)
        )
    }
    by_role["venue"] = [
        row
        for row in _filter_by_box(tables.map_building, district_box)
        if "Larkmoor Center" in (row.name or "")
    ]
    stops_box = _extent(by_role["airport"] + by_role["venue"])
    rail = _filter_by_box(
        _where(tables.map_segment, subtype="rail"),
        stops_box and buffer_box(stops_box, 1609.34),
    )
    by_role["rail"] = [
        row for row in rail if "Metro" in (row.name or "") and "Blue" in row.name
    ]
    return [
        (role, row.id, row.name, row.geometry)
        for role, rows in by_role.items()
        for row in rows
    ]


def building_county_pairs(tables, jts):
    return [
        (b.id, county.id, county.region)
        for b, county in plain.join(tables.map_building, _land_areas(tables, "county"))
    ]


def segment_base_pairs(tables, jts):
    return [
        (segment.id, base.id, base.type, base.subtype)
        for segment, base in plain.join(tables.map_segment, tables.map_base)
    ]


def place_building_match(tables, jts):
    matches = _group_by_key(
        (place.id, (b.id, b.height))
        for place, b in plain.join(tables.map_place, tables.map_building)
    )
    return [
        (
            place.id,
            len(matches[place.id]),
            *min(matches[place.id], default=(None, None)),
        )
        for place in tables.map_place
    ]


def place_reverse_geocode(tables, jts):
    matches_by_level = [
        _group_by_key(
            (place.id, (area.id, area.region))
            for place, area in plain.join(tables.map_place, _land_areas(tables, level))
        )
        for level in ("country", "region", "county", "locality", "neighborhood")
    ]
    for place in tables.map_place:
        ids, regions = zip(
            *(
                min(matches[place.id], default=(None, None))
                for matches in matches_by_level
            )
        )
        address_region = ((place.addresses or [None])[0] or {}).get("region")
        yield place.id, *ids, (
            None
            if None in (address_region, regions[1])
            else address_region != regions[1]
        )


def spatial_sql_land_use(tables, jts):
    areas = _where(tables.map_base, type="land_use")
    building_counts = Counter(
        area.id for _, area in plain.join(tables.map_building, areas)
    )
    return [
        (area.id, area.subtype, plain.area(area.geometry), building_counts[area.id])
        for area in areas
    ]


def filter_by_reprojected_shapes(tables, jts):
    projected = [
        shape
        for srid, shape in (plain.parse_wkt(row.wkt) for row in tables.user_shape)
        if srid == 3857 and shape
    ]
    shapes = [
        SimpleNamespace(
            geometry=plain.write(plain.map_coordinates(shape, plain.to_degrees))
        )
        for shape in projected
    ]
    return [
        (row.id, vars(row)["class"], row.height, row.geometry)
        for row in plain.filter_intersecting(tables.map_building, shapes)
    ]


def territories(tables):
    """Map each billing county to its delivery zones and the number of distinct addresses in them."""
    zones_by_county = _group_by_key(
        (zone.division_id, zone)
        for zone in _valid_uploads(tables, layer="delivery_zone")
    )
    zones_by_county.pop(None, None)
    return {
        key: (
            zones,
            len(
                {row.id for row in plain.filter_intersecting(tables.map_address, zones)}
            ),
        )
        for key, zones in zones_by_county.items()
    }


def small_area_population(tables, jts):
    # Use a tolerance: the signed areas of a symmetric bow-tie polygon cancel, but plain.area leaves rounding error.
    buildings = [
        row
        for row in _where(tables.map_building, subtype="residential")
        if (plain.area(row.geometry) or 0) > 1e-6
    ]
    centres = [
        _with_point_geometry(
            row, (row.box[0] + row.box[2]) / 2, (row.box[1] + row.box[3]) / 2
        )
        for row in buildings
        if row.box
    ]
    weights = {
        row.id: plain.area(row.geometry) * max(row.num_floors or 1, 1)
        for row in buildings
    }
    county_matches = _group_by_key(
        (centre.id, (area.id, area.division_id))
        for centre, area in plain.join(centres, _land_areas(tables, "county"))
    )
    population, allocations = {
        row.id: row.population for row in tables.map_division
    }, {}
    for (_, division_id), building_ids in _group_by_key(
        (min(counties), key) for key, counties in county_matches.items()
    ).items():
        if population.get(division_id) is not None:
            total_weight = sum(map(weights.get, building_ids))
            allocations |= {
                key: population[division_id] * weights[key] / total_weight
                for key in building_ids
            }
    areas = _land_areas(tables, "locality") + _land_areas(tables, "neighborhood")
    allocations_by_area = _group_by_key(
        (area.id, allocations.get(centre.id))
        for centre, area in plain.join(centres, areas)
    )
    for area in areas:
        non_null = _drop_nulls(allocations_by_area[area.id])
        yield area.id, area.subtype, len(allocations_by_area[area.id]), (
            sum(non_null) if non_null else None
        )


def decode_vertices(tables, jts):
    return [
        (
            row.id,
            plain.read(row.geometry)[0],
            member_index,
            ring_index,
            vertex_index,
            *point,
        )
        for row in tables.map_base
        for member_index, (_, paths) in enumerate(
            plain.members(plain.read(row.geometry)), 1
        )
        for ring_index, path in enumerate(paths, 1)
        for vertex_index, point in enumerate(path, 1)
    ]


def derive_boxes(tables, jts):
    extents = [
        (row, plain.extent(row.geometry))
        for row in tables.map_base + tables.map_building + tables.map_segment
    ]
    return [
        (row.type, row.id, *(box or NO_BOX), box and box == row.box)
        for row, box in extents
    ]


def feature_areas(tables, jts):
    return [
        (row.type, row.id, plain.area(row.geometry))
        for row in tables.map_building + tables.map_base
    ]


def layer_extents(tables, jts):
    features = (
        tables.map_base
        + tables.map_building
        + tables.map_division_area
        + tables.map_place
        + tables.map_segment
    )
    return [
        (
            layer,
            len(rows),
            sum(plain.extent(row.geometry) is not None for row in rows),
            *(_extent(rows) or NO_BOX),
        )
        for layer, rows in _group_by_key((row.type, row) for row in features).items()
    ]


def validity_statuses(tables, jts):
    return [
        (r.type, r.id, _validity_status(r.geometry, jts))
        for r in tables.map_base + tables.map_building + tables.map_division_area
    ]


def county_acceptance_checks(tables, jts):
    counties_by_region = _group_by_key(
        ((row.country, row.region), row)
        for row in _where(tables.map_division_area, subtype="county")
    )
    for region_key, rows in counties_by_region.items():
        all_valid = all(_validity_status(row.geometry, jts) == "valid" for row in rows)
        yield *region_key, len(rows), all(
            "County" in (row.name or "") for row in rows
        ), all_valid


def building_part_rollup(tables, jts):
    parts_by_building = _group_by_key(
        (part.building_id, part) for part in tables.map_building_part
    )
    for building in tables.map_building:
        if parts := parts_by_building[building.id]:
            max_height = max(_drop_nulls(part.height for part in parts), default=None)
            disjoint_count = sum(
                not plain.intersects(part.geometry, building.geometry) for part in parts
            )
            yield building.id, len(parts), max_height, (
                max_height if building.height is None else building.height
            ), disjoint_count


def overlapping_footprints(tables, jts):
    for a, b in plain.candidates(tables.map_building, tables.map_building):
        if (
            a.id < b.id
            and _validity_status(a.geometry, jts)
            == _validity_status(b.geometry, jts)
            == "valid"
        ):
            geom_a = jts.read(a.geometry)
            geom_b = jts.read(b.geometry)
            intersection_area = jts.intersection(geom_a, geom_b).getArea()
            if (
                iou := intersection_area
                / (geom_a.getArea() + geom_b.getArea() - intersection_area)
            ) >= 0.5:
                yield a.id, b.id, iou


def attached_building_groups(tables, jts):
    candidate_pairs = plain.candidates(tables.map_building, tables.map_building)
    edges = [
        (a.id, b.id)
        for a, b in candidate_pairs
        if a.id < b.id and plain.intersects(a.geometry, b.geometry)
    ]
    return [
        (key, *component)
        for key, component in graphs.groups(
            [row.id for row in tables.map_building], edges
        ).items()
    ]


def airport_catchment_places(tables, jts):
    places, theatres = (
        _position_array(_positions(rows))
        for rows in (tables.map_place, _where(tables.map_place, category="theatre"))
    )
    for airport_id, airport in _positions(
        _where(tables.map_place, category="airport")
    ).items():
        theatre_distances = [
            metres for metres in plain.distance(airport, theatres) if metres <= 16093.4
        ]
        yield airport_id, int(
            (plain.distance(airport, places) <= 16093.4).sum()
        ) - 1, len(theatre_distances), min(theatre_distances, default=None)


def duplicate_place_pairs(tables, jts):
    for name, places in _group_by_key(
        (_normalize_text(place.name), place) for place in tables.map_place
    ).items():
        for (id_a, point_a), (id_b, point_b) in combinations(
            sorted(_positions(places).items()) if name else [], 2
        ):
            if plain.distance(point_a, point_b) <= 50:
                yield id_a, id_b, name, plain.distance(point_a, point_b)


def place_density_clusters(tables, jts):
    return graphs.density_clusters(_positions(tables.map_place), 100, 5)


def release_diff(tables, jts):
    old, new = (
        {row.id: vars(row) for row in rows}
        for rows in (tables.map_place, tables.map_place_next)
    )
    yield from (
        (key, "added" if key in new else "removed", None, None)
        for key in old.keys() ^ new.keys()
    )
    for key in old.keys() & new.keys():
        changed_fields = [
            name
            for name in ("category", "confidence", "geometry", "name")
            if old[key][name] != new[key][name]
        ]
        distance_moved = (
            _distance_or_none(old[key]["geometry"], new[key]["geometry"])
            if "geometry" in changed_fields
            else None
        )
        if changed_fields:
            yield key, "changed", ",".join(changed_fields), distance_moved


def geocode_place_addresses(tables, jts):
    normalized = [
        (
            [
                _normalize_text(text)
                for text in (a.country, a.postcode, a.number, a.street)
            ],
            a,
        )
        for a in tables.map_address
    ]
    lookup = _group_by_key(
        ((*parts[:2], " ".join(parts[2:])), (a.id, a.geometry))
        for parts, a in normalized
        if all(parts)
    )
    for place in tables.map_place:
        address = (place.addresses or [None])[0] or {}
        matches = set(
            lookup[
                tuple(
                    _normalize_text(address.get(field))
                    for field in ("country", "postcode", "freeform")
                )
            ]
        )
        address_id, address_geometry = min(matches, default=(None, None))
        yield place.id, len(matches), address_id, _distance_or_none(
            place.geometry, address_geometry
        )


def nearest_road_to_addresses(tables, jts):
    edges = [
        (road.id, edge)
        for road in _where(tables.map_segment, subtype="road")
        for edge in plain.edges(road.geometry)
    ]
    endpoints = np.array([edge for _, edge in edges]).reshape(-1, 2, 2)
    positions = _positions(tables.map_address)
    for address_id in {row.id for row in tables.map_address}:
        distances = np.empty(0)
        if address_id in positions:
            projected = (endpoints - positions[address_id]) * [
                111195 * math.cos(math.radians(positions[address_id][1])),
                111195,
            ]
            start = projected[:, 0]
            direction = projected[:, 1] - projected[:, 0]
            fraction = (
                -(start * direction).sum(axis=1)
                / np.maximum((direction**2).sum(axis=1), 1e-300)
            ).clip(0, 1)
            distances = np.hypot(*(start + fraction[:, None] * direction).T)
        min_distance = distances.min(initial=math.inf)
        nearest_ids = [
            edges[i][0] for i in np.flatnonzero(distances <= min_distance + 0.001)
        ]
        yield (
            (address_id, min(nearest_ids), min_distance)
            if min_distance <= 200
            else (address_id, None, None)
        )


def county_area_report(tables, jts):
    counties = _where(
        tables.map_division_area, subtype="county", country="US", region="US-PA"
    )
    return [
        (row.id, row.division_id, row.name, row.geometry, plain.area(row.geometry))
        for row in counties
    ]


def county_adjacency(tables, jts):
    for a, b in plain.candidates(
        _land_areas(tables, "county"), _land_areas(tables, "county")
    ):
        if (
            a.id < b.id
            and not (
                intersection := jts.intersection(
                    jts.read(a.geometry), jts.read(b.geometry)
                )
            ).isEmpty()
        ):
            yield a.id, b.id, intersection.getDimension() == 0, a.region is not None and a.region == b.region


def derive_county_boundaries(tables, jts):
    counties = _land_areas(tables, "county")
    counties_by_edge = _group_by_key(
        (frozenset(edge), county.id)
        for county in counties
        for edge in plain.edges(county.geometry)
    )
    shared_edges = [
        (tuple(sorted(set(ids))), edge)
        for edge, ids in counties_by_edge.items()
        if len(edge) == len(set(ids)) == 2
    ]
    for pair, edges in _group_by_key(shared_edges).items():
        yield *pair, len(edges), sum(
            plain.distance(*edge) for edge in edges
        ), "divisions", "division_boundary"


def county_building_stock(tables, jts):
    buildings = [
        row for row in tables.map_building if row.box and plain.extent(row.geometry)
    ]
    centres = [
        _with_point_geometry(
            row, (row.box[0] + row.box[2]) / 2, (row.box[1] + row.box[3]) / 2
        )
        for row in buildings
    ]
    county_matches = _group_by_key(
        (centre.id, county.id)
        for centre, county in plain.join(centres, _land_areas(tables, "county"))
    )
    buildings_by_county = _group_by_key(
        (min(county_matches[row.id], default=None), row) for row in buildings
    )
    population_by_division = {
        row.id: row.population
        for row in tables.map_division
        if (row.population or 0) > 0
    }
    for county in _land_areas(tables, "county"):
        rows = buildings_by_county[county.id]
        population = population_by_division.get(county.division_id)
        footprint_area = float(sum(plain.area(row.geometry) for row in rows))
        yield county.id, len(rows), footprint_area, _mean(
            row.height for row in rows
        ), population and 1000 * len(rows) / population


def land_cover_by_county(tables, jts):
    land_cover = [
        SimpleNamespace(subtype=row.subtype, geometry=plain.write(member))
        for row in _where(tables.map_base, type="land_cover")
        for member in plain.members(plain.read(row.geometry))
        if member[0] == "POLYGON"
    ]
    pairs = plain.join(land_cover, _land_areas(tables, "county"))
    groups = _group_by_key(
        ((county.id, county.geometry, patch.subtype), patch.geometry)
        for patch, county in pairs
    )
    for (county_id, county_wkb, subtype), patches in groups.items():
        county = jts.covered_by([county_wkb])
        yield county_id, subtype, jts.intersection(
            county, jts.covered_by(patches)
        ).getArea() / county.getArea()


def road_length_by_county(tables, jts):
    totals, geometry_cache = Counter(), {}
    for road, county in plain.join(
        _where(tables.map_segment, subtype="road"), _land_areas(tables, "county")
    ):
        county_geom = geometry_cache[county.id] = geometry_cache.get(
            county.id
        ) or jts.read(county.geometry)
        nonzero_edges = [
            endpoints
            for endpoints in plain.edges(road.geometry)
            if endpoints[0] != endpoints[1]
        ]
        edges = [
            SimpleNamespace(
                geometry=plain.write(("LINESTRING", [endpoints])), ends=endpoints
            )
            for endpoints in nonzero_edges
        ]
        for edge, _ in plain.candidates(edges, [county]):
            fraction = jts.intersection(
                jts.read(edge.geometry), county_geom
            ).getLength() / math.dist(*edge.ends)
            totals[county.id, vars(road)["class"]] += fraction * plain.distance(
                *edge.ends
            )
    return [(*key, metres) for key, metres in totals.items() if metres >= 1]


def road_network_components(tables, jts):
    roads = _where(tables.map_segment, subtype="road")
    roads_by_connector = _group_by_key(
        (c["connector_id"], road.id)
        for road in roads
        for c in _drop_nulls(road.connectors or [])
    )
    edges = [
        edge
        for connector_id, ids in roads_by_connector.items()
        if connector_id is not None
        for edge in pairwise(ids)
    ]
    return [
        (key, *component)
        for key, component in graphs.groups([road.id for road in roads], edges).items()
    ]


def hospital_road_reach(tables, jts):
    hospitals = _position_array(
        _positions(_where(tables.map_place, category="hospital"))
    )
    edges = []
    sources = [
        key
        for key, point in _positions(tables.map_connector).items()
        if (plain.distance(point, hospitals) <= 100).any()
    ]
    for road in _where(tables.map_segment, subtype="road"):
        if plain.extent(road.geometry):
            length_m = sum(plain.distance(*edge) for edge in plain.edges(road.geometry))
            connectors = [
                tuple(c.values())
                for c in _drop_nulls(road.connectors or [])
                if None not in c.values()
            ]
            edges += [
                (a, b, length_m * abs(frac_a - frac_b))
                for (a, frac_a), (b, frac_b) in combinations(connectors, 2)
            ]
    return graphs.shortest_path_costs(edges, sources, 2000).items()


def ingest_user_shapes(tables, jts):
    for row in tables.user_shape:
        wkb = plain.wkb(row.wkt) if _upload_status(row) == "accepted" else None
        yield row.upload_id, row.layer, row.label, _upload_status(row), wkb, *(
            plain.extent(wkb) or NO_BOX
        )


def user_zone_place_summary(tables, jts):
    zones = _valid_uploads(tables)
    places_by_zone = _group_by_key(
        (zone.upload_id, place) for place, zone in plain.join(tables.map_place, zones)
    )
    for zone in zones:
        places = places_by_zone[zone.upload_id]
        counts = Counter(_drop_nulls(place.category for place in places))
        _, top_category = min(
            ((-count, category) for category, count in counts.items()),
            default=(0, None),
        )
        yield zone.upload_id, zone.layer, len(places), len(counts), top_category, _mean(
            place.confidence for place in places
        )


def nearest_hospitals_to_stores(tables, jts):
    hospitals = _positions(_where(tables.map_place, category="hospital"))
    for store in _valid_uploads(tables, layer="store"):
        if point := plain.position(store.geometry):
            nearest = sorted(
                zip(plain.distance(point, _position_array(hospitals)), hospitals)
            )[:3]
            yield from (
                (store.upload_id, rank, key, metres)
                for rank, (metres, key) in enumerate(nearest, 1)
            )


def stream_county_hourly_fixes(tables, jts):
    fixes = _valid_fixes(tables.user_fix)
    county_matches = _group_by_key(
        (fix.fix_id, county.id)
        for fix, county in plain.join(fixes, _land_areas(tables, "county"))
    )
    devices_by_county_hour = _group_by_key(
        (
            (
                min(county_matches[f.fix_id], default=None),
                f.observed_at.replace(minute=0, second=0, microsecond=0),
            ),
            f.device_id,
        )
        for f in fixes
    )
    return [
        (*key, len(devices), len(set(_drop_nulls(devices))))
        for key, devices in devices_by_county_hour.items()
    ]


def stream_zone_transitions(tables, jts):
    fixes = [fix for fix in _valid_fixes(tables.user_fix) if fix.device_id is not None]
    zones_by_fix = _group_by_key(
        (fix.fix_id, z.upload_id)
        for fix, z in plain.join(fixes, _valid_uploads(tables, layer="delivery_zone"))
    )
    previous_zones = defaultdict(set)
    for fix in sorted(fixes, key=lambda fix: (fix.observed_at, fix.fix_id)):
        current_zones = set(zones_by_fix[fix.fix_id])
        for zone in current_zones ^ previous_zones[fix.device_id]:
            yield fix.fix_id, zone, fix.device_id, fix.observed_at, (
                "enter" if zone in current_zones else "exit"
            )
        previous_zones[fix.device_id] = current_zones


def stream_shape_upsert(tables, jts):
    edits = [u for u in tables.user_shape if None not in (u.site_id, u.edited_at)]
    edits = [u for u in edits if u.deleted or _upload_status(u) == "accepted"]
    latest_edits = {
        u.site_id: u for u in sorted(edits, key=lambda u: (u.edited_at, u.upload_id))
    }.values()
    return [
        (u.site_id, u.upload_id, u.layer, u.label, u.edited_at, plain.wkb(u.wkt))
        for u in latest_edits
        if not u.deleted
    ]
