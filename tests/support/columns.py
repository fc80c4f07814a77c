"""Expected output schema for each job: column names and types, in order."""

EXPECTED_SCHEMAS = {
    "address_service_hubs": "address_id string, hub int, hub_lon double, hub_lat double",
    "addresses_in_named_shapes": "id string, number string, street string, unit string, postcode string",
    "adopt_query_as_features": "id string, parts bigint, geometry binary, theme string, type string",
    "airport_catchment_places": "airport_id string, places bigint, theatres bigint, nearest_theatre_m double",
    "approx_address_coverage": "country string, records bigint, postcodes bigint, streets bigint",
    "approx_height_quantiles": "class string, buildings bigint, p50 double, p90 double, p99 double",
    "attached_building_groups": "building_id string, group_id string, group_size bigint",
    "box_versus_exact_counts": "area_id string, region string, box_places bigint, exact_places bigint",
    "boxes_to_polygons": "id string, geometry binary",
    "building_class_summary": (
        "subtype string, class string, buildings bigint, named bigint, with_height bigint, min_height double, "
        "mean_height double, max_height double, total_floors bigint"
    ),
    "building_county_pairs": "building_id string, county_id string, region string",
    "building_density_grid": (
        "cells_per_degree int, cell_x int, cell_y int, buildings bigint, mean_height double, max_height double"
    ),
    "building_extract_heights": "id string, height double, geometry binary",
    "building_height_model": "id string, height double, role string, predicted_height double",
    "building_height_ranks": (
        "id string, class string, height double, position bigint, height_rank bigint, previous_height double, "
        "next_height double, running_height double"
    ),
    "building_part_rollup": (
        "building_id string, parts bigint, top_height double, best_height double, stray_parts bigint"
    ),
    "buildings_touching_water": "id string, class string, height double",
    "catchment_boxes": "type string, id string, miles int, xmin double, ymin double, xmax double, ymax double",
    "clustered_extract_index": "filename string, features bigint, xmin double, ymin double, xmax double, ymax double",
    "county_acceptance_checks": "country string, region string, counties bigint, all_named boolean, all_valid boolean",
    "county_adjacency": "county_a string, county_b string, point_contact boolean, same_region boolean",
    "county_area_report": "id string, division_id string, primary_name string, geometry binary, area_m2 double",
    "county_building_stock": (
        "county_id string, buildings bigint, footprint_m2 double, mean_height double, per_thousand double"
    ),
    "county_extract_reconcile": (
        "region string, source_rows bigint, extract_rows bigint, source_area_m2 double, extract_area_m2 double, "
        "same_columns boolean"
    ),
    "decode_vertices": "id string, kind string, member int, ring int, vertex int, x double, y double",
    "derive_boxes": (
        "type string, id string, xmin double, ymin double, xmax double, ymax double, stored_is_tight boolean"
    ),
    "derive_county_boundaries": (
        "county_a string, county_b string, edges bigint, length_m double, theme string, type string"
    ),
    "distinct_addresses": (
        "country string, postcode string, street string, number string, unit string, first_id string, "
        "distinct_ids bigint, records bigint"
    ),
    "division_ancestry": "id string, status string, top_id string, depth int, path string",
    "duplicate_place_pairs": "place_a string, place_b string, name string, distance_m double",
    "encode_daily_tracks": "device_id bigint, day date, fixes bigint, geometry binary, length_m double",
    "encode_fix_points": (
        "fix_id bigint, device_id bigint, geometry binary, xmin double, ymin double, xmax double, ymax double"
    ),
    "export_box_buildings": (
        "id string, name string, subtype string, class string, height double, geometry binary, crs string"
    ),
    "export_ewkt": "id string, kind string, vertices int, ewkt string",
    "extract_backfill_partitions": "id string, name string, geometry binary, theme string, type string",
    "extract_overwrite_guard": "theme string, type string, id string",
    "extract_writer_options": "country string, addresses bigint, distinct_ids bigint, geometry_bytes bigint",
    "extracts_per_region": "area_id string, region string, buildings bigint, max_height double",
    "feature_areas": "type string, id string, area_m2 double",
    "filter_by_given_shapes": "id string, subtype string, class string, geometry binary",
    "filter_by_reprojected_shapes": "id string, class string, height double, geometry binary",
    "frequent_place_names": "name string, places bigint",
    "geocode_place_addresses": "place_id string, candidates bigint, address_id string, offset_m double",
    "hospital_road_reach": "connector_id string, distance_m double",
    "ingest_user_shapes": (
        "upload_id bigint, layer string, label string, status string, geometry binary, xmin double, ymin double, "
        "xmax double, ymax double"
    ),
    "land_cover_by_county": "county_id string, subtype string, share double",
    "layer_extents": "type string, features bigint, located bigint, xmin double, ymin double, xmax double, ymax double",
    "localized_names": "id string, label string, label_from string, translations int",
    "map_sample_by_cell": "id string, cell_x int, cell_y int, weight double",
    "mirror_country_with_restart": (
        "theme string, type string, features bigint, distinct_ids bigint, geometry_bytes bigint"
    ),
    "mountain_places": (
        "id string, primary_name string, x double, y double, main_category string, primary_source string, "
        "confidence double, geometry binary"
    ),
    "name_search": "type string, id string, name string",
    "named_view_and_table": "mode string, subtype string, class string, segments bigint",
    "nearest_hospitals_to_stores": "upload_id bigint, position int, place_id string, distance_m double",
    "nearest_road_to_addresses": "address_id string, segment_id string, distance_m double",
    "neighborhood_filter_forms": "form string, id string, name string",
    "open_release_catalog": (
        "theme string, type string, features bigint, distinct_ids bigint, xmin double, ymin double, xmax double, "
        "ymax double"
    ),
    "open_remote_release": "theme string, type string, features bigint, distinct_ids bigint, geometry_bytes bigint",
    "overlapping_footprints": "building_a string, building_b string, overlap double",
    "place_building_match": "place_id string, buildings bigint, building_id string, building_height double",
    "place_category_model": "id string, category string, role string, predicted_category string",
    "place_density_clusters": "place_id string, role string, cluster_id string",
    "place_reverse_geocode": (
        "place_id string, country_id string, region_id string, county_id string, locality_id string, "
        "neighborhood_id string, region_mismatch boolean"
    ),
    "preview_places": "id string, name string, category string, confidence double",
    "reference_integrity": "link string, feature_id string, missing_id string",
    "refresh_place_extract": (
        "id string, action string, version int, name string, category string, geometry binary, "
        "operating_status string"
    ),
    "release_diff": "id string, change string, fields string, moved_m double",
    "release_set_operations": "operation string, name string, category string",
    "reproject_user_shapes": (
        "upload_id bigint, vertices int, xmin double, ymin double, xmax double, ymax double, geometry binary"
    ),
    "road_length_by_county": "county_id string, class string, length_m double",
    "road_network_components": "segment_id string, component_id string, component_size bigint",
    "save_whole_theme": "theme string, type string, id string, subtype string, name string, geometry binary",
    "scan_source_files": "id string, subtype string, filename string, folder string",
    "scan_theme_merged_schema": (
        "theme string, type string, id string, subtype string, name string, parent_division_id string, "
        "population bigint, division_id string, class string"
    ),
    "scan_two_releases": "category string, old_places bigint, new_places bigint, growth bigint, new_closed bigint",
    "segment_base_pairs": "segment_id string, base_id string, base_type string, base_subtype string",
    "small_area_population": "area_id string, subtype string, homes bigint, residents double",
    "snapshot_places": "id string, name string, category string, geometry binary, theme string, type string",
    "source_provenance": "type string, dataset string, features bigint, main_features bigint, latest_update timestamp",
    "spatial_sql_land_use": "id string, subtype string, area_m2 double, buildings bigint",
    "spatial_sql_territories": (
        "division_id string, zones bigint, geometry binary, xmin double, ymin double, xmax double, ymax double, "
        "addresses bigint"
    ),
    "split_segments_at_connectors": (
        "segment_id string, piece int, subtype string, class string, from_connector string, to_connector string, "
        "length_m double, end_x double, end_y double, geometry binary"
    ),
    "stack_layers": (
        "type string, id string, name string, geometry binary, class string, height double, category string, "
        "confidence double"
    ),
    "stream_box_extract": "id string, class string, height double, geometry binary, theme string, type string",
    "stream_county_hourly_fixes": "county_id string, hour_start timestamp, fixes bigint, devices bigint",
    "stream_shape_upsert": (
        "site_id bigint, upload_id bigint, layer string, label string, edited_at timestamp, geometry binary"
    ),
    "stream_zone_transitions": (
        "fix_id bigint, upload_id bigint, device_id bigint, observed_at timestamp, transition string"
    ),
    "tallest_buildings": "id string, name string, height double, height_rank bigint",
    "transit_catchment_trip": "role string, id string, name string, geometry binary",
    "union_building_parts": (
        "building_id string, parts bigint, geometry binary, xmin double, ymin double, xmax double, ymax double"
    ),
    "user_division_join": (
        "upload_id bigint, division_id string, side string, demand bigint, county_name string, population bigint"
    ),
    "user_zone_place_summary": (
        "upload_id bigint, layer string, places bigint, categories bigint, top_category string, "
        "mean_confidence double"
    ),
    "validity_audit": "type string, id string, status string, reason string",
}
