"""Test every job against its reference SQL query, brute-force implementation or expected invariants."""

import pytest

from tests.support.jobs import JOBS, check_job
from tests.support.world import DatasetGenerator

# Spatial, graph and window jobs whose execution plan depends on input size.
SIZE_DEPENDENT_JOBS = """
    addresses_in_named_shapes attached_building_groups building_county_pairs building_height_ranks
    buildings_touching_water clustered_extract_index duplicate_place_pairs filter_by_reprojected_shapes
    hospital_road_reach land_cover_by_county nearest_hospitals_to_stores nearest_road_to_addresses
    neighborhood_filter_forms overlapping_footprints place_density_clusters place_reverse_geocode
    road_network_components segment_base_pairs small_area_population spatial_sql_land_use
""".split()


@pytest.fixture(scope="module")
def awkward_folder(data_folder, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    DatasetGenerator(seed=1).write(output_dir, schemas_from=data_folder)
    return output_dir


@pytest.mark.parametrize("name", JOBS)
def test_job(spark, jts, data_folder, name):
    assert check_job(name, spark, data_folder, jts), "an empty result proves little"


@pytest.mark.parametrize("name", JOBS)
def test_job_with_edge_case_data(spark, jts, awkward_folder, name):
    check_job(name, spark, awkward_folder, jts)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_job_with_large_input_code_paths(spark, jts, awkward_folder, low_limits, name):
    assert len(check_job(name, spark, awkward_folder, jts)) > 1
