"""Test that input tables are repartitioned only when their file layout would leave cores idle."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mapweave import Layer, publish_release
from mapweave.plans import inputs
from tests.support.compare import get_physical_plan


@pytest.mark.parametrize(
    ("rows", "groups", "spread"),
    [(10, 1, False), (10**6, 1, True), (10**6, 500, False)],
)
def test_repartitions_only_large_files_with_few_row_groups(
    spark, tmp_path, rows, groups, spread
):
    ids = pa.table({"id": range(rows)})
    pq.write_table(
        ids, tmp_path / "ids.parquet", row_group_size=rows // groups, compression="none"
    )
    plan = get_physical_plan(
        inputs.read_repartitioned(spark, str(tmp_path), "ids").where("id = 7")
    )
    assert ("Exchange" in plan) == (
        spread and spark.sparkContext.defaultParallelism >= 3
    )
    assert "EqualTo(id,7)" in plan


def test_reuses_existing_release_in_data_folder(spark, tmp_path):
    publish_release(spark, {Layer.of("place"): spark.range(1)}, tmp_path / "release")
    assert inputs.release(spark, str(tmp_path), "map_place") == f"{tmp_path}/release"
