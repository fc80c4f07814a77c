"""Test reading releases and ingesting user-supplied geometries."""

import json

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from mapweave import (
    Box,
    Layer,
    adopt_features,
    collect_features,
    crs_of,
    ingest_features,
    ingest_geometries,
    layer_of,
    list_layers,
    publish_release,
    read_features,
    with_crs,
    write_extract,
)
from tests.support import build, plain
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

POINTS = ["POINT (0 0)", "POINT (5 5)"]
AROUND_ORIGIN = Box(xmin=-1, ymin=-1, xmax=1, ymax=1)


@pytest.fixture(scope="module")
def release(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("a release")
    points_df = build.features(spark, POINTS)
    layers = {
        Layer.of("building"): points_df.withColumn("height", lit(3.0)),
        Layer.of("building_part"): points_df.withColumn("roof", lit("flat")),
        Layer.of("*", "places"): points_df.withColumn("type", lit("place")).limit(0),
        Layer.of("*", "census"): points_df.withColumn("type", lit("2024")),
    }
    publish_release(spark, layers, root)
    return root


def test_read_by_type_returns_type_specific_schema(spark, release):
    buildings_df = read_features(spark, release, "building")
    assert buildings_df.columns == ["id", "geometry", "bbox", "height", "theme", "type"]
    assert_same_rows(
        buildings_df.select("id", "theme", "type"),
        [(n, "buildings", "building") for n in (0, 1)],
    )
    assert read_features(spark, f"file://{release}/", "place").isEmpty()
    assert [layer.type for layer in list_layers(spark, release)] == [
        "building",
        "building_part",
        "2024",
        "place",
    ]


def test_unknown_or_wildcard_type_requires_theme(spark, release):
    for feature_type in ("2024", "*", None):
        with pytest.raises(ValueError, match="needs a theme"):
            read_features(spark, release, feature_type)
    with pytest.raises(ValueError, match="plain folder names"):
        read_features(spark, release, "../building", theme="buildings")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_features(spark, release, "segment")
    assert read_features(spark, release, "2024", theme="census").first().type == "2024"


def test_read_options_override_defaults(spark, release):
    def read_theme(**options):
        return read_features(spark, release, None, theme="buildings", options=options)

    assert read_theme().count() == 4 and not {"roof", "filename"} & set(
        read_theme().columns
    )
    assert read_theme(union_by_name=True).columns == [
        "id",
        "geometry",
        "bbox",
        "height",
        "roof",
        "theme",
        "type",
    ]
    assert read_theme(filename="TRUE", hive_partitioning=False).columns == [
        "id",
        "geometry",
        "bbox",
        "height",
        "filename",
    ]
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        read_theme(pathGlobFilter="*.other")
    with pytest.raises(ValueError, match="true or false"):
        read_theme(filename="maybe")


def test_view_is_lazy_and_table_is_materialized(spark, tmp_path):
    write_extract(adopt_features(build.features(spark, POINTS), "place"), tmp_path)
    read_features(spark, tmp_path, "place", name="nearby")
    view_df = read_features(spark, tmp_path, "place", AROUND_ORIGIN, name="nearby")
    table_df = read_features(
        spark, tmp_path, "place", AROUND_ORIGIN, name="kept", mode="table"
    )
    assert spark.table("nearby").count() == 1
    assert (
        "GreaterThanOrEqual(bbox.xmax,-1.0)" in get_physical_plan(view_df)
        and tmp_path.name in view_df.inputFiles()[0]
    )
    write_extract(view_df.limit(0), tmp_path, overwrite=True)
    assert spark.table("kept").count() == 1 and layer_of(table_df) == Layer.of("place")
    with pytest.raises(ValueError, match="mode"):
        read_features(spark, tmp_path, "place", mode="cached")


def test_layer_metadata_survives_transformations_and_is_not_overwritten(spark, release):
    buildings_df = read_features(spark, release, "building")
    transformed_df = (
        buildings_df.where("height > 1")
        .join(spark.range(1), "id")
        .select(col("height").alias("metres"))
    )
    assert (
        layer_of(transformed_df)
        == layer_of(adopt_features(transformed_df, "place"))
        == Layer("buildings", "building")
    )
    assert layer_of(spark.range(1)) is None
    assert layer_of(adopt_features(spark.range(1).toDF("a.b"), "water")) == Layer(
        "base", "water"
    )
    with pytest.raises(TypeError):
        adopt_features(pd.DataFrame({"id": [1]}), "place")


def test_with_crs_changes_only_metadata(spark, release):
    buildings_df = read_features(
        spark, release, "building", crs=4326
    ).withColumnRenamed("geometry", "outline")
    relabelled_df = with_crs(buildings_df, "EPSG:4269", "outline")
    assert (crs_of(buildings_df, "outline"), crs_of(relabelled_df, "outline")) == (
        "EPSG:4326",
        "EPSG:4269",
    )
    assert collect_rows(relabelled_df) == collect_rows(buildings_df)
    assert with_crs(buildings_df, 3857) is buildings_df


def test_collect_features_adds_geoarrow_crs_metadata(spark, release):
    def get_geoarrow_crs(table, column="geometry"):
        assert table.field(column).metadata[b"ARROW:extension:name"] == b"geoarrow.wkb"
        return json.loads(table.field(column).metadata[b"ARROW:extension:metadata"])[
            "crs"
        ]

    buildings_df = read_features(spark, release, "building")
    renamed_df = buildings_df.withColumnRenamed("geometry", "outline")
    assert (
        collect_rows(collect_features(buildings_df))
        == collect_rows(collect_features(renamed_df))
        == collect_rows(buildings_df)
    )
    assert get_geoarrow_crs(collect_features(buildings_df)) == "EPSG:4326"
    assert (
        get_geoarrow_crs(collect_features(with_crs(buildings_df, 4269))) == "EPSG:4269"
    )
    assert (
        get_geoarrow_crs(
            collect_features(renamed_df, column="outline", crs=3857), "outline"
        )
        == "EPSG:3857"
    )
    with pytest.raises(ValueError, match="exceeds"):
        collect_features(buildings_df, max_bytes=100)


def test_ingest_accepts_or_quarantines_every_row(spark):
    # Synthetic uploads, most of them intentionally invalid.
    status_by_wkt = {
        "srid=4326; point z (1 2 3)": "accepted",
        None: "missing",
        " \n": "missing",
        "SRID=3857;POINT (1": "unreadable",
        "SRID=4269;POINT EMPTY": "wrong_srid",
        "SRID=99999999999999999999;POINT (1 2)": "wrong_srid",
        "GEOMETRYCOLLECTION (POINT EMPTY)": "empty",
        "LINESTRING (0 0, 0 90.1)": "out_of_range",
    }
    uploads_df = build.table(
        spark, [(3, wkt) for wkt in status_by_wkt], "a int, wkt string"
    )
    accepted_df = ingest_features(
        uploads_df, "uploads", column="wkt", overwrite=True, quarantine="rejected"
    )
    assert collect_rows(spark.sql("SELECT a, geometry, bbox.ymax FROM uploads")) == [
        (3, plain.wkb("POINT (1 2)"), 2)
    ]
    assert_same_rows(
        spark.table("rejected"), [(3, *row) for row in list(status_by_wkt.items())[1:]]
    )
    assert crs_of(accepted_df) == "EPSG:4326"


def test_ingest_rejects_existing_name_without_overwrite(spark):
    points_df = build.features(spark, POINTS)
    assert ingest_features(points_df, "taken", geometry_only=True).columns == [
        "geometry"
    ]
    with pytest.raises(ValueError, match="in use"):
        ingest_geometries(spark, POINTS[:1], "taken")
    assert collect_rows(
        ingest_geometries(spark, POINTS[:1], "taken", overwrite=True)
    ) == [(plain.wkb(POINTS[0]),)]
    with pytest.raises(ValueError, match="text or binary"):
        ingest_features(points_df, "other", column="id")
