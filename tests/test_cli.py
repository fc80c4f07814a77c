"""Tests for the CLI, run in-process with the shared test SparkSession."""

import pytest

from mapweave import Layer, cli, publish_release
from tests.support import build


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.splitlines()

    return run_cli


def test_lists_and_runs_jobs(spark, run, data_folder, tmp_path):
    assert any(
        line.startswith("preview_places") and "six places" in line
        for line in run("jobs")
    )
    run("run", "preview_places", data_folder, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 6


def test_extract(spark, run, tmp_path):
    points_df = build.features(spark, ["POINT (-1 0)", "POINT (5 5)"])
    source = tmp_path / "release"
    publish_release(
        spark, {Layer.of("place"): points_df, Layer.of("water"): points_df}, source
    )
    bbox_output = run(
        "extract", source, tmp_path / "boxed", "--box", -2, -1, 0, 1, "--type", "place"
    )
    shape_output = run(
        "extract",
        source,
        tmp_path / "shaped",
        "--shape",
        "POINT (5 5)",
        "--shape",
        "POINT (-1 0)",
    )
    assert bbox_output == ["places/place: 1 features"]
    assert shape_output == ["base/water: 2 features", "places/place: 2 features"]
    assert run("layers", tmp_path / "boxed") == [
        "places/place: id, geometry, bbox, theme, type"
    ]
