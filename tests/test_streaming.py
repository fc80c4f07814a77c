"""Test that streaming results stay consistent under late data, duplicates, batch replays and interruptions."""

import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from mapweave import Box, Layer, read_features
from mapweave.streaming.arrivals import FIX_SCHEMA, UPLOAD_SCHEMA, read_file_stream
from mapweave.streaming.extract import start_extract_stream
from mapweave.streaming.fixes import HourlyActivity, ZoneTransitions
from mapweave.streaming.shapes import CurrentShapes
from tests.support import build, plain
from tests.support.compare import assert_same_rows

ZONES = [build.rectangle(0, 0, 2, 2), build.rectangle(2, 0, 4, 2)]


def at(hours):
    return (
        None
        if hours is None
        else datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)
    )


def fixes(spark, *rows):
    """Build a DataFrame of GPS fixes at latitude 1 from (fix ID, device ID, hour offset, longitude) tuples."""
    rows = [
        (fix_id, device_id, at(hours), at(0), lon, 1.0)
        for fix_id, device_id, hours, lon in rows
    ]
    return build.table(spark, rows, FIX_SCHEMA)


def uploads(spark, *rows):
    """Build a DataFrame of uploads from (upload ID, site ID, hour offset, deleted flag, WKT) tuples."""
    rows = [
        (upload_id, site_id, "store", None, None, 1, at(hours), *rest)
        for upload_id, site_id, hours, *rest in rows
    ]
    return build.table(spark, rows, UPLOAD_SCHEMA)


def stop(rows):
    raise InterruptedError


def test_extract_ignores_uncommitted_files(spark, tmp_path):
    features_df = build.features(spark, [f"POINT ({n} 0)" for n in range(6)] + [None])
    root = f"{tmp_path}/extract"
    for parity in (0, 1):
        features_df.where(f"id % 2 = {parity}").write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        stream_df = read_file_stream(
            spark, f"{tmp_path}/inbox", features_df.schema.toDDL(), files_per_batch=2
        )
        start_extract_stream(
            stream_df, root, Layer.of("building"), Box(xmin=1, ymin=0, xmax=4, ymax=0)
        ).awaitTermination()
    for data_file in list((tmp_path / "extract").rglob("*.parquet")):
        shutil.copy(data_file, data_file.with_name(f"uncommitted-{data_file.name}"))
    for feature_type in ("building", "*"):
        actual_df = read_features(spark, root, feature_type, theme="buildings").select(
            "id", "theme", "type"
        )
        assert_same_rows(
            actual_df, [(n, "buildings", "building") for n in (1, 2, 3, 4)]
        )


def test_hourly_counts_recover_from_failure_between_writes(spark, tmp_path):
    def append_and_process(*rows, fail=False):
        activity = HourlyActivity(
            f"{tmp_path}/activity", build.features(spark, ZONES, "zone"), "zone"
        )
        activity.counts.replace = stop if fail else activity.counts.replace
        fixes(spark, *rows).write.mode("append").parquet(f"{tmp_path}/inbox")
        activity.follow(
            read_file_stream(spark, f"{tmp_path}/inbox", FIX_SCHEMA)
        ).awaitTermination()
        return activity.read()

    append_and_process(
        (1, 7, 0.1, 1.0),
        (1, 7, 0.1, 1.0),
        (2, 7, 240, 3.0),
        (3, 7, None, 1.0),
        (4, 7, 0, float("nan")),
    )
    with pytest.raises(StreamingQueryException):
        append_and_process(
            (1, 7, 0.1, 1.0),
            (5, 7, 0.9, 2.0),
            (6, None, 0.5, 1.0),
            (7, 8, -500_000.5, 9.0),
            fail=True,
        )
    assert_same_rows(
        append_and_process(),
        [(0, at(0), 3, 1), (1, at(240), 1, 1), (None, at(-500_001), 1, 1)],
    )


def test_late_arriving_fixes_update_transitions_on_later_days(spark, tmp_path):
    transitions = ZoneTransitions(
        str(tmp_path), build.features(spark, ZONES, "zone"), "zone"
    )

    def apply_batch(batch_id, *rows):
        transitions.apply(fixes(spark, *rows), batch_id)
        return transitions.read().select("fix_id", "zone", "transition")

    assert transitions.read().isEmpty()
    assert_same_rows(
        apply_batch(0, (5, 7, 100, 1.0), (6, 7, 200, 3.0)),
        [(5, 0, "enter"), (6, 0, "exit"), (6, 1, "enter")],
    )
    unaffected_file = sorted((tmp_path / "transitions").rglob("*.parquet"))[-1]
    for _ in range(2):
        actual_df = apply_batch(1, (2, 7, 1, 2.0), (3, 7, 1, 1.0), (9, None, 2, 1.0))
        assert_same_rows(
            actual_df,
            [
                (2, 0, "enter"),
                (2, 1, "enter"),
                (3, 1, "exit"),
                (6, 0, "exit"),
                (6, 1, "enter"),
            ],
        )
    assert unaffected_file.exists()


def test_batch_recomputes_only_affected_devices_and_cleans_up_temp_tables(
    spark, tmp_path, monkeypatch
):
    transitions = ZoneTransitions(
        str(tmp_path), build.features(spark, ZONES, "zone"), "zone"
    )
    initial_temp_paths = set(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("mapweave/*")
    )
    transitions.apply(
        fixes(spark, (1, 7, 1, 1.0), (2, 8, 1, 1.0), (3, 8, 30, 1.0), (4, 8, 60, 1.0)),
        0,
    )
    processed_rows = []
    compute_transitions = transitions._transitions
    monkeypatch.setattr(
        transitions,
        "_transitions",
        lambda rows: processed_rows.extend(rows.collect()) or compute_transitions(rows),
    )
    transitions.apply(fixes(spark, (5, 8, 61, 9.0)), 1)
    assert {row.fix_id for row in processed_rows} == {3, 4, 5}
    assert_same_rows(
        transitions.changes.read().select("fix_id", "batch"), [(1, 0), (2, 0), (5, 1)]
    )
    assert (
        set(Path(spark.conf.get("spark.checkpoint.dir")).glob("mapweave/*"))
        == initial_temp_paths
    )


def test_batch_reads_only_affected_and_adjacent_day_partitions(
    spark, tmp_path, monkeypatch
):
    transitions = ZoneTransitions(
        str(tmp_path), build.features(spark, ZONES, "zone"), "zone"
    )
    transitions.calendar.compact_every = 1
    base_epoch_day = int(at(0).timestamp()) // 86400

    def make_fixes_for_days(days, lon):
        return fixes(
            spark, *((day, 7, 24 * (day - base_epoch_day), lon) for day in days)
        )

    transitions.apply(make_fixes_for_days([-200, -65, -1, 0, 63, 128, 500], 1.0), 0)
    scanned_days = set()
    original_read = transitions.ledger.read
    monkeypatch.setattr(
        transitions.ledger,
        "read",
        lambda days: scanned_days.update(days) or original_read(days),
    )
    transitions.apply(make_fixes_for_days([-64, 64], 9.0), 1)
    assert scanned_days == {-65, -64, -1, 63, 64, 128}
    expected = [
        (-200, "enter"),
        (-64, "exit"),
        (-1, "enter"),
        (64, "exit"),
        (128, "enter"),
    ]
    assert_same_rows(transitions.read().select("fix_id", "transition"), expected)
    transitions.apply(fixes(spark), 2)
    assert transitions.calendar.read().count() == 7


def test_upsert_preserves_existing_files_until_compaction(spark, tmp_path):
    shapes = CurrentShapes(spark, str(tmp_path), compact_every=2)
    file_snapshots = []
    for batch_id in range(7):
        shapes.apply(
            uploads(spark, (batch_id, batch_id, 5, False, "POINT (1 1)")), batch_id
        )
        file_snapshots.append(set((tmp_path / "sites").rglob("*.parquet")))
    assert file_snapshots[0] < file_snapshots[1] and len(file_snapshots[-1]) == 4
    assert_same_rows(shapes.read().select("site_id"), zip(range(7)))


def test_current_shapes_ignore_stale_updates_and_recover_from_partial_write(
    spark, tmp_path
):
    # Synthetic uploads; "POINT (" is intentionally truncated.
    first_batch_df = uploads(
        spark,
        (1, 1, 5, None, "POINT (1 1)"),
        (2, 2, 5, True, None),
        (3, 3, 5, False, "POINT (3 3)"),
    )
    second_batch_df = uploads(
        spark,
        (4, 1, 4, False, "POINT (4 4)"),
        (5, 2, 4, False, "POINT (5 5)"),
        (6, 3, 5, False, "POINT (6 6)"),
        (7, 3, 9, False, "POINT ("),
        (8, None, 9, True, None),
        (9, 1, None, False, "POINT (9 9)"),
    )
    shapes = CurrentShapes(spark, str(tmp_path), compact_every=1)
    shapes.apply(first_batch_df, 0)

    def fail_after_partial_write(rows, original_replace=shapes.sites.recent.replace):
        original_replace(rows.where("site_id = 3"))
        raise InterruptedError

    shapes.sites.recent.replace = fail_after_partial_write
    with pytest.raises(InterruptedError):
        shapes.apply(second_batch_df, 1)
    for _ in range(2):
        shapes = CurrentShapes(spark, str(tmp_path), compact_every=1)
        shapes.apply(second_batch_df, 1)
        current_df = shapes.read().select("site_id", "upload_id", "geometry")
        assert_same_rows(
            current_df,
            [(1, 1, plain.wkb("POINT (1 1)")), (3, 6, plain.wkb("POINT (6 6)"))],
        )
        rejected_df = shapes.quarantine.read().select("upload_id", "reason")
        assert_same_rows(
            rejected_df, [(7, "unreadable"), (8, "no_site"), (9, "no_edit_time")]
        )
