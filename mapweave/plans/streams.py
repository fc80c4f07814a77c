"""Backfills of the streaming jobs from stored tables.

Each backfill replays a full table in batches. The stream stops after every batch and resumes from its
checkpoint. The result is read from the stream's output tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from mapweave.layers import Layer
from mapweave.plans import inputs
from mapweave.plans.catalog import NORTH_EAST
from mapweave.sources.release import read_features
from mapweave.storage import materialize, new_scratch_path
from mapweave.streaming.arrivals import (
    BUILDING_SCHEMA,
    FIX_SCHEMA,
    UPLOAD_SCHEMA,
    backfill,
    read_file_stream,
)
from mapweave.streaming.extract import start_extract_stream
from mapweave.streaming.fixes import HourlyActivity, ZoneTransitions
from mapweave.streaming.shapes import CurrentShapes
from mapweave.streaming.tables import StreamedResult


def stream_box_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally extract buildings in the north-east bounding box as release files arrive."""
    root = new_scratch_path(spark, "extract")
    layer = Layer.of("building")
    backfill(
        inputs.table(spark, data_dir, "map_building"),
        F.hash("id"),
        new_scratch_path(spark, "inbox"),
        lambda source_path: start_extract_stream(
            read_file_stream(spark, source_path, BUILDING_SCHEMA),
            root,
            layer,
            NORTH_EAST,
        ),
    )
    return read_features(spark, root, "building").select(
        "id", "class", "height", "geometry", "theme", "type"
    )


STREAM_BOX_EXTRACT_SQL = """
    SELECT id, class, height, geometry, theme, type
    FROM map_building
    WHERE bbox.xmax >= -85 AND bbox.xmin <= -70 AND bbox.ymax >= 35 AND bbox.ymin <= 45
"""


def stream_county_hourly_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vehicle activity per county and hour, handling late and duplicate GPS fixes."""
    activity = HourlyActivity(
        new_scratch_path(spark, "activity"),
        inputs.counties(spark, data_dir),
        "county_id",
    )
    return _run_backfill(
        activity,
        inputs.table(spark, data_dir, "user_fix"),
        unix_micros("received_at"),
        FIX_SCHEMA,
    )


def stream_zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when vehicles enter and exit delivery zones, correcting the results as late GPS fixes arrive."""
    zones = materialize(
        inputs.read_valid_uploads(spark, data_dir, "delivery_zone"), "zones"
    )
    transitions = ZoneTransitions(
        new_scratch_path(spark, "transitions"), zones, "upload_id"
    )
    return _run_backfill(
        transitions,
        inputs.table(spark, data_dir, "user_fix"),
        unix_micros("received_at"),
        FIX_SCHEMA,
    )


def stream_shape_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each site's current shape, handling out-of-order inserts, updates and deletes."""
    shapes = CurrentShapes(spark, new_scratch_path(spark, "sites"))
    return _run_backfill(
        shapes,
        inputs.table(spark, data_dir, "user_shape"),
        col("upload_id"),
        UPLOAD_SCHEMA,
    )


def _run_backfill(
    sink: StreamedResult, source_df: DataFrame, arrival_order: Column, schema: str
) -> DataFrame:
    landing_dir = f"{sink.folder}/inbox"
    backfill(
        source_df,
        arrival_order,
        landing_dir,
        lambda source_path: sink.follow(
            read_file_stream(source_df.sparkSession, source_path, schema)
        ),
    )
    return sink.read()
