"""Assembles timestamped positions into linestrings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, flatten, size, sort_array, struct

from mapweave.functions import geometry
from mapweave.functions.batch import evaluate_once
from mapweave.functions.time import utc_hour


def assemble_tracks(
    positions: DataFrame, keys: Sequence[str], time_col: str, tiebreak_col: str
) -> DataFrame:
    """Build a time-ordered line ``geometry`` from ``lon`` and ``lat`` for each group with at least two rows.

    Also returns the number of ``points`` and ``length_m``. Each hour of a group is sorted separately and
    reduced to its coordinates, so the final aggregation collects no more data than the line itself.
    """
    sorted_points = sort_array(
        collect_list(struct(time_col, tiebreak_col, "lon", "lat"))
    )
    hourly = positions.groupBy(*keys, utc_hour(time_col).alias("hour")).agg(
        sorted_points.alias("rows")
    )
    hourly_coords = struct(
        "hour", col("rows.lon").alias("lons"), col("rows.lat").alias("lats")
    )
    tracks = hourly.groupBy(*keys).agg(
        F.sum(size("rows")).alias("points"),
        sort_array(collect_list(hourly_coords)).alias("stretches"),
    )
    line = geometry.make_line(flatten("stretches.lons"), flatten("stretches.lats"))
    lines = tracks.where("points > 1").select(
        *keys, "points", evaluate_once(line).alias("geometry")
    )
    return lines.withColumn("length_m", geometry.length_m("geometry"))
