"""Whole-table and per-group summaries of feature layers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, lpad, substring, unhex

from mapweave.box import Box
from mapweave.functions import geometry
from mapweave.functions.batch import evaluate_once
from mapweave.functions.boxes import extent_agg, expand_box
from mapweave.layers import layer_of, get_layer_tags, stating_layer

# Byte order mark and type code of a little-endian WKB geometry collection.
_COLLECTION_HEADER = bytes([1, 7, 0, 0, 0])


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    When layers differ, rows get ``theme`` and ``type`` columns so that each layer is written to its own directory.
    """
    layer_tags = get_layer_tags(field for df in dfs for field in df.schema) - {None}
    if len(layer_tags) > 1 and len(set(map(layer_of, dfs)) - {None}) > 1:
        dfs = map(stating_layer, dfs)
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_bbox(features: DataFrame) -> DataFrame:
    """Add or replace ``bbox`` with the exact bounding box of each geometry."""
    return features.withColumn("bbox", evaluate_once(geometry.extent("geometry")))


def extent_of(
    features: DataFrame, *, grown_by_m: float = 0, stored: bool = False
) -> Box | None:
    """Return the bounding box of all geometries (or ``bbox`` values if ``stored``), or ``None`` if there are none."""
    extent = (features if stored else with_bbox(features)).agg(
        extent_agg().alias("bbox")
    )
    bbox = extent.select(expand_box(grown_by_m) if grown_by_m else "bbox").first()[0]
    return None if bbox is None or bbox.xmin is None else Box(**bbox.asDict())


def union_by(features: DataFrame, *keys: str) -> DataFrame:
    """Aggregate each group's geometries into one geometry collection that covers exactly their union.

    Returns ``geometry``, its exact ``bbox`` and the number of ``features`` used. Internal boundaries are not
    dissolved. Geometries are deduplicated before aggregation, so a group is never larger than its output
    value. To test for intersection with a union, use a spatial filter, which does not need to build one.
    """
    deduplicated = features.groupBy(*keys, "geometry").agg(F.count("*").alias("copies"))
    members = deduplicated.select(
        *keys, "copies", evaluate_once(geometry.members("geometry")).alias("members")
    )
    members_wkb = expr("listagg(members.bytes) WITHIN GROUP (ORDER BY members.bytes)")
    return (
        members.where(col("members").isNotNull())
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("features"),
            build_geometry_collection(F.sum("members.count"), members_wkb).alias(
                "geometry"
            ),
            extent_agg("members.bbox").alias("bbox"),
        )
    )


def build_geometry_collection(count: Column, members: Column) -> Column:
    """Build a WKB geometry collection from the ``count`` concatenated WKB values in ``members``."""
    big_endian = unhex(lpad(F.hex(count), 8, "0"))
    return concat(
        lit(_COLLECTION_HEADER),
        *(substring(big_endian, pos, 1) for pos in (4, 3, 2, 1)),
        members
    )
