"""Jobs that write extracts, snapshots and mirrors, then query the written files."""

from collections.abc import Iterable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
)

from mapweave.functions import geometry
from mapweave.functions.boxes import bounds, extent_agg
from mapweave.layers import Layer, adopt_features
from mapweave.operators.spatial_filter import Area, spatial_filter
from mapweave.operators.spatial_join import spatial_join
from mapweave.operators.summaries import stack
from mapweave.plans import inputs
from mapweave.sources.extracts import (
    cluster_by_location,
    snapshot,
    write_extract,
    write_extracts_by,
)
from mapweave.sources.mirror import Mirror, mirror_release, open_layers
from mapweave.sources.refresh import refresh_extract
from mapweave.sources.release import read_features
from mapweave.storage import qualify_path, new_scratch_path

DOWNTOWN = {"xmin": -73.9901, "ymin": 40.755488, "xmax": -73.98, "ymax": 40.76206}
CROSS_STREET = {"xmin": -73.99, "ymin": 40.76, "xmax": -73.98, "ymax": 40.76}
WEST = {"xmin": -180, "ymin": -90, "xmax": -90, "ymax": 90}


def building_extract_heights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an extract of downtown buildings and return their non-null heights rounded to the nearest metre."""
    downtown = read_features(
        spark, inputs.release(spark, data_dir, "map_building"), "building", DOWNTOWN
    )
    extract = write_extract(
        downtown, output_dir or new_scratch_path(spark, "downtown"), overwrite=True
    )
    return extract.where("height IS NOT NULL").select(
        "id", bround("height").alias("height"), "geometry"
    )


BUILDING_EXTRACT_HEIGHTS_SQL = """
    SELECT id, round_even(height, 0) AS height, geometry
    FROM map_building
    WHERE bbox.xmax >= -73.9901 AND bbox.xmin <= -73.98 AND bbox.ymax >= 40.755488 AND bbox.ymin <= 40.76206
      AND height IS NOT NULL
"""


def clustered_extract_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all buildings spatially clustered and return the per-file extents that let bbox filters skip files."""
    (buildings,) = inputs.layers(spark, data_dir, "map_building")
    output_dir = new_scratch_path(spark, "clustered")
    write_extract(
        cluster_by_location(buildings), output_dir, options={"row_group_size": 50_000}
    )
    by_file = read_features(
        spark, output_dir, "building", options={"filename": True}
    ).groupBy("filename")
    index = by_file.agg(count("*").alias("features"), extent_agg().alias("bbox"))
    return index.select("filename", "features", *bounds())


def county_extract_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write US counties to a new extract and reconcile its columns, row counts and areas against the source."""
    areas = adopt_features(
        inputs.table(spark, data_dir, "map_division_area"), "division_area"
    )
    source = areas.where("subtype = 'county' AND country = 'US'")
    extract = write_extract(source, new_scratch_path(spark, "counties"))
    combined = stack(
        source.withColumn("copied", lit(False)), extract.withColumn("copied", lit(True))
    )
    with_area = combined.select(
        "region",
        "copied",
        coalesce(geometry.area_m2("geometry"), lit(0.0)).alias("area"),
    )
    return with_area.groupBy("region").agg(
        expr("count_if(NOT copied) AS source_rows"),
        expr("count_if(copied) AS extract_rows"),
        expr("sum(IF(copied, 0, area)) AS source_area_m2"),
        expr("sum(IF(copied, area, 0)) AS extract_area_m2"),
        lit(source.columns == extract.columns).alias("same_columns"),
    )


def extract_overwrite_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write several layers to one directory. Later writes need ``overwrite``, which replaces only that type."""
    buildings, parts, places = inputs.layers(
        spark, data_dir, "map_building", "map_building_part", "map_place"
    )
    output_dir = new_scratch_path(spark, "layers")
    write_extract(buildings, output_dir)
    with suppress(FileExistsError):
        write_extract(places, output_dir)
    write_extract(parts, output_dir, overwrite=True)
    write_extract(buildings.where("height > 20"), output_dir, overwrite=True)
    return stack(
        *(
            layer.select("theme", "type", "id")
            for layer in open_layers(spark, output_dir).values()
        )
    )


EXTRACT_OVERWRITE_GUARD_SQL = """
    SELECT theme, type, id FROM map_building WHERE height > 20
    UNION ALL
    SELECT theme, type, id FROM map_building_part
"""


def save_whole_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write places and the full base theme, then overwrite that theme with only its parks, lakes and forests."""
    root = inputs.release(spark, data_dir, "map_base", "map_place")
    output_dir = new_scratch_path(spark, "theme")
    base = read_features(spark, root, "*", theme="base")
    write_extract(read_features(spark, root, "place"), output_dir)
    write_extract(base, output_dir, overwrite=True)
    write_extract(
        base.where("subtype IN ('park', 'lake', 'forest')"), output_dir, overwrite=True
    )
    extract = stack(*open_layers(spark, output_dir).values())
    return extract.selectExpr(
        "theme", "type", "id", "subtype", "names.primary AS name", "geometry"
    )


SAVE_WHOLE_THEME_SQL = """
    SELECT theme, type, id, subtype, names.primary AS name, geometry
    FROM map_base
    WHERE subtype IN ('park', 'lake', 'forest')
    UNION ALL
    SELECT theme, type, id, NULL, names.primary, geometry FROM map_place
"""


def extract_backfill_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a rail layer without its ``theme`` and ``type`` partition columns, which the extract backfills."""
    segments = read_features(
        spark, inputs.release(spark, data_dir, "map_segment"), "segment"
    )
    rail = segments.where("subtype = 'rail'").select("id", "names", "geometry")
    extract = write_extract(rail, new_scratch_path(spark, "rail"))
    return extract.selectExpr(
        "id", "names.primary AS name", "geometry", "theme", "type"
    )


EXTRACT_BACKFILL_PARTITIONS_SQL = """
    SELECT id, names.primary AS name, geometry, theme, type FROM map_segment WHERE subtype = 'rail'
"""


def extract_writer_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all addresses with a custom row group size and summarize the extract by country."""
    (addresses,) = inputs.layers(spark, data_dir, "map_address")
    extract = write_extract(
        addresses,
        new_scratch_path(spark, "addresses"),
        options={"row_group_size": 100_000},
    )
    return _summarize_layers([extract], "country").withColumnRenamed(
        "features", "addresses"
    )


EXTRACT_WRITER_OPTIONS_SQL = """
    SELECT country, count(*) AS addresses, count(DISTINCT id) AS distinct_ids,
           coalesce(sum(octet_length(geometry)), 0)::BIGINT AS geometry_bytes
    FROM map_address
    GROUP BY country
"""


def snapshot_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a temporary snapshot of the places along one street, selected by a zero-height bounding box."""
    (places,) = inputs.layers(spark, data_dir, "map_place")
    snapshot_df = snapshot(spatial_filter(places, CROSS_STREET))
    attribute_exprs = "names.primary AS name", "categories.primary AS category"
    return snapshot_df.selectExpr("id", *attribute_exprs, "geometry", "theme", "type")


SNAPSHOT_PLACES_SQL = """
    SELECT id, names.primary AS name, categories.primary AS category, geometry, theme, type
    FROM map_place
    WHERE bbox.xmax >= -73.99 AND bbox.xmin <= -73.98 AND bbox.ymax >= 40.76 AND bbox.ymin <= 40.76
"""


def adopt_query_as_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag a query result (buildings that have parts) as a feature layer and write it like release data."""
    buildings, parts = inputs.tables(
        spark, data_dir, "map_building", "map_building_part"
    )
    part_counts = parts.groupBy(col("building_id").alias("id")).agg(
        count("*").alias("parts")
    )
    features = adopt_features(
        buildings.select("id", "geometry", "bbox").join(part_counts, "id"), "building"
    )
    # The first layer tag takes precedence, so a later call cannot reassign these rows to another type.
    extract = write_extract(
        adopt_features(features, "place"), new_scratch_path(spark, "adopted")
    )
    return extract.select("id", "parts", "geometry", "theme", "type")


ADOPT_QUERY_AS_FEATURES_SQL = """
    SELECT b.id, count(*) AS parts, b.geometry, 'buildings' AS theme, 'building' AS type
    FROM map_building b JOIN map_building_part p ON p.building_id = b.id
    GROUP BY b.id, b.geometry
"""


def extracts_per_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition buildings into one extract per region in a single pass, then summarize the written files."""
    regions = inputs.read_land_areas(spark, data_dir, "region", "area_id", "region")
    joined = spatial_join(
        inputs.read_repartitioned(spark, data_dir, "map_building"),
        regions.drop("region"),
    )
    extracts = write_extracts_by(
        joined,
        "area_id",
        output_dir or new_scratch_path(spark, "regions"),
        overwrite=True,
    )
    region_stats = extracts.groupBy("area_id").agg(
        count("*").alias("buildings"), F.max("height").alias("max_height")
    )
    return (
        regions.select("area_id", "region")
        .join(region_stats, "area_id", "left")
        .fillna(0, "buildings")
    )


def refresh_place_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a places extract, merge the next release into it, and report the merge action for each place."""
    old_places, new_places = inputs.layers(
        spark, data_dir, "map_place", "map_place_next"
    )
    output_dir = new_scratch_path(spark, "places")
    write_extract(old_places, output_dir)
    merged = refresh_extract(output_dir, new_places).join(
        old_places.selectExpr("id", "version AS was"), "id", "left"
    )
    return merged.selectExpr(
        "id",
        "CASE WHEN was IS NULL THEN 'inserted' WHEN version > was THEN 'updated' ELSE 'kept' END AS action",
        "version",
        "names.primary AS name",
        "categories.primary AS category",
        "geometry",
        "operating_status",
    )


REFRESH_PLACE_EXTRACT_SQL = """
    SELECT n.id, if(o.id IS NULL, 'inserted', 'updated') AS action, n.version, n.names.primary AS name,
           n.categories.primary AS category, n.geometry, n.operating_status
    FROM map_place_next n LEFT JOIN map_place o ON o.id = n.id
    WHERE o.id IS NULL OR n.version > o.version
    UNION ALL
    SELECT o.id, 'kept', o.version, o.names.primary, o.categories.primary, o.geometry, NULL
    FROM map_place o JOIN map_place_next n ON o.id = n.id AND n.version <= o.version
"""


def mirror_country_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror every US layer, resuming after a simulated interruption, and summarize the result.

    The first run stops about halfway through the layers, leaving one partially written (``WEST`` only). The second
    resumes from the output directory alone: it skips completed layers and writes the rest, including the partial one.
    """
    tables = zip(
        inputs.RELEASE_TABLES.values(),
        inputs.tables(spark, data_dir, *inputs.RELEASE_TABLES),
    )
    sources = {
        layer: df.where(col("type") == layer.type)
        for layer_spec, df in tables
        for layer in layer_spec.types()
    }
    country = Area.of(
        spark,
        sources[Layer.of("division_area")].where(
            "subtype = 'country' AND country = 'US'"
        ),
    )
    output_dir = new_scratch_path(spark, "mirror")

    *completed_layers, partial_layer = list(sources)[: len(sources) // 2]
    first_run = Mirror(spark, output_dir, data_dir, country)
    first_run.copy({layer: sources[layer] for layer in completed_layers})
    first_run.write(partial_layer, spatial_filter(sources[partial_layer], WEST))

    Mirror(spark, output_dir, data_dir, country).copy(sources)
    return _summarize_layers(open_layers(spark, output_dir).values(), "theme", "type")


def open_remote_release(
    spark: SparkSession, data_dir: str, uri: str | None = None, region: str = "US-DC"
) -> DataFrame:
    """Download every layer of one region from the release at ``uri`` and summarize the result.

    Supports any file system that Spark is configured for. If ``uri`` is omitted, the input tables are published
    to the shared directory and read through its URI.
    """
    uri = uri or qualify_path(
        spark, inputs.release(spark, data_dir, *inputs.RELEASE_TABLES)
    )
    areas = read_features(spark, uri, "division_area")
    boundary = areas.where((col("subtype") == "region") & (col("region") == region))
    return _summarize_layers(
        mirror_release(
            spark, uri, new_scratch_path(spark, "download"), boundary
        ).values(),
        "theme",
        "type",
    )


def _summarize_layers(layers: Iterable[DataFrame], *keys: str) -> DataFrame:
    """Compute reconciliation metrics grouped by ``keys``: row count, distinct IDs and geometry size in bytes."""
    combined = stack(*(layer.select(*keys, "id", "geometry") for layer in layers))
    return combined.groupBy(*keys).agg(
        count("*").alias("features"),
        count_distinct("id").alias("distinct_ids"),
        expr("sum(coalesce(length(geometry), 0)) AS geometry_bytes"),
    )
