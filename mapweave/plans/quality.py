"""Data quality checks for a release: geometry validity, naming, referential integrity, and source provenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from mapweave.functions import geometry
from mapweave.operators.balance import lookup_join
from mapweave.operators.summaries import stack
from mapweave.plans import inputs

# Foreign keys between layers, as (referencing table, SQL array of referenced ids, referenced table).
FOREIGN_KEYS = {
    "part_building": ("map_building_part", "array(building_id)", "map_building"),
    "segment_connector": (
        "map_segment",
        "array_distinct(connectors.connector_id)",
        "map_connector",
    ),
    "area_division": ("map_division_area", "array(division_id)", "map_division"),
    "division_parent": ("map_division", "array(parent_division_id)", "map_division"),
}


def validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify base, building and area geometries as missing, unreadable, empty, invalid or valid, with a reason."""
    layers = (
        inputs.read_repartitioned(spark, data_dir, name)
        for name in ("map_base", "map_building", "map_division_area")
    )
    features = stack(*(layer.select("type", "id", "geometry") for layer in layers))
    return features.withColumn("check", geometry.validity("geometry")).select(
        "type", "id", "check.*"
    )


def county_acceptance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count counties per region, and check that all have "County" in their name and a valid geometry."""
    counties = inputs.table(spark, data_dir, "map_division_area").where(
        "subtype = 'county'"
    )
    checked_counties = counties.withColumn("check", geometry.validity("geometry"))
    return checked_counties.groupBy("country", "region").agg(
        count("*").alias("counties"),
        expr("bool_and(contains(names.primary, 'County') IS TRUE) AS all_named"),
        expr("bool_and(check.status = 'valid') AS all_valid"),
    )


def reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that do not exist in the referenced layer."""
    table_names = sorted(
        {
            name
            for source, _, target in FOREIGN_KEYS.values()
            for name in (source, target)
        }
    )
    layers = dict(zip(table_names, inputs.tables(spark, data_dir, *table_names)))
    references, target_keys = [], []
    for fk_name, (source, ids_expr, target) in FOREIGN_KEYS.items():
        label_expr = f"'{fk_name}' AS link"
        references.append(
            layers[source].selectExpr(
                label_expr, "id AS feature_id", f"explode({ids_expr}) AS missing_id"
            )
        )
        target_keys.append(layers[target].selectExpr(label_expr, "id AS missing_id"))
    dangling_refs = lookup_join(
        stack(*references).dropna(),
        stack(*target_keys),
        ["link", "missing_id"],
        "left_anti",
    )
    return dangling_refs.select("link", "feature_id", "missing_id")


REFERENCE_INTEGRITY_SQL = """
    SELECT DISTINCT * FROM (
        SELECT 'part_building' AS link, id AS feature_id, building_id AS missing_id
        FROM map_building_part WHERE building_id NOT IN (SELECT id FROM map_building)
        UNION ALL
        SELECT 'segment_connector', id, c.connector_id
        FROM (SELECT id, unnest(connectors) AS c FROM map_segment)
        WHERE c.connector_id NOT IN (SELECT id FROM map_connector)
        UNION ALL
        SELECT 'area_division', id, division_id
        FROM map_division_area WHERE division_id NOT IN (SELECT id FROM map_division)
        UNION ALL
        SELECT 'division_parent', id, parent_division_id
        FROM map_division WHERE parent_division_id NOT IN (SELECT id FROM map_division)
    ) WHERE missing_id IS NOT NULL
"""


def source_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature count, primary source count and latest update time per layer and source dataset.

    Only the first occurrence of a dataset in a feature's source list is counted, which avoids shuffling ids.
    """
    features = inputs.union_tables(
        spark, data_dir, ["map_building", "map_place", "map_segment"], "type", "sources"
    )
    exploded_sources = features.selectExpr(
        "type",
        "sources.dataset AS datasets",
        "posexplode_outer(sources) AS (at, source)",
    )
    is_duplicate_expr = (
        "exists(slice(datasets, 1, at), earlier -> earlier <=> source.dataset)"
    )
    return exploded_sources.groupBy("type", "source.dataset").agg(
        expr(f"count_if(coalesce(at, 0) = 0 OR NOT {is_duplicate_expr}) AS features"),
        expr("count_if(coalesce(at, 0) = 0) AS main_features"),
        F.max("source.update_time").alias("latest_update"),
    )


SOURCE_PROVENANCE_SQL = """
    WITH features AS (
        SELECT type, id, if(len(sources) > 0, sources, [NULL]) AS sources
        FROM (FROM map_building UNION ALL BY NAME FROM map_place UNION ALL BY NAME FROM map_segment)
    ), mentions AS (
        SELECT type, id, sources[1].dataset AS main, unnest(sources) AS source FROM features
    )
    SELECT type, source.dataset AS dataset, count(DISTINCT id) AS features,
           count(DISTINCT id) FILTER (main IS NOT DISTINCT FROM source.dataset) AS main_features,
           max(source.update_time) AS latest_update
    FROM mentions
    GROUP BY 1, 2
"""
