"""Place jobs: labels, catchments, duplicate detection, clustering, and release diffs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    struct,
    try_element_at,
    when,
)

from mapweave.functions import geometry
from mapweave.functions.sphere import MILE_M, distance_m
from mapweave.functions.text import normalize
from mapweave.models.category import predict_categories
from mapweave.operators.balance import expand_member_pairs
from mapweave.operators.clustering import density_clusters
from mapweave.operators.proximity import (
    count_within_distance,
    distance_join,
    with_position,
)
from mapweave.operators.summaries import stack
from mapweave.plans import inputs
from mapweave.sources.release import read_features
from mapweave.storage import materialize

# Place fields compared between releases, in reporting order.
COMPARED_FIELDS = {
    "category": "categories.primary",
    "confidence": "confidence",
    "geometry": "geometry",
    "name": "names.primary",
}


def _read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "map_place")


def mountain_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select high-confidence mountains from the entire places theme and flatten their nested attributes."""
    places = read_features(
        spark, inputs.release(spark, data_dir, "map_place"), "*", theme="places"
    )
    return places.where(
        "categories.primary = 'mountain' AND confidence > 0.9"
    ).selectExpr(
        "id",
        "names.primary AS primary_name",
        "bbox.xmin AS x",
        "bbox.ymin AS y",
        "categories.primary AS main_category",
        "try_element_at(sources.dataset, 1) AS primary_source",
        "confidence",
        "geometry",
    )


MOUNTAIN_PLACES_SQL = """
    SELECT id, names.primary AS primary_name, bbox.xmin AS x, bbox.ymin AS y, categories.primary AS main_category,
           sources[1].dataset AS primary_source, confidence, geometry
    FROM map_place
    WHERE categories.primary = 'mountain' AND confidence > 0.9
"""


def localized_names(
    spark: SparkSession, data_dir: str, languages: tuple[str, ...] = ("fr", "en")
) -> DataFrame:
    """Label each place in the first available language in ``languages``, falling back to its primary name."""
    candidates = {
        language: try_element_at("names.common", lit(language))
        for language in languages
    }
    candidates["primary"] = col("names.primary")
    return _read_places(spark, data_dir).select(
        "id",
        coalesce(*candidates.values()).alias("label"),
        coalesce(
            *(when(name.isNotNull(), source) for source, name in candidates.items())
        ).alias("label_from"),
        expr(
            "coalesce(array_size(array_compact(map_values(names.common))), 0) AS translations"
        ),
    )


LOCALIZED_NAMES_SQL = """
    SELECT id, coalesce(names.common['fr'], names.common['en'], names.primary) AS label,
           CASE WHEN names.common['fr'] IS NOT NULL THEN 'fr' WHEN names.common['en'] IS NOT NULL THEN 'en'
                WHEN names.primary IS NOT NULL THEN 'primary' END AS label_from,
           coalesce(list_count(map_values(names.common)), 0)::INT AS translations
    FROM map_place
"""


def frequent_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains, with approximate counts: names shared by roughly 0.15% or more of all named places.

    Merging a fixed-size frequent-items sketch across tasks avoids shuffling the names. The count error is
    below 0.03% of the number of places.
    """
    names = _read_places(spark, data_dir).selectExpr("names.primary AS name").dropna()
    sketch = names.selectExpr(
        "count(*) AS named", "approx_top_k(name, 1000, 10000) AS frequent"
    )
    name_counts = sketch.selectExpr("named", "inline(frequent) AS (name, places)")
    return name_counts.where("places >= 0.0015 * named").drop("named")


def airport_catchment_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count other places and theatres within ten miles of each airport, with the distance to the nearest theatre."""
    places = _read_places(spark, data_dir).selectExpr(
        "id AS airport_id", "categories.primary AS category", "geometry"
    )
    airports = with_position(places.where("category = 'airport'"))
    is_theatre = col("category") == "theatre"
    counts = count_within_distance(
        airports, "airport_id", with_position(places), 10 * MILE_M, is_theatre
    )
    return counts.selectExpr(
        "airport_id",
        "points - 1 AS places",
        "marked AS theatres",
        "nearest_marked_m AS nearest_theatre_m",
    )


def duplicate_place_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of places within 50 metres of each other that have the same name, ignoring case and spacing.

    Listings are grouped by name and position first to avoid redundant distance calculations.
    """
    listings = with_position(
        _read_places(spark, data_dir).select(
            "id", "geometry", normalize("names.primary").alias("name")
        )
    )
    listings = materialize(listings, "listings").dropna(subset="name")
    listing_groups = materialize(listings.groupBy("name", "position").count(), "spots")
    left = listing_groups.withColumnRenamed("position", "at_a")
    right = listing_groups.selectExpr("name", "position AS at_b")
    group_pairs = distance_join(left, "at_a", right, "at_b", 50, on=["name"]).where(
        "at_a < at_b OR at_a = at_b AND count > 1"
    )
    value_exprs = (
        f"struct(name, at_{side} AS position) AS value_{side}" for side in "ab"
    )
    group_pairs = group_pairs.selectExpr(*value_exprs, "name", "distance_m")
    place_pairs = expand_member_pairs(
        group_pairs, listings.selectExpr("id AS key", "struct(name, position) AS value")
    )
    return place_pairs.selectExpr("a AS place_a", "b AS place_b", "name", "distance_m")


def place_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commercial districts by density-based clustering, with a minimum of five places within 100 metres."""
    places = with_position(
        _read_places(spark, data_dir).selectExpr("id AS place_id", "geometry")
    )
    return density_clusters(places, "place_id", 100, 5)


def place_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each place's category from its name. Rows with role ``test`` form the evaluation set."""
    places = _read_places(spark, data_dir)
    return predict_categories(
        places.selectExpr(
            "id", "names.primary AS name", "categories.primary AS category"
        )
    )


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return places added, removed or changed between two releases, with the changed fields and distance moved."""
    compared_struct = struct(
        *(col(column).alias(field) for field, column in COMPARED_FIELDS.items())
    )
    old_places, new_places = inputs.tables(
        spark, data_dir, "map_place", "map_place_next"
    )
    joined = old_places.select("id", compared_struct.alias("old")).join(
        new_places.select("id", compared_struct.alias("new")), "id", "full"
    )
    changed_fields = concat_ws(
        ",",
        *(
            when(expr(f"NOT old.{name} <=> new.{name}"), name)
            for name in COMPARED_FIELDS
        ),
    )
    geometry_changed = col("old.geometry") != col("new.geometry")
    changes = joined.where("old IS DISTINCT FROM new").select(
        "id",
        expr(
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change"
        ),
        when(expr("old IS NOT NULL AND new IS NOT NULL"), changed_fields).alias(
            "fields"
        ),
        *(
            geometry.position(when(geometry_changed, col(f"{side}.geometry"))).alias(
                f"{side}_at"
            )
            for side in ("old", "new")
        ),
    )
    return changes.select(
        "id", "change", "fields", distance_m("old_at", "new_at").alias("moved_m")
    )


def release_set_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the union, intersection and both differences of two releases' (name, category) pairs in one shuffle."""
    releases = zip(
        inputs.tables(spark, data_dir, "map_place", "map_place_next"), (False, True)
    )
    key_exprs = "names.primary AS name", "categories.primary AS category"
    tagged_pairs = stack(
        *(
            places.selectExpr(*key_exprs, f"{is_new} AS is_new")
            for places, is_new in releases
        )
    )
    operation = (
        when(bool_and("is_new"), "only_new")
        .when(bool_or("is_new"), "intersection")
        .otherwise("only_old")
    )
    distinct_pairs = tagged_pairs.groupBy("name", "category").agg(
        operation.alias("own")
    )
    return distinct_pairs.selectExpr(
        "explode(array('union', own)) AS operation", "name", "category"
    )


RELEASE_SET_OPERATIONS_SQL = """
    WITH old AS (SELECT names.primary AS name, categories.primary AS category FROM map_place),
         new AS (SELECT names.primary AS name, categories.primary AS category FROM map_place_next)
    SELECT 'union' AS operation, * FROM (FROM old UNION FROM new)
    UNION ALL SELECT 'intersection', * FROM (FROM old INTERSECT FROM new)
    UNION ALL SELECT 'only_old', * FROM (FROM old EXCEPT FROM new)
    UNION ALL SELECT 'only_new', * FROM (FROM new EXCEPT FROM old)
"""
