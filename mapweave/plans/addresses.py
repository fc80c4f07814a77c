"""Address jobs: deduplication, coverage, geocoding, snapping and service territories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    min_by,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_element_at,
    when,
    xxhash64,
)

from mapweave.functions import geometry
from mapweave.functions.batch import evaluate_once
from mapweave.functions.sphere import distance_m
from mapweave.functions.text import normalize
from mapweave.models.hubs import assign_hubs
from mapweave.operators.balance import lookup_join
from mapweave.operators.proximity import with_position
from mapweave.operators.snapping import snap_to_lines
from mapweave.plans import inputs

ADDRESS_FIELDS = ("country", "postcode", "street", "number", "unit")


def distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate addresses on their normalised fields, merging duplicate rows, ids and formatting variants."""
    addresses = inputs.table(spark, data_dir, "map_address")
    normalized = addresses.select(
        "id", *(normalize(field).alias(field) for field in ADDRESS_FIELDS)
    )
    counts_per_id = normalized.groupBy(*ADDRESS_FIELDS, "id").count()
    return counts_per_id.groupBy(*ADDRESS_FIELDS).agg(
        F.min("id").alias("first_id"),
        count("*").alias("distinct_ids"),
        F.sum("count").alias("records"),
    )


_NORMALIZED_SQL = r"nullif(trim(regexp_replace(lower(nfc_normalize({0})), '[ \t\n\v\f\r]+', ' ', 'g'), ' '), '') AS {0}"

DISTINCT_ADDRESSES_SQL = f"""
    SELECT {", ".join(map(_NORMALIZED_SQL.format, ADDRESS_FIELDS))},
           min(id) AS first_id, count(DISTINCT id) AS distinct_ids, count(*) AS records
    FROM map_address
    GROUP BY ALL
"""


def approx_address_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct postcodes and streets per country.

    Theta sketches of 2^14 entries are exact up to that cardinality and accurate to about 1% above it,
    regardless of row order or duplicates.
    """

    def approx_distinct(*fields: str) -> Column:
        not_null_sql = " AND ".join(f"{field} IS NOT NULL" for field in fields)
        return theta_sketch_estimate(
            theta_sketch_agg(when(expr(not_null_sql), xxhash64(*fields)), 14)
        )

    by_country = inputs.table(spark, data_dir, "map_address").groupBy("country")
    return by_country.agg(
        count("*").alias("records"),
        approx_distinct("postcode").alias("postcodes"),
        approx_distinct("postcode", "street").alias("streets"),
    )


def geocode_place_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each place's first address against the address layer and compute the distance to the match."""
    places, addresses = inputs.tables(spark, data_dir, "map_place", "map_address")
    address_line = concat(normalize("number"), lit(" "), normalize("street"))
    address_lookup = (
        addresses.select(
            "id", "geometry", _address_key("country", "postcode", address_line)
        )
        .distinct()
        .groupBy("key")
        .agg(
            count("*").alias("candidates"),
            F.min("id").alias("address_id"),
            min_by("geometry", "id").alias("door"),
        )
    )
    place_addresses = places.withColumn(
        "own", try_element_at("addresses", lit(1))
    ).select(
        col("id").alias("place_id"),
        "geometry",
        _address_key("own.country", "own.postcode", normalize("own.freeform")),
    )
    matched = lookup_join(place_addresses, address_lookup, "key", "left").fillna(
        0, "candidates"
    )
    geocoded = matched.withColumns(
        {
            "place_at": geometry.position("geometry"),
            "door_at": geometry.position("door"),
        }
    )
    return geocoded.select(
        "place_id",
        "candidates",
        "address_id",
        distance_m("place_at", "door_at").alias("offset_m"),
    )


def _address_key(country: str, postcode: str, line: Column) -> Column:
    """Build the address join key, which is null if any part is null.

    Normalised text contains no newlines, so the newline delimiter is unambiguous.
    """
    return evaluate_once(
        concat(normalize(country), lit("\n"), normalize(postcode), lit("\n"), line)
    ).alias("key")


def nearest_road_to_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest road within 200 metres of each address, or nulls if there is none."""
    addresses = inputs.read_distinct_address_points(spark, data_dir)
    roads = inputs.read_roads(spark, data_dir).withColumnRenamed("id", "segment_id")
    snapped = snap_to_lines(
        with_position(addresses), "address_id", roads, "segment_id", 200
    )
    return addresses.select("address_id").join(snapped, "address_id", "left")


def address_service_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit twelve hub locations and assign each address to a hub."""
    return assign_hubs(
        with_position(inputs.read_distinct_address_points(spark, data_dir)), 12
    )
