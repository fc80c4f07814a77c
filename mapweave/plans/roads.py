"""Road network jobs: routable edges, length per county, connected components, and reachability from hospitals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapweave.functions import geometry
from mapweave.operators.components import label_groups
from mapweave.operators.grid import shape_pairs
from mapweave.operators.proximity import distance_join, with_position
from mapweave.operators.routing import build_segment_links, find_shortest_paths
from mapweave.operators.splitting import split_at_connectors
from mapweave.plans import inputs
from mapweave.storage import new_scratch_path


def split_segments_at_connectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each transport segment at its connectors and write the result as a table of routable edges."""
    segments = inputs.read_repartitioned(spark, data_dir, "map_segment")
    edges = split_at_connectors(
        segments.selectExpr(
            "id AS segment_id", "subtype", "class", "connectors", "geometry"
        )
    )
    output_dir = output_dir or new_scratch_path(spark, "edges")
    edges.selectExpr(
        "segment_id", "piece", "* EXCEPT (segment_id, piece)"
    ).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def road_length_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum clipped road length in metres per county and class. A road along a boundary counts for both counties."""
    roads = inputs.read_roads(spark, data_dir).select("id", "class", "geometry", "bbox")
    pairs = shape_pairs(roads, inputs.counties(spark, data_dir))
    clipped_lengths = pairs.withColumn(
        "inside", geometry.length_within("left_shape", "right_shape")
    )
    return (
        clipped_lengths.groupBy("county_id", "class")
        .agg(F.sum("inside.metres").alias("length_m"))
        .where("length_m >= 1")
    )


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each road with its connected component. Small components are unreachable from the main network.

    Edges link each road's first connector to its others, which avoids a pairwise join of roads at high-degree nodes.
    """
    roads = inputs.read_roads(spark, data_dir).selectExpr(
        "id AS segment_id",
        "array_compact(connectors.connector_id) AS stops",
        "try_element_at(stops, 1) AS node",
    )
    edges = roads.selectExpr(
        "node AS a",
        "explode(IF(size(stops) > 1, slice(stops, 2, size(stops)), stops)) AS b",
    )
    components = label_groups(roads.drop("stops"), "segment_id", edges)
    return components.toDF("segment_id", "component_id", "component_size")


def hospital_road_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connectors within two kilometres by road of any connector that is within 100 metres of a hospital."""
    connectors = with_position(
        inputs.table(spark, data_dir, "map_connector").selectExpr(
            "id AS node", "geometry"
        )
    )
    hospitals = (
        inputs.read_hospitals(spark, data_dir)
        .selectExpr("position AS hospital")
        .distinct()
    )
    source_nodes = distance_join(connectors, "position", hospitals, "hospital", 100)
    shortest_paths = find_shortest_paths(
        build_segment_links(inputs.read_roads(spark, data_dir)), source_nodes, 2000
    )
    return shortest_paths.toDF("connector_id", "distance_m")
