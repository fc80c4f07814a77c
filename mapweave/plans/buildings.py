"""Building jobs: aggregations, rankings, density grids, duplicate detection and connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    try_divide,
)

from mapweave.functions import geometry
from mapweave.functions.boxes import grid_cell, is_complete
from mapweave.models.height import predict_heights
from mapweave.operators.balance import lookup_join
from mapweave.operators.footprints import near_duplicates, touching_groups
from mapweave.operators.ordering import sample_per_group, top_with_ties, with_sequence
from mapweave.plans import inputs

# Density grid resolutions in cells per degree. Each must divide the finest so that cells roll up exactly.
GRID_RESOLUTIONS = (1, 16, 256)


def _read_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "map_building")


def building_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize building counts, heights, floors and attribute completeness by subtype and class."""
    by_class = _read_buildings(spark, data_dir).groupBy("subtype", "class")
    return by_class.agg(
        count("*").alias("buildings"),
        count("names.primary").alias("named"),
        count("height").alias("with_height"),
        F.min("height").alias("min_height"),
        avg("height").alias("mean_height"),
        F.max("height").alias("max_height"),
        F.sum("num_floors").alias("total_floors"),
    )


BUILDING_CLASS_SUMMARY_SQL = """
    SELECT subtype, class, count(*) AS buildings, count(names.primary) AS named, count(height) AS with_height,
           min(height) AS min_height, avg(height) AS mean_height, max(height) AS max_height,
           sum(num_floors)::BIGINT AS total_floors
    FROM map_building
    GROUP BY subtype, class
"""


def building_height_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buildings by height within each class, adding the lag, lead and running total of height."""
    heights = (
        _read_buildings(spark, data_dir)
        .where("height IS NOT NULL")
        .select("id", "class", "height")
    )
    return with_sequence(
        heights, ["class"], [desc("height"), "id"], "height"
    ).selectExpr(
        *heights.columns,
        "position",
        "rank AS height_rank",
        "previous AS previous_height",
        "next AS next_height",
        "running AS running_height",
    )


BUILDING_HEIGHT_RANKS_SQL = """
    SELECT id, class, height, row_number() OVER in_order AS position,
           rank() OVER (PARTITION BY class ORDER BY height DESC) AS height_rank,
           lag(height) OVER in_order AS previous_height, lead(height) OVER in_order AS next_height,
           sum(height) OVER in_order AS running_height
    FROM map_building
    WHERE height IS NOT NULL
    WINDOW in_order AS (PARTITION BY class ORDER BY height DESC, id)
"""


def tallest_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 tallest buildings, including ties."""
    tallest = top_with_ties(_read_buildings(spark, data_dir), "height", 100)
    return tallest.selectExpr(
        "id", "names.primary AS name", "height", "rank AS height_rank"
    )


TALLEST_BUILDINGS_SQL = """
    SELECT id, names.primary AS name, height, rank() OVER (ORDER BY height DESC) AS height_rank
    FROM map_building
    WHERE height IS NOT NULL
    QUALIFY height_rank <= 100
"""


def approx_height_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate height quantiles per class for legends and outlier thresholds, with at most 0.05% rank error."""
    with_height = _read_buildings(spark, data_dir).where("height IS NOT NULL")
    quantiles = percentile_approx("height", [0.5, 0.9, 0.99], 2000).alias("quantiles")
    stats = with_height.groupBy("class").agg(count("*").alias("buildings"), quantiles)
    return stats.selectExpr(
        "class",
        "buildings",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )


def building_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate building counts and heights per grid cell at three resolutions, rolled up from the finest."""
    max_res = GRID_RESOLUTIONS[-1]
    metrics = (
        "count(*) AS buildings",
        "count(height) AS measured",
        "sum(height) AS total",
        "max(height) AS tallest",
    )
    cells = (
        _read_buildings(spark, data_dir)
        .where(is_complete())
        .groupBy(*grid_cell(max_res))
        .agg(*map(expr, metrics))
    )
    rollup_keys = [
        expr(f"int(floor({axis} * cells_per_degree / {max_res})) AS {axis}")
        for axis in ("cell_x", "cell_y")
    ]
    return (
        cells.withColumn("cells_per_degree", explode(lit(list(GRID_RESOLUTIONS))))
        .groupBy("cells_per_degree", *rollup_keys)
        .agg(
            F.sum("buildings").alias("buildings"),
            try_divide(F.sum("total"), F.sum("measured")).alias("mean_height"),
            F.max("tallest").alias("max_height"),
        )
    )


BUILDING_DENSITY_GRID_SQL = """
    SELECT cells_per_degree, floor(x * cells_per_degree)::INT AS cell_x, floor(y * cells_per_degree)::INT AS cell_y,
           count(*) AS buildings, avg(height) AS mean_height, max(height) AS max_height
    FROM (SELECT unnest([1, 16, 256]) AS cells_per_degree, height,
                 (bbox.xmin + bbox.xmax) / 2 AS x, (bbox.ymin + bbox.ymax) / 2 AS y
          FROM map_building)
    WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY 1, 2, 3
"""


def map_sample_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a stratified sample of 20 buildings per grid cell, with weights, so sparse areas stay visible on a map."""
    building_cells = (
        _read_buildings(spark, data_dir)
        .where(is_complete())
        .select("id", *grid_cell(16))
    )
    return sample_per_group(building_cells, ["cell_x", "cell_y"], "id", 20).select(
        "id", "cell_x", "cell_y", "weight"
    )


def building_part_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate parts per building, filling in missing heights and counting parts disjoint from the footprint."""
    buildings, parts = inputs.tables(
        spark, data_dir, "map_building", "map_building_part"
    )
    footprints = buildings.selectExpr(
        "id AS building_id", "height AS own_height", "geometry AS footprint"
    )
    joined = lookup_join(
        parts.select("building_id", "height", "geometry"), footprints, "building_id"
    )
    flagged = joined.withColumn("stray", ~geometry.intersects("geometry", "footprint"))
    return flagged.groupBy("building_id").agg(
        count("*").alias("parts"),
        F.max("height").alias("top_height"),
        coalesce(F.max("own_height"), F.max("height")).alias("best_height"),
        count_if("stray").alias("stray_parts"),
    )


def overlapping_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate buildings: pairs of valid footprints that overlap by at least 50%."""
    buildings = inputs.read_repartitioned(spark, data_dir, "map_building")
    return near_duplicates(buildings, "id", 0.5).toDF(
        "building_a", "building_b", "overlap"
    )


def attached_building_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each building to a connected component of touching footprints, such as a row of houses."""
    return touching_groups(_read_buildings(spark, data_dir), "id").withColumnRenamed(
        "id", "building_id"
    )


def building_height_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every building's height for 3D maps. Use rows with role ``test`` to evaluate the model."""
    return predict_heights(_read_buildings(spark, data_dir))
