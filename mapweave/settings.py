"""Configurable size thresholds for selecting execution strategies."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting in the Spark session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size at which one side of a spatial join is broadcast instead of shuffled.
BROADCAST_BYTES = Setting("spark.mapweave.broadcastBytes", 128 << 20)

# Maximum measured size of the geometries that a filter or locator sends to every task instead of joining them.
RESIDENT_BYTES = Setting("spark.mapweave.residentBytes", 32 << 20)

# Maximum rows per key in a single task. Skewed keys above this limit are split.
ROWS_PER_TASK = Setting("spark.mapweave.rowsPerTask", 250_000)

# Maximum pairs per join key in a single task. Skewed keys above this limit are split.
PAIRS_PER_TASK = Setting("spark.mapweave.pairsPerTask", 25_000_000)

# Maximum number of graph edges that a task holds in memory at once.
LINKS_PER_TASK = Setting("spark.mapweave.linksPerTask", 500_000)

# Geometry size above which an overlay tile is split.
TILE_BYTES = Setting("spark.mapweave.tileBytes", 32 << 10)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return :data:`BROADCAST_BYTES`, capped at 1/16 of the driver heap, where broadcasts are built."""
    max_heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return min(BROADCAST_BYTES.get(spark), max_heap_bytes // 16)
