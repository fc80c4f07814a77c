"""Parquet tables that a streaming query updates by overwriting partitions."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.streaming import StreamingQuery

from mapweave import storage
from mapweave.streaming.arrivals import start


class PartitionedTable:
    """A Parquet table that uses dynamic partition overwrite to make writes idempotent."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, *partition_by: str
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.partition_by = partition_by

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the table, optionally pruning the file listing to the given values of the first partition column."""
        partition_glob = (
            "*" if partitions is None else "{" + ",".join(map(str, partitions)) + "}"
        )
        paths = storage.glob(
            self.spark, f"{self.folder}/{self.partition_by[0]}={partition_glob}"
        )
        if not paths:
            return self.spark.range(0).select(
                inline(lit(None).cast(f"array<struct<{self.schema}>>"))
            )
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        writer = df.hint("rebalance", self.partition_by[0]).write.partitionBy(
            *self.partition_by
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.folder
        )


class MergeOnReadTable:
    """A table that stores each micro-batch separately and applies ``merge`` at read time to get the current rows.

    ``merge`` must be idempotent. Batches are written to a ring buffer of ``compact_every`` slots, so that value
    must not change between runs. Before a slot is reused, all slots are compacted into one of two alternating
    snapshots while the other stays intact. A failure at any point loses no data, and the file count stays bounded.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int,
    ):
        self.spark = spark
        self.folder = folder
        self.merge = merge
        self.compact_every = compact_every
        self.recent = PartitionedTable(
            spark, f"{folder}/recent", f"{schema}, slot int", "slot"
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, overwriting any earlier attempt at the same batch."""
        snapshot_batch_id, snapshot_path = self._latest_snapshot()
        if batch_id - snapshot_batch_id >= self.compact_every:
            target_path = f"{self.folder}/snapshot-{'b' if snapshot_path and snapshot_path.endswith('a') else 'a'}"
            self.read().write.mode("overwrite").parquet(target_path)
            storage.touch(self.spark, f"{target_path}/_BEFORE-{batch_id}")
        self.recent.replace(
            self.merge(batch_df).withColumn("slot", lit(batch_id % self.compact_every))
        )

    def read(self) -> DataFrame:
        """Return the current rows by merging recent batches with the latest snapshot."""
        df, (_, snapshot_path) = (
            self.recent.read().drop("slot"),
            self._latest_snapshot(),
        )
        return self.merge(
            df.union(self.spark.read.schema(df.schema).parquet(snapshot_path))
            if snapshot_path
            else df
        )

    def _latest_snapshot(self) -> tuple[int, str | None]:
        """Return the exclusive end batch ID and path of the latest complete snapshot, or ``(0, None)``."""
        markers = (
            path.rpartition("/_BEFORE-")
            for path in storage.glob(self.spark, f"{self.folder}/*/_BEFORE-*")
        )
        return max(
            ((int(batch_id), folder) for folder, _, batch_id in markers),
            default=(0, None),
        )


def get_partition_values(df: DataFrame, column: str) -> list[int]:
    """Return a partition column's distinct non-null values, sorted. With one per directory, collecting is safe."""
    return sorted(value for (value,) in df.select(column).dropna().distinct().collect())


class StreamedResult(ABC):
    """Base class for a result stored under ``folder`` and updated incrementally by micro-batches."""

    def __init__(self, folder: str):
        self.folder = folder

    def follow(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query. Without ``trigger_interval``, process the available data and stop."""
        return start(
            stream_df.writeStream.foreachBatch(self.apply),
            f"{self.folder}/checkpoint",
            trigger_interval,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently, so it can be replayed after a failure at any point."""
        with storage.temporary_tables(batch_df.sparkSession):
            self.update(batch_df, batch_id)

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the changes from a micro-batch. Intermediate tables are cleaned up afterwards."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""
