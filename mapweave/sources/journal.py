"""Rewrite a Parquet table in place through a staging directory, so that a complete copy always exists."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mapweave import storage


class Journal:
    """Write-ahead journal that fully stages new data in ``staging_dir`` before ``publish`` overwrites the table.

    ``publish`` must be idempotent. Staged data is retained until the next update overwrites it.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        staging_dir: str,
        publish: Callable[[DataFrame], object],
    ):
        self.spark = spark
        self.folder = staging_dir
        self.publish = publish

    def recover(self) -> None:
        """Publish any staged update that did not complete. Call this before reading the table."""
        staged_marker = f"{self.folder}/_STAGED"
        published_marker = f"{self.folder}/_PUBLISHED"
        if storage.exists(self.spark, staged_marker) and not storage.exists(
            self.spark, published_marker
        ):
            self.publish(self.spark.read.parquet(self.folder))
            storage.touch(self.spark, published_marker)

    def update(self, df: DataFrame) -> None:
        """Stage and publish ``df``, which may be derived from the table it replaces."""
        df.write.mode("overwrite").parquet(self.folder)
        storage.touch(self.spark, f"{self.folder}/_STAGED")
        self.recover()
