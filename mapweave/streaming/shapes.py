"""Maintain each site's current shape from a stream of inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by, struct

from mapweave.layers import with_crs
from mapweave.sources.ingest import ACCEPTED, validate_shapes
from mapweave.storage import materialize
from mapweave.streaming.arrivals import UPLOAD_SCHEMA
from mapweave.streaming.tables import MergeOnReadTable, PartitionedTable, StreamedResult

_SITE_SCHEMA = """
    site_id bigint, upload_id bigint, layer string, label string, edited_at timestamp, geometry binary, deleted boolean
"""
_REJECTION_REASON_SQL = f"""CASE
    WHEN site_id IS NULL THEN 'no_site'
    WHEN edited_at IS NULL THEN 'no_edit_time'
    WHEN _status != '{ACCEPTED}' AND deleted IS NOT TRUE THEN _status
END"""


class CurrentShapes(StreamedResult):
    """The latest upload for each site by ``edited_at``, with ties broken by the highest ``upload_id``.

    Deletes are stored as tombstones so that an older, late-arriving upload cannot restore a deleted site.
    Each batch writes only its own latest edit per site, and compaction runs every ``compact_every`` batches.
    Uploads that fail validation are written to ``quarantine`` with a ``reason``.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 64):
        super().__init__(path)
        self.sites = MergeOnReadTable(
            spark, f"{path}/sites", _SITE_SCHEMA, _get_latest_edits, compact_every
        )
        quarantine_schema = f"{UPLOAD_SCHEMA}, reason string, batch bigint"
        self.quarantine = PartitionedTable(
            spark, f"{path}/quarantine", quarantine_schema, "batch"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        uploads = materialize(
            validate_shapes(batch_df, "wkt").withColumn(
                "reason", expr(_REJECTION_REASON_SQL)
            ),
            "uploads",
        )
        rejected_df = uploads.where("reason IS NOT NULL").drop("_shape", "_status")
        self.quarantine.replace(rejected_df.withColumn("batch", lit(batch_id)))

        edits = uploads.where("reason IS NULL").selectExpr(
            "site_id",
            "upload_id",
            "layer",
            "label",
            "edited_at",
            "_shape.geometry",
            "deleted IS TRUE AS deleted",
        )
        self.sites.add(edits, batch_id)

    def read(self) -> DataFrame:
        return with_crs(self.sites.read().where("NOT deleted").drop("deleted"))


def _get_latest_edits(edits: DataFrame) -> DataFrame:
    latest_edit = max_by(
        struct(*edits.columns), struct("edited_at", "upload_id")
    ).alias("winner")
    return edits.groupBy("site_id").agg(latest_edit).select("winner.*")
