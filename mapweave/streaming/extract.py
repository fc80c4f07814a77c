"""Append streaming features to an extract."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mapweave.box import Box
from mapweave.layers import PARTITION_COLUMNS, Layer
from mapweave.operators.spatial_filter import spatial_filter
from mapweave.streaming.arrivals import start


def start_extract_stream(
    stream: DataFrame,
    root: str,
    layer: Layer,
    box: Box | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume appending the features of ``stream`` that overlap ``box`` to the extract at ``root``.

    Spark's file sink records each completed batch in a commit log, and :func:`mapweave.read_features` reads
    only committed files, so an interrupted batch neither loses nor duplicates rows.
    """
    writer = (
        spatial_filter(stream, box)
        .drop(*PARTITION_COLUMNS)
        .writeStream.format("parquet")
    )
    return start(
        writer.option("path", layer.folder(root)),
        f"{root}/_checkpoints/{layer.theme}/{layer.type}",
        interval,
    )
