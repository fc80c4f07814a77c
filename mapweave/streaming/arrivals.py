"""Read incoming Parquet files as a stream, and replay stored tables through a stream for backfills."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BUILDING_SCHEMA = """
    id string, geometry binary, bbox struct<xmin: double, xmax: double, ymin: double, ymax: double>,
    version int, sources array<struct<dataset: string, record_id: string, update_time: timestamp>>,
    subtype string, class string, names struct<primary: string, common: map<string, string>>,
    height double, num_floors int, theme string, type string
"""
FIX_SCHEMA = "fix_id bigint, device_id bigint, observed_at timestamp, received_at timestamp, lon double, lat double"
UPLOAD_SCHEMA = """
    upload_id bigint, site_id bigint, layer string, label string, division_id string, demand bigint,
    edited_at timestamp, deleted boolean, wkt string
"""


def read_file_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read Parquet files arriving in ``input_dir`` as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a stream triggered every ``interval``, such as "1 minute", or with ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def backfill(
    df: DataFrame,
    arrival_order: Column,
    input_dir: str,
    resume: Callable[[str], StreamingQuery],
    num_chunks: int = 2,
) -> None:
    """Replay a stored table into ``input_dir``, in chunks ordered by the numeric column ``arrival_order``.

    All chunks are staged in one pass. ``resume`` is then called with a glob matching the first chunk, the first
    two, and so on. Each call must start the stream from its checkpoint, process the available data and stop.
    """
    percentiles = [i / num_chunks for i in range(1, num_chunks)]
    boundaries = (
        df.agg(percentile_approx(arrival_order, percentiles)).first()[0]
        if percentiles
        else None
    )
    chunk_index = sum(
        (
            when(arrival_order > boundary, 1).otherwise(0)
            for boundary in boundaries or ()
        ),
        lit(0),
    )
    df.withColumn("instalment", chunk_index).write.partitionBy("instalment").parquet(
        input_dir
    )
    for i in range(num_chunks):
        resume(
            f"{input_dir}/instalment={{{','.join(map(str, range(i + 1)))}}}/*.parquet"
        ).awaitTermination()
