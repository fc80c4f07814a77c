"""Refresh an existing extract from a newer release."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from mapweave.layers import PARTITION_COLUMNS, layer_of, quoted, with_layer
from mapweave.operators.summaries import stack
from mapweave.sources.extracts import write_extract
from mapweave.sources.journal import Journal
from mapweave.sources.release import read_features


def refresh_extract(root: str, latest_df: DataFrame) -> DataFrame:
    """Merge ``latest_df``, one feature type from a newer release, into the extract at ``root`` and read it back.

    IDs must be unique on each side. An interrupted refresh loses no data and is safe to retry.
    """
    spark = latest_df.sparkSession
    layer = layer_of(latest_df)
    if layer is None or layer.is_whole_theme:
        raise ValueError("open or adopt the newer rows as one type")
    journal = Journal(
        spark,
        f"{root}/_journal/{layer.theme}/{layer.type}",
        lambda df: write_extract(with_layer(df, layer), root, overwrite=True),
    )
    journal.recover()
    saved_df = read_features(spark, root, layer.type, theme=layer.theme)
    journal.update(
        merge_versions(
            saved_df.drop(*PARTITION_COLUMNS), latest_df.drop(*PARTITION_COLUMNS)
        )
    )
    return read_features(spark, root, layer.type, theme=layer.theme)


def merge_versions(saved_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return one row per ID in ``latest_df``, keeping the saved row unless the ID is new or has a higher version.

    The result has the columns of both inputs. Columns missing from the selected row's input are null.
    """
    empty_union = stack(saved_df, latest_df).limit(0)

    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return stack(empty_union, df).select(
            "id", struct(*map(quoted, empty_union.columns)).alias(alias)
        )

    joined_df = pack_as_struct(latest_df, "latest").join(
        pack_as_struct(saved_df, "saved"), "id", "left"
    )
    return joined_df.selectExpr(
        "IF(saved.version >= latest.version, saved, latest) AS survivor"
    ).select("survivor.*")
