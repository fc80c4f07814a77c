"""Window functions and top-k selections that stay parallel when group sizes are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from mapweave.operators.balance import find_hot_keys, max_salt_buckets
from mapweave.storage import materialize


def with_sequence(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add each row's ``position`` in its group, and window columns over the non-null, numeric ``value_col``.

    These are ``previous`` and ``next``, the ``running`` total, and ``rank``: the position at which the row's
    run of equal values starts. ``order_by`` must have no ties.

    A plain window sorts each group in a single task. If a group is too large for that, the table is
    range-partitioned, and each partition's results are adjusted using one-row summaries of the other partitions.
    """
    if not find_hot_keys(df, keys):
        return _add_window_columns(df, keys, order_by, value_col)
    ranged = df.repartitionByRange(max_salt_buckets(df.sparkSession), *keys, *order_by)
    local = _add_window_columns(
        ranged.withColumn("_range", spark_partition_id()),
        ["_range", *keys],
        order_by,
        value_col,
    )
    local = materialize(local, "ranges").withColumn("_group", struct(*keys))
    continues_run = (col("rank") == 1) & (col("_carry.previous") == col(value_col))
    adjusted_cols = {
        "position": col("position") + col("_carry.rows"),
        "previous": coalesce("previous", "_carry.previous"),
        "next": coalesce("next", "_carry.next"),
        "running": col("running") + col("_carry.total"),
        "rank": when(continues_run, col("_carry.rank")).otherwise(
            col("rank") + col("_carry.rows")
        ),
    }
    joined = local.join(
        materialize(_compute_range_offsets(local, value_col), "carries"),
        ["_group", "_range"],
    )
    return joined.withColumns(adjusted_cols).drop("_group", "_range", "_carry")


def _add_window_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    window_cols = {
        "position": count("*").over(running_window),
        "previous": lag(value_col).over(window),
        "next": lead(value_col).over(window),
        "running": F.sum(col(value_col).cast("double")).over(running_window),
    }
    run_start = when(~col("previous").eqNullSafe(col(value_col)), col("position"))
    return df.withColumns(window_cols).withColumn(
        "rank", F.max(run_start).over(running_window)
    )


def _compute_range_offsets(df: DataFrame, value_col: str) -> DataFrame:
    """Compute the preceding row count, total and rank, and the adjacent values, for each group and range."""
    window = Window.partitionBy("_group").orderBy("_range")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    summaries = df.groupBy("_group", "_range").agg(
        count("*").alias("rows"),
        max_by("running", "position").alias("total"),
        min_by(value_col, "position").alias("first"),
        max_by(value_col, "position").alias("last"),
        F.max("rank").alias("last_run"),
    )
    summaries = summaries.withColumns(
        {
            "rows": coalesce(F.sum("rows").over(preceding), lit(0)),
            "total": coalesce(F.sum("total").over(preceding), lit(0.0)),
            "previous": lag("last").over(window),
            "next": lead("first").over(window),
        }
    )
    run_start = expr(
        "IF(last_run > 1 OR previous IS DISTINCT FROM first, rows + last_run, NULL)"
    )
    offsets = struct(
        "rows",
        "total",
        "previous",
        "next",
        F.max(run_start).over(preceding).alias("rank"),
    )
    return summaries.select("_group", "_range", offsets.alias("_carry"))


def top_with_ties(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Return the rows whose ``rank`` by descending ``value_col`` is at most ``k``, excluding nulls.

    Only the top k values are ranked, so tied rows stay distributed across the cluster however many there are.
    """
    top_k = (
        df.select(value_col)
        .where(col(value_col).isNotNull())
        .orderBy(desc(value_col))
        .limit(k)
    )
    sorted_values = top_k.agg(
        sort_array(collect_list(value_col), asc=False).alias("values")
    )
    ranks = sorted_values.select(posexplode("values").alias("place", value_col))
    ranks = ranks.groupBy(value_col).agg(
        (F.min("place") + 1).cast("long").alias("rank")
    )
    return df.join(broadcast(ranks), value_col)


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], key: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per group, adding a ``weight`` that sums to the group's original row count.

    The sample depends only on the unique ``key`` and the seed. Each task keeps at most ``size`` rows per group
    before the shuffle, so a huge group costs no more than a small one. Group columns must not be null.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(xxhash64(key, lit(seed)), key)
    )
    sampled = (
        df.withColumn("_place", row_number).where(col("_place") <= size).drop("_place")
    )
    weights = df.groupBy(*group_cols).agg(
        greatest(count("*") / size, lit(1.0)).alias("weight")
    )
    return sampled.join(weights, list(group_cols))
