"""Estimate DataFrame sizes and mitigate data skew by spreading hot keys across tasks."""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
)

from mapweave.layers import quoted
from mapweave.settings import PAIRS_PER_TASK, ROWS_PER_TASK, get_broadcast_limit
from mapweave.storage import materialize

# Salt buckets are hash-partitioned, so use several smaller buckets per task to even out collisions.
_SHARES_PER_TASK = 4

# Per-row overhead of a broadcast hash table.
_HASH_ENTRY_BYTES = 64


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame of parameters that is embedded in the query plan, so it needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>"))
    )


def row_bytes(rows: DataFrame, columns: Sequence[str]) -> str:
    """Return SQL that conservatively estimates the bytes per row of ``columns``, for broadcast size checks."""

    def build_size_sql(column: str, dtype: str) -> str:
        if dtype in ("string", "binary"):
            return f"16L + coalesce(octet_length({column}), 0)"
        if any(
            varlen_type in dtype
            for varlen_type in ("string", "binary", "char", "array", "map", "variant")
        ):
            return f"64 + 16L * coalesce(octet_length(string({column})), 0)"
        return f"{16 * (1 + dtype.count(','))}L"

    return " + ".join(
        build_size_sql(quoted(name), dtype)
        for name, dtype in rows.dtypes
        if name in columns
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the measured size of ``rows`` is within the session's broadcast limit."""
    size = rows.selectExpr(
        f"coalesce(sum({_HASH_ENTRY_BYTES} + {row_bytes(rows, rows.columns)}), 0)"
    ).first()[0]
    return size <= get_broadcast_limit(rows.sparkSession)


def repartition_across_cores(rows: DataFrame, *keys: str, work: int = 0) -> DataFrame:
    """Repartition by ``keys`` into one partition per core, or more if needed to process ``work`` rows.

    Use this for small but compute-heavy rows, which adaptive query execution would coalesce into a few tasks.
    """
    spark = rows.sparkSession
    num_tasks = math.ceil(work / ROWS_PER_TASK.get(spark))
    return rows.repartition(
        max(
            spark.sparkContext.defaultParallelism,
            min(num_tasks, max_salt_buckets(spark)),
        ),
        *keys,
    )


def max_salt_buckets(spark: SparkSession) -> int:
    """Return the salt bucket count beyond which splitting a key no longer reduces shuffle skew."""
    return _SHARES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key that exceeds the per-task row limit to its salt bucket count.

    All keys are counted. At most :func:`max_salt_buckets` are returned, as any smaller key already fits in one bucket.
    """
    row_limit = ROWS_PER_TASK.get(rows.sparkSession)
    max_buckets = max_salt_buckets(rows.sparkSession)
    counts = rows.groupBy(expr(_digest(rows, keys)).alias("key")).count()
    hot_keys = (
        counts.where(col("count") > row_limit).orderBy(desc("count")).take(max_buckets)
    )
    return {
        key: min(_count_salt_buckets(count, row_limit), max_buckets)
        for key, count in hot_keys
    }


def hot_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    both: DataFrame | None = None,
) -> dict[int, tuple[int, int]]:
    """Map the hash of each join key over the per-task row or pair limit to its left and right salt bucket counts.

    If the two sides come from one table, pass it as ``both`` to count them in a single scan. It must contain the
    join keys and the flags ``in_left`` and ``in_right``, which mark the sides each row belongs to.
    """
    spark = left.sparkSession
    row_limit = ROWS_PER_TASK.get(spark)
    pair_limit = PAIRS_PER_TASK.get(spark)
    max_buckets = max_salt_buckets(spark)
    key = expr(_digest(left, keys)).alias("key")
    if both is None:
        true, false = lit(True), lit(False)
        flagged = left.select(
            key, true.alias("in_left"), false.alias("in_right")
        ).union(right.select(key, false, true))
    else:
        flagged = both.select(key, "in_left", "in_right")
    counts = flagged.groupBy("key").agg(
        expr("count_if(in_left) AS lefts"), expr("count_if(in_right) AS rights")
    )
    load_ratio = expr(
        f"greatest(lefts / {row_limit}, rights / {row_limit}, lefts / {pair_limit} * rights)"
    )

    def count_buckets(row_count: int, other_count: int) -> int:
        # Tiling the key's cross product into squares gives the required parallelism with the least replication.
        num_tiles = _count_salt_buckets(row_count * other_count, pair_limit)
        side_buckets = min(
            math.ceil(math.sqrt(num_tiles * row_count / max(other_count, 1))), num_tiles
        )
        return min(
            max(side_buckets, _count_salt_buckets(row_count, row_limit)), max_buckets
        )

    hot_keys = counts.where(load_ratio > 1).orderBy(load_ratio.desc()).take(max_buckets)
    return {
        key: (count_buckets(n_left, n_right), count_buckets(n_right, n_left))
        for key, n_left, n_right in hot_keys
    }


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    Hot keys are salted across several tasks, and the matching lookup rows are replicated to each salt bucket.
    Detecting hot keys takes an extra scan of the key columns, so ``rows`` should be cheap to read twice.
    ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied rows")
    keys = [on] if isinstance(on, str) else list(on)
    rows, table, salt_cols = _add_salt(
        rows, table, _digest(rows, keys), find_hot_keys(rows, keys), "_salt"
    )
    return rows.join(table, keys + salt_cols, how).drop(*salt_cols)


def adaptive_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``table`` and use a broadcast join if it is small enough, otherwise :func:`lookup_join`."""
    table = materialize(table, "lookup")
    keys = [on] if isinstance(on, str) else list(on)
    return (
        rows.join(broadcast(table), keys, how)
        if fits_broadcast(table)
        else lookup_join(rows, table, keys, how)
    )


def pair_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    both: DataFrame | None = None,
) -> DataFrame:
    """Run an inner join, salting keys that are skewed on either or both sides or that produce too many pairs.

    Detecting hot keys takes an extra scan of each side, or of ``both`` alone; see :func:`hot_pairs`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hot_keys = hot_pairs(left, right, keys, both)
    hash_sql = _digest(left, keys)
    left, right, left_salt = _add_salt(
        left, right, hash_sql, {k: n for k, (n, _) in hot_keys.items()}, "_left_salt"
    )
    right, left, right_salt = _add_salt(
        right, left, hash_sql, {k: n for k, (_, n) in hot_keys.items()}, "_right_salt"
    )
    return left.join(right, keys + left_salt + right_salt).drop(*left_salt, *right_salt)


def expand_member_pairs(value_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand value pairs into key pairs ``a < b``, so duplicate values need not be compared separately.

    ``members`` maps each ``key`` to its ``value``. ``value_pairs`` lists each ``value_a``, ``value_b`` pair once, in
    either order, and may include self-pairs. Its other columns are preserved. Both inputs are evaluated once.
    """
    pairs = materialize(value_pairs, "value-pairs")
    # pair_join scans its inputs twice, so materialize them and keep only the members that appear in a pair.
    # The shuffle hash hint avoids sorting the other members, however many of them share a value.
    paired_values = pairs.selectExpr("explode(array(value_a, value_b)) AS value").hint(
        "shuffle_hash"
    )
    paired_members = materialize(
        members.join(paired_values, "value", "left_semi"), "paired-members"
    )
    members_a, members_b = (
        paired_members.selectExpr(f"key AS {side}", f"value AS value_{side}")
        for side in "ab"
    )
    pairs = materialize(pair_join(pairs, members_a, "value_a"), "first-members")
    pairs = pair_join(pairs, members_b, "value_b")
    unique_pairs = pairs.where("value_a != value_b OR a < b").drop("value_a", "value_b")
    return unique_pairs.withColumns({"a": least("a", "b"), "b": greatest("a", "b")})


def unique_column_name(name: str, *tables: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``tables``."""
    existing_names = {column.lower() for df in tables for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _count_salt_buckets(count: int, limit: int) -> int:
    return math.ceil(_SHARES_PER_TASK * count / limit) if count > limit else 1


def _digest(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that hashes the keys after casting to their types in ``rows``, so both join sides hash identically."""
    dtypes = dict(rows.dtypes)
    return f"xxhash64({', '.join(f'TRY_CAST({quoted(key)} AS {dtypes[key]})' for key in keys)})"


def _add_salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    hash_sql: str,
    hot_keys: dict[int, int],
    salt_col: str,
):
    """Add a salt column to both sides. The salt is derived from row values, so it is stable across task retries."""
    if max(hot_keys.values(), default=1) == 1:
        return skewed_df, replicated_df, []
    salt_col = unique_column_name(salt_col, skewed_df, replicated_df)
    num_buckets = _salt_buckets_per_key(hash_sql, hot_keys)
    hashable_cols = [
        quoted(name) for name, dtype in skewed_df.dtypes if "map<" not in dtype
    ]
    skewed_df = skewed_df.withColumn(
        salt_col, pmod(F.hash(*hashable_cols), num_buckets)
    )
    return (
        skewed_df,
        replicated_df.withColumn(salt_col, explode(sequence(lit(0), num_buckets - 1))),
        [salt_col],
    )


def _salt_buckets_per_key(hash_sql: str, hot_keys: dict[int, int]) -> Column:
    """Return each key's salt bucket count, rounded up to a power of two so a row needs only a few set lookups."""
    keys_by_bucket_count = defaultdict(list)
    for key, buckets in hot_keys.items():
        keys_by_bucket_count[1 << (buckets - 1).bit_length()].append(f"{key}L")
    cases = (
        f"WHEN {hash_sql} IN ({', '.join(keys)}) THEN {buckets}"
        for buckets, keys in keys_by_bucket_count.items()
    )
    return expr(f"CASE {' '.join(cases)} ELSE 1 END")
