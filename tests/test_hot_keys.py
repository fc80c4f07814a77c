"""Tests for data skew handling: operators return the same rows whether or not hot keys are split."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    lag,
    lead,
    least,
    lit,
    rank,
    row_number,
    spark_partition_id,
)

from mapweave.operators.balance import (
    find_hot_keys,
    hot_pairs,
    lookup_join,
    adaptive_join,
    pair_join,
)
from mapweave.operators.ordering import sample_per_group, top_with_ties, with_sequence
from tests.support import build
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    keys = [rng.choice([0, 0, 0, None, rng.randrange(200)]) for _ in range(900)]
    rows = [
        (n, key, float(rng.choice([7, 7, 7, rng.randrange(20)])))
        for n, key in enumerate(keys)
    ]
    return build.table(spark, rows, "id long, key long, value double")


def test_only_hot_keys_are_split(skewed, low_limits):
    assert len(find_hot_keys(skewed, ["key"])) == 2
    assert find_hot_keys(skewed, ["id"]) == {}


def test_default_limits_split_hot_key_regardless_of_file_size(spark, tmp_path):
    spark.range(3_000_000).selectExpr("7 AS key").write.parquet(f"{tmp_path}/rows")
    (split_count,) = find_hot_keys(
        spark.read.parquet(f"{tmp_path}/rows"), ["key"]
    ).values()
    assert split_count >= 12


def test_default_limits_split_key_skewed_only_in_join_output(spark):
    df = spark.range(201_000).selectExpr("greatest(id, 200000) AS key")
    assert find_hot_keys(df, ["key"]) == {}
    (split_counts,) = hot_pairs(df, df, ["key"]).values()
    assert min(split_counts) >= 8


def test_hot_pairs_match_for_combined_and_separate_counts(skewed, low_limits):
    combined_df = skewed.selectExpr(
        "key", "id < 300 AS in_left", "id % 30 = 0 AS in_right"
    )
    left_df = combined_df.where("in_left")
    right_df = combined_df.where("in_right")
    assert (
        hot_pairs(left_df, right_df, ["key"], combined_df)
        == hot_pairs(left_df, right_df, ["key"])
        != {}
    )


@pytest.mark.parametrize(("budget", "broadcast"), [(100, False), (100_000, True)])
def test_adaptive_join_respects_broadcast_threshold(
    spark, skewed, configure, budget, broadcast
):
    configure(
        {
            "spark.mapweave.broadcastBytes": budget,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    joined_df = adaptive_join(skewed, spark.range(50).toDF("key"), "key")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast
    assert_same_rows(joined_df.select(skewed.columns), skewed.where("key < 50"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, skewed, low_limits, how):
    lookup_df = build.table(
        spark,
        [(key, f"row {key}") for key in [None, 0, *range(100)]],
        "key int, label string",
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_hot_key_is_distributed_across_partitions(spark, skewed, low_limits):
    joined_df = lookup_join(skewed, spark.range(200).toDF("key").hint("merge"), "key")
    rows_per_partition = Counter(collect_rows(joined_df.select(spark_partition_id())))
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_pair_join_matches_builtin_join(skewed, low_limits):
    right_df = skewed.where("id < 100").selectExpr("key", "id AS other")
    assert_same_rows(pair_join(skewed, right_df, "key"), skewed.join(right_df, "key"))


def test_with_sequence_matches_builtin_window_functions(skewed, any_limits):
    window = Window.partitionBy("key").orderBy(desc("value"), "id")
    window_cols = [
        expr.over(window)
        for expr in (row_number(), lag("value"), lead("value"), F.sum("value"))
    ]
    expected_df = skewed.select(
        "id",
        *window_cols,
        rank().over(Window.partitionBy("key").orderBy(desc("value"))),
    )
    actual_df = with_sequence(skewed, ["key"], [desc("value"), "id"], "value")
    assert_same_rows(
        actual_df.select("id", "position", "previous", "next", "running", "rank"),
        expected_df,
    )


def test_top_with_ties(spark):
    df = build.table(
        spark, enumerate([9.0, 9.0, 5.0, 5.0, 5.0, 4.0, None]), "id long, value double"
    )
    assert_same_rows(
        top_with_ties(df, "value", 3).select("id", "rank"),
        [(0, 1), (1, 1), (2, 3), (3, 3), (4, 3)],
    )


def test_sample_ignores_row_order_and_applies_limit_before_shuffle(skewed):
    df = skewed.dropna()
    sample_df = sample_per_group(df, ["key"], "id", 3)
    assert_same_rows(sample_df, sample_per_group(df.repartition(5), ["key"], "id", 3))
    totals_df = df.groupBy("key").agg(
        count("*").cast("double"), least(count("*"), lit(3))
    )
    assert_same_rows(
        sample_df.groupBy("key").agg(F.sum("weight"), count("*")), totals_df
    )
    assert "row_number(), 3, Partial" in get_physical_plan(sample_df)
