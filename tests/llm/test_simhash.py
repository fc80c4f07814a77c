"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random

import pytest

from mapweave.llm import drop_near_duplicates, near_duplicate_groups
from mapweave.llm.simhash import fingerprint_links
from tests.llm import brute_force, corpus
from tests.support import build, graphs
from tests.support.compare import assert_same_rows, collect_rows


def make_near_duplicates():
    words = corpus.prose("original", 400).split()
    return [" ".join(words[:i] + ["edit"] + words[i + 1 :]) for i in range(0, 400, 10)]


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(4, 4096), (4, 12), (2, 12), (7, 4096), (0, 12)]
)
def test_connected_components_match_brute_force(spark, max_distance, bucket_size):
    rng = random.Random(1)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    base_values = [rng.getrandbits(64) for _ in range(300)]
    boundary_values = [
        flip_bits(value, max_distance + i % 2) for i, value in enumerate(base_values)
    ]
    dense_cluster = [
        flip_bits(base_values[0], rng.randint(2, 6))
        for _ in range(700 if bucket_size > 100 else 120)
    ]
    values = set(
        map(
            signed,
            [0, 2**64 - 1, 2**63, *base_values, *boundary_values, *dense_cluster],
        )
    )
    links = collect_rows(
        fingerprint_links(
            build.table(spark, zip(values), "fingerprint long"),
            max_distance,
            bucket_size,
        )
    )
    actual = {
        value: group
        for value, (group, _) in graphs.groups(sorted(values), links).items()
    }
    assert actual == brute_force.hamming_groups(values, max_distance)


def test_dense_cluster_produces_few_links(spark):
    cluster_df = spark.range(1 << 11).selectExpr("id AS fingerprint")
    assert fingerprint_links(cluster_df).count() < 5 * cluster_df.count()


def test_edge_case_rows(spark, any_limits):
    rows = corpus.make_edge_case_rows(
        *make_near_duplicates(),
        *["A Hot\tcopy", "a hot copy"] * 100,
        "Élan",
        "élan",
        "a b c d e"
    )
    actual_df = near_duplicate_groups(
        corpus.with_conflicting_columns(
            build.table(spark, rows, corpus.DOCUMENT_SCHEMA)
        )
    )
    expected = [
        (doc_id, signed(value), group)
        for doc_id, value, group in brute_force.near_duplicates(rows)
    ]
    assert len({value for _, value, group in expected if group == 0}) > 10
    assert_same_rows(actual_df, expected)


def test_keeps_exactly_one_row_per_group(spark, any_limits):
    rows = (
        corpus.make_edge_case_rows(*make_near_duplicates())
        + [(None, "only without an id", None)] * 2
    )
    deduped_df = drop_near_duplicates(
        corpus.with_conflicting_columns(
            build.table(spark, rows, corpus.DOCUMENT_SCHEMA)
        )
    )
    groups = brute_force.hamming_groups(
        brute_force.simhash(text) for _, text, _ in rows
    )
    expected = {
        (min_doc_id, groups[value])
        for _, value, min_doc_id in brute_force.near_duplicates(rows)
    }
    assert_same_rows(
        [
            (row[0], groups[brute_force.simhash(row[1])])
            for row in collect_rows(deduped_df)
        ],
        expected,
    )
    assert deduped_df.columns == ["doc_id", "text", "lang", *corpus.CONFLICTING_COLUMNS]


def test_deduplicates_with_broadcast_disabled(spark, configure):
    configure({"spark.mapweave.broadcastBytes": 0, "spark.mapweave.rowsPerTask": 20})
    rows = [(n, "one text", None) for n in range(5, 50)] + [
        (None, "another text", None)
    ] * 50
    assert_same_rows(
        drop_near_duplicates(build.table(spark, rows, corpus.DOCUMENT_SCHEMA)),
        [rows[0], rows[-1]],
    )


def test_empty_input(spark):
    assert drop_near_duplicates(corpus.documents(spark, [])).isEmpty()
