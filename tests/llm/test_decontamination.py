"""Tests for the benchmark containment search, checked against a brute-force reference."""

import random

import pytest

from mapweave.llm import decontamination, find_benchmark_items
from tests.llm import brute_force, corpus
from tests.support import build
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

ITEM_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    (size, corpus.prose(f"item {size}", size))
    for size in (5, 6, 9, 14, 20, 21, 36, 37, 68, 150, 400)
]


def run_benchmark_search(spark, rows, items, **options):
    docs_df = corpus.with_conflicting_columns(
        build.table(spark, rows, corpus.DOCUMENT_SCHEMA)
    )
    return find_benchmark_items(
        docs_df,
        corpus.with_conflicting_columns(build.table(spark, items, ITEM_SCHEMA)),
        **options,
    )


def collect_leaks(result_df):
    rows = collect_rows(result_df.select("doc_id", "leaks", "contaminated"))
    assert all(contaminated == bool(leaks) for _, leaks, contaminated in rows)
    return [
        (doc_id, [tuple(leak.values()) for leak in leaks]) for doc_id, leaks, _ in rows
    ]


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_matches_brute_force_on_truncated_and_edited_items(
    spark, any_limits, threshold
):
    rng, rows = random.Random(1), []
    for doc_id in range(200):
        words = rng.choice(BENCHMARK_ITEMS)[1].upper().split()
        words = words[: round(len(words) * rng.uniform(0.6, 1.3))]
        words.insert(rng.randrange(len(words) + 1), rng.choice(["-", "edit"]))
        padding = [
            corpus.prose((doc_id, side), rng.choice([0, 30, 1500])) for side in (0, 1)
        ]
        rows.append((doc_id, " ".join([padding[0], *words, padding[1]]), "aa"))
    expected = [
        (doc_id, brute_force.leaks(text, BENCHMARK_ITEMS, threshold))
        for doc_id, text, _ in rows
    ]
    assert 50 < sum(bool(leaks) for _, leaks in expected) < 190
    assert_same_rows(
        collect_leaks(
            run_benchmark_search(spark, rows, BENCHMARK_ITEMS, threshold=threshold)
        ),
        expected,
    )


def test_handles_edge_case_documents_and_items(spark):
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[3],
        (None, BENCHMARK_ITEMS[3][1]),
        (-1, None),
        (-2, ""),
        (-3, "one two three"),
        (-4, "same line " * 9),
    ]
    rows = corpus.make_edge_case_rows(
        BENCHMARK_ITEMS[3][1], " ".join(text for _, text in BENCHMARK_ITEMS)
    )
    result_df = run_benchmark_search(spark, rows, items)
    assert_same_rows(
        collect_leaks(result_df),
        [(doc_id, brute_force.leaks(text, items)) for doc_id, text, _ in rows],
    )
    corpus.assert_passed_through(result_df)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_shared_prompt_does_not_inflate_candidate_pairs(spark, monkeypatch):
    prompt = corpus.prose("prompt", 25)
    candidate_dfs = []
    original_candidate_pairs = decontamination._candidate_pairs
    monkeypatch.setattr(
        decontamination,
        "_candidate_pairs",
        lambda *args: candidate_dfs.append(original_candidate_pairs(*args))
        or candidate_dfs[0],
    )
    items = [(n, f"{prompt} {corpus.prose(n, 25)}") for n in range(50)]
    rows = [(n, f"{prompt} {corpus.prose(n, 25)}", None) for n in range(49, 100)]
    assert [
        row for row in collect_leaks(run_benchmark_search(spark, rows, items)) if row[1]
    ] == [(49, [(49, 1.0)])]
    assert candidate_dfs[0].count() < 20


def test_empty_tables(spark):
    assert collect_leaks(run_benchmark_search(spark, [], BENCHMARK_ITEMS)) == []
    assert collect_leaks(
        run_benchmark_search(spark, [(1, BENCHMARK_ITEMS[3][1], None)], [])
    ) == [(1, [])]
