"""Test the built-in report jobs on the test tables against brute force, the tokenizer libraries and the labels."""

import zlib
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from mapweave.llm import jobs
from tests.llm import brute_force
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.support.jobs import UNSCALABLE_OPERATORS


@pytest.fixture(scope="module")
def docs(data_folder):
    return sorted(
        collect_rows(
            pq.read_table(
                data_folder / "documents.parquet", columns=["doc_id", "text", "lang"]
            )
        )
    )


@pytest.fixture
def run(spark, data_folder):
    """Return a helper that runs a job, checks its schema and plan, and collects the leading columns as sorted rows."""

    def run_job(job, schema):
        result_df = job(spark, str(data_folder))
        expected_dtypes = [tuple(field.split()) for field in schema.split(",")]
        assert result_df.dtypes[: len(expected_dtypes)] == expected_dtypes
        assert not [
            operator
            for operator in UNSCALABLE_OPERATORS
            if operator in get_physical_plan(result_df)
        ]
        return sorted(
            collect_rows(result_df.select(result_df.columns[: len(expected_dtypes)]))
        )

    return run_job


def test_document_languages(run, docs):
    actual = run(
        jobs.document_languages,
        "doc_id bigint, held_out boolean, lang_pred string, score double",
    )
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id, *_ in docs
    ]
    assert (
        fmean(
            row[2] == lang for row, (*_, lang) in zip(actual, docs) if row[1] and lang
        )
        > 0.97
    )


def test_document_licenses(run, docs):
    def build_expected_row(doc_id, text):
        n_words, matches = brute_force.find_license_phrases(text)
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        return (
            doc_id,
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )

    counts_schema = "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint"
    actual = run(
        jobs.document_licenses,
        f"{counts_schema}, base_labels string, labels string, score double",
    )
    assert [row[:6] for row in actual] == [
        build_expected_row(doc_id, text) for doc_id, text, _ in docs
    ]
    assert all(
        {*base_labels.split(",")} <= {"", *labels.split(",")} and 0 <= score <= 1
        for *_, base_labels, labels, score in actual
    )


def test_personal_data_spans(run, docs):
    counts_schema = (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint"
    )
    actual = run(
        jobs.personal_data_spans, f"{counts_schema}, base_sha256 string, spans string"
    )
    for (*row, spans), (doc_id, text, _) in zip(actual, docs, strict=True):
        expected_spans = [
            ":".join(map(str, span)) for span in brute_force.find_pii_spans(text)
        ]
        expected_counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in brute_force.PII_PATTERNS
        ]
        assert row == [
            doc_id,
            *expected_counts,
            brute_force.sha256(",".join(expected_spans)),
        ]
        assert set(expected_spans) <= set(spans.split(","))


def test_token_file_index(run, docs):
    expected, start = [], 0
    for doc_id, text, _ in docs:
        ids = [*brute_force.reference_token_ids(text), 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(brute_force.packed(ids))))
        start += len(ids)
    assert (
        run(
            jobs.token_file_index,
            "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
        )
        == expected
    )


def test_benchmark_leaks(run, docs, data_folder):
    items = collect_rows(pq.read_table(data_folder / "benchmark.parquet"))
    doc_leaks = [(doc_id, brute_force.leaks(text, items)) for doc_id, text, _ in docs]
    expected = [
        (
            doc_id,
            bool(leaks),
            len(leaks),
            max((containment for _, containment in leaks), default=0.0),
        )
        for doc_id, leaks in doc_leaks
    ]
    assert any(leaks for _, leaks in doc_leaks)
    actual = run(
        jobs.benchmark_leaks,
        "doc_id bigint, contaminated boolean, n_items bigint, containment double",
    )
    assert actual == expected


def test_document_quality(run, docs, data_folder):
    counts_schema = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    actual = run(
        jobs.document_quality,
        f"doc_id bigint, {counts_schema}, base_failed boolean, kept boolean",
    )
    assert [row[:-1] for row in actual] == [
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text, _ in docs
    ]
    quality_labels = dict(
        collect_rows(
            pq.read_table(data_folder / "labels.parquet", columns=["doc_id", "quality"])
        )
    )
    predictions = [
        (quality_labels.get(doc_id), kept)
        for doc_id, *_, failed, kept in actual
        if not failed
    ]
    false_positive_rate, recall = (
        fmean(kept for label, kept in predictions if label == target)
        for target in (0, 1)
    )
    assert false_positive_rate < 0.1 and recall > 0.99


def test_bpe_round_trip(run, docs):
    def build_expected_row(doc_id, text):
        ids = brute_force.byte_bpe().encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            brute_force.sha256(brute_force.packed(ids)),
            brute_force.sha256(text),
        )

    actual = run(
        jobs.bpe_round_trip,
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
    assert actual == [
        build_expected_row(doc_id, text or "") for doc_id, text, _ in docs
    ]


def test_near_duplicate_components(run, docs):
    actual = run(
        jobs.near_duplicate_components,
        "doc_id bigint, fingerprint string, component_id bigint",
    )
    assert_same_rows(
        actual,
        [
            (doc_id, f"{fingerprint:016x}", component_id)
            for doc_id, fingerprint, component_id in brute_force.near_duplicates(docs)
        ],
    )
