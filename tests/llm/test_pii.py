"""Tests for PII redaction. All names, addresses and numbers are synthetic."""

import time

from hypothesis import given, settings
from hypothesis import strategies as st
from regex import search

from mapweave.llm import sanitise
from mapweave.llm.identifiers import (
    IDENTIFIER_PREFILTER,
    IDENTIFIER_KINDS,
    find_identifiers,
)
from mapweave.llm.pii import PrivacyPolicy
from tests.llm import brute_force, corpus
from tests.support import build
from tests.support.compare import assert_same_rows, collect_rows

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    CARD_NUMBER,
    "1.2",
    "255",
    "256",
    "007",
    "+1",
    "(555)",
    "a@b.c",
    "x",
    "é",
    "٣",
    *" -.@_+",
]


def redact_texts(spark, texts, policy=PrivacyPolicy(min_texts=2)):
    result_df = sanitise(corpus.documents(spark, texts), policy)
    return [
        text
        for _, text in sorted(collect_rows(result_df.select("doc_id", "clean_text")))
    ]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_find_identifiers_matches_reference_patterns(text):
    expected = brute_force.find_pii_spans(text)
    assert sorted(find_identifiers(text)) == sorted(expected)
    assert search(IDENTIFIER_PREFILTER, text) or not expected


def test_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for text in (
        "a" * 300_000 + " @",
        "1" * 300_000 + ".1.1.1",
        "1 " * 150_000,
        "+1" + "(" * 300_000,
        "a@" * 150_000,
    ):
        assert list(find_identifiers(text)) == []
    assert time.process_time() - start_time < 5


def test_redacts_terms_by_disclosure_risk(spark):
    # The email address appears in 4 of 200 texts. A term that co-occurs with it in 4 of 4, 4 of 6 or 4 of 24 texts
    # has a disclosure risk of 1, 0.90 or 0.54, respectively.
    pii_texts = [
        f"Quillon, of Marrowgate 77: harbour note{n} Q@EXAMPLE.org" for n in range(3)
    ]
    pii_texts.append(
        f"q@example.org harbour 77 Marrowgate quillon {'far ' * 20}away Quillon."
    )
    other_texts = (
        ["Marrowgate 77 of old"] * 2
        + ["harbour of old"] * 20
        + ["far away of old"] * 174
    )
    actual = redact_texts(
        spark, pii_texts + other_texts, PrivacyPolicy(broader={"marrowgate": "a town"})
    )
    assert actual[0] == "[REMOVED], of a town [NUMBER]: harbour [REMOVED] [EMAIL]"
    assert (
        actual[3]
        == f"[EMAIL] harbour [NUMBER] a town [REMOVED] {'far ' * 20}away [REMOVED]."
    )
    assert actual[4:] == other_texts


def test_protected_words_are_treated_as_entities_even_under_skew(spark, low_limits):
    sensitive = [f"Case {n} has Greyscale, and takes Ambrosin" for n in range(100)]
    safe = [f"Case {n} has tea and takes sugar" for n in range(200)]
    actual = redact_texts(
        spark,
        sensitive + safe,
        PrivacyPolicy(protected_words=frozenset({"greyscale"}), min_texts=2),
    )
    assert (
        actual
        == [f"Case {n} has [PROTECTED], and takes [REMOVED]" for n in range(100)] + safe
    )


def test_duplicate_texts_count_once_and_overlapping_spans_are_fully_masked(spark):
    texts = ["rare words by a@b.example"] * 5
    texts += [
        "+30569309025904 x",
        f"10.0.0.254 {CARD_NUMBER}.",
        "1.2.3.4@example.com",
        "ok",
    ]
    assert redact_texts(spark, texts) == ["rare words by [EMAIL]"] * 5 + [
        "[PHONE] x",
        "[IP] [ADJOINING].",
        "[EMAIL]",
        "ok",
    ]


def test_edge_case_rows(spark):
    trailing_pii_text = f"{corpus.prose(1, 20_000)} +1 (555) 010-9999 1.2.3.256"
    rows = corpus.make_edge_case_rows(
        f"😀 {CARD_NUMBER} é a@b.c_d@e.f\0", trailing_pii_text
    )
    result_df = sanitise(
        corpus.with_conflicting_columns(
            build.table(spark, rows, corpus.DOCUMENT_SCHEMA)
        )
    )
    actual = collect_rows(result_df.select("doc_id", "pii_spans", "text", "clean_text"))
    detected = [
        (key, [tuple(s.values()) for s in spans if s["kind"] in IDENTIFIER_KINDS])
        for key, spans, *_ in actual
    ]
    assert_same_rows(
        detected, [(key, brute_force.find_pii_spans(text)) for key, text, _ in rows]
    )
    assert all(
        (text == clean_text) == (not spans) for _, spans, text, clean_text in actual
    )
    corpus.assert_passed_through(result_df)


def test_empty_input_and_entity_in_every_row(spark):
    assert redact_texts(spark, []) == []
    assert redact_texts(spark, ["hi a@b.example", "hi a@b.example !"]) == [
        "hi [EMAIL]",
        "hi [EMAIL] !",
    ]
