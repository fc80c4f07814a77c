"""Tests for license scanning: exact phrase matches against brute force, and fuzzy matches of edited notices."""

import sys
from unittest import mock

import pytest
from pyspark.sql.functions import col

from mapweave.llm import licenses, scan_licenses
from mapweave.llm.columns import ascii_lower
from mapweave.llm.license_texts import FAMILY_PHRASES, TEMPLATES, LicenseTemplate
from tests.llm import brute_force, corpus
from tests.support import build
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

NOTICE_WORDS = [f"w{n}" for n in range(40)]


def collect_license_spans(spark, texts, *templates, **options):
    rows = sorted(
        collect_rows(
            scan_licenses(corpus.documents(spark, texts), *templates, **options)
        )
    )
    return [
        [
            (span["label"], span["start"], span["end"], span["coverage"])
            for span in spans
        ]
        for *_, spans in rows
    ]


def scan_for_hits(spark, folder, texts, *templates):
    """Write ``texts`` to Parquet, scan them, and return the intermediate DataFrame of hits."""
    corpus.documents(spark, texts).write.parquet(f"{folder}/texts")
    with mock.patch.object(
        licenses, "materialize", wraps=licenses.materialize
    ) as materialize_spy:
        scan_licenses(spark.read.parquet(f"{folder}/texts"), *templates)
    return materialize_spy.call_args.args[0]


def test_finds_all_phrase_occurrences_in_edge_case_rows(spark, any_limits):
    rows = corpus.make_edge_case_rows(
        "CC BY cc-by\nCC,BY. cc cc by by",
        "the GENERAL public\tLicense; general public, general public license",
        "all rights reserved",
        "all rights",
        "all rights not reserved, all rights rights reserved, écc by, cc\u00a0by, public license",
        corpus.prose(1, 20_000) + " all rights reserved " + "cc by " * 2000,
    )
    scanned_df = scan_licenses(
        corpus.with_conflicting_columns(
            build.table(spark, rows, corpus.DOCUMENT_SCHEMA)
        )
    )
    actual = [
        (
            doc_id,
            n_words,
            [
                (span["start"], span["label"])
                for span in spans
                if span["template"] < len(FAMILY_PHRASES)
            ],
        )
        for doc_id, n_words, spans in collect_rows(scanned_df)
    ]
    assert_same_rows(
        actual,
        [(doc_id, *brute_force.find_license_phrases(text)) for doc_id, text, _ in rows],
    )


def test_splits_words_only_on_non_alphanumeric_ascii(spark, tmp_path):
    texts = [
        None,
        "",
        *(
            f"{chr(code)}CC{chr(code)}by{chr(code)}"
            for code in [*range(300), 0x2003, 0x1F600]
        ),
    ]
    scanned_df = scan_licenses(corpus.documents(spark, texts), FAMILY_PHRASES)
    actual = [
        (n_words, [(s["start"], s["label"]) for s in spans])
        for _, n_words, spans in sorted(collect_rows(scanned_df))
    ]
    assert actual == [brute_force.find_license_phrases(text) for text in texts]
    assert r"-\x" not in get_physical_plan(
        scan_for_hits(spark, tmp_path, texts)
    ), "ranges of characters are slow in Java"


def test_matching_is_case_insensitive_for_ascii_only(spark):
    texts = [
        "É KEEP IT",
        "\N{KELVIN SIGN}eep it",
        "KEEP İT",
        "\N{KELVIN SIGN} Keep It",
        None,
    ]
    expected = [("own", 1, 3, 1.0)]
    assert collect_license_spans(spark, texts, [LicenseTemplate("own", "keep it")]) == [
        expected,
        [],
        [],
        expected,
        [],
    ]
    assert collect_license_spans(
        spark, ["x ÉTÉ LIBRE", "x été libre"], [LicenseTemplate("own", "ÉtÉ Libre")]
    ) == [expected, []]


def test_matching_is_case_insensitive_in_turkish_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr"))
    try:
        assert collect_license_spans(spark, ["É MIT LICENSE"]) == [[("mit", 1, 3, 1.0)]]
    finally:
        locale.setDefault(original_locale)


def test_ascii_templates_use_fast_lowercasing_that_keeps_words_non_ascii(
    spark, tmp_path
):
    assert "lower(" in get_physical_plan(scan_for_hits(spark, tmp_path, ["CC BY"]))
    non_ascii_chars = [
        chr(code)
        for code in range(128, sys.maxunicode + 1)
        if not 0xD800 <= code < 0xE000
    ]
    docs_df = corpus.documents(
        spark, [" ".join(non_ascii_chars[n::100]) for n in range(100)]
    )
    words = " ".join(
        text
        for (text,) in collect_rows(
            docs_df.select(ascii_lower(col("text"), strict=False))
        )
    ).split(" ")
    assert len(words) == len(non_ascii_chars) and not any(
        word.isascii() for word in words
    )


def test_every_template_matches_its_own_text(spark):
    actual = collect_license_spans(
        spark,
        [
            f"{corpus.prose(n, 30)} {template.text} end"
            for n, template in enumerate(TEMPLATES)
        ],
    )
    for template, spans in zip(TEMPLATES, actual, strict=True):
        assert (template.label, 30, 1.0) in [
            (label, start, coverage) for label, start, _, coverage in spans
        ]


def test_merges_nearby_alignment_diagonals_to_match_edited_notice(spark):
    edited = (
        NOTICE_WORDS[:12] + ["extra", "words"] + NOTICE_WORDS[12:25] + NOTICE_WORDS[28:]
    )
    with_gap = NOTICE_WORDS[:20] + ["gap"] * 50 + NOTICE_WORDS[20:]
    swapped = NOTICE_WORDS[20:] + NOTICE_WORDS[:20]
    texts = [
        " ".join(words)
        for words in (
            ["x", *edited],
            NOTICE_WORDS * 2,
            NOTICE_WORDS[:25],
            with_gap,
            swapped,
        )
    ]
    templates = [LicenseTemplate("own", " ".join(NOTICE_WORDS))]
    repeated_spans = [("own", 0, 40, 1.0), ("own", 40, 80, 1.0)]
    assert collect_license_spans(spark, texts, templates) == [
        [("own", 1, 40, 37 / 40)],
        repeated_spans,
        [],
        [],
        [],
    ]
    assert collect_license_spans(spark, texts[:1], templates, max_shift=0) == [[]]


def test_first_word_prefilter_keeps_short_template_matches(spark, tmp_path):
    templates = [
        LicenseTemplate("long", " ".join(NOTICE_WORDS)),
        LicenseTemplate("short", "copyleft"),
    ]
    texts = ["copyleft", "x w0 copyleft w1 copyleft", None]
    assert collect_license_spans(spark, texts, templates) == [
        [("short", start, start + 1, 1.0) for start in starts]
        for starts in ([0], [2, 4], [])
    ]
    assert "INSET" in get_physical_plan(
        scan_for_hits(spark, tmp_path, texts, templates)
    )


def test_text_with_no_possible_match_emits_only_word_count(spark, tmp_path):
    texts = [" ".join(NOTICE_WORDS[:9]), "nothing of the kind", "", None]
    hits_df = scan_for_hits(
        spark, tmp_path, texts, [LicenseTemplate("own", " ".join(NOTICE_WORDS))]
    )
    assert_same_rows(
        hits_df.select("row.doc_id", "at"), [(0, 9), (1, 4), (2, 0), (3, 0)]
    )
    assert get_physical_plan(hits_df).count("lower(") == 1


@pytest.mark.parametrize("min_coverage", [0.0, 0.7, 0.75, 1.0])
def test_truncated_notice_matches_down_to_min_coverage(spark, min_coverage):
    fragments = [
        words
        for size in range(4, 41)
        for words in (NOTICE_WORDS[:size], NOTICE_WORDS[-size:])
    ]
    expected = [
        (
            [("own", 0, len(words), len(words) / 40)]
            if len(words) / 40 >= min_coverage
            else []
        )
        for words in fragments
    ]
    templates = [LicenseTemplate("own", " ".join(NOTICE_WORDS))]
    assert (
        collect_license_spans(
            spark, map(" ".join, fragments), templates, min_coverage=min_coverage
        )
        == expected
    )


def test_handles_empty_inputs_and_rejects_blank_templates(spark):
    assert collect_license_spans(spark, []) == []
    assert collect_license_spans(spark, ["cc by"], []) == [[]]
    with pytest.raises(ValueError, match="one word"):
        collect_license_spans(spark, [], [LicenseTemplate("blank", "...")])
