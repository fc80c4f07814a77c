"""Tests for language identification, using synthetic languages."""

import string

import numpy as np
import pytest

from mapweave.llm import fit_language_model, identify_languages
from mapweave.llm.language_id import build_codewords
from tests.llm import corpus
from tests.support import build
from tests.support.compare import get_physical_plan, collect_rows


def make_samples(seeds, n_words):
    return [
        (seed, corpus.prose(seed, n_words, lang), lang)
        for lang in corpus.LANGUAGES
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        build.table(
            spark,
            make_samples(range(20), 80) + corpus.make_edge_case_rows(),
            corpus.DOCUMENT_SCHEMA,
        )
    )


def predicted(spark, model, texts):
    return collect_rows(
        identify_languages(corpus.documents(spark, texts), model).select(
            "lang_pred", "score", "ambiguous"
        )
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 40, 200])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(languages):
    codewords = build_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert distances.min() >= codewords.shape[1] / 4
    assert (np.ptp(codewords, axis=0) == 2).all()


def test_held_out_predictions_tolerate_one_inverted_classifier(spark, model):
    _, texts, langs = zip(*make_samples(range(100, 125), 12))
    corrupted_model = model._replace(
        gram_weights=model.gram_weights * np.array([-1, 1, 1, 1, 1, 1, 1])[:, None]
    )
    for model_variant in (model, corrupted_model):
        assert [row[0] for row in predicted(spark, model_variant, texts)] == list(langs)


def test_random_codewords_distinguish_many_languages(spark):
    def make_caesar_text(seed, shift):
        letters = string.ascii_lowercase
        return (
            corpus.prose(seed, 40)
            .lower()
            .translate(str.maketrans(letters, letters[shift:] + letters[:shift]))
        )

    rows = [
        (seed, make_caesar_text(seed, shift), f"l{shift}")
        for shift in range(12)
        for seed in range(8)
    ]
    fitted_model = fit_language_model(
        build.table(spark, [*rows, (0, "stray label", "zz")], corpus.DOCUMENT_SCHEMA),
        max_languages=12,
    )
    assert fitted_model.code.shape == (12, 36)
    held_out = [make_caesar_text(99, shift) for shift in range(12)]
    assert [row[0] for row in predicted(spark, fitted_model, held_out)] == [
        f"l{shift}" for shift in range(12)
    ]


def test_prediction_uses_full_text_and_flags_mixed_languages_as_ambiguous(spark, model):
    mostly_cc_text = corpus.prose(1, 300, "aa") + " " + corpus.prose(1, 3000, "cc")
    mixed_texts = [
        corpus.prose(2, 100, "aa") + " " + corpus.prose(2, n_words, "bb")
        for n_words in range(50, 200, 10)
    ]
    (lang, score, ambiguous), *mixed_predictions = predicted(
        spark, model, [mostly_cc_text, *mixed_texts]
    )
    assert (lang, ambiguous) == ("cc", False) and score > 0.8
    assert (mixed_predictions[0][0], mixed_predictions[-1][0]) == ("aa", "bb")
    assert min(mixed_predictions, key=lambda row: row[1])[2]


def test_handles_edge_case_rows(spark, model):
    rows = corpus.make_edge_case_rows()
    result_df = identify_languages(
        corpus.with_conflicting_columns(
            build.table(spark, rows, corpus.DOCUMENT_SCHEMA)
        ),
        model,
    )
    for (_, text, _), (lang, score) in zip(
        rows, collect_rows(result_df.select("lang_pred", "score")), strict=True
    ):
        assert (
            (lang in corpus.LANGUAGES and 0 < score <= 1)
            if any(map(str.isalpha, text or ""))
            else lang == "und"
        )
    corpus.assert_passed_through(result_df, "score")
    assert "Exchange" not in get_physical_plan(result_df)
    assert predicted(spark, model, [None, ""]) == [("und", 0, True)] * 2
    assert predicted(spark, model, []) == []


def test_training_sample_ignores_row_order_and_duplicates(spark):
    rows = make_samples(range(12), 30)
    baseline_model, reordered_model = (
        fit_language_model(
            build.table(spark, training_rows, corpus.DOCUMENT_SCHEMA),
            texts_per_language=5,
        )
        for training_rows in (rows, rows[::-1] + rows[:1] * 100)
    )
    assert np.array_equal(baseline_model.gram_weights, reordered_model.gram_weights)


@pytest.mark.parametrize(
    ("langs", "wanted"),
    [([], "und"), ([None], "und"), (["bb"], "bb"), (["zz", "yy"], "yy")],
)
def test_handles_zero_one_or_tied_languages(spark, langs, wanted):
    fitted_model = fit_language_model(
        build.table(
            spark, [(1, "same words", lang) for lang in langs], corpus.DOCUMENT_SCHEMA
        )
    )
    assert [row[0] for row in predicted(spark, fitted_model, ["words", "123"])] == [
        wanted,
        "und",
    ]
