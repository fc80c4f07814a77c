"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1/-1 bits. For each bit, a binary naive Bayes classifier on hashed character
n-grams separates the +1 languages from the -1 languages. Prediction selects the codeword with the lowest loss,
weighting each bit by its accuracy for that language (Escalera, Pujol and Radeva, "On the decoding
process in ternary error-correcting output codes", 2010).
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, row_number, xxhash64

from mapweave.functions.batch import WorkerResource
from mapweave.kernels.arrays import offsets, ranges
from mapweave.llm.batches import (
    Words,
    iter_chunks,
    map_characters,
    apply_in_chunks,
    make_struct_array,
)
from mapweave.llm.columns import sanitize_text, expand_struct
from mapweave.operators.balance import literal_table
from mapweave.storage import materialize

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 16
_BUCKETS = 1 << _HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BITS_PER_BATCH = 8

# Fraction of each language's probability mass that is spread uniformly to cover n-grams unseen in training.
_SMOOTHING = 0.01

# Up to this many languages, use an exhaustive code with one bit per binary split.
_MAX_EXHAUSTIVE_LANGUAGES = 6

# The margin of a long, typical text, and the n-gram count at which a text reaches half that margin.
_FULL_MARGIN, _HALF_MARGIN_GRAMS = 8.0, 60


class LanguageModel(NamedTuple):
    """A fitted ECOC model. ``code`` and ``bit_weights`` have one row per language; ``gram_weights`` has one per bit."""

    languages: list[str]
    code: np.ndarray
    gram_weights: np.ndarray
    bit_weights: np.ndarray


def fit_language_model(
    training_docs: DataFrame,
    *,
    texts_per_language: int = 3000,
    max_languages: int = 512,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using at most ``texts_per_language`` distinct, untruncated texts per language.

    Texts are sampled by hash, so row order and duplicate rows do not affect the result. Rows with a null
    language are dropped. To bound the model size, only the top ``max_languages`` by sampled text count are
    kept. Only per-language aggregates are collected to the driver.
    """
    docs = training_docs.select(
        sanitize_text().alias("text"), col("lang").cast("string").alias("lang")
    )
    languages, sample = _sample(
        docs.where("lang IS NOT NULL"), texts_per_language, max_languages
    )
    code = build_codewords(len(languages))
    if not code.size:
        return LanguageModel(languages, code, np.zeros((0, _BUCKETS)), code)
    gram_weights = _fit_bit_classifiers(_gram_counts(sample, len(languages)), code)
    return LanguageModel(
        languages, code, gram_weights, _bit_weights(sample, code, gram_weights)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, min_gap: float = 1.0
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag, using only each row's full ``text``.

    A text is ambiguous if its two lowest codeword losses are within ``min_gap``; ties resolve to the language that
    sorts first. If the text is null or has no letters, or the model has no languages, the result is ``und`` with
    score 0 and is flagged as ambiguous. All rows are kept, including duplicates, and empty input gives empty output.
    Other columns pass through unless they share a name with an output column. No shuffle is required.
    """
    shared_model = WorkerResource(
        docs.sparkSession, tuple(model), lambda fields: LanguageModel(*fields)
    )
    schema = "lang_pred string, score double, ambiguous boolean"
    return expand_struct(
        docs,
        apply_in_chunks(
            lambda texts: _decode(texts, shared_model.get(), min_gap),
            schema,
            sanitize_text(),
        ),
    )


def build_codewords(n_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language: an exhaustive code for few languages, else the best-separated random one."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return 2.0 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    balanced_code = np.resize([1.0, -1.0], (n_languages, 1)).repeat(
        math.ceil(10 * math.log2(n_languages)), axis=1
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(50))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _sample(
    docs: DataFrame, texts_per_language: int, max_languages: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages, and the ``text`` and language ``number`` of each one's lowest-hash texts."""
    docs = docs.withColumn("draw", xxhash64("text"))
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    hashes = (
        docs.select("lang", "draw")
        .distinct()
        .withColumn("place", rank)
        .where(col("place") <= texts_per_language)
    )
    ranked = (
        hashes.groupBy("lang")
        .agg(F.max("draw"), F.count("*").alias("texts"))
        .orderBy(desc("texts"), "lang")
    )
    cutoffs = sorted(row[:2] for row in ranked.take(max_languages))
    rows = [
        {"lang": lang, "number": lang_id, "last": max_hash}
        for lang_id, (lang, max_hash) in enumerate(cutoffs)
    ]
    cutoff_lookup = broadcast(
        literal_table(docs.sparkSession, rows, "lang string, number int, last long")
    )
    sample = (
        docs.join(cutoff_lookup, "lang")
        .where("draw <= last")
        .select("text", "number")
        .distinct()
    )
    return [lang for lang, _ in cutoffs], materialize(sample, "language-sample")


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's padded length and, for each n, the hash bucket of the n-gram ending at each position.

    Non-letters count as word boundaries. Positions where no n-gram with a letter ends get the sentinel ``_BUCKETS``.
    """
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    padded = "".join(f" {word} " for word in np.asarray(vocabulary))
    letters = map_characters(padded, lambda char: ord(char) * char.isalpha())
    positions = ranges(0, lengths)[1]
    buckets = []
    hashes = np.ones(len(letters), np.uint32)
    has_letter = np.zeros(len(letters), bool)
    for lookback in range(_MAX_NGRAM_LENGTH):
        hashes = (np.roll(hashes, 1) ^ letters) * _HASH_MULTIPLIER
        has_letter = np.roll(has_letter, 1) | (letters > 0)
        buckets.append(
            np.where(
                has_letter & (positions >= lookback),
                hashes >> (32 - _HASH_BITS),
                _BUCKETS,
            )
        )
    return lengths, np.array(buckets)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang_ids = batch["number"].to_numpy()
        for lang_id in np.unique(lang_ids):
            counts = np.zeros(_BUCKETS)
            for (texts,) in iter_chunks([batch["text"].filter(lang_ids == lang_id)]):
                words = Words.of(texts).terms().distinct()
                lengths, buckets = _hash_ngrams(words.vocabulary)
                weights = np.bincount(words.codes).repeat(lengths)
                counts += sum(
                    np.bincount(bucket_ids, weights, _BUCKETS + 1)[:_BUCKETS]
                    for bucket_ids in buckets
                )
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "number": np.full(len(seen), lang_id),
                    "bucket": seen,
                    "total": counts[seen],
                }
            )


def _gram_counts(sample: DataFrame, n_languages: int) -> np.ndarray:
    """Count n-grams by language and hash bucket. Words are deduplicated within each text."""
    partial_counts = sample.mapInArrow(
        _count_grams, "number int, bucket long, total double"
    )
    totals = (
        partial_counts.groupBy("number", "bucket")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    counts = np.zeros((n_languages, _BUCKETS))
    counts[totals["number"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "total"
    ].to_numpy()
    return counts


def _fit_bit_classifiers(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Compute each bit's n-gram log-likelihood ratios, scaled so that its two classes average +1 and -1."""
    probs = (1 - _SMOOTHING) * counts / np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    ) + _SMOOTHING / _BUCKETS
    classifiers = []
    for signs in code.T:
        pos_probs = probs[signs > 0].mean(axis=0)
        neg_probs = probs[signs < 0].mean(axis=0)
        log_ratio = np.log(pos_probs / neg_probs)
        pos_mean = pos_probs @ log_ratio
        neg_mean = neg_probs @ log_ratio
        classifiers.append(
            (2 * log_ratio - pos_mean - neg_mean) / max(pos_mean - neg_mean, 1e-9)
        )
    return np.array(classifiers)


def _margins(
    texts: pa.Array, gram_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's per-bit margins and n-gram count. Each distinct word is scored only once."""
    words = Words.of(texts).terms().distinct()
    lengths, buckets = _hash_ngrams(words.vocabulary)
    # Append a column of ones to count the n-grams, and a row of zeros for the sentinel bucket (no n-gram).
    weights = np.pad(
        np.vstack([gram_weights, np.ones(_BUCKETS)], dtype=np.float32).T,
        ((0, 1), (0, 0)),
    )
    totals = []
    for start in range(0, weights.shape[1], _BITS_PER_BATCH):
        columns = np.ascontiguousarray(weights[:, start : start + _BITS_PER_BATCH])
        word_scores = np.add.reduceat(
            sum(columns.take(bucket_ids, axis=0) for bucket_ids in buckets),
            offsets(lengths)[:-1],
        )
        totals += [
            np.bincount(words.owners, column[words.codes], len(texts))
            for column in word_scores.T
        ]
    score_sums = np.array(totals)[:-1]
    ngram_counts = totals[-1]
    return (
        _FULL_MARGIN * score_sums / (ngram_counts + _HALF_MARGIN_GRAMS)
    ).T, ngram_counts


def _count_correct_bits(
    classifiers: WorkerResource, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    code, gram_weights = classifiers.get()
    for batch in batches:
        for texts, lang_ids in iter_chunks(batch.columns):
            rows, bits = np.nonzero(
                _margins(texts, gram_weights)[0] * code[lang_ids.to_numpy()] > 0
            )
            yield pa.record_batch({"number": lang_ids.take(rows), "bit": bits})


def _bit_weights(
    sample: DataFrame, code: np.ndarray, gram_weights: np.ndarray
) -> np.ndarray:
    """Count correct predictions by language and bit, normalized to sum to 1 for each language."""
    classifiers = WorkerResource(sample.sparkSession, (code, gram_weights))
    correct_bits = sample.mapInArrow(
        partial(_count_correct_bits, classifiers), "number int, bit long"
    )
    correct_counts = np.ones_like(code)
    for lang_id, bit, count in correct_bits.groupBy("number", "bit").count().collect():
        correct_counts[lang_id, bit] += count
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def _decode(texts: pa.Array, model: LanguageModel, min_gap: float) -> pa.Array:
    margins, ngram_counts = _margins(texts, model.gram_weights)
    valid_rows = np.flatnonzero(ngram_counts * len(model.languages))
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    gaps = np.zeros(len(texts))
    if len(valid_rows):
        weights_by_sign = (
            (sign, model.bit_weights * (model.code == sign)) for sign in (1, -1)
        )
        losses = sum(
            np.logaddexp(0, -sign * margins[valid_rows]) @ weights.T
            for sign, weights in weights_by_sign
        )
        relative_losses = np.sort(losses, axis=1) - losses.min(axis=1, keepdims=True)
        labels[valid_rows] = np.array(model.languages, object)[losses.argmin(axis=1)]
        scores[valid_rows] = 1 / np.exp(-relative_losses).sum(axis=1)
        gaps[valid_rows] = relative_losses[:, 1:].min(axis=1, initial=np.inf)
    return make_struct_array(
        lang_pred=pa.array(labels, pa.string()), score=scores, ambiguous=gaps <= min_gap
    )
