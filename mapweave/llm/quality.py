"""Quality filtering for texts that are too short, repetitive, or unlike any language in the corpus.

Each text is summarized by two histograms: character classes and common-word frequencies. Both are compared with a
language's reference profile using Jensen-Shannon distance, which ranges from 0 (identical) to 1 (disjoint).
"""

import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    row_number,
    sort_array,
    struct,
)

from mapweave.llm.batches import (
    Words,
    iter_chunks,
    map_characters,
    apply_in_chunks,
    make_struct_array,
)
from mapweave.llm.columns import sanitize_text, expand_struct
from mapweave.operators.balance import adaptive_join
from mapweave.storage import materialize

SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    "space",
    "symbol",
    "lower",
    "upper",
    "uncased",
    "digit",
    "punctuation",
    "other",
)

# Overrides take precedence. All other characters are classified by Unicode general category or major category.
_CLASS_OVERRIDES = dict.fromkeys(" \t\n\v\f\r", "space") | dict.fromkeys(
    SYMBOLS, "symbol"
)
_CATEGORIES = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "P": "punctuation",
}

_REPEAT_WINDOW = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Function words are short. Longer words are topic-specific, so they are used for shard assignment instead.
_MAX_COMMON_WORD_LENGTH = 5
_SHARDS = 9


class LanguageProfile(NamedTuple):
    """Relative frequencies of a language's character classes and common words."""

    classes: tuple[float, ...]
    words: dict[str, float]


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for rejecting texts.

    The two distance limits define an elliptical boundary. Either distance may reach its limit when the other is 0,
    but a text that deviates moderately on both is also rejected.

    The word histogram is checked only for texts with at least ``min_words_for_histogram`` words. To allow for
    sampling noise in short texts, each limit is widened by ``chance_allowance`` times the divergence expected at
    that word count.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_character_distance: float = 0.3
    max_word_distance: float = 0.25
    min_words_for_histogram: int = 50
    chance_allowance: float = 1.5


def fit_references(
    docs: DataFrame,
    *,
    common_words: int = 20,
    min_words: int = 20,
    min_documents: int = 10,
    max_languages: int = 512
) -> dict[str, LanguageProfile]:
    """Fit a reference profile per ``lang`` in a single scan of every ``text`` with at least ``min_words`` words.

    The corpus does not need to be clean. Texts are weighted equally, and each frequency is the median of per-shard
    means. Exact and near duplicates hash to the same shard, so even a very large duplicate cluster cannot skew it.
    Character class frequencies are square-rooted before averaging, which dampens classes that are frequent only in
    low-quality text.

    Rows with a null language and languages with fewer than ``min_documents`` documents are skipped. Every task
    holds all profiles in memory, so only the ``max_languages`` most frequent values of ``lang`` get a profile.
    """
    rows = docs.select(sanitize_text().alias("text"), col("lang").cast("string")).where(
        "lang IS NOT NULL"
    )
    schema = "lang string, shard long, kind string, item string, total double"
    sums = rows.mapInArrow(partial(_shard_sums, min_words), schema).groupBy(
        "lang", "shard", "kind", "item"
    )
    sums = materialize(sums.agg(F.sum("total").alias("total")), "quality-sums")
    by_lang = Window.partitionBy("lang")
    shards = sums.where("kind = 'texts'").select(
        "lang", "shard", col("total").alias("texts")
    )
    shards = shards.withColumns(
        {"shards": count("*").over(by_lang), "all_texts": F.sum("texts").over(by_lang)}
    )
    joined = adaptive_join(
        sums, shards.where(col("all_texts") >= min_documents), ["lang", "shard"]
    )
    # Shards without an item have no row for it (an implicit zero), so index the median in descending order.
    median = expr(
        "round(get(sort_array(collect_list(total / texts), false), int((shards - 1) DIV 2)), 6)"
    )
    freqs = (
        joined.groupBy("lang", "all_texts", "shards", "kind", "item")
        .agg(median.alias("share"))
        .where("share > 0")
    )
    rank = row_number().over(
        Window.partitionBy("lang", "kind").orderBy(desc("share"), "item")
    )
    top_items = freqs.withColumn("place", rank).where(
        col("place") <= max(common_words, len(CHARACTER_CLASSES))
    )
    items = sort_array(collect_list(struct("kind", "place", "item", "share")))
    stats = (
        top_items.groupBy("lang", "all_texts")
        .agg(items)
        .orderBy(desc("all_texts"), "lang")
        .take(max_languages)
    )
    return {
        lang: _build_language_profile(lang_items, common_words)
        for lang, _, lang_items in stats
    }


def judge_quality(
    docs: DataFrame,
    references: Mapping[str, LanguageProfile],
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Add quality metrics computed over each full ``text``, plus a ``kept`` flag. Requires no shuffle.

    Words are split on ASCII whitespace. The count columns are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a
    repeated 8-gram). ``base_failed`` flags texts with too few words or too much repetition. Any other text is kept
    if both histograms are close to any single reference profile, so a mislabeled ``lang`` is harmless. The nearest
    profile is reported as ``reference_lang``, along with ``character_distance`` and ``word_distance``.

    These three columns are null and the distance check is skipped if the text has no words, its ``lang`` is
    non-null but has no profile, or ``references`` is empty. Null or empty texts have no words and fail. All rows
    are returned, including duplicates, and empty input produces empty output. Other columns pass through unless
    their name collides with an output column.
    """
    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
        "kept boolean, reference_lang string, character_distance double, word_distance double"
    )
    evaluate = partial(_evaluate_quality, dict(references), limits)
    return expand_struct(
        docs,
        apply_in_chunks(evaluate, schema, sanitize_text(), col("lang").cast("string")),
    )


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance between each row of ``counts`` and the ``reference`` distribution."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(
        np.clip(
            entropy((observed + reference) / 2)
            - (entropy(observed) + entropy(reference)) / 2,
            0,
            1,
        )
    )


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    name = (
        _CLASS_OVERRIDES.get(character)
        or _CATEGORIES.get(category)
        or _CATEGORIES.get(category[0], "other")
    )
    return CHARACTER_CLASSES.index(name)


def _class_counts(texts: pa.Array) -> np.ndarray:
    strings = texts.to_pylist()
    classes = np.split(
        map_characters("".join(strings), _character_class),
        np.cumsum(list(map(len, strings)))[:-1],
    )
    return np.array(
        [
            np.bincount(text_classes, minlength=len(CHARACTER_CLASSES))
            for text_classes in classes
        ]
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, texts: int) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text. Hash matches are verified word by word."""
    n_windows = max(len(words.codes) - _REPEAT_WINDOW + 1, 0)
    codes = words.codes.astype(np.uint64)
    hashes = words.owners[:n_windows].astype(np.uint64)
    for shift in range(_REPEAT_WINDOW):
        hashes = hashes * _HASH_MULTIPLIER + codes[shift : shift + n_windows]
    starts = np.flatnonzero(
        words.owners[:n_windows] == words.owners[_REPEAT_WINDOW - 1 :]
    )
    starts = starts[np.argsort(hashes[starts])]
    hash_matches = np.flatnonzero(np.diff(hashes[starts]) == 0)
    pairs = np.stack([starts[hash_matches], starts[hash_matches + 1]])
    pairs = pairs[:, np.equal(*words.owners[pairs])]
    for shift in range(_REPEAT_WINDOW):
        pairs = pairs[:, np.equal(*words.codes[pairs + shift])]
    is_repeated = np.zeros(len(codes), bool)
    for shift in range(_REPEAT_WINDOW):
        is_repeated[pairs + shift] = True
    return np.bincount(words.owners[is_repeated], minlength=texts)


def _evaluate_quality(
    references: dict[str, LanguageProfile],
    limits: QualityLimits,
    texts: pa.Array,
    langs: pa.Array,
) -> pa.Array:
    words = Words.of(texts)
    class_counts = _class_counts(texts)
    n_words = np.bincount(words.owners, minlength=len(texts))
    n_repeat_words = _count_repeated_words(words, len(texts))
    failed = (n_words < limits.min_words) | (
        100 * n_repeat_words > limits.max_repeat_percent * n_words
    )
    has_profile = np.array(
        [
            lang in references or (lang is None and bool(references))
            for lang in langs.to_pylist()
        ]
    )
    unscored = ~has_profile | (n_words == 0)
    score, nearest, char_distance, word_distance = _find_nearest_profile(
        words.terms(), class_counts, references, limits
    )
    return make_struct_array(
        n_words=n_words,
        word_chars=class_counts.sum(axis=1)
        - class_counts[:, CHARACTER_CLASSES.index("space")],
        n_symbols=class_counts[:, CHARACTER_CLASSES.index("symbol")],
        n_dup_lines=pa.array(
            map(_count_duplicate_lines, texts.cast(pa.binary()).to_pylist()), pa.int64()
        ),
        n_repeat_words=n_repeat_words,
        base_failed=failed,
        kept=~failed & (unscored | (score <= 1)),
        reference_lang=pa.array(list(references), pa.string()).take(
            pa.array(nearest.astype(int), mask=unscored)
        ),
        character_distance=pa.array(char_distance, mask=unscored),
        word_distance=pa.array(word_distance, mask=unscored),
    )


def _find_nearest_profile(
    terms: Words,
    class_counts: np.ndarray,
    references: dict[str, LanguageProfile],
    limits: QualityLimits,
):
    """Return each text's combined distance relative to the limit, nearest profile index, and both raw distances."""

    def adjust_limit(max_distance: float, counts: np.ndarray) -> np.ndarray:
        expected_divergence = (counts.shape[1] - 1) / (
            8 * np.log(2) * np.maximum(n_words, 1)
        )
        return np.sqrt(max_distance**2 + limits.chance_allowance * expected_divergence)

    word_ids = {
        word: i
        for i, word in enumerate(
            {word for profile in references.values() for word in profile.words}
        )
    }
    bins = (
        pc.index_in(terms.vocabulary, pa.array(list(word_ids), pa.string()))
        .fill_null(len(word_ids))
        .to_numpy()
    )
    n_bins = len(word_ids) + 1
    all_counts = np.bincount(
        terms.owners * n_bins + bins[terms.codes], None, len(class_counts) * n_bins
    ).reshape(-1, n_bins)
    n_words = all_counts.sum(axis=1)
    best = np.zeros((4, len(class_counts)))
    for i, reference in enumerate(references.values()):
        counts = all_counts[:, [word_ids[word] for word in reference.words]]
        counts = np.column_stack([counts, n_words - counts.sum(axis=1)])
        freqs = np.array(
            [*reference.words.values(), max(1 - sum(reference.words.values()), 0)]
        )
        char_distance = jensen_shannon(class_counts, np.array(reference.classes))
        word_distance = jensen_shannon(counts, freqs / freqs.sum())
        score = np.hypot(
            char_distance / adjust_limit(limits.max_character_distance, class_counts),
            word_distance
            / adjust_limit(limits.max_word_distance, counts)
            * (n_words >= limits.min_words_for_histogram),
        )
        candidate = np.array(
            [score, np.full(len(class_counts), i), char_distance, word_distance]
        )
        best = np.where((i == 0) | (score < best[0]), candidate, best)
    return best


def _shard_sums(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield text counts and sums of square-rooted class frequencies and short-word frequencies by language and shard."""
    for batch in batches:
        for texts, langs in iter_chunks(batch.columns):
            terms = Words.of(texts).terms()
            n_words = np.bincount(terms.owners, minlength=len(texts))
            has_min_words = n_words >= max(min_words, 1)
            is_short = (
                pc.utf8_length(terms.vocabulary).to_numpy() <= _MAX_COMMON_WORD_LENGTH
            )[terms.codes]
            is_alpha = pc.utf8_is_alpha(terms.vocabulary).to_numpy(
                zero_copy_only=False
            )[terms.codes]
            aggregate = partial(
                _aggregate_by_shard,
                langs.dictionary_encode(),
                _assign_shards(terms, ~is_short, len(texts)),
            )

            text_idx = np.flatnonzero(has_min_words)
            yield from aggregate(
                "texts",
                pa.array([""]),
                text_idx,
                np.zeros_like(text_idx),
                np.ones(len(text_idx)),
            )
            class_counts = _class_counts(texts)
            text_idx, class_idx = np.nonzero(class_counts * has_min_words[:, None])
            sqrt_freqs = np.sqrt(
                class_counts[text_idx, class_idx] / class_counts.sum(axis=1)[text_idx]
            )
            yield from aggregate(
                "class", pa.array(CHARACTER_CLASSES), text_idx, class_idx, sqrt_freqs
            )
            word_mask = is_short & is_alpha & has_min_words[terms.owners]
            text_idx = terms.owners[word_mask]
            yield from aggregate(
                "word",
                terms.vocabulary,
                text_idx,
                terms.codes[word_mask],
                1 / n_words[text_idx],
            )


def _assign_shards(terms: Words, word_mask: np.ndarray, texts: int) -> np.ndarray:
    """Assign each text a shard by the MinHash of the words selected by ``word_mask``, which small edits rarely change."""
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, np.asarray(terms.vocabulary.cast(pa.binary()))),
        np.int64,
    )
    min_hashes = np.full(texts, 1 << 32)
    np.minimum.at(min_hashes, terms.owners[word_mask], hashes[terms.codes[word_mask]])
    return min_hashes % _SHARDS


def _aggregate_by_shard(
    langs: pa.DictionaryArray,
    shards: np.ndarray,
    kind: str,
    names: pa.Array,
    owners: np.ndarray,
    items: np.ndarray,
    values: np.ndarray,
) -> list[pa.RecordBatch]:
    table = pa.table(
        {
            "lang": langs.indices.take(owners),
            "shard": shards[owners],
            "item": items,
            "value": values,
        }
    )
    sums = table.group_by(["lang", "shard", "item"], use_threads=False).aggregate(
        [("value", "sum")]
    )
    columns = {
        "lang": langs.dictionary.take(sums["lang"]),
        "shard": sums["shard"],
        "kind": pa.repeat(kind, len(sums)),
        "item": names.take(sums["item"]),
        "total": sums["value_sum"],
    }
    return pa.table(columns).to_batches()


def _build_language_profile(items: list, common_words: int) -> LanguageProfile:
    sqrt_freqs = {row.item: row.share for row in items if row.kind == "class"}
    class_freqs = (
        np.array([sqrt_freqs.get(name, 0.0) for name in CHARACTER_CLASSES]) ** 2
    )
    word_freqs = {
        row.item: row.share
        for row in items
        if row.kind == "word" and row.place <= common_words
    }
    return LanguageProfile(
        tuple((class_freqs / (class_freqs.sum() or 1)).tolist()), word_freqs
    )
