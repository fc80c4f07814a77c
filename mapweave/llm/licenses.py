"""License detection using n-gram matching and diagonal voting.

Each word n-gram in a text is hashed and joined to an index of template n-grams. A match votes for its diagonal:
its position in the text minus its offset in the template. An exact copy of a template puts all its votes on one
diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent one.
"""

import re
from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    get,
    lag,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from mapweave.llm.columns import (
    ascii_lower,
    row_key,
    sanitize_text,
    window_words,
    word_windows,
)
from mapweave.llm.license_texts import TEMPLATES, LicenseTemplate
from mapweave.operators.balance import literal_table, adaptive_join
from mapweave.storage import materialize

# List separators individually: Java regex uses a lookup table for single characters but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD = f"[^{_SEPARATORS}]+"

_TEMPLATE_TYPE = (
    "struct<number int, label string, length int, width int, slack int, needed double>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    ngram_size: int = 4,
    max_shift: int = 8,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matched license ``spans`` for each row of ``doc_id`` and ``text``.

    A span has a ``start`` and an exclusive ``end`` as zero-based word offsets, a ``label``, a ``template`` index
    and a ``coverage``: the words shared by span and template, as a fraction of the longer one. Spans are sorted
    and may overlap. Diagonals up to ``max_shift`` apart are merged, and spans below ``min_coverage`` are dropped.
    Templates shorter than ``2 * ngram_size`` words must match exactly, and each occurrence is a separate span.

    Null or empty texts have no words and no spans. Texts are scanned once and are never truncated or
    shuffled. Null ids, duplicate ids and duplicate rows each get their own result, and empty input gives empty
    output. Other columns are ignored.
    """
    ngrams = _template_grams(templates, ngram_size, max_shift, min_coverage)
    widths = sorted({ngram["template"]["width"] for ngram in ngrams}) or [ngram_size]
    matches = materialize(_match_ngrams(docs, ngrams, widths), "license-hits")
    spans = _verify_spans(
        _merge_diagonal_bands(
            _collect_diagonal_votes(matches.where("template IS NOT NULL"))
        )
    )
    doc_spans = adaptive_join(
        matches.where("template IS NULL").select("row", "at"), spans, "row", "left"
    )
    return doc_spans.selectExpr(
        "row.doc_id", "bigint(at) AS n_words", "coalesce(spans, array()) AS spans"
    )


def _template_grams(
    templates: Sequence[LicenseTemplate],
    ngram_size: int,
    max_shift: int,
    min_coverage: float,
):
    """Return the n-grams of all templates. Templates shorter than ``ngram_size`` share one smaller width."""
    tokenized = [
        re.findall(WORD, template.text.encode().lower().decode())
        for template in templates
    ]
    if not all(tokenized):
        raise ValueError("a licence template needs at least one word")
    min_length = min(map(len, tokenized), default=ngram_size)
    ngrams = []
    for template_id, words in enumerate(tokenized):
        width, exact_only = ngram_size if len(words) >= ngram_size else min_length, len(
            words
        ) < 2 * ngram_size
        template = {
            "number": template_id,
            "label": templates[template_id].label,
            "length": len(words),
            "width": width,
            "slack": 0 if exact_only else min(max_shift, len(words) // 4),
            "needed": 1.0 if exact_only else min_coverage,
        }
        offsets = range(len(words) - width + 1)
        ngrams += [
            {"template": template, "offset": pos, "words": words[pos : pos + width]}
            for pos in offsets
        ]
    return ngrams


def _words(text: Column) -> Column:
    """Split a text into :data:`WORD` tokens. Splitting is cheaper than extracting each match."""
    return array_remove(split(text, f"[{_SEPARATORS}]+"), "")


def _select_keywords(ngrams: list[dict]) -> list[str]:
    """Select prefilter keywords so that every span contains at least one. Prefer long words, which tend to be rare.

    Keywords are added for each template until its keyword-free n-grams cannot reach the required coverage.
    """
    keywords = set()
    for template, remaining in groupby(ngrams, lambda ngram: ngram["template"]):
        while remaining := [
            ngram for ngram in remaining if keywords.isdisjoint(ngram["words"])
        ]:
            covered = {
                ngram["offset"] + i
                for ngram in remaining
                for i in range(template["width"])
            }
            if len(covered) / template["length"] < template["needed"]:
                break
            keywords.add(
                max((word for ngram in remaining for word in ngram["words"]), key=len)
            )
    return sorted(keywords)


def _tokenize_documents(docs: DataFrame, ngrams: list[dict]) -> DataFrame:
    """Return ``row``, ``n_words`` and ``text_words`` per document. ``text_words`` is empty if no keyword matches."""
    text = ascii_lower(
        sanitize_text(),
        strict=not all(word.isascii() for ngram in ngrams for word in ngram["words"]),
    )
    tokenized = docs.select(row_key().alias("row"), _words(text).alias("words"))
    has_keyword = arrays_overlap(
        "words", lit(_select_keywords(ngrams)).cast("array<string>")
    )
    candidate_words = when(has_keyword, col("words")).otherwise(array())
    return tokenized.select(
        "row", size("words").alias("n_words"), candidate_words.alias("text_words")
    )


def _match_ngrams(docs: DataFrame, ngrams: list[dict], widths: list[int]) -> DataFrame:
    """Return n-gram matches, verified word by word, as ``row``, text position ``at``, ``template`` and ``offset``.

    Texts that fail the keyword prefilter have no matches. A null sentinel is appended to each text and matches no
    template. Its position is the text's word count, so texts without matches need no second scan.
    """
    tokenized = _tokenize_documents(docs, ngrams).withColumn(
        "text_words", array_append("text_words", lit(None).cast("string"))
    )
    windows = word_windows(col("text_words"), widths[-1])
    positions = tokenized.select(
        "row", "n_words", posexplode(windows).alias("at", "window")
    )
    window = window_words(col("window"), widths[-1])
    # Most positions are rejected on their first word, and that lookup is cheaper than hashing and joining n-grams.
    word_filters = (
        window[i].isin(sorted({ngram["words"][i] for ngram in ngrams}))
        for i in range(widths[0])
    )
    positions = positions.where(window[0].isNull() | reduce(and_, word_filters))
    hashes = array(*(xxhash64(lit(width), *window[:width]) for width in widths))
    doc_ngrams = positions.select("*", posexplode(hashes).alias("nth_width", "gram"))
    index = literal_table(
        docs.sparkSession,
        ngrams,
        f"template {_TEMPLATE_TYPE}, offset int, words array<string>",
    )
    hashed = index.withColumn(
        "gram",
        xxhash64("template.width", *(get("words", i) for i in range(widths[-1]))),
    )
    words_match = F.slice(array(*window), 1, col("template.width")) == col("words")
    is_sentinel = window[0].isNull() & (col("nth_width") == 0)
    joined = adaptive_join(doc_ngrams, hashed, "gram", "left")
    matches = joined.where(
        when(col("offset").isNull(), is_sentinel).otherwise(words_match)
    )
    return matches.selectExpr(
        "row", "IF(offset IS NULL, n_words, at) AS at", "template", "offset"
    )


def _collect_diagonal_votes(matches: DataFrame) -> DataFrame:
    """Aggregate the matched template ``offsets`` by ``row``, ``template`` and ``diagonal``."""
    diagonal = expr("at - offset AS diagonal")
    return matches.groupBy("row", "template", diagonal).agg(
        collect_set("offset").alias("offsets")
    )


def _merge_diagonal_bands(votes: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands, and return each band's matched positions ``in_template`` and ``in_text``."""

    def collect_positions(shift: Column) -> Column:
        ranges = transform(
            "offsets",
            lambda pos: sequence(pos + shift, pos + shift + col("template.width") - 1),
        )
        return array_distinct(flatten(collect_list(flatten(ranges))))

    window = Window.partitionBy("row", "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    flagged_votes = votes.withColumn("opens", gap > col("template.slack"))
    bands = flagged_votes.withColumn("band", count_if("opens").over(window)).groupBy(
        "row", "template", "band"
    )
    return bands.agg(
        collect_positions(lit(0)).alias("in_template"),
        collect_positions(col("diagonal")).alias("in_text"),
    )


def _verify_spans(bands: DataFrame) -> DataFrame:
    spans = bands.selectExpr(
        "row",
        "template",
        "bigint(array_min(in_text)) AS start",
        "bigint(array_max(in_text) + 1) AS end",
        "least(size(in_template), size(in_text)) AS shared",
    )
    verified = spans.withColumn(
        "coverage", expr("shared / greatest(template.length, end - start)")
    )
    span = expr(
        "struct(start, end, template.label AS label, template.number AS template, coverage)"
    )
    verified = verified.where("coverage >= template.needed")
    return verified.groupBy("row").agg(sort_array(collect_list(span)).alias("spans"))
