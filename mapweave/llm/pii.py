"""Redacts PII from texts, along with terms that could be used to re-identify it.

Masking an address is not enough if a nearby word occurs only with that address. The disclosure risk of a term t
for a protected entity e is estimated from the corpus as their pointwise mutual information divided by the entity's
information content, log(p(e, t) / p(e)p(t)) / -log p(e). It is 0 for an unrelated term and 1 for one that occurs only
with the entity (Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization", 2016).
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    log,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mapweave.llm.batches import (
    PUNCTUATION,
    Words,
    rows_to_batches,
    iter_chunks,
    apply_in_chunks,
    make_struct_array,
    normalize_words,
)
from mapweave.llm.columns import row_key, sanitize_text, expand_struct
from mapweave.llm.identifiers import (
    IDENTIFIER_PREFILTER,
    IDENTIFIER_KINDS,
    Span,
    canonicalize,
    find_identifiers,
)
from mapweave.operators.balance import lookup_join, adaptive_join, unique_column_name
from mapweave.storage import materialize

KINDS = (*IDENTIFIER_KINDS, "adjoining", "protected", "removed", "generalised")

_SPANS = "array<struct<kind string, start long, end long>>"
_ARROW_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_EVIDENCE_SCHEMA = pa.schema(
    {
        "entity": pa.string(),
        "term": pa.string(),
        "row": pa.int64(),
        "text_hash": pa.int64(),
        "docs": pa.int64(),
    }
)
_WORD = re.compile(r"[^ \t-\r]+")

# Must match the seed used by Spark's xxhash64.
_SEED = 42


@dataclass(frozen=True)
class PrivacyPolicy:
    """Redaction settings: words to protect in addition to identifiers, and disclosure thresholds.

    ``protected_words`` are treated as entities. A term co-occurs with an entity if it is within ``window`` words of it.
    A term whose disclosure reaches ``generalise_at`` is replaced by its entry in ``broader``, falling back to its
    word class; at ``remove_at`` or above it is fully redacted. Words and the keys of ``broader`` must be lowercase.

    Most identifiers occur once, so by default one text is sufficient evidence: a surname that appears only next to
    one address is redacted. Raise ``min_texts`` to consider only pairs seen in several distinct texts.
    """

    protected_words: frozenset[str] = frozenset()
    broader: Mapping[str, str] = field(default_factory=dict)
    window: int = 8
    min_texts: int = 1
    generalise_at: float = 0.8
    remove_at: float = 0.95


def sanitise(docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()) -> DataFrame:
    """Add the detected ``pii_spans`` and the redacted ``clean_text`` to rows of ``doc_id`` and ``text``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by start and
    then in :data:`KINDS` order. Identifiers become ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``; one that is
    only detected after masking an adjacent identifier is ``adjoining``. A term that discloses an entity is
    ``removed`` or ``generalised`` throughout each text where the two co-occur. Overlapping spans are reported
    separately but merged for replacement.

    Texts without entities, including null or empty ones, are left unchanged and never shuffled. Texts are never
    truncated. All rows are kept and counted in the statistics, including those with null or duplicate ids, and empty
    input gives empty output. Other columns pass through unless they share a name with an output column.
    Intermediate tables store hashes rather than raw words.
    """
    evidence = materialize(_collect_evidence(docs, policy), "pii-evidence")
    mentions = evidence.where("entity IS NOT NULL AND term IS NOT NULL")
    disclosures = adaptive_join(
        mentions, _find_disclosures(evidence, docs.count(), policy), ["entity", "term"]
    )
    key_col = unique_column_name("_row", docs)
    terms_col = unique_column_name("_terms", docs)
    max_scores = disclosures.groupBy(col("row").alias(key_col), "term").agg(
        F.max("disclosure").alias("disclosure")
    )
    terms_by_row = max_scores.groupBy(key_col).agg(
        collect_list(struct("term", "disclosure")).alias(terms_col)
    )

    candidates = docs.where(_may_contain_entity(policy)).withColumn(
        key_col, xxhash64(row_key())
    )
    schema = f"pii_spans {_SPANS}, clean_text string"
    redacted = apply_in_chunks(
        partial(_redact_texts, policy), schema, sanitize_text(), col(terms_col)
    )
    candidates = expand_struct(
        adaptive_join(candidates, terms_by_row, key_col, "left"), redacted
    ).drop(key_col, terms_col)
    default_columns = {"pii_spans": array().cast(_SPANS), "clean_text": col("text")}
    return (
        docs.where(~_may_contain_entity(policy))
        .withColumns(default_columns)
        .union(candidates)
    )


def _may_contain_entity(policy: PrivacyPolicy) -> Column:
    word_patterns = [rf"(?iu:\Q{word}\E)" for word in sorted(policy.protected_words)]
    return sanitize_text().rlike("|".join([IDENTIFIER_PREFILTER, *word_patterns]))


def _collect_evidence(docs: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Compute document frequency (``docs``) per ``term``, and each row's entities and nearby terms, in one scan.

    ``entity`` is null in term-only counts, and ``term`` is null in entity-only counts.
    """
    columns = [
        sanitize_text(),
        _may_contain_entity(policy),
        xxhash64(row_key()),
        xxhash64(sanitize_text()),
    ]
    evidence = docs.select(*columns).toDF("text", "suspect", "row", "text_hash")
    evidence = evidence.mapInArrow(
        partial(_extract_evidence, policy), from_arrow_schema(_EVIDENCE_SCHEMA)
    )
    hashed_keys = [
        when(col(name).isNotNull(), xxhash64(name)).alias(name)
        for name in ("entity", "term")
    ]
    return evidence.groupBy(*hashed_keys, "row", "text_hash").agg(
        F.sum("docs").alias("docs")
    )


def _find_disclosures(
    evidence: DataFrame, corpus_size: int, policy: PrivacyPolicy
) -> DataFrame:
    """Return the ``entity`` and ``term`` pairs whose ``disclosure`` is at least ``policy.generalise_at``."""
    mentions = evidence.where("entity IS NOT NULL")
    pairs = mentions.where("term IS NOT NULL").groupBy("entity", "term")
    pairs = pairs.agg(
        F.sum("docs").alias("with_both"), count_distinct("text_hash").alias("texts")
    )
    pairs = materialize(pairs.where(col("texts") >= policy.min_texts), "pii-pairs")
    entity_counts = (
        mentions.where("term IS NULL")
        .groupBy("entity")
        .agg(F.sum("docs").alias("with_entity"))
    )
    term_counts = evidence.where("entity IS NULL").select(
        "term", col("docs").alias("with_term")
    )
    pair_stats = lookup_join(
        lookup_join(pairs, entity_counts, "entity"), term_counts, "term"
    )
    info_content = log(corpus_size / col("with_entity"))
    disclosure = try_divide(
        info_content + log(col("with_both") / col("with_term")), info_content
    )
    scored = pair_stats.select("entity", "term", disclosure.alias("disclosure"))
    return scored.where(col("disclosure") >= policy.generalise_at)


def _extract_evidence(
    policy: PrivacyPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, is_candidate, row_keys, text_hashes in iter_chunks(batch.columns):
            terms = Words.of(texts).terms().distinct()
            nulls = pa.nulls(len(terms.vocabulary))
            term_counts = [
                nulls,
                terms.vocabulary,
                nulls,
                nulls,
                pa.array(np.bincount(terms.codes)),
            ]
            yield pa.record_batch(term_counts, names=_EVIDENCE_SCHEMA.names).cast(
                _EVIDENCE_SCHEMA
            )
            candidates = zip(
                *(
                    column.filter(is_candidate).to_pylist()
                    for column in (texts, row_keys, text_hashes)
                )
            )
            mentions = (
                (*pair, *keys, 1)
                for text, *keys in candidates
                for pair in _ParsedText(text, policy).pairs()
            )
            yield from rows_to_batches(mentions, _EVIDENCE_SCHEMA)


def _redact_texts(
    policy: PrivacyPolicy, texts: pa.Array, telling: pa.Array
) -> pa.Array:
    all_spans, redacted = [], []
    for text, terms in zip(texts.to_pylist(), telling.to_pylist()):
        parsed = _ParsedText(text, policy)
        spans = parsed.entities + parsed.disclosing(
            {item["term"]: item["disclosure"] for item in terms or ()}
        )
        spans.sort(key=lambda span: (span.start, KINDS.index(span.kind)))
        all_spans.append([span._asdict() for span in spans])
        redacted.append(
            _replace_spans(
                text,
                spans,
                lambda span: _get_replacement(
                    span.kind, text[span.start : span.end], policy
                ),
            )
        )
    return make_struct_array(
        pii_spans=pa.array(all_spans, _ARROW_SPANS),
        clean_text=pa.array(redacted, pa.string()),
    )


class _ParsedText:
    """A text's entity spans, plus the positions and normalized terms of its non-entity words."""

    def __init__(self, text: str, policy: PrivacyPolicy):
        self._text, self._policy = text, policy
        self.entities = list(find_identifiers(text))
        masked = _mask_spans(text, self.entities)
        if adjoining := [
            span._replace(kind="adjoining") for span in find_identifiers(masked)
        ]:
            self.entities += adjoining
            masked = _mask_spans(masked, adjoining)
        words = [
            match
            for match in _WORD.finditer(masked)
            if text.startswith(match[0], match.start())
        ]
        terms = normalize_words(
            pa.array([match[0] for match in words], pa.string())
        ).to_pylist()
        protected = policy.protected_words
        self.entities += [
            _trim_punctuation("protected", word)
            for word, term in zip(words, terms)
            if term in protected
        ]
        self._words = [
            (word, term)
            for word, term in zip(words, terms)
            if term and term not in protected
        ]

    def pairs(self) -> set[tuple[str, str | None]]:
        """Return ``(entity, None)`` for each entity, and ``(entity, term)`` for each term in its context window."""
        entity_terms, window = set(), self._policy.window
        for kind, start, end in self.entities:
            entity = f"{kind}:{canonicalize(kind, self._text[start:end])}"
            index = bisect_left(self._words, start, key=lambda item: item[0].start())
            entity_terms.add((entity, None))
            entity_terms.update(
                (entity, term)
                for _, term in self._words[max(index - window, 0) : index + window]
            )
        return entity_terms

    def disclosing(self, disclosures: dict[int, float]) -> list[Span]:
        """Return the spans of words whose term hash is in ``disclosures``."""
        spans = []
        for word, term in self._words if disclosures else ():
            disclosure = disclosures.get(
                int.from_bytes(xxhash.xxh64_digest(term.encode(), _SEED), signed=True)
            )
            if disclosure is not None:
                spans.append(
                    _trim_punctuation(
                        (
                            "removed"
                            if disclosure >= self._policy.remove_at
                            else "generalised"
                        ),
                        word,
                    )
                )
        return spans


def _trim_punctuation(kind: str, word: re.Match) -> Span:
    return Span(
        kind,
        word.end() - len(word[0].lstrip(PUNCTUATION)),
        word.start() + len(word[0].rstrip(PUNCTUATION)),
    )


def _replace_spans(text: str, spans: list[Span], replace_fn) -> str:
    """Merge overlapping spans and replace each in ``text`` with ``replace_fn(span)``. Spans must be sorted by start."""
    merged = []
    for span in spans:
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    ends = [0, *(span.end for span in merged)]
    return (
        "".join(
            text[end : span.start] + replace_fn(span) for end, span in zip(ends, merged)
        )
        + text[ends[-1] :]
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    return _replace_spans(
        text,
        sorted(spans, key=lambda span: span.start),
        lambda span: "\0" * (span.end - span.start),
    )


def _get_replacement(kind: str, value: str, policy: PrivacyPolicy) -> str:
    if kind != "generalised":
        return f"[{kind.upper()}]"
    word_class = (
        "[NUMBER]"
        if any(map(str.isdigit, value))
        else "[NAME]" if value[0].isupper() else "[WORD]"
    )
    return policy.broader.get(value.lower(), word_class)
