"""Predefined corpus reports. Each job applies one operator to a full table in a data directory.

Jobs return digests instead of large outputs, so that two runs or two systems can be compared row by row.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from mapweave.llm.batches import rows_to_batches, iter_rows
from mapweave.llm.bpe import RANKS, encode_texts
from mapweave.llm.chat import ChatTemplate, read_chats
from mapweave.llm.decontamination import find_benchmark_items
from mapweave.llm.identifiers import IDENTIFIER_KINDS
from mapweave.llm.language_id import fit_language_model, identify_languages
from mapweave.llm.license_texts import FAMILY_PHRASES
from mapweave.llm.licenses import scan_licenses
from mapweave.llm.pii import sanitise
from mapweave.llm.quality import fit_references, judge_quality
from mapweave.llm.simhash import near_duplicate_groups
from mapweave.llm.token_files import read_token_files, write_token_files
from mapweave.plans.inputs import read_repartitioned, table
from mapweave.storage import new_scratch_path


def _load_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "documents").select(
        "doc_id", "text", *columns
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` marks the 25% excluded from training to measure accuracy."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _load_documents(spark, data_dir, "lang").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions. The ``base`` columns only count license family phrases."""

    def format_labels(spans: Column) -> Column:
        return array_join(array_sort(array_distinct(spans["label"])), ",")

    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span["template"] < len(FAMILY_PHRASES))
    return scan_licenses(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["start"]).alias("first_word"),
        array_max(base_spans["start"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["coverage"]), lit(0.0)).alias("score"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document. ``base_sha256`` only covers identifier spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    return sanitise(_load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        table(spark, data_dir, "documents"),
        output_dir,
        "word_bpe_49k.json",
        end_id=1,
        wordwise=True,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and maximum containment."""
    matches = find_benchmark_items(
        _load_documents(spark, data_dir), table(spark, data_dir, "benchmark")
    )
    return matches.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) AS n_items",
        "coalesce(array_max(leaks.containment), 0D) AS containment",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS item_ids",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against references fitted on the same corpus, and flag whether to keep it."""
    docs = _load_documents(spark, data_dir, "lang")
    return judge_quality(docs, fit_references(docs)).drop("text", "lang")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and the decoded text."""
    encoded = encode_texts(_load_documents(spark, data_dir), decode=True)
    digests = [
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    ]
    return encoded.selectExpr("doc_id", "n_tokens", *digests)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(_load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def chat_digests(
    sequences: DataFrame, template: ChatTemplate = ChatTemplate(), ranks: str = RANKS
) -> DataFrame:
    """Decode the token ids and loss masks of formatted chats, and hash each conversation's turns and trained text.

    Decoding sequences and hashing regular conversations need no shuffle. Partial SHA-256 digests cannot be merged,
    so the decoded sequences of an oversized conversation are shuffled to one partition and hashed incrementally.
    """
    if "trained_text" not in sequences.columns:
        sequences = read_chats(sequences, template, ranks)
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    decoded = sequences.select(
        array_join(lines, "").cast("binary").alias("transcript"),
        col("trained_text").cast("binary").alias("trained"),
        array(F.size("turns"), length("trained_text"), length("text"))
        .cast("array<long>")
        .alias("sizes"),
        *("conv_id", "block", "part", "oversized"),
    )
    digests = decoded.where("NOT oversized").selectExpr(
        "conv_id",
        "sizes[0] AS n_turns",
        "sha2(transcript, 256) AS turns_sha256",
        "sizes[1] AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "sizes[2] AS formatted_chars",
    )
    oversized = decoded.where("oversized").repartition("conv_id")
    oversized = oversized.sortWithinPartitions(
        "conv_id", asc_nulls_last("block"), "part"
    )
    return digests.union(
        oversized.mapInArrow(
            partial(_digest_chats, to_arrow_schema(digests.schema)), digests.schema
        )
    )


def _digest_chats(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    conversations = groupby(iter_rows(batches), lambda row: row[3])
    return rows_to_batches(
        ((conv_id, *_digest_chat(parts)) for conv_id, parts in conversations), schema
    )


def _digest_chat(parts: Iterable[tuple]) -> tuple[int, str, int, str, int]:
    turns_hash, loss_hash, totals = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
    for transcript, trained_text, sizes, *_ in parts:
        turns_hash.update(transcript)
        loss_hash.update(trained_text)
        totals = [total + size for total, size in zip(totals, sizes)]
    n_turns, loss_chars, formatted_chars = totals
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
