"""Tests for the corpus pipeline on data with known defects. The PII and the benchmark item are synthetic."""

from pyspark.sql.functions import length, lit

import corpus_pipeline
from mapweave.storage import materialize
from tests.llm import brute_force, corpus
from tests.support import build
from tests.support.compare import assert_same_rows, collect_rows

BENCHMARK_ITEM = corpus.prose("item", 30)
CLEAN_DOCS = {
    doc_id: corpus.prose(doc_id, 2000 if doc_id == 1 else 150) for doc_id in range(30)
}
PII_DOCS = {
    40: f"{corpus.prose(40)} {'it is ' * 4}Quillon q@example.org {'and the ' * 4}"
}
LOW_QUALITY_DOCS = {
    50: None,
    51: "too short",
    52: "spam " * 300,
    53: "### ".join(corpus.prose(53).split()),
}
DUPLICATE_DOCS = {60: CLEAN_DOCS[0], 61: CLEAN_DOCS[1] + " more"}
CONTAMINATED_DOCS = {
    70: f"{corpus.prose(70, 3000)} {BENCHMARK_ITEM} {corpus.prose(71)}"
}


def write_tables(spark, folder, rows):
    docs_df = build.table(
        spark, [(*row, "aa") for row in rows], corpus.DOCUMENT_SCHEMA
    ).withColumn("n_chars", length("text"))
    extra_columns = {
        name: lit("mine")
        for name in ("kept", "leaks", "contaminated", "clean_text", "n_words")
    }
    corpus.with_conflicting_columns(docs_df).withColumns(extra_columns).write.parquet(
        f"{folder}/documents.parquet"
    )
    build.table(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_stages_produce_expected_rows_and_preserve_other_columns(spark, tmp_path):
    docs_df = source_df = write_tables(
        spark,
        tmp_path,
        [
            *(
                CLEAN_DOCS
                | PII_DOCS
                | LOW_QUALITY_DOCS
                | DUPLICATE_DOCS
                | CONTAMINATED_DOCS
            ).items(),
            (2, CLEAN_DOCS[2]),
        ],
    )
    redacted_docs = CLEAN_DOCS | {
        40: PII_DOCS[40].replace("Quillon q@example.org", "[REMOVED] [EMAIL]")
    }
    expected_by_stage = [
        [
            *(CLEAN_DOCS | PII_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS).items(),
            (2, CLEAN_DOCS[2]),
        ]
    ]
    expected_by_stage += [
        docs.items()
        for docs in (
            CLEAN_DOCS | PII_DOCS | CONTAMINATED_DOCS,
            CLEAN_DOCS | PII_DOCS,
            redacted_docs,
        )
    ]
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for (name, stage), expected_docs in zip(
        cleaning_stages, expected_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == source_df.dtypes
        passthrough_values = ["mine"] * (len(docs_df.columns) - 4)
        assert_same_rows(
            docs_df,
            [
                (doc_id, text, "aa", len(text), *passthrough_values)
                for doc_id, text in expected_docs
            ],
        )
    ids_by_doc = {
        doc_id: brute_force.byte_bpe().encode_ordinary(text)
        for doc_id, text in redacted_docs.items()
    }
    expected = [
        (doc_id, len(token_ids), brute_force.packed(token_ids), True)
        for doc_id, token_ids in ids_by_doc.items()
    ]
    assert_same_rows(encode(spark, docs_df, str(tmp_path)), expected)
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), expected)


def test_returns_no_rows_when_all_documents_are_filtered_out(spark, tmp_path):
    write_tables(spark, tmp_path, [(None, None), (1, "")])
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
