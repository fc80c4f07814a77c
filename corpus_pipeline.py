"""Turns raw documents into token ids for training: filter, deduplicate, decontaminate, sanitise, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and fits any statistics it
needs on its own ``docs``. All stages but the last preserve the input columns, regardless of their names. Every
stage processes texts of any length without truncation, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from mapweave import llm
from mapweave.plans.inputs import read_repartitioned, table
from mapweave.session import build_session
from mapweave.storage import new_scratch_path, temporary_tables


def _wrap_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``document`` struct, so operators cannot overwrite input columns."""
    return docs.select(*columns, struct("*").alias("document"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or a poor match for the corpus's languages.

    Null and empty texts are dropped. A null ``lang`` is compared with all languages, and duplicate rows are
    kept or dropped together.
    """
    scored_df = llm.judge_quality(
        _wrap_documents(docs, "text", "lang"), llm.fit_references(docs)
    )
    return scored_df.where("kept").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Identical rows are reduced to one, null ids sort last, and null and blank texts form a single group.
    """
    return llm.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept. Each row is checked on its own text, regardless of its id.
    """
    flagged_df = llm.find_benchmark_items(
        _wrap_documents(docs, "doc_id", "text"), table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where("NOT contaminated").select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the words that disclose it, updating ``n_chars`` where the text changes.

    No rows are dropped. Rows without PII, including those with null or empty text, are unchanged.
    """
    sanitised_df = llm.sanitise(_wrap_documents(docs, "doc_id", "text"))
    masked_doc = col("document").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        masked_doc = masked_doc.withField(
            "n_chars", length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    document = when(size("pii_spans") > 0, masked_doc).otherwise(col("document"))
    return sanitised_df.select(document.alias("document")).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids`` and ``n_tokens``, and whether the tokens decode back to its text.

    Produces one row per input row, including duplicates. A null or empty text has no tokens.
    """
    encoded_df = llm.encode_texts(docs.select("doc_id", "text"), decode=True)
    return encoded_df.selectExpr(
        "doc_id",
        "n_tokens",
        "token_ids",
        "decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared scratch directory for the next."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
