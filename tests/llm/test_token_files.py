"""Tests for token files: round trips, file format, selective reads and corruption handling."""

import io
import shutil
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException

from mapweave.llm import read_token_files, write_token_files
from mapweave.llm.frames import CorruptTokenFile, FrameReader, FrameWriter
from mapweave.llm.text_encoders import CachedWordEncoder
from mapweave.llm.vocabularies import read_vocabulary
from tests.llm import brute_force, corpus
from tests.support import build
from tests.support.compare import assert_same_rows, collect_rows

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
DOCUMENTS = {-3: [70_000, 1], 8: [], None: list(range(300))}
FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "Word",
    *"aJΣé1 \n\x01\x1c\x85,.!*'\u030c\u0301",
]


@pytest.fixture(scope="module")
def wordwise_encoder():
    return CachedWordEncoder(read_vocabulary(WORD_TOKENIZER_FILE))


@pytest.fixture
def content():
    writer = FrameWriter(stream := io.BytesIO(), id_bytes=4)
    for doc_id, token_ids in DOCUMENTS.items():
        writer.add(doc_id, np.array(token_ids))
    writer.finish()
    return stream.getvalue()


def read_all(content):
    reader = FrameReader(pa.BufferReader(content))
    return {
        doc_id: reader.read(frame_index).tolist()
        for frame_index, doc_id in enumerate(reader.doc_ids)
    }


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=3)
)
def test_wordwise_encoder_matches_reference_token_ids(wordwise_encoder, texts):
    assert wordwise_encoder.encode_all(texts) == [
        brute_force.packed(brute_force.reference_token_ids(text)) for text in texts
    ]


def test_wordwise_encoder_rejects_case_and_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        CachedWordEncoder(read_vocabulary("byte_bpe_50k.json"))


def test_file_is_valid_zstandard_with_seek_table(content):
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .readall()
    )
    assert decompressed == b"".join(map(brute_force.packed, DOCUMENTS.values()))
    assert content[-9:] == bytes.fromhex("04000000 80 b1ea928f")
    assert read_all(content) == DOCUMENTS


def test_corrupt_or_truncated_file_never_returns_wrong_ids(content):
    for offset in range(len(content)):
        with pytest.raises(CorruptTokenFile):
            read_all(content[:offset])
        try:
            assert (
                read_all(
                    content[:offset]
                    + bytes([content[offset] ^ 1])
                    + content[offset + 1 :]
                )
                == DOCUMENTS
            )
        except CorruptTokenFile:
            continue


@pytest.mark.parametrize(
    ("tokenizer", "wordwise"),
    [(WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_edge_case_rows_round_trip_in_order_across_files(
    spark, tmp_path, low_limits, tokenizer, wordwise
):
    rows = corpus.make_edge_case_rows(
        *map(corpus.prose, range(40)), "a \u0301b <|endoftext|>c ΑΣ Σ"
    )[::-1]
    docs_df = corpus.with_conflicting_columns(
        build.table(spark, rows, corpus.DOCUMENT_SCHEMA)
    )
    path = tmp_path / "with space"
    write_token_files(
        docs_df, str(path), tokenizer, end_id=1, wordwise=wordwise, tokens_per_file=1000
    )
    doc_ids, offsets, sizes, ids = zip(
        *sorted(
            collect_rows(read_token_files(spark, str(path))), key=lambda row: row[1]
        )
    )
    expected = [
        (
            key,
            brute_force.packed([*brute_force.reference_token_ids(text, tokenizer), 1]),
        )
        for key, text, _ in rows
    ]
    assert_same_rows(zip(doc_ids, ids), expected)
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(offsets) == [0, *accumulate(sizes)][:-1] and list(sizes) == [
        len(packed) // 4 for packed in ids
    ]
    assert len(list(path.glob("*.zst"))) > 8


def test_reads_only_requested_frames_from_committed_files(spark, tmp_path):
    docs_df = corpus.documents(spark, map(corpus.prose, range(30)))
    write_token_files(
        docs_df, str(tmp_path), WORD_TOKENIZER_FILE, end_id=1, tokens_per_file=3000
    )
    all_rows = sorted(collect_rows(read_token_files(spark, str(tmp_path))))
    first_file, *_, last_file = sorted(tmp_path.glob("*.zst"))
    shutil.copy(first_file, tmp_path / "tokens-0000000-000000-lost-attempt.zst")
    assert_same_rows(read_token_files(spark, str(tmp_path)), all_rows)
    with pytest.raises(AnalysisException):
        write_token_files(docs_df, str(tmp_path), WORD_TOKENIZER_FILE, end_id=1)

    first_file.write_bytes(b"damage" + first_file.read_bytes()[6:])
    last_file.write_bytes(b"")
    assert_same_rows(
        read_token_files(spark, str(tmp_path), [2, 12, 12, 999]),
        [all_rows[2], all_rows[12]],
    )
    with pytest.raises(PythonException, match="frame 0"):
        read_token_files(spark, str(tmp_path), [0]).collect()


def test_empty_input(spark, tmp_path):
    write_token_files(
        corpus.documents(spark, []), str(tmp_path), WORD_TOKENIZER_FILE, end_id=1
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
