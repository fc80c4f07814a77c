"""Tests for prefix-table BPE, using tiktoken as the reference."""

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit

from mapweave.llm import decode_tokens, encode_texts, reencode_texts, unpack_ids
from mapweave.llm.bpe import Codec
from mapweave.llm.prefix_tables import PairCache, PrefixTable
from mapweave.llm.splitting import split, split_all
from tests.llm import brute_force, corpus
from tests.support import build
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

TEXTS = st.text("aabnt 'sl\n\t\x1c\x85é日😀.=01", max_size=60)
FRAGMENTS = st.lists(
    st.sampled_from([*"' \n\tstmdrl1é٣.\x1c\x85😀\u0558", "'re", "'ve", "'ll"])
).map("".join)
BYTES = st.text("aabn=", max_size=200).map(str.encode)


@pytest.fixture(scope="module")
def codec():
    return Codec(brute_force.ranks())


@pytest.fixture(scope="module")
def vocabulary(codec):
    return codec.vocabulary


def encode(codec, text):
    return codec.encode_all(["", text, text[::-1]])[1].as_py()


def wanted(text):
    return brute_force.packed(brute_force.byte_bpe().encode_ordinary(text or ""))


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_token_ids_match_tiktoken(codec, text):
    assert encode(codec, text) == wanted(text)


@settings(deadline=None, max_examples=500)
@given(st.lists(FRAGMENTS, max_size=5))
def test_batch_split_matches_per_text_split(texts):
    assert split_all(texts).to_pylist() == [
        [piece.encode() for piece in split(text)] for text in texts
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_across_unicode_scripts(name):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, 0x20000, 11),
    ]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert encode(Codec(brute_force.ranks(name)), text) == brute_force.packed(
        brute_force.byte_bpe(name).encode(text)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab", min_size=2, max_size=5).map(str.encode), unique=True, max_size=20
    ),
    st.text("ab"),
)
def test_arbitrary_merge_ranks_and_ties_match_tiktoken(merged_tokens, text):
    ranks = {token: rank for rank, token in enumerate([b"a", b"b", *merged_tokens])}
    reference = tiktoken.Encoding(
        "small", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    small_codec = Codec(ranks, ".+")
    assert (
        encode(small_codec, text)
        == small_codec.reencode(text, b"")
        == brute_force.packed(reference.encode_ordinary(text))
    )


@settings(deadline=None)
@given(BYTES, BYTES, BYTES, BYTES)
def test_prefix_table_appends_and_edits_match_full_rebuild(
    vocabulary, prefix, old, new, suffix
):
    table = PrefixTable(vocabulary).append(prefix).append(old).append(suffix)
    assert table.last == PrefixTable(vocabulary).append(prefix + old + suffix).last
    table.replace(len(prefix), len(prefix + old), new)
    assert table.last == PrefixTable(vocabulary).append(prefix + new + suffix).last


def test_edit_recomputes_only_nearby_entries(vocabulary, monkeypatch):
    data = corpus.prose(1, 2000).replace(" ", "").encode()
    table = PrefixTable(vocabulary).append(data)
    calls = []
    original_add_entry = PrefixTable._add_entry
    rebuilt_table = PrefixTable(vocabulary).append(data[:100] + b"edit" + data[103:])
    monkeypatch.setattr(
        PrefixTable,
        "_add_entry",
        lambda *args: calls.append(1) or original_add_entry(*args),
    )
    assert table.replace(100, 103, b"edit").ids() == rebuilt_table.ids()
    assert len(calls) < 200


@settings(deadline=None, max_examples=200)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_reencoding_matches_full_encoding(codec, prefix, old, new, suffix):
    assert codec.reencode(
        prefix + new + suffix, encode(codec, prefix + old + suffix)
    ) == wanted(prefix + new + suffix)


def test_edge_case_rows_round_trip_without_shuffle(spark):
    rows = corpus.make_edge_case_rows()
    encoded_df = encode_texts(
        corpus.with_conflicting_columns(
            build.table(spark, rows, corpus.DOCUMENT_SCHEMA)
        ),
        decode=True,
    )
    expected = [
        (doc_id, wanted(text), len(wanted(text)) // 4, (text or "").encode())
        for doc_id, text, _ in rows
    ]
    for result_df in (
        encoded_df,
        decode_tokens(encoded_df.withColumn("decoded", lit(1))),
    ):
        assert_same_rows(
            result_df.select("doc_id", "token_ids", "n_tokens", "decoded"), expected
        )
    corpus.assert_passed_through(encoded_df)
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert encode_texts(corpus.documents(spark, [])).isEmpty()


def test_reencode_texts_updates_edited_rows(spark):
    encoded_df = encode_texts(corpus.documents(spark, ["Hello wor", None]))
    reencoded_df = reencode_texts(
        encoded_df.withColumn("text", concat("text", lit("ld")))
    )
    assert collect_rows(reencoded_df.select(unpack_ids(), "n_tokens")) == [
        ([15496, 995], 2),
        ([], 0),
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert collect_rows(encode_texts(invalid_df, decode=True).select("decoded")) == [
        ("a\ufffdb".encode(),)
    ]


def test_pair_cache_handles_hash_collisions():
    cache, (a, b) = PairCache(lambda a, b: a - b), np.random.default_rng(1).integers(
        0, 50_000, (2, 100_000)
    )
    for _ in range(2):
        assert np.array_equal(cache.many(a, b), a - b)
    assert list(map(cache.one, a.tolist(), b.tolist())) == (a - b).tolist()
