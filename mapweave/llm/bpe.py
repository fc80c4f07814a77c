"""Encodes and decodes text columns with a byte-level BPE vocabulary, using :mod:`mapweave.llm.prefix_tables`."""

import base64
from collections.abc import Iterable
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from mapweave.functions.batch import WorkerResource, as_column
from mapweave.kernels.arrays import offsets
from mapweave.llm.batches import apply_in_chunks, make_struct_array
from mapweave.llm.columns import sanitize_text, expand_struct
from mapweave.llm.prefix_tables import PrefixTable, Vocabulary
from mapweave.llm.splitting import SPLIT_PATTERN, split, split_all
from mapweave.llm.vocabularies import TOKEN_ID, read_vocabulary

RANKS = "byte_bpe_50k.tiktoken"

# Pieces longer than this many bytes are too rare to benefit from vectorized encoding.
_LONG_PIECE_THRESHOLD = 48


def encode_texts(
    docs: DataFrame,
    ranks: str = RANKS,
    pattern: str = SPLIT_PATTERN,
    *,
    decode: bool = False
) -> DataFrame:
    """Tokenize ``text`` and add ``token_ids`` and ``n_tokens`` columns, without a shuffle or special tokens.

    ``ranks`` is a file with a base64 token and its rank on each line. Each match of ``pattern`` is encoded
    independently. If ``decode`` is set, the output of :func:`decode_tokens` is added in the same pass.

    Null or empty text produces no tokens, and long text is never truncated. All rows are preserved, including
    duplicates, and empty input gives empty output. Other columns pass through unless an output overwrites them.
    """
    codec = shared_codec(docs.sparkSession, ranks, pattern)

    def encode_chunk(texts: pa.Array) -> pa.Array:
        ids = codec.get().encode_all(texts.to_pylist())
        decoded = {"decoded": codec.get().decode_all(ids)} if decode else {}
        return make_struct_array(token_ids=ids, n_tokens=_token_counts(ids), **decoded)

    schema_ddl = "token_ids binary, n_tokens long" + (
        ", decoded binary" if decode else ""
    )
    return expand_struct(
        docs, apply_in_chunks(encode_chunk, schema_ddl, sanitize_text())
    )


def decode_tokens(df: DataFrame, ranks: str = RANKS) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null becomes empty bytes; unknown ids raise an error."""
    codec = shared_codec(df.sparkSession, ranks)
    return df.withColumn(
        "decoded",
        apply_in_chunks(
            lambda ids: codec.get().decode_all(ids), "binary", col("token_ids")
        ),
    )


def reencode_texts(
    docs: DataFrame, ranks: str = RANKS, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Incrementally update ``token_ids`` and ``n_tokens`` after ``text`` has been appended to or edited.

    The result matches :func:`encode_texts`, but ids before and after the change are reused.
    """
    codec = shared_codec(docs.sparkSession, ranks, pattern)

    def reencode_chunk(texts: pa.Array, old_ids: pa.Array) -> pa.Array:
        ids = pa.array(
            map(
                codec.get().reencode,
                texts.to_pylist(),
                old_ids.fill_null(b"").to_pylist(),
            ),
            pa.binary(),
        )
        return make_struct_array(token_ids=ids, n_tokens=_token_counts(ids))

    return expand_struct(
        docs,
        apply_in_chunks(
            reencode_chunk,
            "token_ids binary, n_tokens long",
            sanitize_text(),
            col("token_ids"),
        ),
    )


def unpack_ids(token_ids: Column | str = "token_ids") -> Column:
    """Unpack binary token ids into an array of integers. Null becomes an empty array."""
    return apply_in_chunks(_unpack_token_ids, "array<int>", as_column(token_ids))


def shared_codec(
    spark: SparkSession, ranks: str = RANKS, pattern: str = SPLIT_PATTERN
) -> WorkerResource:
    """Provide a :class:`Codec` to each Python worker. Executors do not need a local copy of the rank file."""
    return WorkerResource(
        spark,
        read_vocabulary(ranks),
        lambda content: Codec(parse_ranks(content), pattern),
    )


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file into a token-to-id mapping."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.strip().splitlines())
    }


def _token_counts(packed: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(packed).fill_null(0).to_numpy().astype(np.int64)
        // TOKEN_ID.itemsize
    )


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    ids = np.frombuffer(b"".join(packed.drop_null().to_pylist()), TOKEN_ID)
    return pa.ListArray.from_arrays(
        offsets(_token_counts(packed)), ids.astype(np.int32)
    )


def _pack_token_ids(ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(row_offsets * TOKEN_ID.itemsize),
        pa.py_buffer(ids.astype(TOKEN_ID)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(row_offsets) - 1, buffers).cast(
        pa.binary()
    )


class Codec:
    """A byte-level BPE tokenizer defined by a vocabulary and a pre-tokenization pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.vocabulary = Vocabulary(ranks)
        self.tokens = pa.array(
            [token or None for token in self.vocabulary.tokens[:-1]], pa.binary()
        )
        self._pattern = pattern

    def encode_all(self, texts: Iterable[str]) -> pa.Array:
        """Encode each text as packed token ids. Each distinct piece is encoded only once per call."""
        pieces_per_text = split_all(list(texts), self._pattern)
        pieces = pieces_per_text.values.dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(pieces_per_text.offsets, encoded), b""
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes."""
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids.tolist()))

    def decode_all(self, packed: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes."""
        ids = _unpack_token_ids(packed)
        return pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), b""
        )

    def reencode(self, text: str, old_ids: bytes) -> bytes:
        """Encode ``text`` as packed token ids, reusing ``old_ids`` for unchanged leading and trailing pieces."""
        ids = np.frombuffer(old_ids, TOKEN_ID)
        old_pieces = split(self.decode(ids).decode(), self._pattern)
        new_pieces = split(text, self._pattern)
        prefix = _common_prefix(old_pieces, new_pieces)
        suffix = _common_prefix(
            reversed(old_pieces[len(prefix) :]), reversed(new_pieces[len(prefix) :])
        )
        byte_offsets = offsets(self.vocabulary.lengths[ids])
        start, end = np.searchsorted(
            byte_offsets,
            [
                len("".join(prefix).encode()),
                byte_offsets[-1] - len("".join(suffix).encode()),
            ],
        )
        changed_ids = b"".join(
            self._encode_piece(piece.encode())
            for piece in new_pieces[len(prefix) : len(new_pieces) - len(suffix)]
        )
        return ids[:start].tobytes() + changed_ids + ids[end:].tobytes()

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        # By rank file convention, a piece in the vocabulary is a single token even if no merge produces it.
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        sizes = pc.binary_length(pieces).to_numpy()
        is_short = (vocab_ids < 0) & (sizes <= _LONG_PIECE_THRESHOLD)
        is_long = (vocab_ids < 0) & (sizes > _LONG_PIECE_THRESHOLD)
        data = np.frombuffer(
            pieces.filter(is_short).buffers()[2] or b"", np.uint8, sizes[is_short].sum()
        )
        encoded = _pack_token_ids(vocab_ids, np.arange(len(pieces) + 1))
        encoded = pc.replace_with_mask(
            encoded,
            is_short,
            _pack_token_ids(*self.vocabulary.encode_together(data, sizes[is_short])),
        )
        long_encoded = pa.array(
            map(self._encode_piece, pieces.filter(is_long).to_pylist()), pa.binary()
        )
        return pc.replace_with_mask(encoded, is_long, long_encoded)

    def _encode_piece(self, piece: bytes) -> bytes:
        ranks = self.vocabulary.ranks
        ids = (
            [ranks[piece]]
            if piece in ranks
            else PrefixTable(self.vocabulary).append(piece).ids()
        )
        return np.array(ids, TOKEN_ID).tobytes()


def _common_prefix(first: Iterable[str], second: Iterable[str]) -> list[str]:
    return [
        a for a, _ in takewhile(lambda pair: pair[0] == pair[1], zip(first, second))
    ]
