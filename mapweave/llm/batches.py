"""Runs Python UDFs on text in chunks of a few megabytes, so task memory is independent of the batch size."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

CHUNK_BYTES = 2 << 20

# Per-row overhead added to the text size, so chunks of empty strings are also bounded.
_ROW_BYTES = 256

# Characters stripped from both ends of a word during normalization.
PUNCTUATION = string.punctuation + "¡¿«»‹›‘’‚“”„–—…"


def iter_chunks(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Yield aligned column slices with about :data:`CHUNK_BYTES` in the first column. Values are never split."""
    sizes = (
        pc.binary_length(columns[0]).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_BYTES
    )
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // CHUNK_BYTES, prepend=-1)
    )
    for start, end in pairwise([*starts.tolist(), len(sizes)]):
        yield [column[start:end] for column in columns]


def apply_in_chunks(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, one chunk at a time (see :func:`iter_chunks`)."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch.flatten()):
                yield func(*chunk)

    return arrow_udf(process_batches, return_type)(
        struct(*(column.alias(f"c{i}") for i, column in enumerate(columns)))
    )


def make_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from named NumPy or Arrow arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting one chunk at a time. The first column should be the largest."""
    for batch in batches:
        for chunk in iter_chunks(batch.columns):
            yield from zip(*(column.to_pylist() for column in chunk))


def chunk_by_size[T](
    items: Iterable[T], size_of: Callable[[T], int]
) -> Iterator[list[T]]:
    """Group items into lists of about :data:`CHUNK_BYTES`."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        if (size := size + _ROW_BYTES + size_of(item)) >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow record batches of about :data:`CHUNK_BYTES`."""
    for chunk in chunk_by_size(
        rows,
        lambda row: sum(len(value) for value in row if isinstance(value, str | bytes)),
    ):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)


class Words(NamedTuple):
    """Dictionary-encoded words in input order: word ``n`` is ``vocabulary[codes[n]]``, from text ``owners[n]``."""

    owners: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        text_indices = np.repeat(
            np.arange(len(texts)), pc.list_value_length(word_lists).to_numpy()
        )
        encoded = words.filter(non_empty).dictionary_encode()
        return cls(
            text_indices[non_empty], encoded.indices.to_numpy(), encoded.dictionary
        )

    def terms(self) -> "Words":
        """Return a copy with each word normalized by :func:`normalize_words`."""
        encoded = normalize_words(self.vocabulary).dictionary_encode()
        return self._replace(
            codes=encoded.indices.to_numpy()[self.codes], vocabulary=encoded.dictionary
        )

    def distinct(self) -> "Words":
        """Deduplicate words within each text."""
        pairs = np.sort(self.owners << 32 | self.codes)
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        return self._replace(owners=pairs >> 32, codes=pairs & 0xFFFFFFFF)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_lower(pc.utf8_trim(words, PUNCTUATION))


def map_characters(text: str, func: Callable[[str], int]) -> np.ndarray:
    """Map each character of ``text`` to an integer, calling ``func`` once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    alphabet = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
    lookup = np.zeros(alphabet[-1] + 1, np.uint32)
    lookup[alphabet] = [func(chr(code_point)) for code_point in alphabet]
    return lookup[code_points]
