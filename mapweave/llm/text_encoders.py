"""Encodes texts as token ids using the ``tokenizers`` library."""

import string
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from mapweave.kernels.arrays import offsets
from mapweave.kernels.arrow import list_array
from mapweave.llm.batches import Words
from mapweave.llm.vocabularies import TOKEN_ID

_IS_LETTER, _IS_SIGN = (
    np.isin(range(256), list(chars.encode()))
    for chars in (string.ascii_letters, ",.;:!?#$%&*")
)
_PROBE_TEXT = " Words, WORDS  and words...\n\tIt's 3.5 Élan?! "
_WORD_CACHE_SIZE = 1 << 20

# Uncached words are encoded in batches of this size, joined by a separator that does not occur in ordinary text.
_WORDS_PER_CALL, _SEPARATOR = 256, "\x01"


class TextEncoder:
    """Encodes texts without special tokens, padding or truncation."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.highest_id = max(self._tokenizer.get_vocab().values())

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Return the token ids of each text, packed as bytes."""
        return [self._ids(text).tobytes() for text in texts]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID,
        )


class CachedWordEncoder(TextEncoder):
    """Produces the same ids as :class:`TextEncoder` much faster by caching the encoding of each word.

    Requires a tokenizer that lowercases, discards whitespace, and splits letters from trailing punctuation.
    Raises ``ValueError`` if a probe text shows that the tokenizer is incompatible.
    """

    def __init__(self, tokenizer_json: bytes):
        super().__init__(tokenizer_json)
        self._known: dict[str, bytes] = {}
        self._separator = self._ids(_SEPARATOR)
        if self.encode_all([_PROBE_TEXT]) != super().encode_all([_PROBE_TEXT]):
            raise ValueError("this tokenizer cannot be applied word by word")

    def encode_all(self, texts: list[str]) -> list[bytes]:
        words = Words.of(_separate_punctuation(texts))
        raw_words = words.vocabulary
        vocabulary = np.asarray(
            pc.if_else(
                pc.ascii_is_alpha(raw_words), pc.ascii_lower(raw_words), raw_words
            )
        )
        packed = pa.array(list(map(self._known.get, vocabulary)), pa.binary())
        misses = vocabulary[np.asarray(packed.is_null())].tolist()
        batches = (
            self._encode_words(misses[i : i + _WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        encoded = list(chain.from_iterable(batches))
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        self._known.update(zip(misses, encoded))
        packed = pc.replace_with_mask(
            packed, packed.is_null(), pa.array(encoded, pa.binary())
        )
        return pc.binary_join(
            list_array(words.owners, len(texts), packed.take(words.codes)), b""
        ).to_pylist()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        ids = self._ids(f" {_SEPARATOR} ".join(words))
        separator_positions = (
            np.flatnonzero(ids == self._separator).tolist()
            if len(self._separator) == 1
            else []
        )
        if len(separator_positions) != len(words) - 1:
            return super().encode_all(words)
        packed, size = ids.tobytes(), TOKEN_ID.itemsize
        return [
            packed[(pos + 1) * size : end * size]
            for pos, end in pairwise([-1, *separator_positions, len(ids)])
        ]


def _separate_punctuation(texts: list[str]) -> pa.Array:
    """Insert a space between a letter and trailing punctuation so that "word," reuses the cache entry for "word"."""
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    bounds = offsets(list(map(len, encoded)))
    punctuation_pos = np.flatnonzero(_IS_SIGN.take(data))
    insert_pos = punctuation_pos[_IS_LETTER[data[punctuation_pos - 1]]]
    buffers = map(
        pa.py_buffer,
        (
            bounds + insert_pos.searchsorted(bounds),
            np.insert(data, insert_pos, ord(" ")),
        ),
    )
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, *buffers])
