"""Pre-tokenization: splits texts into the pieces that byte-level BPE encodes independently."""

import re

import numpy as np
import pyarrow as pa
import regex

from mapweave.kernels.arrays import offsets
from mapweave.llm.batches import map_characters

# The split pattern the vocabulary was trained with: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The regex module recognizes them, but tiktoken treats them as symbols.
_NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_CLASS = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
)
# The cheap range check rules out most characters before the lookbehind runs.
_NEWER_UNICODE_PATTERN = re.compile(f"[^\0-\u0557](?<=[{_NEWER_UNICODE_CLASS}])")

_CLASSES = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)")
_SPACE, _SIGN = 1, 4
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def split(text: str, pattern: str = SPLIT_PATTERN) -> list[str]:
    """Return the matches of ``pattern`` in ``text``."""
    return [
        text[match.start() : match.end()]
        for match in regex.finditer(pattern, _NEWER_UNICODE_PATTERN.sub("\ufffd", text))
    ]


def split_all(texts: list[str], pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return the result of :func:`split` for each text, as bytes. The default pattern uses a vectorized fast path."""
    if pattern != SPLIT_PATTERN:
        return pa.array([split(text, pattern) for text in texts], pa.list_(pa.binary()))
    joined = "".join(texts)
    bounds = offsets(list(map(len, texts)))
    data = np.frombuffer(joined.encode(), np.uint8)
    is_char_start = np.append(data & 0xC0 != 0x80, True)
    split_points = _cuts(
        map_characters(joined, _classify_character), data[is_char_start[:-1]], bounds
    )
    buffers = [
        None,
        pa.py_buffer(np.flatnonzero(is_char_start)[split_points]),
        pa.py_buffer(data),
    ]
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(split_points) - 1, buffers
    ).cast(pa.binary())
    return pa.ListArray.from_arrays(split_points.searchsorted(bounds), pieces)


def _classify_character(character: str) -> int:
    return (
        _SIGN
        if _NEWER_UNICODE_PATTERN.match(character)
        else _CLASSES.match(character).lastindex
    )


def _cuts(
    classes: np.ndarray, first_bytes: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the character offsets at which :data:`SPLIT_PATTERN` splits concatenated texts, including ``bounds``."""
    is_boundary = np.zeros(len(classes) + 1, bool)
    is_boundary[bounds] = True
    is_split = is_boundary.copy()
    class_changes = (classes[:-1] != classes[1:]) & ~is_boundary[1:-1]
    # Split off the last character of a whitespace run. If it is a plain space, it prefixes the next piece.
    is_split[:-2] |= class_changes & (classes[:-1] == _SPACE)
    is_split[1:-1] |= class_changes & (first_bytes[:-1] != ord(" "))
    apostrophes = np.flatnonzero(is_split[:-1] & (first_bytes == ord("'")))
    for suffix in _CONTRACTIONS:
        ends = apostrophes + 1
        for letter in suffix:
            ends = ends[~is_boundary[ends]]
            ends = ends[first_bytes[ends] == letter] + 1
        is_split[ends - len(suffix)], is_split[ends] = False, True
    return np.flatnonzero(is_split)
