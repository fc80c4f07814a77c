"""Reference implementations of the text operators, using brute force or the tokenizer libraries."""

import base64
import hashlib
import os
import re
import struct
from collections import Counter
from functools import cache
from itertools import combinations
from pathlib import Path

import regex
import tiktoken
import xxhash
from tokenizers import Tokenizer

from mapweave.llm.splitting import SPLIT_PATTERN
from tests.support import graphs

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


@cache
def ranks(name="byte_bpe_50k.tiktoken"):
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@cache
def byte_bpe(name="byte_bpe_50k.tiktoken"):
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(name), special_tokens={}
    )


@cache
def _tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(text, name="word_bpe_49k.json"):
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def find_license_phrases(text):
    """Return the word count and the sorted (word offset, label) of every license phrase match."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    return len(words), sorted(
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start, ngram in enumerate(word_ngrams(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    )


def find_pii_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return {
            "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 10 <= len(digits) <= 15,
        }.get(kind, True)

    matches = [
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def leaks(text, items, threshold=0.8):
    def get_shingles(text):
        return set(
            word_ngrams(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()), 5)
        )

    doc_shingles = get_shingles(text)
    containments = {
        (item_id, len(doc_shingles & get_shingles(item)) / len(get_shingles(item)))
        for item_id, item in items
        if get_shingles(item)
    }
    return sorted(
        (leak for leak in containments if leak[1] >= threshold),
        key=lambda leak: (leak[0] is not None, leak),
    )


def quality_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(word_ngrams(words, 8))
    repeated = {
        start + i
        for start, ngram in enumerate(word_ngrams(words, 8))
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def simhash(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = word_ngrams(words, min(4, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_groups(values, max_distance=4):
    """Map each value to the minimum of its connected component, linking pairs within ``max_distance`` bits."""
    values = sorted(set(values))
    edges = [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return {
        value: component
        for value, (component, _) in graphs.groups(values, edges).items()
    }


def near_duplicates(rows):
    """Return (doc ID, fingerprint, minimum doc ID in its component) for each (doc ID, text, ...) row."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text, *_ in rows]
    components = hamming_groups(fingerprint for _, fingerprint in fingerprints)
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        (pair for pair in fingerprints if pair[0] is not None), reverse=True
    ):
        min_doc_ids[components[fingerprint]] = doc_id
    return [
        (doc_id, fingerprint, min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in fingerprints
    ]
