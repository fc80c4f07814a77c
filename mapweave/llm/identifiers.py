"""Finds email addresses, IP addresses, card numbers and phone numbers in a string, in linear time."""

from collections.abc import Iterator
from typing import NamedTuple

import regex

# (*SKIP) and possessive quantifiers only prune attempts that cannot match, avoiding backtracking on long runs.
_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
IDENTIFIER_KINDS = tuple(_PATTERNS)

# Prefilter with no false negatives: matches an @, four dot-separated numbers, or ten digits with optional separators.
IDENTIFIER_PREFILTER = r"[@0-9](?:(?<=@)|(?:\.[0-9]++){3}|(?:[ ().-]*+[0-9]){9})"


class Span(NamedTuple):
    """A text span with zero-based code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches for each identifier kind, skipping those that fail validation.

    IP octets must be at most 255, cards need 14 to 19 digits that pass the Luhn check, and phones need 10 to 15 digits.
    """
    for kind, pattern in _PATTERNS.items():
        if kind != "email" or "@" in text:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if _is_valid(kind, match[0])
            )


def canonicalize(kind: str, value: str) -> str:
    """Normalize an identifier: digits only for card and phone numbers, lowercase otherwise."""
    return _extract_digits(value) if kind in ("card", "phone") else value.lower()


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    if kind == "card":
        return 14 <= len(digits := _extract_digits(value)) <= 19 and _passes_luhn(
            digits
        )
    return kind == "email" or 10 <= len(_extract_digits(value)) <= 15


def _passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
