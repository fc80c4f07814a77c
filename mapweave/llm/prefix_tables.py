"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is unchanged when re-encoded in
isolation. Each byte prefix therefore has exactly one valid last token: the one compatible with the last token of
the preceding prefix. A table of these tokens supports linear-time encoding, incremental appends, and local
recomputation after an edit.
"""

import math
from collections.abc import Callable
from functools import cache
from itertools import pairwise

import numpy as np

from mapweave.kernels.arrays import offsets

_SLOT_BITS = 21
_HASH_MULTIPLIER = 0x1E3779B97F4A7C15


class PairCache:
    """Memoizes a function of two integers in a fixed-size hash table that supports vectorized lookups."""

    def __init__(self, compute: Callable[[int, int], int]):
        self._compute = compute
        self._keys = np.full(1 << _SLOT_BITS, -1)
        self._values = np.zeros(1 << _SLOT_BITS, np.int32)

    def one(self, a: int, b: int) -> int:
        """Return the value for a single pair, computing it on a cache miss."""
        key = a << 32 | b
        slot = key * _HASH_MULTIPLIER % 2**64 >> (64 - _SLOT_BITS)
        if self._keys.item(slot) != key:
            self._keys[slot], self._values[slot] = key, self._compute(a, b)
        return self._values.item(slot)

    def many(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the value for each element-wise pair of ``a`` and ``b``."""
        keys = a.astype(np.int64) << 32 | b
        slots = (keys * _HASH_MULTIPLIER) >> (64 - _SLOT_BITS)
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
            values[misses] = np.array(
                [self._compute(*divmod(key, 1 << 32)) for key in unique_keys.tolist()]
            )[inverse]
            self._keys[slots[misses]], self._values[slots[misses]] = (
                keys[misses],
                values[misses],
            )
        return values


class Vocabulary:
    """BPE tokens indexed by id, with their pairwise compatibility. ``start`` is the id of an empty start sentinel.

    A *state* is the longest suffix of the input so far that is a prefix of some token. ``longest`` maps each state
    to its longest suffix token, and ``shorter`` links each token to the next shorter suffix token.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.start = max(ranks.values()) + 1
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = [tokens_by_id.get(rank, b"") for rank in range(self.start + 1)]
        self.lengths = np.array(list(map(len, self.tokens)))
        prefixes = sorted(
            {token[:end] for token in ranks for end in range(len(token) + 1)}
        )
        states = {prefix: index for index, prefix in enumerate(prefixes)}
        self.longest = np.array(
            [_find_longest_suffix(prefix, ranks) for prefix in prefixes]
        )
        self.shorter = np.array(
            [_find_longest_suffix(token[1:], ranks) for token in self.tokens]
        )
        self.next_state = PairCache(
            lambda state, byte: _find_longest_suffix(
                prefixes[state] + bytes([byte]), states
            )
        )
        self.may_follow = PairCache(self._survives_merging)
        self._history = cache(self._merges_of)

    def encode_together(
        self, data: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pieces concatenated in ``data`` and return the token ids and each piece's offset into them.

        The prefix tables of all pieces are filled in lockstep, one byte per piece per iteration.
        """
        bounds, order = offsets(sizes), np.argsort(-sizes)
        last = np.empty(len(data), np.int64)
        states = np.zeros(len(sizes), np.int64)
        for step in range(sizes.max(initial=0)):
            pos = bounds[order[: np.count_nonzero(sizes > step)]] + step
            states = self.next_state.many(states[: len(pos)], data[pos])
            tokens = self.longest[states]
            while len(pos):
                if tokens.min() < 0:
                    raise ValueError("the vocabulary lacks a token for some byte")
                lengths, last[pos] = self.lengths[tokens], tokens
                invalid = (
                    self.may_follow.many(
                        np.where(lengths > step, self.start, last[pos - lengths]),
                        tokens,
                    )
                    == 0
                )
                pos = pos[invalid]
                tokens = self.shorter[tokens[invalid]]

        is_token_end = np.zeros(len(data), bool)
        starts = bounds[:-1]
        pos = bounds[1:] - 1
        while (in_bounds := pos >= starts).any():
            starts, pos = starts[in_bounds], pos[in_bounds]
            is_token_end[pos] = True
            pos = pos - self.lengths[last[pos]]
        return last[is_token_end], offsets(is_token_end)[bounds]

    def _survives_merging(self, left: int, right: int) -> bool:
        """Replay both tokens' merges in rank order and check that no merge across their boundary takes priority."""
        left_merges = self._history(left)
        right_merges = self._history(right)
        i = 0
        j = 0
        if left == self.start or not (left_merges and right_merges):
            return bool(right_merges) and left == self.start
        while True:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                left_merges[i],
                right_merges[j],
            )
            boundary_rank = self.ranks.get(left_suffix + right_prefix, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)

    def _merges_of(self, token: int) -> list[tuple[float, bytes, bytes]]:
        """Return each merge's rank and pre-merge first and last parts, or an empty list if the token is unreachable."""
        parts = [bytes([byte]) for byte in self.tokens[token]]
        steps = []
        while merges := [
            (self.ranks[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(parts))
            if a + b in self.ranks
        ]:
            rank, pos = min(merges)
            steps.append((rank, parts[0], parts[-1]))
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [*steps, (math.inf, parts[0], parts[0])] if len(parts) == 1 else []


class PrefixTable:
    """Incrementally encodes one piece. ``last[n]`` is the id of the last token of its first ``n`` bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.data = b""
        self.last = [vocabulary.start]
        self._states = [0]

    def append(self, data: bytes) -> "PrefixTable":
        """Append bytes without changing existing entries."""
        self.data += data
        for byte in data:
            self._add_entry(byte)
        return self

    def replace(self, start: int, end: int, replacement: bytes) -> "PrefixTable":
        """Replace a byte range and recompute entries until they match the old ones for the maximum token length."""
        suffix = self.data[end:]
        old_last = self.last[end + 1 :]
        old_states = self._states[end + 1 :]
        self.data, self.last, self._states = (
            self.data[:start],
            self.last[: start + 1],
            self._states[: start + 1],
        )
        self.append(replacement).data += suffix
        pos = match_length = 0
        while pos < len(suffix) and match_length < self.vocabulary.lengths.max():
            self._add_entry(suffix[pos])
            pos, match_length = pos + 1, (
                match_length + 1 if self.last[-1] == old_last[pos] else 0
            )
        self.last += old_last[pos:]
        self._states += old_states[pos:]
        return self

    def ids(self) -> list[int]:
        """Return the token ids by backtracking from the last entry."""
        token_ids, end = [], len(self.data)
        while end:
            token_ids.append(self.last[end])
            end -= len(self.vocabulary.tokens[token_ids[-1]])
        return token_ids[::-1]

    def _add_entry(self, byte: int) -> None:
        vocabulary = self.vocabulary
        self._states.append(vocabulary.next_state.one(self._states[-1], byte))
        token = vocabulary.longest.item(self._states[-1])
        while token >= 0 and not vocabulary.may_follow.one(
            self.last[-len(vocabulary.tokens[token])], token
        ):
            token = vocabulary.shorter.item(token)
        if token < 0:
            raise ValueError(f"the vocabulary lacks a token for byte {byte}")
        self.last.append(token)


def _find_longest_suffix(data: bytes, lookup: dict[bytes, int]) -> int:
    """Return the id of the longest suffix of ``data`` found in ``lookup``, or -1 if there is none."""
    for start in range(len(data) + 1):
        if data[start:] in lookup:
            return lookup[data[start:]]
    return -1
