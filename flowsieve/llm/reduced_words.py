"""Neighbourhood generation at edit distance 1 over a reduced alphabet.

See Boytsov, "Indexing methods for approximate dictionary searching" (2011). Characters are hashed
to a few symbols, so a word has few neighbours regardless of alphabet size, and words one edit apart
are at most one edit apart after reduction. A reduced word is identified by a polynomial hash, from
which each neighbour's hash is derived in constant time, independent of word length.

Short words collide often after reduction. However, an edit leaves one half of the edited word
unchanged, so each key combines the reduced word with the original characters of one half.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from flowsieve.llm.arrays import (
    byte_to_char_offsets,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from flowsieve.llm.words import HASH_MULTIPLIER, combine_hashes

_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


class ReducedWords:
    """A batch of reduced words, with one slot per character and a terminator slot per word."""

    def __init__(self, words: pa.Array, n_symbols: int) -> None:
        chars, offsets = _code_points(words)
        self._alphabet = np.arange(1, n_symbols + 1, dtype=np.uint64)
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets) - 1
        self._owners = np.repeat(np.arange(len(words)), self._lengths + 1)
        self._places = np.arange(len(chars)) - self._starts[self._owners]
        self._letter_slots = np.flatnonzero(self._places < self._lengths[self._owners])
        self._weights = HASH_MULTIPLIER ** self._places.astype(np.uint64)
        self._terms = (chars % np.uint64(n_symbols) + np.uint64(1)) * self._weights
        self._terms[offsets[1:] - 1] = 0
        self._reduced, self._spelled = map(
            _prefix_sums, (self._terms, chars * self._weights)
        )

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices and lookup keys, with two entries per word."""
        word_hashes = (
            self._reduced[self._starts + self._lengths] - self._reduced[self._starts]
        )
        keys = [
            combine_hashes(word_hashes, half) for half in self._halves(self._lengths)
        ]
        return np.tile(np.arange(len(word_hashes)), 2), np.concatenate(keys)

    def neighbourhood(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and keys for every one-symbol deletion, substitution and insertion."""
        word_idx = self._owners
        weights = self._weights
        slots = self._letter_slots
        prefix = self._reduced[:-1] - self._reduced[self._starts][word_idx]
        suffix = (
            self._reduced[self._starts + self._lengths][word_idx] - self._reduced[:-1]
        )
        next_suffix = suffix - self._terms
        del_half, sub_half, ins_half = map(self._untouched_half, (-1, 0, 1))
        yield word_idx[slots], combine_hashes(
            prefix + next_suffix * _HASH_MULTIPLIER_INVERSE, del_half
        )[slots]
        for symbol in self._alphabet:
            new_prefix = prefix + symbol * weights
            yield word_idx[slots], combine_hashes(new_prefix + next_suffix, sub_half)[
                slots
            ]
            yield word_idx, combine_hashes(
                new_prefix + suffix * HASH_MULTIPLIER, ins_half
            )

    def _untouched_half(self, length_delta: int) -> np.ndarray:
        """For each slot, hash the half of the edited word that an edit there leaves unchanged."""
        lengths = self._lengths + length_delta
        head, tail = (half[self._owners] for half in self._halves(lengths))
        return np.where(self._places >= (lengths // 2)[self._owners], head, tail)

    def _halves(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash each word's first `floor(lengths / 2)` and last `ceil(lengths / 2)` characters."""
        sums, starts = self._spelled, self._starts
        n_skipped = self._lengths - (lengths - lengths // 2)
        head = sums[starts + lengths // 2] - sums[starts]
        tail = sums[starts + self._lengths] - sums[starts + n_skipped]
        tail *= _HASH_MULTIPLIER_INVERSE ** n_skipped.astype(np.uint64)
        return combine_hashes(head, np.uint64(0)), combine_hashes(tail, np.uint64(1))


def one_edit_apart(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return whether each pair of words has a Levenshtein distance of exactly 1."""
    (a, a_offsets), (b, b_offsets) = _code_points(left), _code_points(right)
    a_lengths = np.diff(a_offsets) - 1
    b_lengths = np.diff(b_offsets) - 1
    min_lengths = np.minimum(a_lengths, b_lengths)
    max_lengths = np.maximum(a_lengths, b_lengths)
    bounds = lengths_to_offsets(min_lengths)

    def find_mismatches(a_starts: np.ndarray, b_starts: np.ndarray) -> np.ndarray:
        differs = (
            a[concat_ranges(a_starts, min_lengths)]
            != b[concat_ranges(b_starts, min_lengths)]
        )
        return np.concatenate([[-1], np.flatnonzero(differs), [len(differs)]])

    head_diffs = find_mismatches(a_offsets[:-1], b_offsets[:-1])
    tail_diffs = find_mismatches(
        a_offsets[1:] - 1 - min_lengths, b_offsets[1:] - 1 - min_lengths
    )
    prefix = np.minimum(
        head_diffs[np.searchsorted(head_diffs, bounds[:-1])] - bounds[:-1], min_lengths
    )
    suffix = bounds[1:] - 1 - tail_diffs[np.searchsorted(tail_diffs, bounds[1:]) - 1]
    return np.minimum(prefix + suffix, min_lengths) == max_lengths - 1


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, zero-terminated code points of the words and their offsets."""
    data, offsets = flatten_bytes(words, ending=b"\0")
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return code_points.astype(np.uint64), byte_to_char_offsets(data, offsets)


def _prefix_sums(terms: np.ndarray) -> np.ndarray:
    return np.cumsum(np.insert(terms, 0, 0))
