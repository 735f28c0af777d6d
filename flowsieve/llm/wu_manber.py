"""Wu-Manber multi-pattern search for phrases, with words as the alphabet.

See Wu and Manber, "A fast algorithm for multi-pattern searching" (1994). A window slides over the
text. Its last block of words is looked up in a shift table, which gives how far the window can
advance without missing a match. When the shift is zero, the block's hash selects a bucket of
phrases, the prefix hash filters it, and the remaining candidates are verified against the text.
"""

import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from flowsieve.llm.arrays import concat_ranges, find_run_indices
from flowsieve.llm.words import TokenizedTexts, combine_hashes

# Memory per word of a large source: a key, a span, a label and its offset, and up to 16 shifts.
TABLE_BYTES_PER_WORD = 40

# The text is scanned in lanes of this many words. All lanes advance in one vectorised step.
_LANE_WORDS = 128
_PREFIX_BITS = np.uint64(32)


@dataclass(frozen=True)
class Layout:
    """Parameters for hashing phrases of `length` words into a shift table and buckets."""

    length: int
    block: int
    slot_bits: int

    @classmethod
    def of(cls, length: int, n_phrases: int, n_words: int) -> "Layout":
        """Choose a layout for `n_phrases` phrases with `n_words` words in total."""
        # Longer blocks give smaller shifts, but keep the table sparse when there are many phrases.
        block = min(2 if n_phrases < 2_000 else 3, (length + 1) // 2)
        block_bits = min(n_phrases * (length - block + 1), n_words).bit_length()
        # Allocate over 128 slots per block while the table fits in 1 MiB, and always over 8.
        return cls(length, block, min(block_bits + 7, max(block_bits + 3, 20)))

    @property
    def shift_type(self) -> np.dtype:
        """The dtype of the shift table."""
        return np.min_scalar_type(self.length)

    def longest_shifts(self, n_slots: int | None = None) -> np.ndarray:
        """Create a shift table, or a segment of `n_slots` slots, filled with the maximum shift."""
        return np.full(
            n_slots or 2**self.slot_bits, self.length - self.block + 1, self.shift_type
        )

    def entries(
        self, source: TokenizedTexts, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield (slots, shift) for each block offset in the phrases, largest shift first."""
        max_offset = self.length - self.block
        for offset in range(max_offset + 1):
            yield self._slots(source, starts + offset), max_offset - offset

    def stops(self, shifts: np.ndarray, words: TokenizedTexts) -> np.ndarray:
        """Return the sorted start indices of zero-shift windows that lie within a single text."""
        n_windows = max(len(words) - self.length + 1, 0)
        starts = np.arange(0, n_windows, _LANE_WORDS)
        limits = np.minimum(starts + _LANE_WORDS, n_windows)
        candidates = [starts[:0]]
        while len(starts):
            steps = shifts[self._slots(words, starts + self.length - self.block)]
            candidates.append(starts[steps == 0])
            starts = starts + np.maximum(steps, 1)
            is_active = starts < limits
            starts = starts[is_active]
            limits = limits[is_active]
        starts = np.sort(np.concatenate(candidates))
        return starts[
            starts + self.length
            <= words.bounds[find_run_indices(starts, words.bounds) + 1]
        ]

    def bucket_keys(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Return each window's key: suffix hash in the high bits, prefix hash in the low bits."""
        prefix_len = self.length - self.block
        suffix = _hash_ngrams(words, starts + prefix_len, self.block) >> _PREFIX_BITS
        return (
            suffix << _PREFIX_BITS
            | _hash_ngrams(words, starts, prefix_len) >> _PREFIX_BITS
        )

    def _slots(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        return _hash_ngrams(words, starts, self.block) >> np.uint64(64 - self.slot_bits)


class PhraseSearch:
    """A search index for the phrases of `length` words at word indices `starts` in `source`.

    Phrases are stored as spans of the source, so overlapping phrases share their bytes. Duplicate
    phrases are compared only once, and `labels_of` returns the `labels` of all the duplicates.
    """

    def __init__(
        self,
        source: TokenizedTexts,
        starts: np.ndarray,
        length: int,
        labels: np.ndarray,
    ) -> None:
        self.length = length
        self._layout = Layout.of(length, len(starts), len(source))
        self._shifts = self._layout.longest_shifts()
        for slots, shift in self._layout.entries(source, starts):
            self._shifts[slots] = shift

        keys = self._layout.bucket_keys(source, starts)
        order = np.argsort(keys)
        keys, starts, self._labels = keys[order], starts[order], labels[order]
        tie_idx = np.flatnonzero(keys[1:] == keys[:-1])
        is_new = np.ones(len(keys), bool)
        is_new[tie_idx + 1] = ~_elementwise_equal(
            *(source.phrases(starts[tie_idx + k], length) for k in (0, 1))
        )
        self._label_bounds = np.append(np.flatnonzero(is_new), len(keys)).astype(
            np.uint32
        )
        self._keys = keys[is_new]
        self._source = source.data
        self._spans = source.starts[starts[is_new] + [[0], [length]]].astype(np.uint32)

    def occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and phrase id of every match, in order, including overlaps."""
        starts = self.stops(words)
        keys = self._layout.bucket_keys(words, starts)
        lows, highs = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        starts = np.repeat(starts, highs - lows)
        phrase_ids = concat_ranges(lows, highs - lows)
        source, (byte_starts, byte_ends) = self._source.data, self._spans.take(
            phrase_ids, axis=1
        )
        candidates = (
            source[start : end - 1]
            for start, end in zip(byte_starts.data, byte_ends.data, strict=True)
        )
        is_match = _elementwise_equal(words.phrases(starts, self.length), candidates)
        return starts[is_match], phrase_ids[is_match]

    def labels_of(self, phrase_ids: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct labels of the given phrases."""
        phrase_ids = np.unique(phrase_ids)
        lows = self._label_bounds[phrase_ids]
        highs = self._label_bounds[phrase_ids + 1]
        return np.unique(self._labels[concat_ranges(lows, highs - lows)])

    def stops(self, words: TokenizedTexts) -> np.ndarray:
        """Return the start indices of the candidate windows, those with a shift of zero."""
        return self._layout.stops(self._shifts, words)


def _hash_ngrams(words: TokenizedTexts, starts: np.ndarray, n_words: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(n_words):
        hashes = combine_hashes(hashes, words.hashes(starts + offset))
    return hashes


def _elementwise_equal(
    left: Iterable[bytes], right: Iterable[bytes | memoryview]
) -> np.ndarray:
    return np.fromiter(map(operator.eq, left, right), bool)
