"""Vectorised tokenization of texts into lowercase words."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flowsieve.llm.arrays import (
    binary_array,
    sliding_uint64,
    flatten_bytes,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# 2**64 divided by the golden ratio (Fibonacci hashing). It mixes the input into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively, each followed by a space in `data`.

    Word `i` starts at `data[starts[i]]`, and text `t` consists of words `bounds[t]:bounds[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    _eight: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def spellings(self) -> pa.Array:
        """Return the bytes of each word, including its trailing space."""
        return binary_array(self.data, self.starts)

    def phrases(
        self, start_idx: np.ndarray, n_words: np.ndarray | int
    ) -> Iterator[bytes]:
        """Yield the space-joined phrase of `n_words` words at each word index in `start_idx`."""
        data = self.data.tobytes()
        starts = self.starts[start_idx].data
        ends = (self.starts[start_idx + n_words] - 1).data
        return (data[start:end] for start, end in zip(starts, ends, strict=True))

    def hashes(self, word_idx: np.ndarray) -> np.ndarray:
        """Compute a fast hash of each given word from its first and last eight bytes."""
        starts = self.starts[word_idx]
        ends = self.starts[word_idx + 1]
        masks = _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
        head = self._eight[starts] & masks
        tail = self._eight[np.maximum(starts, ends - 8)] & masks
        return combine_hashes(head * HASH_MULTIPLIER, tail)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and length of each text's sliding windows of `size` words.

        A non-empty text with fewer than `size` words has a single, shorter window.
        """
        n_words = np.diff(self.bounds)
        lengths = np.minimum(n_words, size)
        return np.where(n_words > 0, n_words - lengths + 1, 0), lengths

    def windows_by_length(
        self, size: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Group the `windows` by length and yield (length, start word indices, text indices)."""
        counts, lengths = self.windows(size)
        for length in np.unique(lengths[counts > 0]).tolist():
            idx = np.flatnonzero(lengths == length)
            yield length, concat_ranges(self.bounds[idx], counts[idx]), idx.repeat(
                counts[idx]
            )


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split texts into words on any byte in `separators`, lowercasing ASCII letters."""
    translation = bytes(
        _SPACE if byte in separators else byte for byte in range(256)
    ).lower()
    raw, offsets = flatten_bytes(texts, ending=b" ")
    normalized = np.frombuffer(raw.tobytes().translate(translation), np.uint8)
    in_word = normalized != _SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    data = normalized[keep_mask]
    starts = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
    text_starts = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return TokenizedTexts(
        data, starts, np.searchsorted(starts, text_starts), sliding_uint64(data)
    )


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into an order-dependent hash. The high bits are the best mixed."""
    return ((first ^ (first >> np.uint64(29))) + second) * HASH_MULTIPLIER
