"""Text feature extraction for the quality classifier.

Four language-independent feature groups capture content and style: words, character class
trigrams, word lengths and word bigram frequencies. Features are hashed or binned into a fixed
number of columns, so there is no vocabulary to build or prune.
"""

import string

import numpy as np
import pyarrow as pa

from flowsieve.llm.arrays import flatten_bytes
from flowsieve.llm.words import NOT_ALPHANUMERIC, combine_hashes, split_words

_WORD_BITS = 8
_N_LENGTHS = 24
_N_RECURRENCES = 8

# Bytes not listed here, including lowercase letters and non-ASCII bytes, belong to class 0.
_CHAR_CLASSES = [
    string.punctuation,
    ".,",
    "!?",
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
]
_CHAR_CLASS_BY_BYTE = {
    ord(char): class_id
    for class_id, chars in enumerate(_CHAR_CLASSES, 1)
    for char in chars
}
_CHAR_CLASS_TABLE = bytes(_CHAR_CLASS_BY_BYTE.get(byte, 0) for byte in range(256))

N_TERMS = 8**3 + 2**_WORD_BITS + _N_LENGTHS + _N_RECURRENCES


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's term frequencies, normalized per feature group."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    n_words = np.diff(words.bounds)
    hashes = words.hashes(np.arange(len(words)))
    length_bins = np.minimum(np.diff(words.starts) - 2, _N_LENGTHS - 1)
    feature_groups = [
        _count_char_class_trigrams(texts),
        _counts(
            (hashes >> np.uint64(64 - _WORD_BITS)).view(np.int64),
            n_words,
            2**_WORD_BITS,
        ),
        _counts(length_bins, n_words, _N_LENGTHS),
        _counts(_recurrences(hashes, n_words), n_words, _N_RECURRENCES),
    ]
    frequencies = [
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for counts in feature_groups
    ]
    return np.sqrt(np.hstack(frequencies)).astype(np.float32)


def _count_char_class_trigrams(texts: pa.Array) -> np.ndarray:
    """Count byte-level character class trigrams in each text, padded with two trailing newlines."""
    data, offsets = flatten_bytes(texts, ending=b"\n\n")
    classes = np.frombuffer(
        data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8
    ).astype(np.uint16)
    trigrams = classes[:-2] << 6 | classes[1:-1] << 3 | classes[2:]
    spans = zip(offsets[:-1].tolist(), (offsets[1:] - 2).tolist(), strict=True)
    return np.array(
        [np.bincount(trigrams[start:end], minlength=8**3) for start, end in spans]
    )


def _recurrences(hashes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return the log2 bin of the within-text count for each bigram occurrence, grouped by text."""
    next_hashes = np.roll(hashes, -1)
    next_hashes[np.cumsum(n_words)[n_words > 0] - 1] = 0
    text_indices = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    bigrams = text_indices << np.uint64(40) | combine_hashes(
        hashes, next_hashes
    ) >> np.uint64(24)
    _, counts = np.unique(bigrams, return_counts=True)
    return np.repeat(np.minimum(np.frexp(counts)[1], _N_RECURRENCES) - 1, counts)


def _counts(terms: np.ndarray, n_terms: np.ndarray, n_bins: int) -> np.ndarray:
    flat_indices = np.repeat(n_bins * np.arange(len(n_terms)), n_terms) + terms
    return np.bincount(flat_indices, minlength=n_bins * len(n_terms)).reshape(
        -1, n_bins
    )
