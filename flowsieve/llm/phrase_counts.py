"""Compute exact counts of candidate phrases in a single pass over a corpus.

Most phrases are rare, so with one row per phrase the row overhead would far exceed the payload.
Each task pre-aggregates a block's phrases, hash-partitions them into buckets and emits one row per
bucket. The bucket count scales with input size, and even the most frequent phrase produces only one
entry per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from flowsieve.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_run_indices,
    text_slices,
)
from flowsieve.llm.execution import Batches, map_batches, map_groups
from flowsieve.llm.hash_filter import assign_buckets
from flowsieve.llm.words import TokenizedTexts, combine_hashes, split_words

# Delimiters that split a text into pieces. Phrases never cross a piece boundary.
_PIECE_ENDS = b".,;:!?\n\v\f\r"
_ENDS_PIECE = np.isin(np.arange(256), list(_PIECE_ENDS))
_PHRASE_END = ord("\n")

_BLOCK_BYTES = 2**22
_BLOCK_WORDS = 2**19
_TEXT_BYTES_PER_BUCKET = 2**21
_PENDING_PHRASES = 2**20

_Occurrences = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class CandidateScope:
    """The candidates to count in one pass: the proposed phrases and their negative border.

    This covers all single words, plus each n-gram of up to `max_words` words whose (n-1)-gram
    prefix and suffix are both in `proposal`. If `proposal` is None, all phrases qualify. Phrases
    already counted for the `earlier` proposal are excluded. Both are broadcast `HashFilter`s.
    """

    max_words: int
    proposal: Broadcast | None = None
    earlier: Broadcast | None = None


def count_phrases(
    texts: DataFrame, n_bytes: int, scope: CandidateScope, min_count: int
) -> DataFrame:
    """Return `lang`, `phrase` and `count` for phrases in `scope` seen at least `min_count` times.

    `texts` has the binary columns `lang` and `text`, and `n_bytes` is the total text size. The
    empty phrase holds the total word count.
    """
    partial_counts_df = map_batches(
        texts,
        partial(_emit_partial_counts, scope, n_bytes // _TEXT_BYTES_PER_BUCKET + 1),
        "lang binary, bucket bigint, phrases binary, counts binary",
    )
    schema = "lang binary, phrase binary, count bigint"
    return map_groups(
        partial_counts_df, ["lang", "bucket"], partial(_totals, min_count), schema
    )


def filter_pieces_in_scope(texts: DataFrame, scope: CandidateScope) -> DataFrame:
    """Return one row per text piece that contains a phrase `count_phrases` would count."""
    return map_batches(
        texts, partial(_filter_piece_batches, scope), "lang binary, text binary"
    )


def phrase_keys(batch: pa.RecordBatch) -> np.ndarray:
    """Return the proposal hash keys for `count_phrases` output rows, in no particular order."""
    key_arrays = []
    for lang, phrases in _group_by_language(batch["lang"], batch["phrase"]):
        words = split_words(phrases, b" ")
        keys = _language_keys(lang, len(phrases))
        lengths = np.diff(words.bounds)
        for offset in range(lengths.max()):
            active = np.flatnonzero(lengths > offset)
            keys[active] = combine_hashes(
                keys[active], words.hashes(words.bounds[active] + offset)
            )
        key_arrays.append(keys)
    return np.concatenate(key_arrays)


def _emit_partial_counts(
    scope: CandidateScope, n_buckets: int, batches: Batches
) -> Iterator[dict]:
    for lang, words in _tokenize_pieces(batches):
        if not scope.earlier:
            n_words = np.array([len(words)], "<u4").tobytes()
            yield {
                "lang": [lang],
                "bucket": [0],
                "phrases": [b"\n"],
                "counts": [n_words],
            }
        for starts, lengths, keys in _find_occurrences(scope, lang, words):
            partials = _count_by_bucket(
                words, starts, lengths, assign_buckets(keys, n_buckets)
            )
            yield {"lang": [lang] * len(partials["bucket"]), **partials}


def _filter_piece_batches(scope: CandidateScope, batches: Batches) -> Iterator[dict]:
    for lang, words in _tokenize_pieces(batches):
        has_candidate = np.zeros(len(words.bounds) - 1, bool)
        for starts, _, _ in _find_occurrences(scope, lang, words):
            has_candidate[find_run_indices(starts, words.bounds)] = True
        pieces = binary_array(words.data, words.starts[words.bounds]).filter(
            has_candidate
        )
        yield {"lang": [lang] * len(pieces), "text": pieces}


def _tokenize_pieces(batches: Batches) -> Iterator[tuple[bytes, TokenizedTexts]]:
    """Yield tokenized single-language blocks, treating each piece as a separate text."""
    for batch in batches:
        for lang, texts in _group_by_language(batch["lang"], batch["text"]):
            data, offsets = flatten_bytes(texts)
            is_boundary = np.append(_ENDS_PIECE.take(data), True)
            is_boundary[offsets] = True
            pieces = binary_array(data, np.flatnonzero(is_boundary))
            for block_slice in text_slices(pieces, _BLOCK_BYTES, overhead=4):
                yield lang, split_words(pieces[block_slice], _PIECE_ENDS + b" \t")


def _find_occurrences(
    scope: CandidateScope, lang: bytes, words: TokenizedTexts
) -> _Occurrences:
    """Yield the start word indices, lengths and hash keys of each block's candidate phrases."""
    piece_ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    for low in range(0, len(words), _BLOCK_WORDS):
        columns = zip(
            *_occurrences_by_length(scope, lang, words, piece_ends, low), strict=True
        )
        starts, lengths, keys = map(np.concatenate, columns)
        if len(starts):
            yield starts, lengths, keys


def _occurrences_by_length(
    scope: CandidateScope,
    lang: bytes,
    words: TokenizedTexts,
    piece_ends: np.ndarray,
    low: int,
) -> _Occurrences:
    """Yield n-grams that start in one block, extending each if it and the next are proposed."""
    high = low + _BLOCK_WORDS
    starts = np.arange(low, min(high + scope.max_words - 1, len(words)))
    word_keys = words.hashes(starts)
    keys = _language_keys(lang, len(starts))
    was_counted = np.full(len(starts), bool(scope.earlier))
    for length in range(1, scope.max_words + 1):
        keys = combine_hashes(keys, word_keys[starts + (length - 1 - low)])
        to_count = np.flatnonzero(~was_counted & (starts < high))
        yield starts[to_count], np.full(len(to_count), length), keys[to_count]

        can_extend = (np.diff(starts) == 1) & (
            starts[:-1] + length < piece_ends[starts[:-1]]
        )
        if scope.proposal:
            is_proposed = scope.proposal.value.holds(keys)
            can_extend &= is_proposed[:-1] & is_proposed[1:]
        if scope.earlier:
            was_counted &= scope.earlier.value.holds(keys)
        to_extend = np.flatnonzero(can_extend)
        starts, keys = starts[to_extend], keys[to_extend]
        was_counted = was_counted[to_extend] & was_counted[to_extend + 1]


def _count_by_bucket(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray, buckets: np.ndarray
) -> dict:
    """Return each bucket's distinct phrases (newline-delimited) and their counts (uint32)."""
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    starts = starts[order]
    lengths = lengths[order]
    buckets = buckets[order]
    data, word_starts = flatten_bytes(
        words.spellings().take(concat_ranges(starts, lengths))
    )
    encoded = binary_array(
        data, word_starts[lengths_to_offsets(lengths)]
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    lines, line_starts = flatten_bytes(encoded.dictionary)
    lines = lines.copy()
    lines[line_starts[1:] - 1] = _PHRASE_END
    # Dictionary codes are assigned in order of appearance, so each bucket has a contiguous range.
    bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    bounds = np.append(codes[bucket_starts], len(encoded.dictionary))
    return {
        "bucket": buckets[bucket_starts],
        "phrases": binary_array(lines, line_starts[bounds]),
        "counts": binary_array(np.bincount(codes).astype("<u4"), bounds),
    }


def _totals(min_count: int, parcels: Batches) -> Iterator[dict]:
    """Sum a bucket's partial counts incrementally, so memory scales with its distinct phrases."""
    partials, n_pending = [], 0
    for batch in parcels:
        lang, (lines, _) = batch["lang"][0], flatten_bytes(batch["phrases"])
        phrases = binary_array(
            lines, np.append(0, np.flatnonzero(lines == _PHRASE_END) + 1)
        )
        partials.append((phrases, flatten_bytes(batch["counts"])[0].view("<u4")))
        n_pending += len(phrases)
        if n_pending > _PENDING_PHRASES + len(partials[0][0]):
            partials, n_pending = [_merge_counts(partials)], 0
    phrases, counts = _merge_counts(partials)
    frequent = np.flatnonzero(counts >= min_count)
    yield {
        "lang": pa.repeat(lang, len(frequent)),
        "phrase": pc.binary_slice(phrases.take(frequent), 0, -1),
        "count": counts[frequent],
    }


def _merge_counts(
    partials: list[tuple[pa.Array, np.ndarray]],
) -> tuple[pa.Array, np.ndarray]:
    phrases, counts = zip(*partials, strict=True)
    encoded = pa.concat_arrays(phrases).dictionary_encode()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(
        totals, encoded.indices.to_numpy(), np.concatenate(counts, dtype=np.int64)
    )
    return encoded.dictionary, totals


def _group_by_language(
    langs: pa.Array, values: pa.Array
) -> Iterator[tuple[bytes, pa.Array]]:
    encoded = langs.dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_indices = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return zip(
        encoded.dictionary.to_pylist(), map(values.take, row_indices), strict=True
    )


def _language_keys(lang: bytes, count: int) -> np.ndarray:
    return np.full(count, xxh3_64_intdigest(lang), np.uint64)
