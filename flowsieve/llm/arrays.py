"""Flat NumPy views of Arrow columns for vectorized text processing."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose size exceeds `limit` by at most their last item."""
    _, starts = np.unique(lengths_to_offsets(sizes)[:-1] // limit, return_index=True)
    return (slice(*pair) for pair in pairwise([*starts.tolist(), len(sizes)]))


def as_bytes(texts: pa.Array) -> pa.Array:
    """Cast texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def text_slices(texts: pa.Array, limit: int, overhead: int = 256) -> Iterator[slice]:
    """Group whole texts into slices of about `limit` bytes, adding `overhead` bytes per text."""
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + overhead, limit
    )


def flatten_bytes(
    values: pa.Array, ending: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte array of all values, each followed by `ending`, and their offsets."""
    values = as_bytes(values)
    if ending:
        empty, separator = (
            pa.scalar(literal, values.type) for literal in (b"", ending)
        )
        values = pc.binary_join_element_wise(values, empty, separator)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_to_char_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Return the number of characters that start before each byte offset in UTF-8 data."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
    )


def binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the items between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(items: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from the items between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]
