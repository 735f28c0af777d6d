"""Split the suffixes of a text into short runs with local, content-defined boundaries.

A position's minimizer is the byte n-gram with the lowest hash among the next `width` n-grams
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). A run is a range of consecutive positions that
share a minimizer. A sufficiently long common substring is split the same way in every text.

In text with a short period, repeated n-grams tie for the lowest hash, and runs shrink to that
period. Such a text is first ranked on its own. Its internal repeats are resolved locally, and only
the runs around the first occurrence of each substring are emitted for matching across texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from flowsieve.llm.arrays import (
    sliding_uint64,
    flatten_bytes,
    find_run_indices,
    text_slices,
)
from flowsieve.llm.execution import Batches
from flowsieve.llm.words import HASH_MULTIPLIER

RUNS_SCHEMA = "row bigint, start bigint, width tinyint, width_before tinyint, name bigint, n_settled int"

# A run's positions are later stored as a bitmask in a signed 64-bit integer.
_MAX_RUN_WIDTH = 63
_POSITION_MASK = np.uint64(2**32 - 1)
_BLOCK_BYTES = 2**20
_STRIDE = 2**15
# A text is treated as periodic if its run density exceeds that of typical text by this factor.
_MAX_DENSITY_FACTOR = 3


@dataclass(frozen=True)
class RunShape:
    """Run sizes such that any `min_bytes` substring determines the run after the one it starts in."""

    min_bytes: int

    def __post_init__(self) -> None:
        if self.min_bytes < 4:
            raise ValueError("repeats must be at least 4 bytes long")

    @property
    def gram(self) -> int:
        """Number of bytes hashed at each position."""
        return min(8, self.min_bytes // 4)

    @property
    def width(self) -> int:
        """Maximum run width. Two runs plus a boundary's lookahead fit in `min_bytes`."""
        return min(_MAX_RUN_WIDTH, (self.min_bytes - self.gram + 1) // 3)

    @property
    def first_length(self) -> int:
        """Number of leading bytes of each suffix covered by its run's `name` hash."""
        return min(self.min_bytes // 4, 64)


def cut_runs(shape: RunShape, batches: Batches) -> Iterator[dict]:
    """Yield `RUNS_SCHEMA` rows for batches of `row`, `base` and `text`. Positions start at `base`.

    `name` is a hash of the run's width and the leading bytes of all its suffixes. `width_before`
    is the width of the previous run, or 0 if no `min_bytes` substring starts there. A row with
    `n_settled` set is not a run: it marks that many positions from `start` as known repeat starts.
    """
    for batch in batches:
        for row_slice in text_slices(batch["text"], _BLOCK_BYTES):
            yield from _emit_runs(shape, *batch[row_slice].columns)


def _emit_runs(
    shape: RunShape, row_ids: pa.Array, bases: pa.Array, texts: pa.Array
) -> Iterator[dict]:
    # Pad each text so that its last run boundaries do not depend on the next text.
    padding = shape.width + shape.gram
    data, offsets = flatten_bytes(texts, ending=bytes(padding))
    text_ends = offsets[1:] - padding
    is_boundary = _minimizer_changes(shape, data)
    is_boundary[offsets[:-1]] = is_boundary[text_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    starts, widths = boundaries[:-1], np.diff(boundaries)
    text_indices = find_run_indices(starts, offsets)
    in_text = starts < text_ends[text_indices]
    starts, widths, text_indices = (
        starts[in_text],
        widths[in_text],
        text_indices[in_text],
    )
    prev_widths = np.roll(widths, 1)
    limits = text_ends[text_indices]
    prev_widths[
        (starts == offsets[text_indices])
        | (starts - prev_widths + shape.min_bytes > limits)
    ] = 0

    lengths = text_ends - offsets[:-1]
    run_offsets = np.searchsorted(starts, offsets)
    is_periodic = (
        np.diff(run_offsets) * (shape.width + 1) > 2 * _MAX_DENSITY_FACTOR * lengths
    )
    should_emit = np.ones(len(starts), bool)
    for i in np.flatnonzero(is_periodic & (lengths > 2 * shape.min_bytes)):
        run_slice = slice(*run_offsets[i : i + 2])
        first_starts, is_repeat = _find_internal_repeats(
            data[offsets[i] : text_ends[i]], shape.min_bytes
        )
        # Ranking a substring requires every run that it overlaps.
        positions = starts[run_slice] - offsets[i]
        latest_starts = first_starts[
            np.searchsorted(first_starts, positions + widths[run_slice]) - 1
        ]
        should_emit[run_slice] = positions - latest_starts <= shape.min_bytes
        yield _resolved_repeat_rows(row_ids[i], bases[i].as_py(), is_repeat)

    starts, widths, text_indices = (
        starts[should_emit],
        widths[should_emit],
        text_indices[should_emit],
    )
    content = data.tobytes()
    ends = np.minimum(starts + widths - 1 + shape.first_length, limits[should_emit])
    run_hashes = [
        xxh3_64_intdigest(content[start:end], width)
        for start, end, width in zip(
            starts.tolist(), ends.tolist(), widths.tolist(), strict=True
        )
    ]
    yield {
        "row": row_ids.take(text_indices),
        "start": starts + (bases.to_numpy() - offsets[:-1])[text_indices],
        "width": widths,
        "width_before": prev_widths[should_emit],
        "name": np.array(run_hashes, np.uint64).view(np.int64),
        "n_settled": pa.nulls(len(starts), pa.int32()),
    }


def _resolved_repeat_rows(row_id: pa.Scalar, base: int, is_repeat: np.ndarray) -> dict:
    starts, ends = (
        np.flatnonzero(np.diff(is_repeat, prepend=0, append=0)).reshape(-1, 2).T
    )
    return {
        "row": pa.repeat(row_id, len(starts)),
        "start": base + starts,
        **dict.fromkeys(("width", "width_before", "name"), [None] * len(starts)),
        "n_settled": ends - starts,
    }


def _find_internal_repeats(
    text: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each substring's first position and a mask of repeat starts, using prefix doubling."""
    ranks, length = text.astype(np.int64), 1
    while length < min_bytes:
        offset = min(length, min_bytes - length)
        if ranks.max() >= 2**31:
            _, ranks = np.unique(ranks, return_inverse=True)
        ranks = ranks[:-offset] * (ranks.max() + 1) + ranks[offset:]
        length = length + offset
    unique_ranks = np.unique_all(ranks)
    return (
        np.sort(unique_ranks.indices),
        unique_ranks.counts[unique_ranks.inverse_indices] > 1,
    )


def _minimizer_changes(shape: RunShape, data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the minimizer changes. Ties go to the leftmost n-gram."""
    ngrams = sliding_uint64(data)
    changes = np.zeros(len(data), bool)
    positions = np.arange(_STRIDE + shape.width, dtype=np.uint64)
    for start in range(0, len(data) - shape.width, _STRIDE):
        keys = ngrams[start : start + len(positions)] & np.uint64(256**shape.gram - 1)
        keys *= HASH_MULTIPLIER
        keys &= ~_POSITION_MASK
        keys |= positions[: len(keys)]
        window_size = 1
        while window_size < shape.width:
            step = min(window_size, shape.width - window_size)
            keys = np.minimum(keys[:-step], keys[step:])
            window_size = window_size + step
        changes[start + 1 : start + len(keys)] = keys[1:] != keys[:-1]
    return changes
