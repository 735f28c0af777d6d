"""Link 64-bit fingerprints within a Hamming distance threshold using the pigeonring principle.

Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search" (2018). Split the
bits into a ring of `m` segments. If two fingerprints differ in at most `d` bits, some segment
starts a chain in which the first `k` segments differ in at most `k * d / m` bits, for every `k`.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class Ring:
    """A partition of fingerprint bits into segments. Bitmasks are unsigned Python integers."""

    max_distance: int
    n_segments: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.n_segments <= 64:
            raise ValueError(
                "a ring needs more segments than differing bits, and 64 at most"
            )

    @cached_property
    def segments(self) -> list[int]:
        """The bitmask of each segment."""
        bounds = [2 ** (64 * i // self.n_segments) for i in range(self.n_segments + 1)]
        return [high - low for low, high in zip(bounds, bounds[1:], strict=False)]

    @cached_property
    def chains(self) -> list[list[tuple[np.uint64, int]]]:
        """Chain masks and distance thresholds per start segment, up to two thirds of the ring."""
        wrapped = self.segments * 2
        lengths = range(1, max(2 * self.n_segments // 3, 1) + 1)
        return [
            [
                (
                    np.uint64(sum(wrapped[i : i + k])),
                    k * self.max_distance // self.n_segments,
                )
                for k in lengths
            ]
            for i in range(self.n_segments)
        ]

    def bucket_masks(self) -> list[int]:
        """Return a mask for each combination of `n_segments - max_distance` matching segments."""
        n_equal = self.n_segments - self.max_distance
        return [
            sum(segment_masks) for segment_masks in combinations(self.segments, n_equal)
        ]

    def finer_masks(self, mask: int) -> list[int]:
        """Return wider masks. Any linked pair equal under `mask` is equal under at least one."""
        free_bits = [2**bit for bit in range(64) if not mask >> bit & 1]
        n_parts = self.max_distance + 1
        return [mask + sum(free_bits[part::n_parts]) for part in range(n_parts)]

    def has_viable_chain(self, xors: np.ndarray) -> np.ndarray:
        """Check each pair's XOR for a chain that is within its threshold at every prefix length."""
        viable = np.zeros(len(xors), bool)
        for chain in self.chains:
            candidates = np.flatnonzero(~viable)
            for mask, threshold in chain:
                candidates = candidates[
                    np.bitwise_count(xors[candidates] & mask) <= threshold
                ]
            viable[candidates] = True
        return viable

    def link(
        self, fingerprints: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return edges spanning the connected components in consecutive buckets of the given sizes.

        Candidates go through the chain filter and then the full Hamming distance check. Pairs that
        are already connected are skipped, and the result has fewer edges than fingerprints.
        """
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        roots = np.arange(len(fingerprints))
        active = np.arange(len(fingerprints))
        for offset in range(1, sizes.max(initial=0)):
            active = active[active + offset < bucket_ends[active]]
            left = active[roots[active] != roots[active + offset]]
            xors = fingerprints[left] ^ fingerprints[left + offset]
            viable = self.has_viable_chain(xors)
            left = left[viable][np.bitwise_count(xors[viable]) <= self.max_distance]
            roots = _union_components(roots, left, left + offset)
        is_non_root = roots != np.arange(len(roots))
        return fingerprints[roots[is_non_root]], fingerprints[is_non_root]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        low, high = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, high, low)
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
