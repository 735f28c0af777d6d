"""Cover tree construction (lower levels) and dual-tree traversal within a single task.

See Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006). Vectors are treated
as points on the unit sphere, where cosine similarity `c` corresponds to distance `sqrt(2 - 2c)`.
A node's children cover its points within a radius that at least halves at each level. Child centres
are separated by more than that radius, and the first child shares its parent's centre.

In high dimensions a node has thousands of children, so pruning child pairs dominates the runtime.
The pruning bound is therefore computed as one single-precision matrix product, with a tolerance for
rounding error. The final decision to link a pair is always made in double precision.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from flowsieve.llm.arrays import lengths_to_offsets, concat_ranges

# Distance tolerance added to bounds so that rounding cannot cause false negatives or positives.
SLACK = 1e-6

# A node's points are contiguous, starting with its centre. A singleton node is its own only child.
NODE = np.dtype(
    [
        ("first", "<i4"),
        ("size", "<i4"),
        ("child", "<i4"),
        ("n_children", "<i4"),
        ("radius", "<f8"),
    ]
)
# At or below this node size, additional levels cost more than they save through pruning.
_FEW_POINTS = 16
# Batch size for centre selection and traversal, chosen so that matrix products fit in CPU cache.
_POINTS_PER_STEP = 128


@dataclass(frozen=True)
class Directions:
    """Double-precision vectors of equal dimension, with their norms."""

    vectors: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, embeddings: pa.Array) -> "Directions":
        """Convert Arrow lists, scaling losslessly by powers of two to keep squares in range."""
        vectors = (
            embeddings.flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(embeddings), -1)
        )
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        vectors = np.ldexp(vectors, -exponents)
        return cls(vectors, np.linalg.norm(vectors, axis=1))

    def __len__(self) -> int:
        return len(self.norms)

    def __getitem__(self, rows: slice | np.ndarray) -> "Directions":
        return Directions(self.vectors[rows], self.norms[rows])

    @cached_property
    def units(self) -> np.ndarray:
        """The L2-normalized vectors in single precision."""
        return (self.vectors / self.norms[:, None]).astype(np.float32)

    def cosines(self, other: "Directions") -> np.ndarray:
        """Return the pairwise cosine similarity matrix between these vectors and `other`."""
        return self.vectors @ other.vectors.T / np.outer(self.norms, other.norms)


def cosine_to_distance(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def next_level_radius(radius: float) -> float:
    """Return the radius of the next level that splits a node of `radius` into several children."""
    return 2.0 ** math.floor(math.log2(max(radius - SLACK, SLACK)))


def greedy_cover(points: Directions, radius: float) -> np.ndarray:
    """Return each point's centre index, greedily making uncovered points centres in input order."""
    centres = np.arange(len(points))
    remaining = np.arange(len(points))
    while len(remaining):
        candidates = points[remaining]
        is_uncovered = np.ones(len(remaining), bool)
        in_radius = (
            candidates[:_POINTS_PER_STEP].cosines(candidates) >= 1 - radius**2 / 2
        )
        in_radius &= ~np.tri(*in_radius.shape, dtype=bool)
        for i in np.flatnonzero(in_radius.any(axis=1)).tolist():
            if is_uncovered[i]:
                covered = in_radius[i] & is_uncovered
                centres[remaining[covered]] = remaining[i]
                is_uncovered ^= covered
        is_uncovered[:_POINTS_PER_STEP] = False
        remaining = remaining[is_uncovered]
    return centres


def build_tree(points: Directions) -> tuple[np.ndarray, np.ndarray]:
    """Build a cover tree and return its point ordering and `NODE` array, with the root first."""
    order = np.arange(len(points))
    spans = [(0, len(points))]
    nodes = []
    for start, size in spans:
        if size == 1:
            nodes.append((start, 1, len(nodes), 1, 0.0))
            continue
        indices = order[start : start + size]
        members = points[indices]
        radius = cosine_to_distance(members[:1].cosines(members).min())
        is_last_level = size <= _FEW_POINTS or radius <= 2 * SLACK
        centres = (
            np.arange(size)
            if is_last_level
            else greedy_cover(members, next_level_radius(radius))
        )
        indices[:] = indices[np.argsort(centres, kind="stable")]
        _, sizes = np.unique(centres, return_counts=True)
        nodes.append((start, size, len(spans), len(sizes), radius))
        spans += zip(
            (start + lengths_to_offsets(sizes)[:-1]).tolist(),
            sizes.tolist(),
            strict=True,
        )
    return order, np.array(nodes, NODE)


@dataclass(frozen=True)
class CoverTree:
    """A cover tree's nodes and points, in the order returned by `build_tree`."""

    points: Directions
    nodes: np.ndarray

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return all children of the given nodes."""
        return self.nodes[concat_ranges(nodes["child"], nodes["n_children"])]

    def balls(self, nodes: np.ndarray, padding: float) -> np.ndarray:
        """Return each node's bounding ball: its normalized centre, then radius plus `padding`."""
        radii = (nodes["radius"] + padding).astype(np.float32)
        return np.column_stack([self.points.units[nodes["first"]], radii])


def may_touch(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """Test each pair of `CoverTree.balls` for possible overlap, with no false negatives.

    Balls overlap if `2 - 2c <= (r + s)^2`, i.e. `c + rs >= (1 - r^2) / 2 + (1 - s^2) / 2`.
    """
    r, s = ours[:, -1:], theirs[:, -1]
    tolerance = (
        (ours.shape[1] + 8) * np.finfo(np.float32).eps * (2 + (r.max() + s.max()) ** 2)
    )
    products = ours @ theirs.T
    products -= (1 - r**2) / 2
    return products >= (1 - s**2) / 2 - tolerance


def threshold_pairs(
    ours: CoverTree, theirs: CoverTree, min_cosine: float
) -> np.ndarray:
    """Return a boolean matrix of the point pairs across two trees with cosine >= `min_cosine`.

    Uses a dual-tree traversal. A node pair is pruned if its centre distance and covering radii rule
    out any match, and accepted in full if they guarantee that all points match. Small neighbouring
    nodes are traversed as one batch and compared against the union of their candidates.
    """
    max_distance = cosine_to_distance(min_cosine)
    padding = (max_distance + SLACK) / 2
    adjacency = np.zeros((len(ours.points), len(theirs.points)), bool)
    stack = [(ours.nodes[:1], theirs.nodes[:1])]
    while stack:
        a, b = stack.pop()
        is_candidate = may_touch(ours.balls(a, padding), theirs.balls(b, padding))

        rows, columns = nonzero_rows_and_columns(
            is_candidate
            & (a["radius"] <= max_distance)[:, None]
            & (b["radius"] <= max_distance)
        )
        if len(rows):
            cosines = ours.points[a["first"][rows]].cosines(
                theirs.points[b["first"][columns]]
            )
            undecided = _straddles_threshold(
                a[rows], b[columns], np.abs(cosine_to_distance(cosines) - max_distance)
            )
            _link_close_nodes(
                adjacency, a[rows], b[columns], (cosines >= min_cosine) & ~undecided
            )
            is_candidate[np.ix_(rows, columns)] &= undecided

        rows, columns = nonzero_rows_and_columns(is_candidate)
        if len(rows):
            children, candidates = ours.children(a[rows]), theirs.children(b[columns])
            split_indices = (
                np.flatnonzero(np.diff(children["first"] // _POINTS_PER_STEP)) + 1
            )
            stack += [
                (batch, candidates) for batch in np.split(children, split_indices)
            ]
    return adjacency


def nonzero_rows_and_columns(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the rows and columns that contain at least one true value."""
    return np.flatnonzero(mask.any(axis=1)), np.flatnonzero(mask.any(axis=0))


def _straddles_threshold(
    a: np.ndarray, b: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Flag node pairs that may contain point pairs on both sides of the distance threshold.

    `margins` is the absolute difference between each pair's centre distance and the threshold.
    """
    both_singletons = (a["size"] == 1)[:, None] & (b["size"] == 1)
    return (
        margins <= np.add.outer(a["radius"], b["radius"] + SLACK)
    ) & ~both_singletons


def _link_close_nodes(
    adjacency: np.ndarray, a: np.ndarray, b: np.ndarray, is_close: np.ndarray
) -> None:
    """Update `adjacency` in place to link all points of the node pairs flagged in `is_close`."""
    rows, columns = nonzero_rows_and_columns(is_close)
    a, b = a[rows], b[columns]
    point_indices = np.ix_(
        concat_ranges(a["first"], a["size"]), concat_ranges(b["first"], b["size"])
    )
    adjacency[point_indices] |= is_close[
        np.ix_(rows.repeat(a["size"]), columns.repeat(b["size"]))
    ]
