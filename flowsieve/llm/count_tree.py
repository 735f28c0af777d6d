"""Segment trees of character and token counts over the pre-tokens of each text."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from flowsieve.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_run_indices,
)

# Character and token counts for a leaf, which covers a short run of complete pre-tokens.
Leaf = Sequence[int]


def build_tree(leaves: Sequence[Leaf]) -> bytes:
    """Build a serialized tree of 32-bit sum pairs, where node `n` has children `2n` and `2n + 1`."""
    level_start = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = np.zeros((2 * level_start, 2), "<u4")
    nodes[level_start : level_start + len(leaves)] = np.reshape(leaves, (-1, 2))
    while level_start > 1:
        children = nodes[level_start : 2 * level_start]
        nodes[level_start // 2 : level_start] = children[::2] + children[1::2]
        level_start //= 2
    return nodes.tobytes()


class CountTrees:
    """A mutable batch of texts and their deserialized segment trees.

    An edit traverses from the root to the affected leaves and back, vectorized across all trees.
    Character sums are always up to date. Token counts of edited leaves are stale until `settle`
    receives new ones, so that edits across many texts can be encoded in one call.
    """

    def __init__(self, texts: pa.Array, trees: pa.Array) -> None:
        self.texts = texts.to_pylist()
        data, offsets = flatten_bytes(trees)
        self._sums = data.view("<i4").reshape(-1, 2).copy()
        self._chars, self._tokens = self._sums.T
        self._bases = offsets // 8
        self._first_leaves = np.diff(offsets) // 16
        self._is_stale = np.zeros(len(self._sums), bool)
        if self._chars[self._bases[:-1] + 1].tolist() != list(map(len, self.texts)):
            raise ValueError("a text was changed without its count tree")

    def edit(
        self,
        docs: np.ndarray,
        positions: np.ndarray,
        n_deleted: np.ndarray,
        inserted: list[str],
    ) -> None:
        """Replace one character range per text, clipped to its length. `docs` must be distinct."""
        lengths = self._chars[self._bases[docs] + 1]
        starts = positions.clip(0, lengths)
        ends = starts + n_deleted.clip(0, lengths - starts)
        for doc, start, end, new_text in zip(
            docs.data, starts.data, ends.data, inserted, strict=True
        ):
            self.texts[doc] = self.texts[doc][:start] + new_text + self.texts[doc][end:]

        # A leaf boundary's validity depends on one character on each side. Including the characters
        # adjacent to the edit therefore keeps both outer boundaries of the region valid.
        start_leaves = self._leaf_at(docs, np.maximum(starts - 1, 0))
        end_leaves = self._leaf_at(docs, np.maximum(np.minimum(ends, lengths - 1), 0))
        n_inserted = np.fromiter(map(len, inserted), np.int64)
        is_changed = (starts < ends) | (n_inserted > 0)
        n_leaves = (end_leaves - start_leaves + 1)[is_changed]
        leaf_docs = docs[is_changed].repeat(n_leaves)
        leaves = concat_ranges(start_leaves[is_changed], n_leaves)
        nodes = self._bases[leaf_docs] + leaves
        region_starts = lengths_to_offsets(n_leaves)[:-1]
        merged_lengths = np.zeros(len(nodes), np.int64)
        merged_lengths[region_starts] = np.add.reduceat(
            self._chars[nodes], region_starts
        )
        merged_lengths[region_starts] += (n_inserted + starts - ends)[is_changed]
        self._update(self._chars, leaf_docs, leaves, merged_lengths)
        self._is_stale[nodes] = True

    def stale_texts(self) -> tuple[np.ndarray, list[str]]:
        """Return the document index and text of each region that must be re-encoded."""
        docs, nodes = self._stale_leaves()
        tree_offsets = self._bases[docs]
        starts = np.zeros(len(docs), np.int64)
        lengths = self._chars[tree_offsets + nodes].tolist()
        while nodes.any():
            # Node 0 is unused and always zero, so it can act as the root's left sibling.
            starts += self._chars[tree_offsets + nodes - 1] * (nodes & 1)
            nodes = nodes // 2
        regions = zip(docs.data, starts.data, lengths, strict=True)
        return docs, [
            self.texts[doc][start : start + length] for doc, start, length in regions
        ]

    def settle(
        self, new_leaves: np.ndarray, offsets: np.ndarray
    ) -> tuple[list[bytes], np.ndarray]:
        """Apply new leaf counts to stale regions and return the serialized trees and token totals.

        If a region is too large for its leaf, its tree is rebuilt from the known counts.
        """
        docs, leaves = self._stale_leaves()
        self._update(
            self._tokens,
            docs,
            leaves,
            np.diff(lengths_to_offsets(new_leaves[:, 1])[offsets]),
        )
        trees = binary_array(self._sums.ravel(), 2 * self._bases).to_pylist()
        for doc in np.unique(docs[np.diff(offsets) > 3]):
            first_leaf = self._first_leaves[doc]
            leaf_groups = list(
                self._sums[self._bases[doc] + first_leaf : self._bases[doc + 1], None]
            )
            for region in range(*np.searchsorted(docs, [doc, doc + 1])):
                leaf_groups[leaves[region] - first_leaf] = new_leaves[
                    offsets[region] : offsets[region + 1]
                ]
            all_leaves = np.concatenate(leaf_groups)
            trees[doc] = build_tree(all_leaves[all_leaves[:, 0] > 0])
        return trees, self._tokens[self._bases[:-1] + 1]

    def _stale_leaves(self) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.flatnonzero(self._is_stale)
        docs = find_run_indices(nodes, self._bases)
        return docs, nodes - self._bases[docs]

    def _leaf_at(self, docs: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the leaf that contains the given character position in each text."""
        nodes = np.ones(len(docs), np.int64)
        remaining = positions.copy()
        while len(active := np.flatnonzero(nodes < self._first_leaves[docs])):
            left_chars = self._chars[self._bases[docs[active]] + 2 * nodes[active]]
            goes_right = remaining[active] >= left_chars
            remaining[active] -= left_chars * goes_right
            nodes[active] = 2 * nodes[active] + goes_right
        return nodes

    def _update(
        self, sums: np.ndarray, docs: np.ndarray, nodes: np.ndarray, values: np.ndarray
    ):
        """Set new leaf values and propagate the deltas up to the roots."""
        tree_offsets = self._bases[docs]
        deltas = (values - sums[tree_offsets + nodes]).astype(sums.dtype)
        while nodes.any():
            np.add.at(sums, tree_offsets + nodes, deltas * (nodes > 0))
            nodes = nodes // 2
