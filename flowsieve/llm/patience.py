"""Patience alignment of two word sequences, based on Bram Cohen's patience diff algorithm."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

Match = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Match]:
    """Return index pairs of matching words in `text` and `template`, increasing in both indices.

    The common prefix and suffix are matched first. Remaining words that occur exactly once on each
    side are candidates, and their longest common subsequence provides the anchors. Each gap between
    anchors is aligned the same way, since a repeated word may be unique within that gap.
    """
    matches: list[Match] = []
    gaps = [(0, 0, len(text), len(template))]
    while gaps:
        a, b, a_end, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        a_unique, b_unique = _unique_word_positions(
            text, a, a_end
        ), _unique_word_positions(template, b, b_end)
        candidates = [
            (pos, b_unique[word]) for word, pos in a_unique.items() if word in b_unique
        ]
        anchors = longest_increasing_subsequence(candidates)
        matches += anchors
        for anchor in [*anchors, (a_end, b_end)] if anchors else []:
            gaps.append((a, b, *anchor))
            a, b = anchor[0] + 1, anchor[1] + 1
    return sorted(matches)


def lcs_length(text: Sequence[Hashable], template: Sequence[Hashable]) -> int:
    """Return the longest common subsequence length, an upper bound on any alignment's length.

    Bit-parallel: one integer stores a DP row, one bit per template word (Crochemore et al., 2001).
    """
    word_masks: dict[Hashable, int] = defaultdict(int)
    for pos, word in enumerate(template):
        word_masks[word] |= 1 << pos
    row = full_mask = (1 << len(template)) - 1
    for word in text:
        matched = row & word_masks[word]
        row = (row + matched | row - matched) & full_mask
    return len(template) - row.bit_count()


def longest_increasing_subsequence(pairs: Sequence[Match]) -> list[Match]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    top_values: list[int] = []
    top_indices: list[int] = []
    predecessors: list[int] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(top_values, value)
        predecessors.append(top_indices[pile - 1] if pile else -1)
        top_values[pile : pile + 1], top_indices[pile : pile + 1] = [value], [index]
    subsequence = []
    index = top_indices[-1] if top_indices else -1
    while index >= 0:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    """Map each word that occurs exactly once in the range to its position, in position order."""
    positions: dict[Hashable, int] = {}
    for pos in range(start, end):
        positions[words[pos]] = -1 if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos >= 0}
