"""Search a document for all license notices that match one template.

Only words that appear in the template can align, so all other words are skipped, with no limit on
the gap size. Patience alignment anchors on unique words, and a second copy of a notice would leave
no anchors. The text is therefore first split into one segment per copy using *seeds*: word bigrams
that occur exactly once in the template. Each minimal span that contains more than half of the seeds
in order marks one copy. A text with at most one such span is aligned as a whole.

Surrounding prose can also repeat anchor words, so the span of each segment's longest seed chain is
aligned separately as well, and the higher-scoring alignment is used.
"""

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise

from flowsieve.llm.license_templates import LicenseTemplate
from flowsieve.llm.patience import align, lcs_length

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_WORD_AND_POINT = re.compile(rb"(%s)(\.(?=[1-9]))?" % _WORD.pattern)


class TokenizedText:
    """A text split into lowercase words. The text must contain at least one word."""

    def __init__(self, content: bytes) -> None:
        self.words, self._points = zip(
            *_WORD_AND_POINT.findall(content.lower()), strict=True
        )
        self._joined = b" ".join(self.words)

    def may_name(self, name: list[bytes]) -> bool:
        """Check whether the text may contain `name`. False positives are possible."""
        return b" ".join(name) in self._joined

    def names(self, start: int, name: list[bytes]) -> bool:
        """Check for an exact match of `name` at `start`. A final `version 2` won't match `2.1`."""
        end = start + len(name)
        if list(self.words[start:end]) != name:
            return False
        return not (name[-1][-1:].isdigit() and self._points[end - 1])


class CompiledTemplate:
    """A license template, tokenized and indexed for searching."""

    def __init__(self, template: LicenseTemplate, min_coverage: float) -> None:
        self.template = template
        self.words = _WORD.findall(template.text.encode().lower())
        self.n_needed = max(math.ceil(min_coverage * len(self.words) - 1e-9), 1)
        names = (
            _WORD.findall(name.encode().lower())
            for name in template.key_words.split(";")
        )
        self.names = [name for name in names if name]
        self._name_starts = [_find_phrase(name, self.words) for name in self.names]
        if not self.words or -1 in self._name_starts:
            raise ValueError(
                "a template needs words, and its key words must be among them"
            )
        counts = Counter(pairwise(self.words))
        self._seeds = {
            pair: i for i, pair in enumerate(pairwise(self.words)) if counts[pair] == 1
        }

    def notices(self, text: TokenizedText) -> Iterator[list[int]]:
        """Yield the aligned word positions of each notice in the text."""
        if not all(map(text.may_name, self.names)):
            return
        vocabulary = set(self.words)
        positions = [pos for pos, word in enumerate(text.words) if word in vocabulary]
        bigrams = enumerate(pairwise(text.words[pos] for pos in positions))
        seeds = [
            (offset, self._seeds[pair])
            for offset, pair in bigrams
            if pair in self._seeds
        ]
        offsets = [offset for offset, _ in seeds]
        targets = [target for _, target in seeds]
        bounds = [
            offsets[seed]
            for seed in _candidate_starts(targets, len(self._seeds) // 2 + 1)
        ]

        low = 0
        for high in [*bounds[1:], len(positions)]:
            spans = [(low, high)]
            if segment_seeds := range(
                bisect_left(offsets, low), bisect_left(offsets, high - 1)
            ):
                first, last = _longest_chain(targets, segment_seeds)
                start = offsets[first] - targets[first]
                end = offsets[last] - targets[last]
                spans.insert(0, (max(start, low), min(end + len(self.words), high)))
            alignments = (
                self._aligned(text, positions[a:b]) for a, b in dict.fromkeys(spans)
            )
            if best_match := max(
                filter(None, alignments), key=_match_score, default=None
            ):
                yield best_match
                low = bisect_left(positions, best_match[-1]) + 1
            elif segment_seeds:
                low = offsets[last] + 2

    def _aligned(self, text: TokenizedText, places: list[int]) -> list[int] | None:
        """Return aligned positions, or None if coverage is too low or a key phrase is missing."""
        words = [text.words[pos] for pos in places]
        if lcs_length(words, self.words) < self.n_needed:
            return None
        template_to_text = {j: places[i] for i, j in align(words, self.words)}
        for name, start in zip(self.names, self._name_starts, strict=True):
            if start not in template_to_text or not text.names(
                template_to_text[start], name
            ):
                return None
        return (
            list(template_to_text.values())
            if len(template_to_text) >= self.n_needed
            else None
        )


def _match_score(places: list[int]) -> tuple[int, int]:
    return len(places), places[0] - places[-1]


def _candidate_starts(targets: list[int], min_seeds: int) -> Iterator[int]:
    """Yield, left to right, the first seed of each minimal span with `min_seeds` seeds in order."""
    start = 0
    while (
        last := _find_chain_end(targets, range(start, len(targets)), min_seeds)
    ) is not None:
        yield _find_chain_end(targets, range(last, start - 1, -1), min_seeds)
        start = last + 1


def _longest_chain(targets: list[int], seeds: range) -> tuple[int, int]:
    """Return the longest chain's endpoints, breaking ties by earliest end, then latest start."""
    length = max(_chain_lengths(targets[seed] for seed in seeds))
    last = _find_chain_end(targets, seeds, length)
    return _find_chain_end(targets, range(last, seeds.start - 1, -1), length), last


def _find_chain_end(targets: list[int], seeds: range, length: int) -> int | None:
    """Return the first seed at which a forward or backward scan completes a chain of `length`."""
    lengths = _chain_lengths(seeds.step * targets[seed] for seed in seeds)
    return next(
        (seed for seed, n in zip(seeds, lengths, strict=True) if n >= length), None
    )


def _chain_lengths(values: Iterable[int]) -> Iterator[int]:
    """Yield the length of the longest increasing subsequence of each prefix of `values`."""
    piles: list[int] = []
    for value in values:
        pile = bisect_left(piles, value)
        piles[pile : pile + 1] = [value]
        yield len(piles)


def _find_phrase(phrase: list[bytes], words: list[bytes]) -> int:
    return next(
        (i for i in range(len(words)) if words[i : i + len(phrase)] == phrase), -1
    )
