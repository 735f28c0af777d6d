"""Naive reference implementations of the corpus operators, written directly from their definitions."""

import os
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations, pairwise, product

import numpy as np
import xxhash

from tests.llm.corpora import Doc


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def contamination(
    docs: Sequence[Doc], benchmark_items: Sequence[Doc], ngram_size: int = 13
) -> list[tuple]:
    """Return (id, n_words, n_hit, hit_words, item_ids, contaminated) for each document."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        item_words = tokenize(text)
        for start in range(
            max(len(item_words) - ngram_size + 1, 1) if item_words else 0
        ):
            ngram_index[item_words[start : start + ngram_size]].add(
                "" if item_id is None else str(item_id)
            )
    rows, lengths = [], set(map(len, ngram_index))
    for doc_id, text in docs:
        words = tokenize(text)
        hits = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids
        is_contaminated = bool(hits) and 20 * len(hits) >= len(words)
        rows.append(
            (
                doc_id,
                len(words),
                len(hits),
                sorted(hits),
                sorted(matched_ids),
                is_contaminated,
            )
        )
    return rows


def repeated_spans(docs: Sequence[Doc], length: int = 200) -> list[tuple]:
    """Return (id, n_bytes, n_removed, spans, remaining bytes) for each document."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    rows = []
    for (doc_id, _), text in zip(docs, texts, strict=True):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        remaining = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        rows.append((doc_id, len(text), len(text) - len(remaining), spans, remaining))
    return rows


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Compute the unsigned 64-bit SimHash fingerprint."""
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    shingles = (
        " ".join(words[start : start + shingle_words]).encode() for start in starts
    )
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], "u8"
    )
    bit_counts = (np.count_nonzero(hashes & np.uint64(2**bit)) for bit in range(64))
    return sum(
        2**bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def connected_components(
    fingerprints: Sequence[int], max_distance: int
) -> list[set[int]]:
    """Group fingerprints into connected components by brute-force pairwise Hamming distance."""
    unvisited, components = set(fingerprints), []
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component.extend(neighbors)
        components.append(set(component))
    return components


def near_duplicates(
    docs: Sequence[Doc], shingle_words: int = 3, max_distance: int = 3
) -> list[tuple]:
    """Return (id, unsigned fingerprint, component_id, kept) for each document."""
    fingerprints = [simhash(text, shingle_words) for _, text in docs]
    component_ids = {
        fp: min(group)
        for group in connected_components(fingerprints, max_distance)
        for fp in group
    }
    canonical_by_component = {}
    for index in sorted(
        range(len(docs)), key=lambda index: _nulls_last_key(docs[index][0])
    ):
        canonical_by_component.setdefault(component_ids[fingerprints[index]], index)
    canonical_indices = [
        canonical_by_component[component_ids[fp]] for fp in fingerprints
    ]
    return [
        (docs[i][0], fingerprints[i], docs[j][0], i == j)
        for i, j in enumerate(canonical_indices)
    ]


def exact_duplicates(docs: Sequence[Doc]) -> list[tuple]:
    """Return (id, keep_id, group_size, kept) for each document, in input order."""
    keys = [re.sub(r"[\x20\x09-\x0D]", "", text or "") for _, text in docs]
    sizes, canonical = Counter(keys), {}
    sort_keys = [(-len(text or ""), _nulls_last_key(doc_id)) for doc_id, text in docs]
    for index in sorted(range(len(docs)), key=sort_keys.__getitem__):
        canonical.setdefault(keys[index], index)
    return [
        (docs[i][0], docs[canonical[k]][0], sizes[k], i == canonical[k])
        for i, k in enumerate(keys)
    ]


def similar_embeddings(rows: Sequence[tuple], min_cosine: float = 0.98) -> list[tuple]:
    """Return (id, n_links, component_id, kept) for each (id, vector, label) row."""
    blocks = defaultdict(list)
    neighbors = defaultdict(set)
    for index, (_, vector, label) in enumerate(rows):
        if label is not None and vector and None not in vector:
            if np.isfinite(vector).all() and any(vector):
                blocks[label, len(vector)].append(index)
    for indices in blocks.values():
        vectors = np.array([rows[index][1] for index in indices], np.float64)
        norms = np.linalg.norm(vectors, axis=1)
        for a, b in np.argwhere(
            vectors @ vectors.T / np.outer(norms, norms) >= min_cosine
        ):
            if a != b:
                neighbors[indices[a]].add(indices[b])
    roots = {}
    for start in sorted(range(len(rows)), key=lambda i: _nulls_last_key(rows[i][0])):
        frontier = {start} - roots.keys()
        while frontier:
            roots.update(dict.fromkeys(frontier, start))
            frontier = set().union(*(neighbors[i] for i in frontier)) - roots.keys()
    return [
        (rows[i][0], len(neighbors[i]), rows[root][0], i == root)
        for i, root in roots.items()
    ]


def extract_words(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", lower_ascii(text))


def one_edit_apart(a: str, b: str) -> bool:
    prefix_length = len(os.path.commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def find_spelling_variants(words: Iterable[str]) -> list[tuple]:
    """Return (word, form, root, n, n_near, form_n) for each sufficiently long and frequent word."""
    counts = {
        word: n for word, n in Counter(words).items() if len(word) >= 5 and n >= 3
    }
    by_prefix = defaultdict(set)
    by_suffix = defaultdict(set)
    neighbors = {}
    for word, k in product(counts, (2, 3, 4)):
        by_prefix[word[:k]].add(word)
        by_suffix[word[-k:]].add(word)
    for word in counts:
        # A single edit cannot change both the prefix and the suffix.
        k = min(len(word) // 2, 4)
        neighbors[word] = [
            w
            for w in by_prefix[word[:k]] | by_suffix[word[-k:]]
            if one_edit_apart(word, w)
        ]
    best = {
        word: min(variants, key=lambda w: (-counts[w], w))
        for word, variants in neighbors.items()
        if variants
    }
    forms = {
        word: form for word, form in best.items() if counts[form] >= 2 * counts[word]
    }
    rows = []
    for word, n in counts.items():
        root, form = word, forms.get(word)
        while root in forms:
            root = forms[root]
        rows.append((word, form, root, n, len(neighbors[word]), counts.get(form)))
    return rows


def count_phrases(rows: Iterable[tuple], max_words: int = 5) -> dict[str, Counter]:
    """Count word n-grams per language from (language, text) rows."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            counts["und" if lang is None else lang].update(
                words[start : start + length]
                for start in range(len(words))
                for length in range(min(max_words, len(words) - start) + 1)
            )
    return counts


def collocations(
    rows: Iterable[tuple], min_count: int = 100, percent: int = 100, top: int = 2000
) -> list[tuple]:
    """Return (lang, rank, phrase, a, l, r, n, score) for the top collocations per language."""
    result = []
    for lang, counts in count_phrases(rows).items():
        candidates = [
            words
            for words, count in counts.items()
            if len(words) > 1 and count >= min_count
        ]
        subsumed = {
            longer[start:end]
            for longer in candidates
            for start, end in combinations(range(len(longer) + 1), 2)
            if end - start < len(longer)
            and 100 * counts[longer] >= percent * counts[longer[start:end]]
        }
        scored = []
        for words in set(candidates) - subsumed:
            splits = [
                (k, counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            count, total = counts[words], counts[()]
            score, _, *split_counts = min(
                (1000 * count * total // (x * y), k, x, y) for k, x, y in splits
            )
            scored.append((" ".join(words), count, *split_counts, total, score))
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return result


def patience_align(text: list[tuple], template: list[tuple]) -> list[tuple]:
    """Align two (position, word) lists with patience diff and return the matched position pairs."""
    for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
        if text and template and text[end][1] == template[end][1]:
            return sorted(
                [
                    (text[end][0], template[end][0]),
                    *patience_align(text[rest], template[rest]),
                ]
            )
    text_words, template_words = (
        [word for _, word in side] for side in (text, template)
    )
    unique_words = {
        word
        for word in template_words
        if text_words.count(word) == template_words.count(word) == 1
    }
    chains = [[]]
    for a, b in sorted(
        (text_words.index(word), template_words.index(word)) for word in unique_words
    ):
        predecessors = (
            chain for chain in chains[::-1] if not chain or chain[-1][1] < b
        )
        chains.append([*max(predecessors, key=len), (a, b)])
    anchors = max(chains[::-1], key=len)
    matches = [(text[a][0], template[b][0]) for a, b in anchors]
    for (a, b), (c, d) in pairwise(
        [(-1, -1), *anchors, (None, None)] if anchors else []
    ):
        matches += patience_align(text[a + 1 : c], template[b + 1 : d])
    return sorted(matches)


def plain_words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_license_notices(text: str, templates: Iterable[tuple]) -> list[tuple]:
    """Return (license, coverage, start, end) per notice, matching every template against the full text."""
    candidates = []
    matched_positions = set()
    notices = []
    for name, _, keywords, template_text, _ in templates:
        template = plain_words(template_text)
        key_phrases = map(plain_words, keywords.split(";"))
        for positions in _candidate_alignments(
            text, template, list(filter(None, key_phrases))
        ):
            cost = (
                2 * len(template)
                - 4 * len(positions)
                + sum(b > a + 1 for a, b in pairwise(positions))
            )
            candidates.append(
                ((cost, positions[-1] - positions[0]), len(template), positions, name)
            )
    for _, length, positions, name in sorted(
        candidates, key=lambda candidate: candidate[0]
    ):
        if not matched_positions & set(positions):
            matched_positions |= set(positions)
            notices.append(
                (name, len(positions) / length, positions[0], positions[-1] + 1)
            )
    return sorted(notices, key=lambda notice: notice[2])


def _candidate_alignments(
    text: str, template: list[str], key_phrases: list[list[str]]
) -> Iterable[list[int]]:
    words = plain_words(text)
    marked_words = plain_words(re.sub(r"(?<=\d)\.(?=[1-9])", "… ", text))
    shared_words = [item for item in enumerate(words) if item[1] in template]
    bigrams = [*pairwise(template)]
    text_bigrams = enumerate(pairwise(word for _, word in shared_words))
    seeds = [
        (index, bigrams.index(bigram))
        for index, bigram in text_bigrams
        if bigrams.count(bigram) == 1
    ]
    min_seeds = sum(bigrams.count(bigram) == 1 for bigram in bigrams) // 2 + 1

    def find_chains(low: int, high: int) -> list[tuple]:
        """Return (length, latest start, seed) for the longest chain ending at each seed in the range."""
        chains = []
        for seed in (seed for seed in seeds if low <= seed[0] < high - 1):
            extensions = (
                (n + 1, first) for n, first, last in chains if last[1] < seed[1]
            )
            chains.append((*max(extensions, default=(1, seed)), seed))
        return chains

    def align_range(low: int, high: int) -> list[int]:
        text_positions = {
            b: a
            for a, b in patience_align(shared_words[low:high], [*enumerate(template)])
        }
        for phrase in key_phrases:
            start = next(
                n for n in range(len(template)) if template[n:][: len(phrase)] == phrase
            )
            span = slice(
                first := text_positions.get(start, len(words)), first + len(phrase)
            )
            if words[span] != phrase or marked_words[span][-1] != phrase[-1]:
                return []
        return (
            [*text_positions.values()]
            if 5 * len(text_positions) >= 4 * len(template)
            else []
        )

    boundaries, low = [], 0
    while occurrence := next(
        (
            chain
            for chain in find_chains(low, len(shared_words))
            if chain[0] == min_seeds
        ),
        None,
    ):
        boundaries.append(occurrence[1][0])
        low = occurrence[2][0] + 1
    low = 0
    for high in [*boundaries[1:], len(shared_words)]:
        alignments = [align_range(low, high)]
        next_low = low
        if chains := find_chains(low, high):
            _, (first, first_offset), (last, last_offset) = max(
                chains, key=lambda chain: chain[0]
            )
            end = last + len(template) - last_offset
            next_low = last + 2
            alignments.insert(
                0, align_range(max(first - first_offset, low), min(end, high))
            )
        if any(alignments):
            best = max(
                filter(None, alignments),
                key=lambda positions: (len(positions), positions[0] - positions[-1]),
            )
            next_low = sum(position <= best[-1] for position, _ in shared_words)
            yield best
        low = next_low


def quality_term_weights(text: str) -> dict[tuple, float]:
    """Return the square root of each term's relative frequency within its feature group."""
    char_classes = [
        ".,",
        "!?",
        string.punctuation,
        string.ascii_uppercase,
        string.digits,
        " \t",
        "\r\n",
    ]
    shape = [
        next((chars for chars in char_classes if chr(byte) in chars), "")
        for byte in f"{text}\n\n".encode()
    ]
    words = [word.encode() + b" " for word in plain_words(text)]
    bigram_counts = Counter(pairwise([*words, None]))

    def hash_to_bucket(word: bytes, multiplier: int = 0x9E3779B97F4A7C15) -> int:
        prefix_hash = int.from_bytes(word[:8], "little") * multiplier % 2**64
        return (
            (prefix_hash ^ prefix_hash >> 29) + int.from_bytes(word[-8:], "little")
        ) * multiplier % 2**64 >> 56

    feature_groups = [
        Counter(zip(shape, shape[1:], shape[2:], strict=False)),
        Counter(map(hash_to_bucket, words)),
        Counter(min(len(word), 25) for word in words),
        Counter(
            min(bigram_counts[bigram].bit_length(), 8)
            for bigram in bigram_counts.elements()
        ),
    ]
    return {
        (group, term): (count / counts.total()) ** 0.5
        for group, counts in enumerate(feature_groups)
        for term, count in counts.items()
    }


def quality_scores(
    examples: Sequence[tuple[str, int]], texts: Sequence[str]
) -> list[float]:
    """Score each text by the weighted mean label of its 15 nearest examples in 48-dimensional LSA space."""
    bags = [
        quality_term_weights(text) for text in [*(text for text, _ in examples), *texts]
    ]
    n = len(examples)
    doc_freq = Counter(term for bag in bags[: len(examples)] for term in bag)
    idf = 1 + np.log((1 + n) / (1 + np.array([*doc_freq.values()])))

    def normalize(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    tfidf = np.array([[bag.get(term, 0) for term in doc_freq] for bag in bags]) * idf
    latent = normalize(tfidf @ np.linalg.svd(normalize(tfidf[:n])).Vh[:48].T)
    scores = []
    for cosines in latent[n:] @ latent[:n].T:
        nearest = np.argsort(-cosines)[:15]
        labels = [examples[index][1] for index in nearest]
        scores.append(np.average(labels, weights=2 ** (cosines[nearest] / 0.05)))
    return scores


def _nulls_last_key(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
