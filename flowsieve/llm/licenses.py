"""Detect license texts and notices in documents using patience alignment against templates.

Documents are scanned within their partitions, without a shuffle. A notice may be reworded,
rewrapped or interrupted by any amount of other text (see `license_search`). Alignment is skipped
only if a text is missing one of the template's key phrases or too many of its words.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from flowsieve.llm.arrays import as_bytes, find_run_indices
from flowsieve.llm.execution import make_text_udf
from flowsieve.llm.license_search import TokenizedText, CompiledTemplate
from flowsieve.llm.license_templates import TEMPLATES, TERMS, LicenseTemplate
from flowsieve.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words

# Maximum number of words between a grant and its continuation, as in "GPL-2.0-or-later OR MIT".
_SUFFIX_WORDS = 2
_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "terms": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_coverage: float = 0.8,
    heading_words: int = 40,
) -> DataFrame:
    """Return `doc_id`, `notices`, distinct `licenses` and `strictest_terms` for each document.

    Each notice has a `license`, `terms`, `coverage` (the fraction of template words that align, at
    least `min_coverage`) and a word range from `start` to `end` (exclusive). Case and punctuation
    are ignored, and a license's name and version must match without gaps. Templates that match the
    same words are scored +2 per aligned word, -2 per missing word and -1 per gap. Ties are broken
    by shortest span, then by template order. A rights-reserved notice at most `heading_words` words
    before a grant is treated as part of its copyright header and is not reported. If a document
    offers a choice of licenses, all are reported.

    Null and empty texts produce no notices and a null `strictest_terms`. Long texts are not
    truncated. Rows with null or duplicate ids are scanned independently. Other columns are neither
    read nor returned, regardless of name. An empty input produces no rows.
    """
    scanner = _Scanner(templates, min_coverage, heading_words)
    ddl = from_arrow_type(pa.list_(_NOTICE_TYPE)).simpleString()
    notices_udf = make_text_udf(docs.sparkSession, scanner.notices, ddl)
    notices_df = docs.select(
        "doc_id", notices_udf(F.col("text").cast("string")).alias("notices")
    )
    terms_by_strictness = F.array_intersect(F.lit(list(TERMS)), "notices.terms")
    return notices_df.select(
        "doc_id",
        "notices",
        F.sort_array(F.array_distinct("notices.license")).alias("licenses"),
        F.try_element_at(terms_by_strictness, F.lit(-1)).alias("strictest_terms"),
    )


class _Notice(NamedTuple):
    license: str
    terms: str
    coverage: float
    start: int
    end: int


class _Scanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_coverage: float,
        heading_words: int,
    ) -> None:
        if not 0 < min_coverage <= 1:
            raise ValueError("a coverage is above 0 and at most 1")
        if unknown := {template.terms for template in templates} - set(TERMS):
            raise ValueError(f"unknown terms: {sorted(unknown)}")
        self._heading_words = heading_words
        self._wordings = [
            CompiledTemplate(template, min_coverage) for template in templates
        ]
        vocabulary = sorted(
            {word for compiled in self._wordings for word in compiled.words}
        )
        self._codes = {word: code for code, word in enumerate(vocabulary)}
        self._spellings = pa.array(
            [word + b" " for word in vocabulary], pa.large_binary()
        )

    def notices(self, texts: pa.Array) -> pa.Array:
        notices = [[]] * len(texts)
        contents = as_bytes(texts)
        is_candidate = self._possible(split_words(texts, NOT_ALPHANUMERIC))
        for text_idx in np.flatnonzero(is_candidate.any(axis=0)):
            text = TokenizedText(contents[text_idx].as_py())
            candidates = (
                self._wordings[i] for i in np.flatnonzero(is_candidate[:, text_idx])
            )
            matches = [
                (compiled, positions)
                for compiled in candidates
                for positions in compiled.notices(text)
            ]
            notices[text_idx] = self._without_headings(_select_best_matches(matches))
        return pa.array(notices, pa.list_(_NOTICE_TYPE))

    def _possible(self, words: TokenizedTexts) -> np.ndarray:
        """Flag (template, text) pairs where the text has all key words and enough words overall."""
        codes = pc.index_in(words.spellings(), self._spellings).fill_null(-1).to_numpy()
        known_indices = np.flatnonzero(codes >= 0)
        has_word = np.zeros((len(self._codes), len(words.bounds) - 1), bool)
        has_word[
            codes[known_indices], find_run_indices(known_indices, words.bounds)
        ] = True
        batch_words = {
            word for word, found in zip(self._codes, has_word.any(axis=1)) if found
        }

        is_candidate = np.zeros((len(self._wordings), has_word.shape[1]), bool)
        for row, compiled in zip(is_candidate, self._wordings, strict=True):
            if all(map(batch_words.issuperset, compiled.names)):
                template_codes = [self._codes[word] for word in compiled.words]
                keyword_codes = [
                    self._codes[word] for name in compiled.names for word in name
                ]
                row[:] = has_word[template_codes].sum(axis=0) >= compiled.n_needed
                row &= has_word[keyword_codes].all(axis=0)
        return is_candidate

    def _without_headings(self, notices: Iterator[_Notice]) -> list[_Notice]:
        filtered_notices, grant_start = [], np.inf
        for notice in sorted(notices, key=lambda notice: -notice.start):
            is_grant = notice.terms != "reserved"
            is_header = not is_grant and grant_start - notice.end <= self._heading_words
            if is_grant or is_header:
                grant_start = notice.start
            if not is_header:
                filtered_notices.append(notice)
        return filtered_notices[::-1]


def _select_best_matches(
    matches: list[tuple[CompiledTemplate, list[int]]],
) -> Iterator[_Notice]:
    def sort_key(match: tuple[CompiledTemplate, list[int]]) -> tuple[int, int]:
        compiled, positions = match
        n_missing = len(compiled.words) - len(positions)
        n_gaps = np.count_nonzero(np.diff(positions) > 1)
        return 2 * (n_missing - len(positions)) + n_gaps, positions[-1] - positions[0]

    used_positions, selected = set(), {}
    for compiled, positions in sorted(matches, key=sort_key):
        if used_positions.isdisjoint(positions):
            used_positions.update(positions)
            selected[positions[0]] = (
                compiled.template,
                len(positions) / len(compiled.words),
                positions[-1] + 1,
            )
    grant_end = -np.inf
    for start, (template, coverage, end) in sorted(selected.items()):
        if not template.is_sequel or 0 <= start - grant_end <= _SUFFIX_WORDS:
            yield _Notice(template.license, template.terms, coverage, start, end)
            grant_end = grant_end if template.terms == "reserved" else end
