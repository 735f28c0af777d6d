"""Detect benchmark passages in documents so that a model is not evaluated on its training data.

The benchmark's word windows (n-grams) are compiled into Wu-Manber tables and broadcast, so
documents are searched without a shuffle. The table size is estimated first. If it exceeds the
broadcast limit, only the shift tables are broadcast and the buckets remain in a DataFrame (see
`window_search`). Both strategies search the documents once.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.aggregates import sum_or_zero
from flowsieve.functions.columns import unique_column_name
from flowsieve.llm.arrays import (
    list_array,
    lengths_to_offsets,
    find_run_indices,
    struct_array,
)
from flowsieve.llm.execution import make_text_udf, with_row_key, drop_rows_by_key
from flowsieve.llm.window_search import search_windows
from flowsieve.llm.words import NOT_ALPHANUMERIC, split_words
from flowsieve.llm.wu_manber import TABLE_BYTES_PER_WORD, PhraseSearch
from flowsieve.session import max_broadcast_bytes

_MATCHES_SCHEMA = (
    "struct<n_words: bigint, hit_words: array<int>, item_ids: array<string>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Search every document for passages from `benchmark`, a DataFrame of `item_id` and `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is `window` consecutive words of an item, or the entire item if it is shorter. A document word
    counts as a hit if it falls within an occurrence of any window.

    Returns one row per input row with `doc_id`, `n_words`, `n_hit`, `hit_words` (zero-based word
    positions), `item_ids` (distinct, sorted strings) and `contaminated`, which is true if there is
    at least one hit and at least `min_percent` percent of the words are hits.

    Null and empty texts in either input have no words, and long texts are not truncated. Rows with
    null or duplicate ids are evaluated independently. Items that share an id count as one, and a
    null item id becomes the empty string. Other columns are neither read nor returned, regardless
    of their names. An empty benchmark produces no hits, and empty `docs` produces no rows.
    """
    texts = docs.select("doc_id", "text")
    items = _prepare_benchmark_items(benchmark)
    if _can_broadcast(items):
        with_matches = texts.withColumn(
            "found", _broadcast_search(docs.sparkSession, items, window)
        )
    else:
        with_matches = search_windows(*with_row_key(texts), items, window)
    return with_matches.select(
        "doc_id",
        "found.n_words",
        F.size("found.hit_words").cast("bigint").alias("n_hit"),
        "found.hit_words",
        "found.item_ids",
        _is_contaminated(F.col("found"), min_percent).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, preserving all columns."""
    items = _prepare_benchmark_items(benchmark)
    if _can_broadcast(items):
        matches_col = unique_column_name("_found", docs.columns)
        with_matches = docs.withColumn(
            matches_col, _broadcast_search(docs.sparkSession, items, window)
        )
        return with_matches.filter(
            ~_is_contaminated(F.col(matches_col), min_percent)
        ).drop(matches_col)
    keyed_docs, key = with_row_key(docs)
    contaminated = search_windows(keyed_docs, key, items, window).filter(
        _is_contaminated(F.col("found"), min_percent)
    )
    return drop_rows_by_key(keyed_docs, key, contaminated.select("row"))


def _is_contaminated(matches: Column, min_percent: float) -> Column:
    n_hit = F.size(matches["hit_words"]).cast("bigint")
    return (n_hit > 0) & (100 * n_hit >= min_percent * matches["n_words"])


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    return (
        benchmark.select(item_id, F.col("text").cast("string").alias("text"))
        .dropna()
        .distinct()
    )


def _can_broadcast(items: DataFrame) -> bool:
    n_words = F.regexp_count("text", F.lit(r"[\p{Alnum}\P{ASCII}]+")).cast("bigint")
    n_bytes = TABLE_BYTES_PER_WORD * (n_words + 1) + F.octet_length(
        F.concat("text", "item_id")
    )
    return items.agg(sum_or_zero(n_bytes)).first()[0] <= max_broadcast_bytes(
        items.sparkSession
    )


def _broadcast_search(spark: SparkSession, items: DataFrame, window: int) -> Column:
    index = spark.sparkContext.broadcast(_BenchmarkIndex(items.toArrow(), window))
    search_udf = make_text_udf(
        spark, lambda texts: index.value.findings(texts), _MATCHES_SCHEMA
    )
    return search_udf(F.col("text").cast("string"))


class _BenchmarkIndex:
    """Benchmark search index with one `PhraseSearch` per window length.

    Lengths are indexed separately because a short phrase would cap the shifts of all longer ones.
    """

    def __init__(self, items: pa.Table, window: int) -> None:
        words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        self._item_ids = items["item_id"].unique().sort()
        id_indices = pc.index_in(items["item_id"], self._item_ids).to_numpy()
        self._searches = [
            PhraseSearch(words, starts, length, id_indices[text_indices])
            for length, starts, text_indices in words.windows_by_length(window)
        ]

    def findings(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, NOT_ALPHANUMERIC)
        is_hit = np.zeros(len(words), bool)
        items_by_text = [np.zeros(0, np.int32)] * len(texts)
        for search in self._searches:
            starts, phrases = search.occurrences(words)
            for offset in range(search.length):
                is_hit[starts + offset] = True
            bounds = np.searchsorted(starts, words.bounds)
            for text_idx in np.flatnonzero(np.diff(bounds)).tolist():
                matched_items = search.labels_of(
                    phrases[bounds[text_idx] : bounds[text_idx + 1]]
                )
                items_by_text[text_idx] = np.union1d(
                    items_by_text[text_idx], matched_items
                )

        hits = np.flatnonzero(is_hit)
        positions_in_text = hits - words.bounds[find_run_indices(hits, words.bounds)]
        item_ids = self._item_ids.take(np.concatenate(items_by_text))
        return struct_array(
            n_words=np.diff(words.bounds),
            hit_words=list_array(
                positions_in_text, np.searchsorted(hits, words.bounds)
            ),
            item_ids=list_array(
                item_ids, lengths_to_offsets([len(items) for items in items_by_text])
            ),
        )
