"""Grouping the spelling variants of a corpus around their more frequent forms.

Texts are read once, and only word counts are shuffled. Each word then generates its whole one-edit
neighbourhood over a reduced alphabet (see `reduced_words`). That is joined with the reduced
vocabulary, and what meets is verified on the words themselves. A Bloom filter of the vocabulary
spares the join most of the neighbours that no word has.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.arrays import binary_array, flatten_bytes, text_slices
from flowsieve.llm.execution import (
    Batches,
    skew_join_groups,
    map_batches,
    materialize,
    store_groups,
)
from flowsieve.llm.hash_filter import HashFilter, stored_keys
from flowsieve.llm.reduced_words import ReducedWords, one_edit_apart
from flowsieve.llm.words import TokenizedTexts, split_words

_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# UTF-8 encodes U+00C0 to U+00FF as this lead byte followed by one continuation byte.
_LATIN1_LEAD_BYTE = 0xC3
_TEXT_BLOCK_BYTES = 2**23
_WORD_BLOCK_BYTES = 2**17


def group_spelling_variants(
    docs: DataFrame,
    *,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
    n_symbols: int = 8,
    class_size: int = 256,
) -> DataFrame:
    """Return `word`, `form`, `root`, `n`, `n_near` and `form_n` for each word.

    Words are the `letter_runs` with at least `min_length` code points and a count `n` of at least
    `min_count`. Two words are near if they differ by exactly one code point insertion, deletion or
    substitution. A word's `form` is its most frequent near word, with ties broken by code-point
    order, and `form_n` is that word's count. Both are null unless `form_n >= min_ratio * n`.
    `root` is the end of the chain of forms, or the word itself if it has no form.

    `n_symbols` is the size of the reduced alphabet, and `class_size` is the number of words per
    join key above which the key is salted. Neither affects the result.

    Null and empty texts have no words, long texts and words are not truncated, and duplicate rows
    are each counted. Only `text` is read, so ids are ignored and other column names cannot
    collide. Empty input returns no rows.
    """
    if min_ratio <= 1 or n_symbols < 1 or class_size < 1:
        raise ValueError(
            "a form must be the more frequent word, and sizes must be positive"
        )
    word_counts = count_words(docs, min_length).filter(F.col("n") >= min_count)
    words = materialize(
        word_counts.withColumn("id", F.monotonically_increasing_id())
    ).rows
    near_pairs = (
        _find_near_words(words, n_symbols, class_size).repartition("id").distinct()
    )
    near_stats = near_pairs.groupBy("id").agg(
        F.count("*").alias("n_near"),
        F.min(F.struct(-F.col("other_n"), "other", "other_n")).alias("best"),
    )
    has_form = F.col("best.other_n") >= min_ratio * F.col("n")
    word_forms = materialize(
        words.join(near_stats.hint("merge"), "id", "left").select(
            "word",
            F.when(has_form, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, F.col("best.other_n")).alias("form_n"),
        )
    ).rows
    roots = _resolve_roots(
        word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    )
    return word_forms.join(roots.hint("merge"), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def count_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return each `word` of at least `min_length` code points with its count `n`."""
    texts = docs.select(F.col("text").cast("string"))
    partial_counts = map_batches(
        texts, partial(_count_batch_words, min_length), "word string, n bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def letter_runs(texts: pa.Array) -> TokenizedTexts:
    """Split texts into maximal runs of A-Z, a-z and U+00C0 to U+00FF, lowercasing only A-Z."""
    data, offsets = flatten_bytes(texts, ending=b" ")
    is_letter = _IS_ASCII_LETTER.take(data)
    lead_indices = np.flatnonzero(data == _LATIN1_LEAD_BYTE)
    lead_indices = lead_indices[data[lead_indices + 1] & 0xC0 == 0x80]
    is_letter[lead_indices] = is_letter[lead_indices + 1] = True
    return split_words(binary_array(data * is_letter, offsets), b"\0 ")


def _find_near_words(words: DataFrame, n_symbols: int, class_size: int) -> DataFrame:
    """Return `id`, `other` and `other_n` for words one edit apart. A pair may appear twice."""
    spark = words.sparkSession
    index = materialize(
        map_batches(
            words,
            partial(_emit_index_entries, n_symbols),
            "key bigint, other_id bigint, other string, other_n bigint",
        )
    )
    bloom_filter = HashFilter.sized_for(spark, index.n_rows)
    bloom_filter = bloom_filter.with_keys(index.rows.select("key"), stored_keys)
    emit_keys = partial(
        _emit_neighbour_keys, n_symbols, spark.sparkContext.broadcast(bloom_filter)
    )
    neighbours = map_batches(words, emit_keys, "id bigint, key bigint")
    candidates = _salted_join(neighbours, index.rows, class_size).filter(
        "id != other_id"
    )
    pairs = candidates.join(words.hint("merge"), "id").select(
        "id", "word", "other", "other_n"
    )
    return map_batches(
        pairs, _verify_candidates, "id bigint, other string, other_n bigint"
    )


def _salted_join(neighbours: DataFrame, index: DataFrame, class_size: int) -> DataFrame:
    """Join on `key`, salting skewed keys in `index` and replicating `neighbours` for each salt."""
    key_counts = index.groupBy("key").agg(F.count("*").alias("size"))
    skewed_keys = store_groups(key_counts.filter(F.col("size") > class_size))
    if not skewed_keys.n_rows:
        return neighbours.join(index.hint("merge"), "key")
    n_salts = F.coalesce(F.ceil(F.col("size") / class_size), F.lit(1))
    salted = skew_join_groups(index, skewed_keys, ["key"], "left")
    salted = salted.withColumn("part", F.pmod(F.xxhash64("other_id"), n_salts)).drop(
        "size"
    )
    probes = skew_join_groups(
        materialize(neighbours).rows, skewed_keys, ["key"], "left"
    )
    probes = probes.withColumn(
        "part", F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).drop("size")
    return probes.join(salted.hint("merge"), ["key", "part"])


def _resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each word's `root` by pointer jumping, doubling the distance on every pass.

    Counts grow geometrically along a chain, so its length is logarithmic and a few passes suffice.
    """
    while True:
        root_counts = pointers.groupBy("root").agg(F.count("*").alias("size"))
        next_hops = store_groups(
            root_counts.join(pointers.toDF("root", "next").hint("merge"), "root")
        )
        if not next_hops.n_rows:
            return pointers
        joined = skew_join_groups(pointers, next_hops, ["root"], "left")
        pointers = materialize(
            joined.selectExpr("word", "coalesce(next, root) AS root")
        ).rows
        next_hops.release()


def _count_batch_words(min_length: int, batches: Batches) -> Iterator[dict]:
    for (texts,) in (batch.columns for batch in batches):
        for row_slice in text_slices(texts, _TEXT_BLOCK_BYTES):
            spellings, counts = (
                letter_runs(texts[row_slice]).spellings().value_counts().flatten()
            )
            words = pc.utf8_rtrim(spellings.cast(pa.string()), " ")
            meets_min_length = pc.greater_equal(pc.utf8_length(words), min_length)
            yield {
                "word": words.filter(meets_min_length),
                "n": counts.filter(meets_min_length),
            }


def _emit_index_entries(n_symbols: int, batches: Batches) -> Iterator[dict]:
    for block in _iter_blocks(batches):
        word_indices, keys = ReducedWords(block["word"], n_symbols).keys()
        entries = block.take(word_indices)
        yield {
            "key": keys.view(np.int64),
            "other_id": entries["id"],
            "other": entries["word"],
            "other_n": entries["n"],
        }


def _emit_neighbour_keys(
    n_symbols: int, known: Broadcast, batches: Batches
) -> Iterator[dict]:
    for block in _iter_blocks(batches):
        candidates = []
        for word_indices, keys in ReducedWords(
            block["word"], n_symbols
        ).neighbourhood():
            hits = np.flatnonzero(known.value.holds(keys))
            candidates.append(np.stack([keys[hits].view(np.int64), word_indices[hits]]))
        entries = np.hstack(candidates)
        entries = entries[:, np.lexsort(entries)]
        keys, word_indices = entries[:, np.diff(entries, prepend=-1).any(axis=0)]
        yield {"id": block["id"].take(word_indices), "key": keys}


def _verify_candidates(batches: Batches) -> Iterator[dict]:
    for block in _iter_blocks(batches):
        verified = block.filter(one_edit_apart(block["word"], block["other"]))
        yield {name: verified[name] for name in ("id", "other", "other_n")}


def _iter_blocks(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in text_slices(batch["word"], _WORD_BLOCK_BYTES, overhead=1):
            yield batch[row_slice]
