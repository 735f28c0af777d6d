"""Distributed Wu-Manber search for benchmarks whose tables are too large to broadcast.

The hash buckets stay in a DataFrame of windows. They share one shift table per window length,
which Spark builds in segments and which is capped to fit the broadcast limit. A single scan of the
documents emits the candidate windows, using a Bloom filter to drop those whose bucket is empty.
Only the remaining candidates are joined with the buckets and compared.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.arrays import (
    binary_array,
    flatten_bytes,
    find_run_indices,
    text_slices,
)
from flowsieve.llm.execution import (
    Batches,
    map_batches,
    map_groups,
    materialize,
    column_type_ddl,
)
from flowsieve.llm.hash_filter import HashFilter, stored_keys
from flowsieve.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words
from flowsieve.llm.wu_manber import Layout
from flowsieve.operators.joins import lookup_join
from flowsieve.session import max_broadcast_bytes

_WINDOW_SCHEMA = "length int, key bigint, phrase binary"
_BLOCK_BYTES = 2**21
_BLOCK_WINDOWS = 2**16
_SEGMENT_SLOTS = 2**16


def search_windows(
    df: DataFrame, key_col: str, items: DataFrame, window: int
) -> DataFrame:
    """Search for benchmark windows in documents keyed by `with_row_key`.

    Returns `row`, `doc_id` and a `found` struct (`n_words`, `hit_words`, `item_ids`) per document.
    """
    spark = df.sparkSession
    buckets = materialize(
        map_batches(
            items, partial(_item_windows, window), f"item_id string, {_WINDOW_SCHEMA}"
        )
        .groupBy("length", "key", "phrase")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    shifts = _build_shift_tables(items, window, _layouts_by_length(buckets.rows))
    occupied = HashFilter.sized_for(spark, buckets.n_rows)
    occupied = occupied.with_keys(buckets.rows.select("key"), stored_keys)

    broadcasts = [spark.sparkContext.broadcast(table) for table in (shifts, occupied)]
    scan_df = materialize(
        map_batches(
            df.select(
                F.col(key_col).alias("row"), "doc_id", F.col("text").cast("string")
            ),
            partial(_scan_candidate_windows, *broadcasts),
            f"row bigint, doc_id {column_type_ddl(df, 'doc_id')}, n_words bigint, first int, {_WINDOW_SCHEMA}",
        )
    ).rows
    for broadcast in broadcasts:
        broadcast.destroy()

    candidates = scan_df.filter("first IS NOT NULL").select(
        "row", "first", "length", "key", "phrase"
    )
    hits = materialize(
        lookup_join(candidates, buckets, ["length", "key", "phrase"]).drop(
            "key", "phrase"
        )
    )
    hit_exprs = {
        "hit_words": F.expr("sequence(first, first + length - 1)"),
        "item_ids": "item_ids",
    }
    docs = scan_df.filter("first IS NULL").select("row", "doc_id", "n_words")
    for name, array_col in hit_exprs.items():
        docs = docs.join(
            _union_per_row(hits.rows, array_col).toDF("row", name), "row", "left"
        )
    hit_cols = (F.coalesce(name, F.array()).alias(name) for name in hit_exprs)
    return docs.select("row", "doc_id", F.struct("n_words", *hit_cols).alias("found"))


def _union_per_row(hits: DataFrame, array_col: Column | str) -> DataFrame:
    exploded = hits.select("row", F.explode(array_col).alias("value"))
    return (
        exploded.groupBy("row").agg(F.sort_array(F.collect_set("value"))).hint("merge")
    )


def _layouts_by_length(buckets: DataFrame) -> dict[int, Layout]:
    """Return a layout per window length, dividing the broadcast limit pro rata by window count."""
    counts = dict(buckets.groupBy("length").count().collect())
    layouts = {}
    for length, count in counts.items():
        layout = Layout.of(length, count, count * length)
        n_bytes = (
            max_broadcast_bytes(buckets.sparkSession) * count // sum(counts.values())
        )
        max_bits = max((n_bytes // layout.shift_type.itemsize).bit_length() - 1, 1)
        layouts[length] = replace(layout, slot_bits=min(layout.slot_bits, max_bits))
    return layouts


def _build_shift_tables(
    items: DataFrame, window: int, layouts: dict[int, Layout]
) -> dict[Layout, np.ndarray]:
    """Compute each slot's minimum shift over all items, collecting only the finished segments."""
    ddl = "length int, segment bigint, content binary"
    entries = map_batches(items, partial(_shift_entries, window, layouts), ddl)
    segments = map_groups(
        entries, ["length", "segment"], partial(_build_segment, layouts), ddl
    )
    tables = {layout: layout.longest_shifts() for layout in layouts.values()}
    for length, segment, content in segments.collect():
        slots = tables[layouts[length]][segment * _SEGMENT_SLOTS :][:_SEGMENT_SLOTS]
        slots[:] = np.frombuffer(content, slots.dtype, len(slots))
    return tables


def _item_windows(window: int, batches: Batches) -> Iterator[dict]:
    for block, words in _tokenize_blocks(batches):
        for length, starts, item_idx in words.windows_by_length(window):
            for chunk in _parts(starts):
                item_ids = block["item_id"].take(item_idx[chunk])
                yield {"item_id": item_ids, **_windows(words, starts[chunk], length)}


def _shift_entries(
    window: int, layouts: dict[int, Layout], batches: Batches
) -> Iterator[dict]:
    """Yield packed entries per segment: the slot in the high bits and the shift in the low 16."""
    for _, words in _tokenize_blocks(batches):
        for length, starts, _ in words.windows_by_length(window):
            for chunk in _parts(starts):
                slot_shifts = layouts[length].entries(words, starts[chunk])
                entries = np.unique(
                    [slots.view(np.int64) << 16 | shift for slots, shift in slot_shifts]
                )
                segments, offsets = np.unique(
                    (entries >> 16) // _SEGMENT_SLOTS, return_index=True
                )
                content = binary_array(entries, np.append(offsets, len(entries)))
                yield {
                    "length": [length] * len(segments),
                    "segment": segments,
                    "content": content,
                }


def _build_segment(layouts: dict[int, Layout], batches: Batches) -> Iterator[dict]:
    shifts = None
    for batch in batches:
        if shifts is None:
            shifts = layouts[batch["length"][0].as_py()].longest_shifts(_SEGMENT_SLOTS)
        slots, entry_shifts = np.divmod(
            flatten_bytes(batch["content"])[0].view(np.int64), 2**16
        )
        np.minimum.at(shifts, slots % _SEGMENT_SLOTS, entry_shifts.astype(shifts.dtype))
    yield {
        **{name: batch[name][:1] for name in ("length", "segment")},
        "content": [bytes(shifts)],
    }


def _scan_candidate_windows(
    shifts: Broadcast, occupied: Broadcast, batches: Batches
) -> Iterator[dict]:
    """Yield one row per document with null window columns, plus one row per candidate window."""
    for block, words in _tokenize_blocks(batches):
        docs = {name: block[name] for name in ("row", "doc_id")}
        docs["n_words"] = pa.array(np.diff(words.bounds))
        yield docs | dict.fromkeys(
            ("first", "length", "key", "phrase"), [None] * len(block)
        )
        for layout, table in shifts.value.items():
            starts = layout.stops(table, words)
            starts = starts[
                occupied.value.holds(_bucket_keys(words, starts, layout.length))
            ]
            for chunk in _parts(starts):
                doc_idx = find_run_indices(starts[chunk], words.bounds)
                yield {
                    **{name: values.take(doc_idx) for name, values in docs.items()},
                    "first": starts[chunk] - words.bounds[doc_idx],
                    **_windows(words, starts[chunk], layout.length),
                }


def _windows(words: TokenizedTexts, starts: np.ndarray, length: int) -> dict:
    return {
        "length": np.full(len(starts), length),
        "key": _bucket_keys(words, starts, length).view(np.int64),
        "phrase": list(words.phrases(starts, length)),
    }


def _bucket_keys(words: TokenizedTexts, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute bucket keys using half the window as the suffix, to avoid skew from common words."""
    return Layout(length, (length + 1) // 2, 0).bucket_keys(words, starts)


def _tokenize_blocks(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for batch in batches:
        for chunk in text_slices(batch["text"], _BLOCK_BYTES):
            yield batch[chunk], split_words(batch["text"][chunk], NOT_ALPHANUMERIC)


def _parts(starts: np.ndarray) -> Iterator[slice]:
    return (slice(i, i + _BLOCK_WINDOWS) for i in range(0, len(starts), _BLOCK_WINDOWS))
