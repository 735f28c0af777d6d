"""Remove long duplicate substrings using distributed prefix doubling.

Prefix doubling (Manber and Myers, 1990) ranks suffixes by their first bytes, pairs the rank at each
position with the rank at a growing offset, sorts the pairs and reranks. A suffix is discarded once
its rank is unique (Dementiev et al., 2008). One that still shares its rank at the length threshold
starts a repeat. Only equality matters here, so ranks are not in lexicographic order.

One row per byte would shuffle about fifty times the corpus size. Instead, a row represents a run of
about 32 adjacent suffixes (see `suffix_runs`), and runs share a rank only if all suffixes match:

1. Runs are ranked by the first 50 bytes of their suffixes, then by 100, then by 200.
2. A run that shares its final rank is repeated in full.
3. Every 200-byte substring fully contains the next run. If the next run's initial rank is unique,
   nothing in the current run is repeated.
4. The remaining runs lie on the boundaries of repeats. An exact check compares each of their
   suffixes with those of the runs that are followed by the same initial rank.

Long texts are ranked in chunks, which overlap so that each substring falls in exactly one chunk. A
text's runs are therefore never collected in one task, and its repeats are merged before collection.

Bytes are compared by 64-bit hash. A collision matters only between substrings whose context also
matches, so the probability of misclassifying a byte does not grow with unrelated text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    merge_spans,
    lengths_to_offsets,
    find_run_indices,
    slices_by_size,
    struct_array,
    text_slices,
)
from flowsieve.llm.execution import (
    Batches,
    hot_key_condition,
    skew_join_groups,
    map_batches,
    materialize,
    store_groups,
    column_type_ddl,
    with_row_key,
)
from flowsieve.llm.suffix_runs import RUNS_SCHEMA, RunShape, cut_runs
from flowsieve.sources.scratch import Stored

_BLOCK_BYTES = 2**21


def remove_repeated_spans(
    docs: DataFrame, *, min_bytes: int = 200, chunk_bytes: int = 2**16
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that occurs more than once.

    Texts are treated as UTF-8 bytes. Substrings never cross documents. Occurrences may overlap or
    be in the same document, and all of them are removed. Returns per row: `doc_id`, `n_bytes`,
    `n_removed`, `spans` (the maximal removed ranges, as `[start, end)`) and `kept`, the remaining
    bytes. `kept` is binary because a span may end inside a multi-byte character.

    Null text is treated as empty. Long texts are searched in full, in chunks of `chunk_bytes`,
    which does not affect the result. Each row is a separate document, even with a null or duplicate
    id, so duplicate rows count as repeats of each other. Other columns are neither read nor
    returned, regardless of their names. Empty input returns no rows.
    """
    shape = RunShape(min_bytes)
    chunking = _Chunking(chunk_bytes, min_bytes)
    rows, key = with_row_key(docs.select("doc_id", "text"))
    texts = rows.select(F.col(key).alias("row"), "doc_id", F.col("text").cast("binary"))
    chunks = chunking.cut(texts)
    runs = materialize(
        map_batches(chunks, partial(cut_runs, shape), RUNS_SCHEMA),
        n=F.count("n_settled"),
    )
    confirmed = []
    if runs.figures["n"]:
        confirmed.append(
            materialize(_places(runs.rows.filter("n_settled > 0"), "n_settled")).rows
        )
    ranked = _rank_past_threshold(runs, shape, chunking)
    confirmed.append(_places(ranked.rows.filter("rank IS NOT NULL"), "width"))
    excerpts, is_hot = _extract_boundary_excerpts(ranked.rows, chunks, chunking)
    repeats = reduce(
        DataFrame.unionByName,
        confirmed,
        _find_boundary_repeats(excerpts.rows, is_hot, min_bytes),
    )
    repeats_by_row = materialize(_collect_runs(chunking.merged(repeats), "row"))
    _release(ranked, excerpts)
    return map_batches(
        texts.join(repeats_by_row.rows, "row", "left"),
        partial(_remove_spans, min_bytes),
        f"doc_id {column_type_ddl(docs, 'doc_id')}, n_bytes bigint, n_removed bigint, "
        "spans array<struct<start: bigint, end: bigint>>, kept binary",
    )


@dataclass(frozen=True)
class _Chunking:
    """Chunk layout. Positions start at a chunk's `base`, spaced so no two chunks share one."""

    size: int
    min_bytes: int

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError("a chunk holds at least one byte")

    @property
    def stride(self) -> int:
        return self.size + self.min_bytes - 1

    @property
    def base(self) -> Column:
        return F.col("start") - F.col("start") % self.stride

    def cut(self, texts: DataFrame) -> DataFrame:
        """Split texts into overlapping chunks (`row`, `base`, `text`) of at least `min_bytes`."""
        last_chunk = f"(length(text) - {self.min_bytes}) div {self.size}"
        return (
            texts.filter(F.length("text") >= self.min_bytes)
            .selectExpr("row", "text", f"explode(sequence(0L, {last_chunk})) AS number")
            .selectExpr(
                "row",
                f"number * {self.stride} AS base",
                f"substring(text, int(number * {self.size} + 1), {self.stride}) AS text",
            )
        )

    def merged(self, repeats: DataFrame) -> DataFrame:
        """Convert chunk positions to text offsets and merge repeats that start close together."""
        # A run at the end of a chunk may extend past the last substring that starts in the chunk.
        offset_exprs = (
            f"{col} div {self.stride} * {self.size} + least({col} % {self.stride}, {self.size - 1})"
            for col in ("first", "last")
        )
        return (
            repeats.selectExpr("row", *offset_exprs)
            .toDF("row", "first", "last")
            .groupBy("row", F.expr(f"first div {self.min_bytes}"))
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select("row", "first", "last")
        )


def _places(runs: DataFrame, length: str) -> DataFrame:
    return runs.selectExpr("row", "start AS first", f"start + {length} - 1 AS last")


def _rank_past_threshold(runs: Stored, shape: RunShape, chunking: _Chunking) -> Stored:
    """Return the runs that may contain repeats: `row`, `start`, `width`, `follower` and `rank`.

    `follower` is the next run's initial rank. `rank` is null unless shared in the final iteration.
    """
    matched_runs, initial_ranks = _rerank(
        runs.rows.filter("name IS NOT NULL").drop("n_settled"), ["name"]
    )
    initial = materialize(matched_runs)
    _release(runs, initial_ranks)

    ranked = initial.rows
    length = shape.first_length
    to_release = ()
    while length < shape.min_bytes:
        offset = min(length, shape.min_bytes - length)
        pairs = materialize(_rank_pairs(ranked, chunking.base, offset, shape.width))
        _release(*to_release)
        ranked, ranks = _rerank(pairs.rows, ["head", "tail", "gap"])
        length = length + offset
        to_release = (pairs, ranks)
        if not ranks.n_rows:
            break

    preceding = initial.rows.filter(F.col("width_before") > 0).select(
        "row",
        (F.col("start") - F.col("width_before")).alias("start"),
        F.col("width_before").alias("width"),
        F.col("rank").alias("follower"),
    )
    result = materialize(preceding.join(ranked.drop("width"), ["row", "start"], "left"))
    _release(initial, *to_release)
    return result


def _rank_pairs(
    ranked: DataFrame, chunk: Column, offset: int, max_width: int
) -> DataFrame:
    """Pair each run's rank with the rank of the run containing its last position plus `offset`."""
    last = F.col("start") + F.col("width") - 1
    chunk_window = Window.partitionBy("row", "chunk").orderBy("last")
    lookahead_window = chunk_window.rangeBetween(offset, offset + max_width - 1)
    pairs = ranked.withColumns({"chunk": chunk, "last": last}).select(
        "row",
        "start",
        "width",
        F.col("rank").alias("head"),
        F.first("rank").over(lookahead_window).alias("tail"),
        (F.first("start").over(lookahead_window) - F.col("start")).alias("gap"),
    )
    # If the run at the offset was discarded as unique, the window matched a later run or none.
    return pairs.filter(F.col("gap") < F.col("width") + offset)


def _rerank(runs: DataFrame, keys: list[str]) -> tuple[DataFrame, Stored]:
    """Return the runs with duplicate keys, with `rank` replacing the keys, and the rank table.

    Keys are aggregated before sorting, so even a hot key contributes only one row.
    """
    duplicate_keys = (
        runs.groupBy(keys).agg(F.count("*").alias("size")).filter(F.col("size") > 1)
    )
    sorted_keys = duplicate_keys.sortWithinPartitions(keys)
    ranks = store_groups(
        sorted_keys.withColumn("rank", F.monotonically_increasing_id())
    )
    return skew_join_groups(runs, ranks, keys).drop(*keys, "size"), ranks


def _extract_boundary_excerpts(
    ranked: DataFrame, chunks: DataFrame, chunking: _Chunking
) -> tuple[Stored, Column | None]:
    """Return the bytes of unresolved runs and their candidate matches, and a hot-key condition.

    Runs are grouped by `follower`, and the condition selects the skewed groups.
    """
    is_unresolved = F.col("rank").isNull()
    # Runs with the same final rank are identical, so one representative per rank is enough.
    location = F.min(F.struct("row", "start", "width")).alias("place")
    representatives = (
        ranked.filter(~is_unresolved).groupBy("follower", "rank").agg(location)
    )
    candidates = materialize(
        ranked.filter(is_unresolved).unionByName(
            representatives.select("place.*", "follower", "rank")
        )
    )
    groups = store_groups(
        candidates.rows.groupBy("follower")
        .agg(F.count("*").alias("size"), F.bool_or(is_unresolved).alias("is_open"))
        .filter((F.col("size") > 1) & F.col("is_open"))
    )
    runs_to_check = skew_join_groups(candidates.rows, groups, ["follower"]).drop(
        "rank", "is_open"
    )
    runs_by_chunk = _collect_runs(
        runs_to_check.withColumn("base", chunking.base), "row", "base"
    )
    excerpts = materialize(
        map_batches(
            chunks.join(runs_by_chunk.hint("merge"), ["row", "base"]),
            partial(_read_excerpts, chunking.min_bytes),
            "row bigint, start bigint, width int, follower bigint, size bigint, excerpt binary",
        )
    )
    _release(candidates, groups)
    return excerpts, hot_key_condition(groups)


def _find_boundary_repeats(
    excerpts: DataFrame, is_hot: Column | None, min_bytes: int
) -> DataFrame:
    """Return `row` and the `first` and `last` repeated suffix of each excerpt that has repeats.

    Non-skewed groups are repartitioned by `follower` and each compared in a single task. Suffixes
    of hot groups are pre-aggregated map-side, so only their counts are shuffled.
    """
    non_skewed = excerpts if is_hot is None else excerpts.filter(~is_hot)
    unique = _find_unique_suffixes(non_skewed.repartition("follower"), min_bytes)
    if is_hot is not None:
        unique = unique.union(_find_unique_suffixes(excerpts.filter(is_hot), min_bytes))
    full_mask = F.expr(f"~shiftleft(-1L, length(excerpt) - {min_bytes - 1})").alias(
        "bits"
    )
    masks = excerpts.select("row", "start", full_mask).union(unique)
    repeated = (
        masks.groupBy("row", "start")
        .agg(F.bit_xor("bits").alias("bits"))
        .filter("bits != 0")
    )
    return repeated.selectExpr(
        "row",
        "start + bit_count((bits & -bits) - 1) AS first",
        "start + length(bin(bits)) - 1 AS last",
    )


def _find_unique_suffixes(excerpts: DataFrame, min_bytes: int) -> DataFrame:
    """Return `row`, `start` and a one-bit mask for each suffix unique in its `follower` group."""
    offset = F.explode(F.sequence(F.lit(0), F.length("excerpt") - min_bytes)).alias(
        "step"
    )
    prefix_hash = F.xxhash64(F.substring("excerpt", F.col("step") + 1, min_bytes))
    grouped = excerpts.select("*", offset).groupBy("follower", prefix_hash)
    location_aggs = (F.max(name).alias(name) for name in ("row", "start", "step"))
    unique = grouped.agg(F.count("*").alias("n"), *location_aggs).filter(
        F.col("n") == 1
    )
    return unique.selectExpr("row", "start", "shiftleft(1L, step) AS bits")


def _collect_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """Collect the `runs` of each row or chunk into a list, bounded in size by the text length."""
    run = F.struct(*runs.drop(*keys).columns)
    return runs.groupBy(*keys).agg(F.collect_list(run).alias("runs"))


def _read_excerpts(min_bytes: int, batches: Batches) -> Iterator[dict]:
    """Yield an excerpt per run, covering the first `min_bytes` of each long enough suffix."""
    for block, runs, text_idx in _iter_blocks(batches):
        data, offsets = flatten_bytes(block["text"])
        starts = (offsets[:-1] - block["base"].to_numpy())[text_idx] + runs[
            "start"
        ].to_numpy()
        ends = np.minimum(
            starts + runs["width"].to_numpy() + (min_bytes - 1), offsets[text_idx + 1]
        )
        content = data.tobytes()
        for part in slices_by_size(ends - starts, _BLOCK_BYTES):
            spans = zip(starts[part].tolist(), ends[part].tolist(), strict=True)
            yield {
                **{name: runs[name][part] for name in runs.schema.names},
                "row": block["row"].take(text_idx[part]),
                "excerpt": [content[start:end] for start, end in spans],
            }


def _remove_spans(min_bytes: int, batches: Batches) -> Iterator[dict]:
    for block, runs, text_idx in _iter_blocks(batches):
        data, offsets = flatten_bytes(block["text"])
        # Pad the offsets by one position per text so spans from different texts never merge.
        padded = offsets + np.arange(len(offsets))
        firsts, lasts = (
            padded[text_idx] + runs[name].to_numpy() for name in ("first", "last")
        )
        starts, ends = merge_spans(
            firsts, np.minimum(lasts + min_bytes, padded[text_idx + 1] - 1)
        )
        text_idx, bounds = find_run_indices(starts, padded), np.searchsorted(
            starts, padded
        )
        spans = struct_array(
            start=starts - padded[text_idx], end=ends - padded[text_idx]
        )
        removed_before = lengths_to_offsets(ends - starts)[bounds]
        pieces = np.split(
            data, np.column_stack([starts - text_idx, ends - text_idx]).ravel()
        )
        yield {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(removed_before),
            "spans": list_array(spans, bounds),
            "kept": binary_array(np.concatenate(pieces[::2]), offsets - removed_before),
        }


def _iter_blocks(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch, np.ndarray]]:
    """Yield each block of texts with its flattened runs and the text index of each run."""
    for batch in batches:
        for part in text_slices(batch["text"], _BLOCK_BYTES):
            run_lists = batch["runs"][part]
            counts = pc.list_value_length(run_lists).fill_null(0).to_numpy()
            runs = pa.RecordBatch.from_struct_array(run_lists.flatten())
            yield batch[part], runs, np.repeat(np.arange(len(run_lists)), counts)


def _release(*tables: Stored) -> None:
    for table in tables:
        table.release()
