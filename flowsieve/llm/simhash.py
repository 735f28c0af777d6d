"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated, bucketed by a `Ring` and
linked within each bucket. A bucket that is too large for one task is split on additional bits
without losing any links. Connected components are then computed by distributed graph contraction.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowsieve.llm.arrays import concat_ranges, slices_by_size
from flowsieve.llm.execution import (
    Batches,
    skew_join_groups,
    map_batches,
    materialize,
    store_groups,
    make_text_udf,
    with_row_key,
    drop_rows_by_key,
)
from flowsieve.llm.pigeonring import Ring
from flowsieve.llm.words import WHITESPACE, split_words
from flowsieve.operators.components import connected_components

_SEED = 42
# With three more segments than differing bits, a bucket key uses about half of the 64 bits.
_EQUAL_SEGMENTS = 3
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 2048
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (signed 64-bit), `component_id` and `kept` for each row.

    Texts are split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is
    set in the XXH64 of more than half of the text's shingles, counting duplicates. Fingerprints are
    linked if their Hamming distance is at most `max_distance`. `component_id` is the smallest id in
    the connected component, and exactly one row with that id is `kept`. `bucket_size` limits the
    number of fingerprints compared per bucket and does not affect the result.

    A text with too few words forms a single shingle. Null, empty and blank texts have fingerprint
    zero, which is linked like any other. Long texts are not truncated. Null ids sort last, and
    identical rows count as duplicates of each other. Other columns are neither read nor returned,
    regardless of their names. Empty input returns no rows.
    """
    rows, key = with_row_key(docs.select("doc_id", "text"))
    return _assign_components(rows, key, shingle_words, max_distance, bucket_size).drop(
        "row"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 2048
) -> DataFrame:
    """Filter `docs` to the rows that `find_near_duplicates` keeps, preserving all columns."""
    rows, key = with_row_key(docs)
    clustered = _assign_components(rows, key, shingle_words, max_distance, bucket_size)
    return drop_rows_by_key(rows, key, clustered.filter(~F.col("kept")).select("row"))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) between the given distinct `fingerprint` values.

    The edges yield the same connected components as linking every pair within `max_distance`.
    """
    ring = Ring(max_distance, max_distance + _EQUAL_SEGMENTS)
    # A bucket over this limit has more than `max_distance` free bits, so a split fixes one or more.
    limit = max(bucket_size, 2**max_distance)
    masks = np.array(ring.bucket_masks(), np.uint64).view(np.int64).tolist()
    entries = fingerprints.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<bigint>"))
    )
    bucket_cols, levels = ["mask", "key"], []
    while True:
        entries = entries.toDF("fingerprint", "mask").selectExpr(
            "*", "fingerprint & mask AS key"
        )
        sizes = entries.groupBy(bucket_cols).agg(F.count("*").alias("size"))
        oversized = store_groups(sizes.filter(F.col("size") > limit))
        if not oversized.n_rows:
            levels.append(entries)
            break
        with_sizes = skew_join_groups(entries, oversized, bucket_cols, "left")
        levels.append(with_sizes.filter(F.col("size").isNull()))
        to_split = with_sizes.filter(F.col("size").isNotNull()).select(
            "fingerprint", "mask"
        )
        split = map_batches(
            to_split, partial(_split_buckets, ring), "fingerprint bigint, mask bigint"
        )
        entries = materialize(split.distinct()).rows

    members = F.collect_list("fingerprint").alias("members")
    buckets = reduce(
        DataFrame.union, (level.groupBy(bucket_cols).agg(members) for level in levels)
    )
    candidate_buckets = buckets.filter(F.size("members") > 1).select(
        F.sort_array("members")
    )
    return map_batches(
        candidate_buckets, partial(_link_buckets, ring), "a bigint, b bigint"
    )


def _assign_components(
    rows: DataFrame, key: str, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprint_udf = make_text_udf(rows.sparkSession, compute, "bigint", 2**19)
    fingerprints = materialize(
        rows.select(
            F.col(key).alias("row"),
            "doc_id",
            fingerprint_udf(F.col("text").cast("string")).alias("fingerprint"),
        )
    ).rows
    size = F.count("*").alias("size")
    first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(size, first_doc)
    ).rows

    edges = link_fingerprints(distinct, max_distance, bucket_size)
    component_labels = connected_components(edges).toDF("fingerprint", "component")
    members = materialize(
        distinct.join(component_labels, "fingerprint", "left").select(
            "fingerprint",
            F.col("size").alias("n_rows"),
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    ).rows
    components = store_groups(
        members.groupBy("component").agg(size, F.min("first").alias("best"))
    )
    representatives = skew_join_groups(members, components, ["component"]).select(
        "fingerprint", F.col("n_rows").alias("size"), "best"
    )
    return skew_join_groups(
        fingerprints, store_groups(representatives), ["fingerprint"]
    ).select(
        "row",
        "doc_id",
        "fingerprint",
        F.col("best.doc_id").alias("component_id"),
        (F.col("row") == F.col("best.row")).alias("kept"),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts, WHITESPACE)
    counts, lengths = words.windows(shingle_words)
    shingles = words.phrases(
        concat_ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", counts.sum()
    )
    # For each text, derive the per-bit counts from a histogram of each of the eight hash bytes.
    histogram_starts = np.repeat(256 * np.arange(len(texts)), counts)
    bit_counts = [
        np.bincount(histogram_starts + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > counts[:, None]
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))


def _split_buckets(ring: Ring, batches: Batches) -> Iterator[dict]:
    for batch in batches:
        masks, mask_idx = np.unique(
            batch["mask"].to_numpy().view(np.uint64), return_inverse=True
        )
        refined_masks = np.array(
            [ring.finer_masks(mask) for mask in masks.tolist()], np.uint64
        )
        yield {
            "fingerprint": np.repeat(
                batch["fingerprint"].to_numpy(), refined_masks.shape[1]
            ),
            "mask": refined_masks[mask_idx].ravel().view(np.int64),
        }


def _link_buckets(ring: Ring, batches: Batches) -> Iterator[dict]:
    for (buckets,) in (batch.columns for batch in batches):
        sizes = pc.list_value_length(buckets).to_numpy()
        for part in slices_by_size(sizes, 2**15):
            a, b = ring.link(
                buckets[part].flatten().to_numpy().view(np.uint64), sizes[part]
            )
            yield {"a": a.view(np.int64), "b": b.view(np.int64)}
