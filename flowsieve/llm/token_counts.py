"""Maintain exact token counts incrementally as documents are edited.

The corpus is encoded once, and a segment tree is stored alongside each document's text. Later
edits re-encode only the affected leaves. Neither step requires a shuffle.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.arrays import (
    byte_to_char_offsets,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)
from flowsieve.llm.count_tree import CountTrees, build_tree
from flowsieve.llm.execution import Batches, map_batches, column_type_ddl
from flowsieve.llm.tokenizer import ENCODING_BYTES, Encoder, Vocabulary, sanitize_text

EDITS_SCHEMA = "array<struct<position: bigint, n_deleted: bigint, inserted: string>>"

_PIECES_PER_LEAF = 16


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id`, `text`, `n_tokens` and the `tree` required by `apply_edits`.

    Null texts become empty strings with no tokens, and long texts are not truncated. Rows with null
    or duplicate ids are counted independently. Empty input returns no rows. Invalid UTF-8 is
    replaced with U+FFFD, both here and in text inserted by edits. Other columns are neither read
    nor returned, regardless of their names.
    """
    return map_batches(
        docs.select("doc_id", sanitize_text(F.col("text")).alias("text")),
        partial(_count_batches, vocabulary),
        f"doc_id {column_type_ddl(docs, 'doc_id')}, text string, n_tokens bigint, tree binary",
    )


def apply_edits(
    counted_docs: DataFrame, edits: Column, vocabulary: Vocabulary
) -> DataFrame:
    """Apply edits to the output of `count_tokens` or a previous call, and update the token counts.

    `edits` is a column of type `EDITS_SCHEMA`. Edits apply in order, each to the previous result.
    Positions are zero-based code point offsets, and ranges are clipped to the text. A null list,
    edit or position is a no-op; a null length deletes nothing, and a null text inserts nothing.

    Returns the columns of `count_tokens` plus `n_tokens_before`, `n_edits` and `n_chars_encoded`.
    """
    edits = F.transform(
        edits.cast(EDITS_SCHEMA),
        lambda edit: edit.withField("inserted", sanitize_text(edit["inserted"])),
    )
    return map_batches(
        counted_docs.select("doc_id", "text", "n_tokens", "tree", edits.alias("edits")),
        partial(_edit_batches, vocabulary),
        f"doc_id {column_type_ddl(counted_docs, 'doc_id')}, text string, n_tokens bigint, tree binary, "
        "n_tokens_before bigint, n_edits bigint, n_chars_encoded bigint",
    )


def _count_batches(vocabulary: Vocabulary, batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for row_slice in text_slices(batch[1], ENCODING_BYTES):
            doc_ids, texts = batch[row_slice].columns
            all_leaves, leaf_offsets = _build_leaves(vocabulary.encoder(), texts)
            leaves_by_doc = [
                all_leaves[start:end] for start, end in pairwise(leaf_offsets.tolist())
            ]
            yield {
                "doc_id": doc_ids,
                "text": texts,
                "n_tokens": [leaves[:, 1].sum() for leaves in leaves_by_doc],
                "tree": [build_tree(leaves) for leaves in leaves_by_doc],
            }


def _edit_batches(vocabulary: Vocabulary, batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], ENCODING_BYTES):
            block = batch[row_slice]
            trees = CountTrees(block["text"], block["tree"])
            n_edits = _apply_edit_scripts(trees, block["edits"])
            doc_indices, stale_texts = trees.stale_texts()
            regions = pa.array(stale_texts, pa.large_string())
            serialized_trees, n_tokens = trees.settle(
                *_build_leaves(vocabulary.encoder(), regions)
            )
            yield {
                "doc_id": block["doc_id"],
                "text": trees.texts,
                "n_tokens": n_tokens,
                "tree": serialized_trees,
                "n_tokens_before": block["n_tokens"],
                "n_edits": n_edits,
                "n_chars_encoded": np.bincount(
                    doc_indices, pc.utf8_length(regions), len(block)
                ),
            }


def _apply_edit_scripts(trees: CountTrees, scripts: pa.ListArray) -> np.ndarray:
    """Apply edits in rounds of one edit per text. Return the number applied to each text."""
    edits = pa.RecordBatch.from_arrays(
        scripts.flatten().flatten(), ["at", "n_deleted", "inserted"]
    )
    counts = pc.list_value_length(scripts).fill_null(0).to_numpy()
    valid_indices = np.flatnonzero(edits["at"].is_valid())
    doc_indices, edits = np.arange(len(scripts)).repeat(counts)[
        valid_indices
    ], edits.take(valid_indices)
    positions, n_deleted = (
        edits[name].fill_null(0).to_numpy() for name in ("at", "n_deleted")
    )
    counts = np.bincount(doc_indices, minlength=len(scripts))
    ends = np.cumsum(counts)
    cursors = (ends - counts)[counts > 0]
    while len(cursors):
        inserted = edits["inserted"].take(cursors).to_pylist()
        trees.edit(
            doc_indices[cursors], positions[cursors], n_deleted[cursors], inserted
        )
        cursors = cursors[cursors + 1 < ends[doc_indices[cursors]]] + 1
    return counts


def _build_leaves(encoder: Encoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the character and token counts of every leaf, and each text's leaf offset."""
    encoded = encoder.encode(texts)
    leaf_counts = -(-np.diff(encoded.bounds) // _PIECES_PER_LEAF)
    leaf_indices = concat_ranges(np.zeros_like(leaf_counts), leaf_counts)
    first_pieces = (
        np.repeat(encoded.bounds[:-1], leaf_counts) + _PIECES_PER_LEAF * leaf_indices
    )
    piece_offsets = np.append(first_pieces, encoded.bounds[-1])
    char_offsets = byte_to_char_offsets(encoded.data, encoded.cuts[piece_offsets])
    leaves = np.column_stack(
        [np.diff(char_offsets), np.diff(encoded.id_starts[piece_offsets])]
    )
    return leaves, lengths_to_offsets(leaf_counts)
