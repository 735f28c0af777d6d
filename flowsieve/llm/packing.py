"""Pack documents into training sequences by concatenating and chunking their tokens.

Every token has an offset in a global stream (see `build_token_stream`), and sequence `n` is the
window starting at offset `n * length`. Windows contained in one stored block are sliced locally.
Only the few that cross a block boundary are shuffled, and only the last one is ever padded.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    find_run_indices,
    struct_array,
)
from flowsieve.llm.execution import Batches, map_batches, column_type_ddl
from flowsieve.llm.token_stream import build_token_stream
from flowsieve.llm.tokenizer import Vocabulary

ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    length: int = 2048,
    pad_id: int = 0,
) -> DataFrame:
    """Pack all documents, each followed by `end_id`, into sequences of `length` tokens.

    Returns one row per sequence: `sequence_id` (zero-based), `n_tokens` (excluding padding), `ids`
    (little-endian uint32) and `pieces`, the ordered document spans. Each piece has a `doc_id`, its
    `start` in the document, its `length`, the document's total `doc_tokens` and its `offset` in the
    sequence. The last sequence is padded with `pad_id`, unless its length is a power of two.

    A null or empty text is encoded as just `end_id`, and long texts span multiple sequences. Rows
    with null or duplicate ids are packed normally. An empty input produces no sequences. Documents
    are packed in input partition order. Invalid UTF-8 bytes are encoded as U+FFFD.
    Other columns are neither read nor returned, regardless of name.
    """
    if length < 1:
        raise ValueError("a sequence holds at least one token")
    blocks_df = build_token_stream(docs, vocabulary, end_id)
    schema = (
        "sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<"
        f"doc_id: {column_type_ddl(docs, 'doc_id')}, start: bigint, length: bigint, doc_tokens: bigint, "
        "offset: bigint>>"
    )
    split_blocks = partial(
        _split_blocks, id_type=vocabulary.encoder().id_type, length=length
    )
    complete_df = map_batches(blocks_df, partial(split_blocks, whole=True), schema)
    fragments_df = map_batches(blocks_df, partial(split_blocks, whole=False), schema)
    return complete_df.unionByName(
        _pad_sequences(_merge_fragments(fragments_df), length, pad_id)
    )


def _split_blocks(
    batches: Batches, id_type: np.dtype, length: int, whole: bool
) -> Iterator[dict]:
    """Yield each block's complete windows if `whole`, otherwise its head and tail fragments."""
    for batch in batches:
        for start, doc_ids, lengths, content in zip(*batch.columns, strict=True):
            ids = np.frombuffer(content.as_buffer(), id_type)
            doc_bounds = start.as_py() + lengths_to_offsets(lengths.values.to_numpy())
            block_start = doc_bounds[0]
            block_end = doc_bounds[-1]
            head = min(block_start + -block_start % length, block_end)
            tail = max(block_end - block_end % length, head)
            for low, high in (
                [(head, tail)] if whole else [(block_start, head), (tail, block_end)]
            ):
                if low == high:
                    continue
                window_bounds = np.append(np.arange(low, high, length), high)
                piece_bounds = np.union1d(window_bounds, doc_bounds.clip(low, high))
                doc_indices = find_run_indices(piece_bounds[:-1], doc_bounds)
                pieces = struct_array(
                    doc_id=doc_ids.values.take(doc_indices),
                    start=piece_bounds[:-1] - doc_bounds[doc_indices],
                    length=np.diff(piece_bounds),
                    doc_tokens=np.diff(doc_bounds)[doc_indices],
                    offset=piece_bounds[:-1] % length,
                )
                ids_uint32 = ids[low - block_start : high - block_start].astype("<u4")
                yield {
                    "sequence_id": window_bounds[:-1] // length,
                    "n_tokens": np.diff(window_bounds),
                    "ids": binary_array(ids_uint32, window_bounds - low),
                    "pieces": list_array(
                        pieces, np.searchsorted(piece_bounds, window_bounds)
                    ),
                }


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Concatenate each window's fragments. Their total size never exceeds one sequence."""
    sorted_parts = F.array_sort(
        F.collect_list(F.struct(F.col("pieces")[0]["offset"], "ids", "pieces"))
    )
    grouped_df = fragments_df.groupBy("sequence_id").agg(
        F.sum("n_tokens").alias("n_tokens"), sorted_parts.alias("parts")
    )
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.flatten("parts.pieces").alias("pieces"),
    )


def _pad_sequences(sequences_df: DataFrame, length: int, pad_id: int) -> DataFrame:
    padded = F.rpad(
        "ids", length * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    is_power_of_two = F.bit_count("n_tokens") == 1
    return sequences_df.withColumn(
        "ids", F.when(is_power_of_two, F.col("ids")).otherwise(padded)
    )
