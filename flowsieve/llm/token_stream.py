"""Concatenate all documents into one stream of token ids, split into blocks with global offsets."""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.arrays import binary_array, list_array, slices_by_size, text_slices
from flowsieve.llm.execution import Batches, map_batches, materialize, column_type_ddl
from flowsieve.llm.tokenizer import ENCODING_BYTES, Vocabulary, sanitize_text
from flowsieve.sources.tables import create_small_dataframe

_BLOCK_TOKENS = 2**17


def build_token_stream(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int
) -> DataFrame:
    """Encode each row, append `end_id`, and concatenate the rows in partition order.

    Offsets are computed with a two-pass prefix sum. The first pass encodes each partition with
    local offsets and materializes it, so nothing is encoded twice and a task retry cannot shift
    other partitions' offsets. The second adds a base offset derived from the partition totals.

    Returns blocks of whole documents: `start`, `doc_ids`, their `lengths`, and `ids` as bytes of
    the encoder's `id_type`.
    """
    check_end_id(vocabulary, end_id)
    blocks = materialize(
        map_batches(
            docs.select("doc_id", sanitize_text(F.col("text")).alias("text")),
            partial(_encode_partition, vocabulary, end_id),
            f"part int, start bigint, n_tokens bigint, doc_ids array<{column_type_ddl(docs, 'doc_id')}>, "
            "lengths array<bigint>, ids binary",
        )
    ).rows
    partition_totals = dict(
        sorted(blocks.groupBy("part").agg(F.sum("n_tokens")).collect())
    )
    offset_rows = zip(
        partition_totals, accumulate(partition_totals.values(), initial=0), strict=False
    )
    base_offsets = create_small_dataframe(
        docs.sparkSession, offset_rows, "part int, base bigint"
    )
    return blocks.join(F.broadcast(base_offsets), "part").select(
        (F.col("base") + F.col("start")).alias("start"), "doc_ids", "lengths", "ids"
    )


def check_end_id(vocabulary: Vocabulary, end_id: int) -> None:
    """Raise `ValueError` if `end_id` is negative or too large for the encoder's `id_type`."""
    if not 0 <= end_id <= np.iinfo(vocabulary.encoder().id_type).max:
        raise ValueError(f"the end id {end_id} does not fit the vocabulary's ids")


def encode_documents(
    vocabulary: Vocabulary, end_id: int, batches: Batches
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Encode (id, text) batches into (doc ids, token ids, offsets), ending each text with `end_id`."""
    for batch in batches:
        for row_slice in text_slices(batch[1], ENCODING_BYTES):
            doc_ids, texts = batch[row_slice].columns
            encoded = vocabulary.encoder().encode(texts)
            token_ids = np.insert(encoded.ids, encoded.offsets[1:], end_id)
            yield doc_ids, token_ids, encoded.offsets + np.arange(len(texts) + 1)


def _encode_partition(
    vocabulary: Vocabulary, end_id: int, batches: Batches
) -> Iterator[dict]:
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for doc_ids, token_ids, offsets in encode_documents(vocabulary, end_id, batches):
        lengths = np.diff(offsets)
        bounds = np.array(
            [0, *(block.stop for block in slices_by_size(lengths, _BLOCK_TOKENS))]
        )
        yield {
            "part": [partition_id] * (len(bounds) - 1),
            "start": token_offset + offsets[bounds[:-1]],
            "n_tokens": np.diff(offsets[bounds]),
            "doc_ids": list_array(doc_ids, bounds),
            "lengths": list_array(lengths, bounds),
            "ids": binary_array(token_ids, offsets[bounds]),
        }
        token_offset += len(token_ids)
