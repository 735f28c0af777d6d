"""Read and write token ids in a compact file format.

Ids are replaced by their frequency rank in the corpus, most frequent first, so most fit in one
byte. Ranks are encoded with Stream VByte (Lemire, Kurz and Rupp, 2018): one to four little-endian
data bytes each, with the lengths of four ranks packed into one byte of a separate control stream.

A token folder contains two Parquet tables, which Spark commits atomically on any file system:

- `blocks`: `offset` (the block's token offset within its file), `doc_ids`, `lengths`, `control` and
  `data`. Documents are sorted by `doc_id` when the files are read in name order. Each block can be
  decoded independently.
- `ranks`, written last: `rank`, `token_id` and `frequency` for each id in the corpus.

Texts are encoded in their input partitions. Only the encoded rows are sorted, by the same tasks
that write the files.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    text_slices,
)
from flowsieve.llm.execution import Batches, map_batches, materialize, column_type_ddl
from flowsieve.llm.token_stream import check_end_id, encode_documents
from flowsieve.llm.tokenizer import Vocabulary, sanitize_text
from flowsieve.session import shuffle_partitions
from flowsieve.sources.folders import exists
from flowsieve.sources.scratch import scratch_scope
from flowsieve.sources.tables import read_parquet, create_small_dataframe

_BLOCK_TOKENS = 2**17
# Spark pads part file numbers to five digits. Longer numbers would break sorting by file name.
_MAX_FILES = 100_000

# For each control byte, a mask of which of its four ranks' 16 bytes are in the data stream.
_LENGTH_CODES = (np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3
_STORED_BYTE_MASKS = (np.arange(4) <= _LENGTH_CODES[:, :, None]).reshape(256, 16)


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, *, end_id: int
) -> None:
    """Encode all documents, append `end_id` to each, and write them to a new `folder`.

    A null or empty text is encoded as just `end_id`, and a long text as one large block. Null ids
    sort first. Rows with duplicate ids are all written, ordered by a hash of their tokens. Other
    columns are ignored, regardless of their names. Empty input produces empty files. Invalid UTF-8
    is encoded as U+FFFD. Raises `FileExistsError` up front if `folder` already has token files.
    """
    spark = docs.sparkSession
    if any(exists(spark, f"{folder}/{table}") for table in ("ranks", "blocks")):
        raise FileExistsError(f"{folder} already holds token files")
    check_end_id(vocabulary, end_id)
    id_type = vocabulary.encoder().id_type
    doc_id_type = column_type_ddl(docs, "doc_id")
    with scratch_scope(spark):
        encoded = map_batches(
            docs.select("doc_id", sanitize_text(F.col("text")).alias("text")),
            partial(_tokenize_documents, vocabulary, end_id),
            f"doc_id {doc_id_type}, ids binary",
        )
        rows = materialize(
            encoded.withColumn("serial", F.monotonically_increasing_id())
        ).rows
        ranking = _rank_tokens_by_frequency(rows, id_type)
        token_ids = np.array([token_id for _, token_id, _ in ranking], np.int64)
        rank_of = np.zeros(token_ids.max(initial=0) + 1, "<u4")
        rank_of[token_ids] = np.arange(len(token_ids))

        # Use `serial` as a tiebreaker so that even duplicate rows can be spread across files.
        sort_keys = F.col("doc_id"), F.xxhash64("ids"), F.col("serial")
        partitioned = rows.repartitionByRange(
            min(shuffle_partitions(spark), _MAX_FILES), *sort_keys
        )
        blocks = map_batches(
            partitioned.sortWithinPartitions(*sort_keys),
            partial(_encode_blocks, rank_of, id_type),
            f"offset bigint, doc_ids array<{doc_id_type}>, lengths array<bigint>, "
            "control binary, data binary",
        )
        blocks.write.option("maxRecordsPerFile", 0).parquet(
            f"{folder}/blocks", compression="none"
        )
    ranks = create_small_dataframe(
        spark, ranking, "rank int, token_id bigint, frequency bigint"
    )
    ranks.coalesce(1).write.parquet(f"{folder}/ranks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32).

    `start` is the document's global token offset, with the files taken in name order. Raises
    `ValueError` if a block's stored offset does not match its position in the file.
    """
    ranks = read_parquet(spark, f"{folder}/ranks").toArrow().sort_by("rank")
    token_ids = ranks["token_id"].to_numpy().astype("<u4")
    blocks = read_parquet(spark, f"{folder}/blocks")
    blocks = blocks.select("*", "_metadata.file_name", "_metadata.row_index")
    with_offsets = blocks.join(
        F.broadcast(_compute_file_offsets(blocks)), "file_name"
    ).selectExpr(
        "file_start + offset AS start", "doc_ids", "lengths", "control", "data"
    )
    doc_id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"doc_id {doc_id_type}, start bigint, n_tokens bigint, ids binary"
    return map_batches(with_offsets, partial(_decode_blocks, token_ids), schema)


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Encode uint32 values, zero-padded to a multiple of four, into control and data streams."""
    numbers = np.pad(numbers.astype("<u4", copy=False), (0, -len(numbers) % 4))
    length_codes = sum(
        (numbers >= 256**n_bytes).view(np.uint8) for n_bytes in (1, 2, 3)
    )
    control = sum(length_codes[slot::4] << 2 * slot for slot in range(4))
    byte_mask = _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    return control.tobytes(), numbers.view(np.uint8).compress(byte_mask).tobytes()


def decode_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode the first `count` values from the control and data streams."""
    byte_mask = _STORED_BYTE_MASKS.take(
        np.frombuffer(control, np.uint8), axis=0
    ).ravel()
    decoded = np.zeros(len(byte_mask), np.uint8)
    decoded[np.flatnonzero(byte_mask)] = np.frombuffer(data, np.uint8)
    return decoded.view("<u4")[:count]


def _rank_tokens_by_frequency(
    encoded_docs: DataFrame, id_type: np.dtype
) -> list[tuple[int, int, int]]:
    """Collect corpus-wide (rank, token id, frequency) tuples, at most one per vocabulary id."""
    partial_counts = map_batches(
        encoded_docs.select("ids"),
        partial(_count_ids, id_type),
        "token_id bigint, frequency bigint",
    )
    totals = partial_counts.groupBy("token_id").agg(F.sum("frequency")).collect()
    totals.sort(key=lambda row: (-row[1], row[0]))
    return [(rank, *row) for rank, row in enumerate(totals)]


def _compute_file_offsets(blocks: DataFrame) -> DataFrame:
    """Compute the token offset of each file (at most `_MAX_FILES`) without reading token data."""
    n_tokens = F.expr("aggregate(lengths, 0L, (sum, length) -> sum + length)")
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("file_name").orderBy("row_index")
    )
    file_stats = sorted(
        blocks.select("file_name", "row_index", "offset", n_tokens.alias("n_tokens"))
        .withColumn("in_place", F.col("offset") + F.col("n_tokens") == running_total)
        .groupBy("file_name")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.bool_and("in_place").alias("is_sound"),
        )
        .collect()
    )
    if corrupt_files := [file.file_name for file in file_stats if not file.is_sound]:
        raise ValueError(f"blocks are missing or out of order in {corrupt_files[0]}")
    starts = accumulate((file.n_tokens for file in file_stats), initial=0)
    rows = zip((file.file_name for file in file_stats), starts, strict=False)
    return create_small_dataframe(
        blocks.sparkSession, rows, "file_name string, file_start bigint"
    )


def _tokenize_documents(
    vocabulary: Vocabulary, end_id: int, batches: Batches
) -> Iterator[dict]:
    for doc_ids, token_ids, offsets in encode_documents(vocabulary, end_id, batches):
        yield {"doc_id": doc_ids, "ids": binary_array(token_ids, offsets)}


def _count_ids(id_type: np.dtype, batches: Batches) -> Iterator[dict]:
    totals = np.zeros(0, np.int64)
    for batch in batches:
        counts = np.bincount(
            flatten_bytes(batch["ids"])[0].view(id_type), minlength=len(totals)
        )
        counts[: len(totals)] += totals
        totals = counts
    yield {"token_id": np.flatnonzero(totals), "frequency": totals[totals > 0]}


def _encode_blocks(
    rank_of: np.ndarray, id_type: np.dtype, batches: Batches
) -> Iterator[dict]:
    token_offset = 0
    for batch in batches:
        for row_slice in text_slices(
            batch["ids"], _BLOCK_TOKENS * id_type.itemsize, overhead=0
        ):
            id_bytes, byte_offsets = flatten_bytes(batch["ids"][row_slice])
            control, data = encode_numbers(rank_of.take(id_bytes.view(id_type)))
            lengths = np.diff(byte_offsets) // id_type.itemsize
            list_offsets = np.array([0, len(lengths)])
            yield {
                "offset": [token_offset],
                "doc_ids": list_array(batch["doc_id"][row_slice], list_offsets),
                "lengths": list_array(lengths, list_offsets),
                "control": [control],
                "data": [data],
            }
            token_offset += lengths.sum()


def _decode_blocks(token_ids: np.ndarray, batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start, doc_ids, lengths, control, data in zip(*batch.columns, strict=True):
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            ranks = decode_numbers(control.as_py(), data.as_py(), offsets[-1])
            yield {
                "doc_id": doc_ids.values,
                "start": start.as_py() + offsets[:-1],
                "n_tokens": lengths.values,
                "ids": binary_array(token_ids.take(ranks), offsets),
            }
