import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from flowsieve.llm import queries
from flowsieve.llm.token_files import (
    decode_numbers,
    encode_numbers,
    read_token_files,
    write_token_files,
)
from flowsieve.session import settings as spark_settings
from tests.llm.corpora import sort_rows, given, edge_case_docs, generate_text, table


def read_by_name(token_dir) -> list[tuple]:
    """Return (id, start, length, checksum) per document, reading files in name order without Spark."""
    token_ids = (
        pq.read_table(token_dir / "ranks")
        .sort_by("rank")["token_id"]
        .to_numpy()
        .astype("<u4")
    )
    rows, start = [], 0
    for file in sorted(token_dir.glob("blocks/*.parquet")):
        file_start = start
        for block in pq.read_table(file).to_pylist():
            assert file_start + block["offset"] == start
            ids = token_ids[
                decode_numbers(block["control"], block["data"], sum(block["lengths"]))
            ]
            for doc_id, length in zip(block["doc_ids"], block["lengths"], strict=True):
                rows.append((doc_id, start, length, zlib.crc32(ids[:length])))
                ids, start = ids[length:], start + length
    return rows


def test_encoded_byte_layout():
    control, data = encode_numbers(np.array([0x01, 0x0302, 0x060504, 0x0A090807, 0xFF]))
    assert control == bytes([0b11100100, 0])
    assert data == bytes([*range(1, 11), 0xFF, 0, 0, 0])


@settings(deadline=None, database=None)
@for_all(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])
    )
)
def test_integer_encoding_round_trips(numbers):
    encoded = encode_numbers(np.array(numbers, np.uint32))
    assert decode_numbers(*encoded, len(numbers)).tolist() == numbers


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, word_vocabulary, word_ids, tmp_path
):
    docs = edge_case_docs() + [
        (1000 - 7 * n, generate_text(n, 5 * n)) for n in range(100)
    ]
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(table(spark, docs), word_vocabulary, str(tmp_path), end_id=1)
    rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = [(doc_id, [*word_ids(text), 1]) for doc_id, text in docs]
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert sort_rows(actual) == sort_rows(expected)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    sorted_doc_ids = [None] * 3 + sorted(
        doc_id for doc_id, _ in docs if doc_id is not None
    )
    files = sorted(tmp_path.glob("blocks/**/*.parquet"))
    block_doc_ids = [
        ids
        for file in files
        for ids in pq.ParquetFile(file).read()["doc_ids"].to_pylist()
    ]
    assert len(files) > 1
    assert (
        [doc_id for ids in block_doc_ids for doc_id in ids]
        == [row.doc_id for row in rows]
        == sorted_doc_ids
    )

    token_counts = Counter(token_id for _, ids in expected for token_id in ids)
    rank_rows = pq.read_table(tmp_path / "ranks").sort_by("rank").to_pylist()
    ranked_tokens = [(row["token_id"], row["frequency"]) for row in rank_rows]
    assert ranked_tokens == sorted(
        token_counts.items(), key=lambda item: (-item[1], item[0])
    )


@pytest.mark.parametrize("sizes", ["rising", "random"])
def test_files_are_ordered_by_doc_id_regardless_of_size(
    spark, word_vocabulary, tmp_path, sizes
):
    word_counts = [4 * n for n in range(300)]
    if sizes == "random":
        word_counts = [random.Random(n // 20).randrange(1200) for n in range(300)]
    docs = [
        (doc_id, generate_text(doc_id, count))
        for doc_id, count in enumerate(word_counts)
    ]
    multi_file_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    with spark_settings(spark, multi_file_conf):
        write_token_files(table(spark, docs), word_vocabulary, str(tmp_path), end_id=1)
    rows = read_by_name(tmp_path)
    assert len(list(tmp_path.glob("blocks/*.parquet"))) == 12
    assert [row[0] for row in rows] == list(range(300))
    actual_df = read_token_files(spark, str(tmp_path))
    assert sort_rows(
        actual_df.selectExpr("doc_id", "start", "n_tokens", "crc32(ids)")
    ) == sort_rows(rows)


def test_round_trips_large_text_and_rejects_out_of_order_blocks(
    spark, word_vocabulary, word_ids, tmp_path
):
    docs = [(1, generate_text(1, 400_000)), (2, "short")]
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(table(spark, docs), word_vocabulary, str(tmp_path), end_id=1)
    expected = [zlib.crc32(np.array([*word_ids(text), 1], "<u4")) for _, text in docs]
    assert [row[3] for row in read_by_name(tmp_path)] == expected

    for name in ("ranks", "blocks"):
        rows = pq.read_table(tmp_path / name)
        pq.write_to_dataset(
            rows.take(np.arange(len(rows))[::-1].copy()), tmp_path / "moved" / name
        )
    with pytest.raises(ValueError, match="out of order"):
        read_token_files(spark, str(tmp_path / "moved"))


def test_handles_empty_input_and_rejects_existing_output(
    spark, word_vocabulary, tmp_path
):
    write_token_files(table(spark, []), word_vocabulary, str(tmp_path), end_id=1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, []), word_vocabulary, str(tmp_path), end_id=1)


def test_query_on_sample_data_uses_under_two_bytes_per_token(
    spark, sample_dir, word_ids, tmp_path
):
    expected, start = [], 0
    for doc_id, text in sorted(given(sample_dir, "documents", "doc_id", "text")):
        ids = np.array([*word_ids(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sort_rows(
        queries.token_file_index(spark, sample_dir, str(tmp_path))
    ) == sort_rows(expected)
    assert read_by_name(tmp_path) == expected
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("blocks/**/*.parquet"))
        < 1.8 * start
    )
