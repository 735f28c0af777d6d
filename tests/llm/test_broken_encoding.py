"""Tests for invalid UTF-8 text, which can come from web crawls or byte-span removal."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsieve.llm.chat import format_chats, decode_chats
from flowsieve.llm.packing import pack_documents
from flowsieve.llm.token_counts import apply_edits, count_tokens
from flowsieve.llm.token_files import read_token_files, write_token_files

# Synthetic, deliberately corrupt input: three truncated multi-byte sequences, one at the very end.
INVALID_UTF8 = b"caf\xc3 o\xe2\x80 \xc2"
DECODED_TEXT = INVALID_UTF8.decode(errors="replace")


@pytest.fixture
def docs(spark):
    return (
        spark.range(1)
        .toDF("doc_id")
        .withColumn("text", F.lit(INVALID_UTF8).cast("string"))
    )


def test_packing_replaces_invalid_utf8(docs, byte_vocabulary, byte_ids):
    (row,) = pack_documents(docs, byte_vocabulary, end_id=1).collect()
    assert np.frombuffer(row.ids, "<u4", row.n_tokens).tolist() == [
        *byte_ids(DECODED_TEXT),
        1,
    ]


def test_token_files_replace_invalid_utf8(
    spark, docs, word_vocabulary, word_ids, tmp_path
):
    write_token_files(docs, word_vocabulary, str(tmp_path), end_id=1)
    (row,) = read_token_files(spark, str(tmp_path)).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == [*word_ids(DECODED_TEXT), 1]


def test_token_counts_and_edits_replace_invalid_utf8(docs, byte_vocabulary, byte_ids):
    edits = F.array(F.struct(F.lit(0), F.lit(0), F.lit(INVALID_UTF8).cast("string")))
    (row,) = apply_edits(
        count_tokens(docs, byte_vocabulary), edits, byte_vocabulary
    ).collect()
    assert row.n_tokens_before == len(byte_ids(DECODED_TEXT))
    assert (row.text, row.n_tokens) == (
        2 * DECODED_TEXT,
        len(byte_ids(2 * DECODED_TEXT)),
    )


def test_chat_formatting_replaces_invalid_utf8(docs, byte_vocabulary):
    turns = docs.selectExpr(
        "doc_id AS conv_id", "0 AS turn", "'assistant' AS role", "text"
    )
    (row,) = decode_chats(
        format_chats(turns, byte_vocabulary), byte_vocabulary
    ).collect()
    assert row.loss_text == DECODED_TEXT
