import zlib

import numpy as np
import pytest

from flowsieve.llm import queries
from flowsieve.llm.packing import pack_documents
from tests.llm.corpora import sort_rows, given, edge_case_docs, generate_text, table


def unpack_sequences(sequences: list, length: int) -> list[tuple]:
    """Reconstruct the documents from packed sequences, asserting that they are contiguous."""
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert all(row.n_tokens == length for row in sequences[:-1])
    docs = []
    for row in sequences:
        token_ids, offset = np.frombuffer(row.ids, "<u4").tolist(), 0
        for piece in row.pieces:
            if piece.start == 0:
                docs.append((piece.doc_id, piece.doc_tokens, []))
            assert (piece.doc_id, piece.doc_tokens) == docs[-1][:2]
            assert (piece.offset, piece.start) == (
                offset,
                len(docs[-1][2]),
            ) and piece.length > 0
            docs[-1][2].extend(token_ids[offset : offset + piece.length])
            offset += piece.length
        assert offset == row.n_tokens
    assert all(n_tokens == len(token_ids) for _, n_tokens, token_ids in docs)
    return [(doc_id, token_ids) for doc_id, _, token_ids in docs]


@pytest.mark.parametrize(("length", "n_partitions"), [(2048, 9), (50, 2)])
def test_packs_every_token_exactly_once(
    spark, byte_vocabulary, byte_ids, length, n_partitions
):
    docs = edge_case_docs() + [(100 + n, generate_text(n, 7 * n)) for n in range(60)]
    docs_df = table(spark, docs, n_partitions)
    packed_df = pack_documents(docs_df, byte_vocabulary, end_id=1, length=length)
    unpacked = unpack_sequences(sorted(packed_df.collect()), length)
    assert sort_rows(unpacked) == sort_rows(
        (doc_id, [*byte_ids(text), 1]) for doc_id, text in docs
    )


@pytest.mark.parametrize(
    ("n_docs", "expected"),
    [
        (0, []),
        (8, [[1] * 8]),
        (11, [[1] * 8, [1] * 3 + [300] * 5]),
        (12, [[1] * 8, [1] * 4]),
    ],
)
def test_pads_only_last_sequence(spark, byte_vocabulary, n_docs, expected):
    docs_df = table(spark, [(n, "") for n in range(n_docs)])
    packed_df = pack_documents(docs_df, byte_vocabulary, end_id=1, length=8, pad_id=300)
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in sorted(packed_df.collect())
    ] == expected


def test_query_on_sample_data(spark, sample_dir, byte_ids):
    docs = given(sample_dir, "documents", "doc_id", "text")
    tokens_by_doc = {
        doc_id: np.array([*byte_ids(text), 1], "<u4") for doc_id, text in docs
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
    n_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert len({piece.sequence_id for piece in pieces}) == -(-n_tokens // 2048)
