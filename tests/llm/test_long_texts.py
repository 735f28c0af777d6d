"""Run a synthetic 3 MB document through operators whose own tests have no input that large."""

import hashlib

import pytest

from flowsieve.llm import queries
from flowsieve.llm.simhash import find_near_duplicates
from tests.llm import by_definition
from tests.llm.corpora import generate_text, table
from tests.llm.test_chat import conversations
from tests.llm.test_packing import unpack_sequences


@pytest.fixture(scope="module")
def text() -> str:
    return generate_text(1, 450_000)


def test_fingerprint(spark, text):
    (row,) = find_near_duplicates(table(spark, [(1, text)])).collect()
    assert row.fingerprint % 2**64 == by_definition.simhash(text)


def test_packing(spark, text, byte_ids):
    sequences = sorted(queries.training_sequences(table(spark, [(1, text)])).collect())
    assert unpack_sequences(sequences, 2048) == [(1, [*byte_ids(text), 1])]


def test_chat_formatting(spark, text):
    (row,) = queries.chat_round_trip(
        conversations(spark, [(1, 0, "assistant", text)])
    ).collect()
    assert row.loss_sha256 == hashlib.sha256(text.encode()).hexdigest()
