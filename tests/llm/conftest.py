"""Fixtures for vocabularies, reference encoders from `tokenizers`, and a spy on `store`."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from flowsieve.llm import execution
from flowsieve.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from flowsieve.llm.tokenizer import Vocabulary, tokenizer_path
from flowsieve.sources.scratch import Stored, store


def make_reference_encoder(name: str) -> Callable[[str | None], list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def byte_vocabulary(spark: SparkSession) -> Vocabulary:
    return Vocabulary.load(spark, tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_vocabulary(spark: SparkSession) -> Vocabulary:
    return Vocabulary.load(spark, tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="session")
def byte_ids() -> Callable[[str | None], list[int]]:
    return make_reference_encoder(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_ids() -> Callable[[str | None], list[int]]:
    return make_reference_encoder(WORD_TOKENIZER)


@pytest.fixture
def stored_steps(monkeypatch: pytest.MonkeyPatch) -> list[tuple[DataFrame, Stored]]:
    """Record each DataFrame materialized through `execution.store` during the test, with its result."""
    calls = []

    def store_spy(df: DataFrame, **metrics) -> Stored:
        calls.append((df, store(df, **metrics)))
        return calls[-1][1]

    monkeypatch.setattr(execution, "store", store_spy)
    return calls
