from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from flowsieve.llm import tokenizer
from flowsieve.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from flowsieve.llm.tokenizer import Encoder, Vocabulary, tokenizer_path
from tests.llm.corpora import generate_text

EDGE_CASE_CHARS = [*" \n\t\r\v\x00\x1c\x85\xa0\u1680\u2003\u3000\u0301'sΣİ9.é語🙂"]
EDGE_CASE_CHARS += ["  ", "'ll", "<|endoftext|>", "a,", "Z!"]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=3), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def encoder(request) -> Encoder:
    return Encoder(Path(tokenizer_path(request.param)).read_text(encoding="utf-8"))


def check(encoder: Encoder, texts: list[str]) -> None:
    encoded = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids.tolist() for ids in np.split(encoded.ids, encoded.offsets[1:])[:-1]]
    assert actual == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None, max_examples=300)
@for_all(st.lists(TEXTS, max_size=5))
def test_piecewise_encoding_matches_full_text_encoding(encoder, texts):
    check(encoder, texts)


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizer, "_CACHE_BYTES", 2_000)
    for seed in range(5):
        check(encoder, [generate_text(seed, 500), generate_text(0, 100)])


def test_token_bytes_match_tokenizer_decode_for_all_ids():
    encoder = Encoder(Path(tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8"))
    token_bytes = encoder.spellings.to_pylist()
    decoded = [
        encoder.tokenizer.decode([token_id], skip_special_tokens=False)
        for token_id in range(50_257)
    ]
    assert [token.decode(errors="replace") for token in token_bytes] == decoded
    text = "".join(
        map(chr, [*range(0x800), *range(0x800, 0xD800, 99), 0xE000, 0xF000, 0x1F642])
    )
    assert (
        b"".join(
            token_bytes[token_id] for token_id in encoder.encode(pa.array([text])).ids
        )
        == text.encode()
    )


def test_rejects_tokenizer_incompatible_with_whitespace_splitting(spark, tmp_path):
    prefixing_tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    prefixing_tokenizer.normalizer = normalizers.Prepend("^")
    prefixing_tokenizer.save(str(tmp_path / "marking.json"))
    with pytest.raises(ValueError, match="white space"):
        Vocabulary.load(spark, str(tmp_path / "marking.json"))
