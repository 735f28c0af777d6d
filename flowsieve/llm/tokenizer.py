"""Text encoding with a Hugging Face `tokenizers` vocabulary.

Pre-tokenizers always split between a visible character and following whitespace, and most also
split between a letter and punctuation. Texts are split at those boundaries into pieces, mostly
single words, and each worker caches the token ids of the pieces it has encoded. The result matches
encoding the whole text, at a fraction of the cost.
"""

import hashlib
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowsieve.llm.arrays import (
    binary_array,
    byte_to_char_offsets,
    flatten_bytes,
    text_slices,
)

ENCODING_BYTES = 5 * 2**20

_CACHE_BYTES = 48 * 2**20
_CUT_BEFORE = np.isin(np.arange(256), list(b" \t\n\r"))
_PUNCTUATION = b'!"#$%&)*,-./:;?'
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Byte-level vocabularies map whitespace and non-printable bytes to U+0100, U+0101 and so on.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
_BYTE_OF = dict(enumerate(_INVISIBLE_BYTES, 0x100))
_PROBE = "It's  a test,\n\n\tof 12 cuts:   né \r\nend "


@dataclass(frozen=True)
class Encoded:
    """Token ids for a batch of texts, stored in one flat array.

    Piece `p` starts at `data[cuts[p]]` and its token ids start at `ids[id_starts[p]]`. Text `t`
    consists of pieces `bounds[t]:bounds[t + 1]`.
    """

    data: np.ndarray
    cuts: np.ndarray
    ids: np.ndarray
    id_starts: np.ndarray
    bounds: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each text in `ids`, followed by the total token count."""
        return self.id_starts[self.bounds]


class Encoder:
    """A tokenizer with a size-limited cache of encoded pieces."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4"
        )
        self._pieces = self._ids = pa.array([], pa.large_binary())
        self._ends_word = np.isin(
            np.arange(256), list(filter(self._stands_apart, _PUNCTUATION))
        )

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode whole texts without adding special tokens. Null texts produce no tokens."""
        data, offsets = flatten_bytes(texts)
        splits = self._safe_cuts(data, offsets)
        pieces = binary_array(data, splits).dictionary_encode()
        ids, starts = flatten_bytes(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        bounds = np.searchsorted(splits, offsets)
        return Encoded(
            data,
            splits,
            ids.view(self.id_type),
            starts // self.id_type.itemsize,
            bounds,
        )

    def survives_cuts(self, text: str) -> bool:
        """Return whether whole-text encoding, piecewise encoding and `encode` give the same ids."""
        encoded = self.encode(pa.array([text]))
        pieces = (
            binary_array(encoded.data, encoded.cuts).cast(pa.large_string()).to_pylist()
        )
        piecewise = self.tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        expected = self.tokenizer.encode(text, add_special_tokens=False)
        return expected.ids == piecewise.ids == encoded.ids.tolist()

    @cached_property
    def spellings(self) -> pa.Array:
        """The raw bytes of each token, indexed by id. Only valid for byte-level vocabularies."""
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        token_bytes = [
            token.translate(_BYTE_OF).encode("latin-1", "replace") for token in tokens
        ]
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            token_bytes[token_id] = token.content.encode()
        return pa.array(token_bytes, pa.large_binary())

    def _stands_apart(self, punct_byte: int) -> bool:
        """Return whether this punctuation mark always starts a new pre-token after a letter."""
        tokenizer = self.tokenizer
        sample = f"a{chr(punct_byte)}"
        special = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if chr(punct_byte) in special or not tokenizer.pre_tokenizer:
            return False
        combined, *per_char = map(
            tokenizer.pre_tokenizer.pre_tokenize_str, [sample, *sample]
        )
        return [text for text, _ in combined] == [
            text for tokens in per_char for text, _ in tokens
        ]

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the text boundaries and the offsets where the adjacent bytes allow a split."""
        is_split = np.zeros(len(data) + 1, bool)
        is_visible = data > ord(" ")
        is_split[1:-1] = is_visible[:-1] & ~is_visible[1:]
        control_idx = np.flatnonzero(data < ord(" "))
        is_split[control_idx] &= _CUT_BEFORE[data[control_idx]]
        # In UTF-8, non-ASCII whitespace starts with C2 (two bytes) or E1 to E3 (three bytes).
        is_split[np.flatnonzero(data == 0xC2) + 2] = False
        is_split[np.flatnonzero((data >= 0xE1) & (data <= 0xE3)) + 3] = False
        punct_idx = np.flatnonzero(is_visible & (data <= max(_PUNCTUATION)))
        is_split[punct_idx] = (
            self._ends_word[data[punct_idx]] & _IS_LETTER[data[punct_idx - 1]]
        )
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _recall(self, unique_pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as bytes, encoding and storing any cache misses."""
        while self._pieces.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Frequent pieces tend to be cached early, so evict the newer half.
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        input_idx = pc.index_in(self._pieces, unique_pieces).fill_null(-1).to_numpy()
        hit_idx = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(unique_pieces), -1)
        cache_idx[input_idx[hit_idx]] = hit_idx
        misses = unique_pieces.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._pieces) + np.arange(len(misses))
        new_ids = [
            self._encode_each(misses[chunk]) for chunk in text_slices(misses, 2**19)
        ]
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_idx)

    def _encode_each(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece, concatenating at safe split points as fewer strings encode faster."""
        data, offsets = flatten_bytes(pieces)
        bounds = np.setdiff1d(
            offsets, self._safe_cuts(data, offsets[[0, -1]])[1:-1], True
        )
        chunks = binary_array(data, bounds).cast(pa.large_string()).to_pylist()
        encoding = self.tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        chunk_starts = byte_to_char_offsets(data, bounds)
        chunk_idx = np.array(encoding.word_ids, np.int64)
        starts = chunk_starts[chunk_idx] + np.array(
            [start for start, _ in encoding.offsets], np.int64
        )
        # A trailing whitespace token may be reported as an empty span at the end of its chunk.
        starts = np.minimum(starts, chunk_starts[chunk_idx + 1] - 1)
        id_starts = np.searchsorted(starts, byte_to_char_offsets(data, offsets))
        return binary_array(np.array(encoding.ids, self.id_type), id_starts)


_encoder_cache: dict[str, Encoder] = {}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition broadcast to the executors."""

    digest: str
    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a tokenizer JSON file. Raises `ValueError` if its tokens span multiple words."""
        definition = Path(path).read_text(encoding="utf-8")
        digest = hashlib.sha256(definition.encode()).hexdigest()
        vocabulary = cls(digest, spark.sparkContext.broadcast(definition))
        if not vocabulary.encoder().survives_cuts(_PROBE):
            raise ValueError(
                f"the tokenizer {path} does not split text before white space"
            )
        return vocabulary

    def encoder(self) -> Encoder:
        """Return the per-process encoder, cached across tasks until another vocabulary is used."""
        encoder = _encoder_cache.get(self.digest)
        if encoder is None:
            _encoder_cache.clear()
            encoder = _encoder_cache[self.digest] = Encoder(self.definition.value)
        return encoder


def sanitize_text(text: Column) -> Column:
    """Prepare text for an `Encoder`: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of the file `name` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("give the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, name)
