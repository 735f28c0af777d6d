"""A Bloom filter over 64-bit hashes, built with Spark and probed with NumPy inside tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.execution import Batches, map_batches
from flowsieve.llm.words import combine_hashes
from flowsieve.session import max_broadcast_bytes

HashFunction = Callable[[pa.RecordBatch], np.ndarray]

# Two bytes per key gives a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_MIN_WORDS = 1024
_ONE_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_TWO_BIT_MASKS = (_ONE_BIT_MASKS[:, None] | _ONE_BIT_MASKS).ravel()


@dataclass(frozen=True)
class HashFilter:
    """A blocked Bloom filter that sets four bits of one word per key. Has no false negatives."""

    words: np.ndarray

    @classmethod
    def sized_for(cls, spark: SparkSession, n_keys: int) -> "HashFilter":
        """Create an empty filter sized for `n_keys`, capped at the broadcast limit."""
        n_words = min(
            n_keys // _KEYS_PER_WORD + _MIN_WORDS, max_broadcast_bytes(spark) // 8
        )
        return cls(np.zeros(max(n_words, 1), np.uint64))

    def with_keys(self, df: DataFrame, hashing: HashFunction) -> "HashFilter":
        """Return a copy with the keys of `df` added. The driver collects only aggregated words."""
        compute_slots = partial(_compute_batch_slots, hashing, len(self.words))
        slots = map_batches(df, compute_slots, "place bigint, bits bigint")
        word_indices, masks = (
            slots.groupBy("place").agg(F.bit_or("bits")).toArrow().columns
        )
        words = self.words.copy()
        words[word_indices.to_numpy()] |= masks.to_numpy().view(np.uint64)
        return HashFilter(words)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that the filter might contain."""
        word_indices, masks = _slots(keys, len(self.words))
        return self.words.take(word_indices) & masks == masks

    def __eq__(self, other: object) -> bool:
        return isinstance(other, HashFilter) and np.array_equal(self.words, other.words)


def stored_keys(batch: pa.RecordBatch) -> np.ndarray:
    """Read precomputed hashes from the `key` column, for use as a `HashFunction`."""
    return batch["key"].to_numpy().view(np.uint64)


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign each key to one of `n_buckets` buckets based on its high bits."""
    shift = np.uint64(32)
    return ((keys >> shift) * np.uint64(n_buckets) >> shift).view(np.int64)


def _slots(keys: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    hash_bits = (combine_hashes(keys, keys) >> np.uint64(40)).view(np.int64)
    return assign_buckets(keys, n_words), _TWO_BIT_MASKS.take(
        hash_bits >> 12
    ) | _TWO_BIT_MASKS.take(hash_bits & 4095)


def _compute_batch_slots(
    hashing: HashFunction, n_words: int, batches: Batches
) -> Iterator[dict]:
    for batch in batches:
        word_indices, masks = _slots(hashing(batch), n_words)
        yield {"place": word_indices, "bits": masks.view(np.int64)}
