"""A blocked Bloom filter stored as a table, so it is not limited by a single machine's memory.

Each key hashes to one 256-bit block and sets two bits in each of its four words (Putze, Sanders
and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The filter is built with a
grouped `bit_or` and probed with a join on the block index.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import all_of, column
from flowsieve.operators.joins import lookup_join
from flowsieve.sources.scratch import Stored

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_BLOCK_BYTES_IN_MEMORY = 64

# Two bytes per key, for a false positive rate of about 0.15%.
_KEYS_PER_BLOCK = 16


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of the non-null keys, with `n_blocks`, `block` and the word columns."""
    keys = df.select(column(key)).dropna()
    n_blocks = F.lit(keys.count() // _KEYS_PER_BLOCK + 1).cast("bigint")
    return (
        keys.groupBy(_block(column(key), n_blocks).alias("block"))
        .agg(
            *(
                F.bit_or(mask).alias(word)
                for word, mask in _bit_masks(column(key)).items()
            )
        )
        .withColumn("n_blocks", n_blocks)
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Flag keys found in a materialized filter, with rare false positives and no false negatives."""
    n_blocks = bloom_filter.agg(F.max("n_blocks")).first()[0] or 1
    words = bloom_filter.select(F.col("block").alias("_block"), *_WORD_COLUMNS)
    blocks = Stored(words, n_blocks, n_blocks * _BLOCK_BYTES_IN_MEMORY)
    probe_df = df.withColumn("_block", _block(column(key), F.lit(n_blocks)))
    bits_are_set = all_of(
        F.col(word).bitwiseAND(mask).eqNullSafe(mask)
        for word, mask in _bit_masks(column(key)).items()
    )
    return lookup_join(probe_df, blocks, ["_block"], "left").select(
        *map(column, df.columns),
        (column(key).isNotNull() & bits_are_set).alias(flag_col)
    )


def _block(key: Column, n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), key), n_blocks)


def _bit_masks(key: Column) -> dict[str, Column]:
    """Return the key's two-bit mask per word. Each bit position is a six-bit slice of one hash."""
    key_hash = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(8)
    )
    bits = [F.call_function("shiftleft", one, position) for position in positions]
    return {
        word: bits[index].bitwiseOR(bits[index + 4])
        for index, word in enumerate(_WORD_COLUMNS)
    }
