"""Joins that handle key skew by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import all_of, column
from flowsieve.operators.sketches import frequent_values
from flowsieve.session import max_broadcast_bytes, shuffle_partitions, max_rows_per_task
from flowsieve.sources.scratch import Stored, store

# Minimum fraction of rows for a key to count as hot, which bounds the number of hot keys.
_MIN_HOT_KEY_FRACTION = 0.0005


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Stored,
    on: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` with a `lookup` table that has few rows per key.

    The lookup table is materialized to measure its size. If it is small, it is broadcast and `df`
    is not shuffled. Otherwise both sides are shuffled, with hot keys salted across all partitions.
    `how` is `inner`, `left`, `left_semi` or `left_anti`. Join key types must match on both sides.

    Detecting hot keys requires a scan of the keys of `df`. When chaining lookups, pass the original
    input as `keys_from` so that this scan does not recompute the earlier joins.
    """
    stored = lookup if isinstance(lookup, Stored) else store(lookup)
    if stored.n_bytes <= max_broadcast_bytes(df.sparkSession):
        return _join(df, F.broadcast(stored.rows), on, how, match_nulls)
    hot_hashes = _find_hot_key_hashes(df if keys_from is None else keys_from, on)
    if not hot_hashes:
        return _join(df, stored.rows.hint("merge"), on, how, match_nulls)

    # Derive the salt from the input partition ID so that it is deterministic across task retries.
    n_salts = shuffle_partitions(df.sparkSession)
    is_hot = F.xxhash64(*map(column, on)).isin(hot_hashes)
    row_salt = F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    replicated_lookup = stored.rows.withColumn("_salt", all_salts).hint("merge")
    salted_df = df.withColumn("_salt", row_salt)
    return _join(salted_df, replicated_lookup, [*on, "_salt"], how, match_nulls).drop(
        "_salt"
    )


def skew_join(
    left: DataFrame, right: DataFrame | Stored, on: Sequence[str]
) -> DataFrame:
    """Inner join two tables that may have hot keys on either or both sides.

    `right` is broadcast if it is small. Otherwise each side's hot keys are salted across all
    partitions, and the other side's matching rows are replicated for every salt.
    """
    stored = right if isinstance(right, Stored) else store(right)
    if stored.n_bytes <= max_broadcast_bytes(left.sparkSession):
        return left.join(F.broadcast(stored.rows), list(on))
    n_salts = shuffle_partitions(left.sparkSession)
    join_keys = list(on)
    sides = [left, stored.rows]
    for side, df in enumerate((left, stored.rows)):
        if hot_hashes := _find_hot_key_hashes(df, on):
            salt_col = f"_salt_{side}"
            is_hot = F.xxhash64(*map(column, on)).isin(hot_hashes)
            row_salt = F.pmod(F.hash(*map(column, df.columns)), F.lit(n_salts))
            all_salts = F.explode(
                F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
            )
            sides[side] = sides[side].withColumn(
                salt_col, F.when(is_hot, row_salt).otherwise(0)
            )
            sides[1 - side] = sides[1 - side].withColumn(salt_col, all_salts)
            join_keys.append(salt_col)
    return sides[0].join(sides[1].hint("merge"), join_keys).drop(*join_keys[len(on) :])


def _find_hot_key_hashes(df: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of keys that would each fill at least half a shuffle partition."""
    spark = df.sparkSession
    min_fraction = max(0.5 / shuffle_partitions(spark), _MIN_HOT_KEY_FRACTION)
    hashes = df.select(F.xxhash64(*map(column, on)).alias("key"))
    hot_keys = frequent_values(hashes, ["key"], min_fraction).filter(
        F.col("approx_count") > max_rows_per_task(spark)
    )
    return [row.value for row in hot_keys.collect()]


def _join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    key_aliases = {name: f"_key_{index}" for index, name in enumerate(on)}
    condition = all_of(
        (
            column(name).eqNullSafe(column(alias))
            if match_nulls
            else column(name) == column(alias)
        )
        for name, alias in key_aliases.items()
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
