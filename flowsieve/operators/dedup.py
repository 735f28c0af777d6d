"""Duplicate detection and deduplication. All operators here treat null keys as one group."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.aggregates import is_constant
from flowsieve.functions.columns import applied, column, unique_column_name
from flowsieve.operators.joins import lookup_join
from flowsieve.operators.reshape import normalize_negative_zero

ALL_COLUMNS = "all_columns"


class DedupKey(NamedTuple):
    """A deduplication key: its name in reports and the columns that identify a record."""

    name: str
    columns: tuple[str, ...]


def choose_dedup_key(
    columns: Sequence[str],
    primary_key: str,
    fallback_key: str,
    primary_is_complete: bool,
) -> DedupKey:
    """Choose the primary key if fully populated, else the fallback if present, else all columns.

    The choice applies to the whole table, so a single missing ID changes the key of every row.
    """
    if primary_key in columns and primary_is_complete:
        return DedupKey(primary_key, (primary_key,))
    if fallback_key in columns:
        return DedupKey(fallback_key, (fallback_key,))
    return DedupKey(ALL_COLUMNS, tuple(columns))


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`.

    Spark applies the rank limit both before and after the shuffle, so even a key with billions
    of duplicates shuffles only one row per input task.
    """
    window = Window.partitionBy(*(normalize_negative_zero(df, name) for name in keys))
    sort_cols = [column(item) if isinstance(item, str) else item for item in order_by]
    rank_col = unique_column_name("_copy", df.columns)
    row_number = F.row_number().over(window.orderBy(*sort_cols))
    return (
        df.withColumn(rank_col, row_number).filter(F.col(rank_col) == 1).drop(rank_col)
    )


def keep_first_with_counts(
    df: DataFrame, key: Column, row_id: str, **aggregates: Column
) -> DataFrame:
    """Keep the row with the lowest `row_id` per key, adding `n_copies` and per-key `aggregates`.

    Only keys and IDs are grouped. The wide rows are joined on the unique ID, which has no skew.
    """
    groups = df.groupBy(key.alias("_key")).agg(
        F.min(column(row_id)).alias(row_id),
        F.count("*").alias("n_copies"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return df.join(groups.drop("_key"), row_id)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], row_id: str, first_id_col: str
) -> DataFrame:
    """Return the keys that occur more than once, each with its lowest `row_id` in `first_id_col`."""
    return (
        df.groupBy(*map(column, keys))
        .agg(F.min(column(row_id)).alias(first_id_col), F.count("*").alias("_n_copies"))
        .filter(F.col("_n_copies") > 1)
        .drop("_n_copies")
    )


def find_conflicting_duplicates(
    df: DataFrame, key: str, row_id: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Find the keys whose rows differ in `compare_cols`, treating null as a distinct value.

    Returns the key, `n_rows`, `n_versions`, `first_row_id` and the sorted `differing_columns`.
    """
    duplicate_keys = find_duplicate_keys(df, [key], row_id, "_first").drop("_first")
    value_cols = sorted(name for name in compare_cols if name != key)
    versions = (
        lookup_join(df, duplicate_keys, [key], "left_semi", match_nulls=True)
        .groupBy(column(key), *map(column, value_cols))
        .agg(F.count("*").alias("_n_rows"), F.min(column(row_id)).alias("_first"))
    )
    differing_cols = F.array(
        *(F.when(~applied(is_constant, name), name) for name in value_cols)
    )
    return (
        versions.groupBy(column(key))
        .agg(
            F.sum("_n_rows").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min("_first").alias("first_row_id"),
            F.array_compact(differing_cols).alias("differing_columns"),
        )
        .filter(F.col("n_versions") > 1)
    )
