"""Approximate column profiling in a single pass with fixed memory, using Spark's mergeable sketches.

Each input task builds one sketch per column. The sketches are merged with a two-level aggregation,
so that no single task has to read all of them.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.numbers import is_finite
from flowsieve.operators.reshape import unpivot_columns, with_placeholder_rows

_MERGE_GROUPS = 256

# 2^15 HyperLogLog registers: 16 KB per sketch, and a standard error of 0.6%.
_HLL_BITS = 15

# KLL size at which the rank error stays below 0.0002 in 99% of runs.
_KLL_SIZE = 16384


def approx_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count (`n_values`) and its `approx_distinct` count."""
    values = unpivot_columns(df, columns).filter(F.col("value").isNotNull())
    sketches = distinct_sketches(values, ["column_name"], F.col("value"))
    estimates = sketches.withColumn("estimate", F.hll_sketch_estimate("sketch"))
    return (
        with_placeholder_rows(estimates, columns)
        .groupBy("column_name")
        .agg(F.sum("n").alias("n_values"), F.sum("estimate").alias("approx_distinct"))
        .fillna(0)
    )


def distinct_sketches(
    df: DataFrame, by: Sequence[str], *value_cols: Column
) -> DataFrame:
    """Return each group's row count `n` and a HyperLogLog `sketch` of `value_cols`."""
    return _aggregate_sketches(
        df, by, F.hll_sketch_agg(F.xxhash64(*value_cols), _HLL_BITS), F.hll_union_agg
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of each column's `n` finite values, within a rank error of 0.001.

    Each result is a value from the column, not an interpolation.
    """
    values = unpivot_columns(df, columns).filter(is_finite(F.col("value")))
    sketch_agg = F.kll_sketch_agg_double(F.col("value").cast("double"), _KLL_SIZE)
    sketches = _aggregate_sketches(
        values,
        ["column_name"],
        sketch_agg,
        lambda sketch: F.kll_merge_agg_double(sketch, _KLL_SIZE),
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([percent / 100 for percent in percents])
    )
    pairs = F.explode(F.map_from_arrays(F.lit(list(percents)), quantiles)).alias(
        "percent", "value"
    )
    return sketches.select("column_name", "n", pairs).select(
        "column_name", "percent", "n", "value"
    )


def frequent_values(df: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """Return each `value` making up at least `share` of a column's `n_values`, with its `approx_count`.

    The frequency error is under a tenth of `share`, so no value below 80% of `share` is returned.
    """
    # The sketch's error is at most 3.5 / max_items_tracked of the row count.
    max_items_tracked = F.lit(math.ceil(40 / share))
    k = F.lit(math.ceil(1.25 / share))
    sketches = _aggregate_sketches(
        unpivot_columns(df, columns).filter(F.col("value").isNotNull()),
        ["column_name"],
        F.call_function("approx_top_k_accumulate", F.col("value"), max_items_tracked),
        lambda sketch: F.call_function(
            "approx_top_k_combine", sketch, max_items_tracked
        ),
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), k)
    return (
        sketches.select(
            "column_name", "n", F.inline(top_k).alias("value", "approx_count")
        )
        .filter(F.col("approx_count") >= 0.9 * share * F.col("n"))
        .select("column_name", "value", F.col("n").alias("n_values"), "approx_count")
    )


def _aggregate_sketches(
    df: DataFrame,
    by: Sequence[str],
    sketch_agg: Column,
    merge: Callable[[Column], Column],
) -> DataFrame:
    return (
        df.withColumn("_merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy(*by, "_merge_group")
        .agg(F.count("*").alias("n"), sketch_agg.alias("sketch"))
        .groupBy(*by)
        .agg(F.sum("n").alias("n"), merge(F.col("sketch")).alias("sketch"))
    )
