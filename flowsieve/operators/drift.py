"""Exact distribution drift metrics for columns shared by two tables.

Both operators return, per column, the number of values compared (`n_old` and `n_new`) and a
`distance` from 0 to 1, which is null if either table has no values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.aggregates import sum_or_zero
from flowsieve.operators.ordered import with_preceding_aggregates
from flowsieve.operators.reshape import unpivot_as_strings, with_placeholder_rows
from flowsieve.operators.statistics import numeric_cells
from flowsieve.sources.scratch import Stored, store


def total_variation(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute total variation distance: half the L1 distance between category proportions."""
    counts = _paired_counts(
        unpivot_as_strings(old_df, columns), unpivot_as_strings(new_df, columns)
    ).rows
    frequencies = counts.withColumnsRenamed({"n_old": "old", "n_new": "new"})
    return _distances(
        counts, frequencies, columns, lambda abs_diff: F.sum(abs_diff) / 2
    )


def kolmogorov_smirnov(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the KS statistic: the maximum distance between the empirical CDFs of finite values."""
    counts = _paired_counts(
        numeric_cells(old_df, columns), numeric_cells(new_df, columns)
    )
    count_cols = {"old": "n_old", "new": "n_new"}
    cumulative = with_preceding_aggregates(
        counts, ["column_name"], "value", F.sum, count_cols
    )
    return _distances(
        counts.rows,
        cumulative.select("column_name", *count_cols).fillna(0),
        columns,
        F.max,
    )


def _paired_counts(old_values: DataFrame, new_values: DataFrame) -> Stored:
    combined = old_values.withColumn("is_old", F.lit(True)).unionByName(
        new_values.withColumn("is_old", F.lit(False))
    )
    return store(
        combined.groupBy("column_name", "value").agg(
            F.count_if("is_old").alias("n_old"),
            F.count_if(~F.col("is_old")).alias("n_new"),
        )
    )


def _distances(
    counts: DataFrame,
    frequencies: DataFrame,
    columns: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Normalize `old` and `new` by their totals and apply `agg_func` to the absolute differences."""
    # One row per compared column, so it is safe to broadcast.
    totals = (
        with_placeholder_rows(counts, columns)
        .groupBy("column_name")
        .agg(sum_or_zero("n_old").alias("n_old"), sum_or_zero("n_new").alias("n_new"))
    )
    abs_diff = F.abs(F.try_divide("old", "n_old") - F.try_divide("new", "n_new"))
    return (
        with_placeholder_rows(frequencies, columns)
        .join(F.broadcast(totals), "column_name")
        .groupBy("column_name", "n_old", "n_new")
        .agg(agg_func(abs_diff).alias("distance"))
    )
