"""Value counts and top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import column
from flowsieve.operators.reshape import unpivot_as_strings


def value_counts(
    df: DataFrame, columns: Sequence[str], keep_nulls: bool = False
) -> DataFrame:
    """Return the row count `n` per column and distinct `value`, with values cast to strings."""
    values = unpivot_as_strings(df, columns)
    if not keep_nulls:
        values = values.filter(F.col("value").isNotNull())
    return values.groupBy("column_name", "value").agg(F.count("*").alias("n"))


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], k: int, *order_by: Column | str
) -> DataFrame:
    """Return each group's top `k` rows with `position`. Each task shuffles at most `k` per group."""
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def top_counts(
    counts: DataFrame, group_by: str, count_col: str, tiebreakers: Sequence[str], k: int
) -> DataFrame:
    """Return each group's top `k` rows by count, with their `position` and the group's `total`.

    Equal counts are ordered by the `tiebreakers` columns. The group column must not be null.
    """
    totals = counts.groupBy(group_by).agg(F.sum(count_col).alias("total"))
    return top_k_per_group(counts, [group_by], k, F.desc(count_col), *tiebreakers).join(
        totals, group_by
    )


def first_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first `n` rows in the given order, numbered by `position`.

    Only the first sort column is scanned in full. This yields an upper bound that lets the scan
    of the remaining columns skip nearly every file.
    """
    sort_cols = list(map(column, order_by))
    first_values = df.select(sort_cols[0]).orderBy(sort_cols[0]).limit(n)
    (upper_bound,) = first_values.agg(F.max(sort_cols[0])).first()
    candidates = df.filter(sort_cols[0].isNull() | (sort_cols[0] <= upper_bound))
    return top_k_per_group(candidates, [], n, *sort_cols).select(
        "position", *map(column, df.columns)
    )
