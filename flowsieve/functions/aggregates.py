"""Aggregates with fixed-size state, which allow partial aggregation before a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_constant(value: Column) -> Column:
    """Check whether a group has at most one distinct value, counting null as a value."""
    n_non_null = F.count(value)
    return (n_non_null == 0) | (
        (n_non_null == F.count("*")) & (F.min(value) == F.max(value))
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum `value`, returning 0 if the group has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows matching `condition`, defaulting to 0."""
    return sum_or_zero(F.when(condition, value))


def most_frequent(value: Column, count: Column) -> Column:
    """Return the mode from pre-aggregated value counts, breaking ties by lowest value."""
    sort_key = F.struct((-count).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]
