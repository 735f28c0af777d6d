"""Arithmetic on measures that may be missing, infinite or very large."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check whether the value is finite. NaN fails too, because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def is_within(value: Column, lowest: float | None, highest: float | None) -> Column:
    """Check the value against inclusive bounds, where None is unbounded; false for null and NaN."""
    lower_bound = -math.inf if lowest is None else lowest
    upper_bound = math.inf if highest is None else highest
    return F.coalesce(value.between(lower_bound, upper_bound), F.lit(False))


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.when(is_finite(value), value).otherwise(0.0)


def log_size(value: Column) -> Column:
    """Return ln(1 + value), treating negative and non-finite values as 0."""
    return F.log1p(F.greatest(finite_or_zero(value), F.lit(0.0)))


def percentage(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, or null if `whole` is 0."""
    return F.try_divide(part * 100.0, whole)


def doubling_bucket(value: Column) -> Column:
    """Return a finite value's log2 bucket: -1 if negative, 0 for [0, 1), k for [2^(k-1), 2^k)."""
    # log2 is inexact near powers of two, so use it only to pick the boundary to compare against.
    nearest_exponent = F.rint(F.log2(value))
    bucket = nearest_exponent + (value >= F.pow(2.0, nearest_exponent)).cast("int")
    return F.when(value < 0, -1).when(value < 1, 0).otherwise(bucket.cast("int"))


def binary_entropy(p: Column) -> Column:
    """Return the entropy, in bits, of a flag that is true with probability `p`."""
    entropy = -p * F.log2(p) - (1 - p) * F.log2(1 - p)
    return F.when((p > 0) & (p < 1), entropy).otherwise(0.0)
