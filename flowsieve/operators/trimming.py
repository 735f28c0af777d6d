"""Iterative sigma clipping on a log scale: remove outliers until none remain.

Rows are first aggregated into value counts. A low-cardinality group is then trimmed to convergence
in a single task. A larger group is trimmed by repeated Spark aggregations, which only need to track
the bounds of its remaining values.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.functions.columns import column
from flowsieve.functions.numbers import is_finite
from flowsieve.operators.joins import lookup_join
from flowsieve.operators.reshape import union_all
from flowsieve.session import max_rows_per_task
from flowsieve.sources.scratch import Stored, store

_TRIM_STATS_SCHEMA = "n_rows long, n_kept long, n_rounds int, min_kept double, max_kept double, mean_log double"


def trim_outliers(
    df: DataFrame, column_name: str, by: str, n_sigma: float = 3.0
) -> DataFrame:
    """Sigma-clip a column's positive finite values and return summary statistics per group.

    Each iteration removes values whose logarithm is more than `n_sigma` (at least 1) sample
    standard deviations from the mean. Returns the initial `n_rows`, the number of iterations that
    removed values (`n_rounds`), and `n_kept`, `min_kept`, `max_kept` and `mean_log` of the rest.
    """
    if n_sigma < 1:
        raise ValueError("trimming within one deviation could remove a whole group")
    value = column(column_name).cast("double")
    counts = store(
        df.where(is_finite(value) & (value > 0))
        .groupBy(column(by).alias("key"), value.alias("value"))
        .agg(F.count("*").alias("n"))
    )
    small_groups, large_results = counts.rows, []
    max_rows = max_rows_per_task(df.sparkSession)
    if counts.n_rows > max_rows:
        large_groups = store(_initial_state(counts.rows, more_values_than=max_rows))
        large_keys = large_groups.narrowed(large_groups.rows.select("key"))
        small_groups = lookup_join(
            counts.rows, large_keys, ["key"], "left_anti", match_nulls=True
        )
        large_results = _trim_across_tasks(counts.rows, large_groups, n_sigma)
    trimmed = _trim_within_tasks(small_groups, n_sigma)
    return (
        union_all([trimmed, *large_results])
        .select(*trimmed.columns)
        .withColumnRenamed("key", by)
    )


def _trim_within_tasks(counts: DataFrame, n_sigma: float) -> DataFrame:
    def trim_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        values = group["value"].to_numpy()
        weights = group["n"].to_numpy()
        n_rows, n_rounds = weights.sum(), 0
        while values.min() < values.max():
            deviations = np.log(values) - np.average(np.log(values), weights=weights)
            stddev = math.sqrt((weights * deviations**2).sum() / (weights.sum() - 1))
            is_inlier = np.abs(deviations) <= n_sigma * stddev
            if is_inlier.all():
                break
            values = values[is_inlier]
            weights = weights[is_inlier]
            n_rounds = n_rounds + 1
        mean = np.average(np.log(values), weights=weights)
        stats = (n_rows, weights.sum(), n_rounds, values.min(), values.max(), mean)
        return pd.DataFrame([key + stats])

    schema = StructType([counts.schema["key"], *StructType.fromDDL(_TRIM_STATS_SCHEMA)])
    return counts.groupBy("key").applyInPandas(trim_group, schema)


def _initial_state(counts: DataFrame, more_values_than: int) -> DataFrame:
    groups = counts.groupBy("key").agg(
        F.count("*").alias("n_distinct"),
        F.sum("n").alias("n_rows"),
        F.sum("n").alias("n_kept"),
        (F.sum(F.col("n") * F.log("value")) / F.sum("n")).alias("mean_log"),
    )
    return groups.where(F.col("n_distinct") > more_values_than).withColumns(
        {"n_rounds": F.lit(0), "low": F.lit(-math.inf), "high": F.lit(math.inf)}
    )


def _trim_across_tasks(
    counts: DataFrame, state: Stored, n_sigma: float
) -> list[DataFrame]:
    converged, n_active = [], state.n_rows
    while n_active:
        stats = store(
            _trim_once(counts, state, n_sigma), n_active=F.count_if("is_active")
        )
        converged.append(stats.rows.where(~F.col("is_active")))
        state = stats.narrowed(stats.rows.where("is_active"))
        n_active = stats.figures["n_active"]
    return converged


def _trim_once(counts: DataFrame, state: Stored, n_sigma: float) -> DataFrame:
    """Compute statistics for the values within each group's bounds, then tighten the bounds."""
    # Deviations from the previous mean are small, which keeps the sum of squares numerically stable.
    n = F.col("n")
    deviation = F.log("value") - F.col("mean_log")
    shift = F.sum(n * deviation) / F.sum(n)
    variance = F.try_divide(
        F.sum(n * deviation * deviation) - F.sum(n) * shift * shift, F.sum(n) - 1
    )
    mean = F.max("mean_log") + shift
    margin = n_sigma * F.sqrt(F.greatest(variance, F.lit(0.0)))
    stats = (
        lookup_join(counts, state, ["key"], match_nulls=True)
        .where(F.log("value").between(F.col("low"), F.col("high")))
        .groupBy("key")
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.sum(n).alias("n_kept"),
            (F.max("n_rounds") + (F.sum(n) < F.max("n_kept")).cast("int")).alias(
                "n_rounds"
            ),
            F.min("value").alias("min_kept"),
            F.max("value").alias("max_kept"),
            mean.alias("mean_log"),
            F.greatest(F.max("low"), mean - margin).alias("low"),
            F.least(F.max("high"), mean + margin).alias("high"),
        )
    )
    min_log = F.log("min_kept")
    max_log = F.log("max_kept")
    has_outliers = (min_log < F.col("low")) | (max_log > F.col("high"))
    return stats.withColumn("is_active", (min_log < max_log) & has_outliers)
