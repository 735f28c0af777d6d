"""Linear and rank correlation between numeric columns."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flowsieve.functions.columns import all_of, applied, column
from flowsieve.functions.numbers import is_finite
from flowsieve.operators.joins import lookup_join
from flowsieve.operators.ordered import with_preceding_aggregates
from flowsieve.operators.reshape import union_all
from flowsieve.session import max_rows_per_task
from flowsieve.sources.scratch import Stored, store

_METHODS = ("pearson", "spearman")
_BLOCK_VALUE_COLUMNS = ("value", "column_id", "row block")


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson and Spearman correlations per column pair over the `n` all-finite rows.

    Ranks are exact, and ties get their average rank. They are computed per distinct value and for
    all columns at once, so the number of shuffles does not depend on the number of columns.
    Correlations with a constant column are null.
    """
    finite_df = df.select(
        *(column(name).cast("double").alias(name) for name in columns)
    )
    finite_df = finite_df.filter(all_of(applied(is_finite, name) for name in columns))
    indexed = store(finite_df.withColumn("row number", F.monotonically_increasing_id()))

    # Rows are unpivoted and pivoted back within blocks, each sized to fit in one task.
    n_blocks = max(
        math.ceil(indexed.n_rows * len(columns) / max_rows_per_task(df.sparkSession)), 1
    )
    values = store(_values_per_block(indexed.rows, columns, n_blocks)).rows
    indexed.release()
    counts = store(
        values.groupBy("column_id", "value").agg(F.sum("count").alias("count"))
    )
    ranks = lookup_join(
        values.select(*_BLOCK_VALUE_COLUMNS),
        _average_ranks(counts),
        ["value", "column_id"],
    )
    ranked_df = _ranked_rows(values, ranks, columns, n_blocks)

    # Centre and scale to keep the sums of products numerically stable. Constant columns stay zero.
    centred = {
        f"{method} {name}": F.lit(0.0) for method in _METHODS for name in columns
    }
    for column_id, _, n, mean, scale in _non_constant_column_stats(counts.rows):
        name = columns[column_id]
        centred[f"pearson {name}"] = (column(f"value {name}") - mean) / scale
        centred[f"spearman {name}"] = column(f"rank {name}") - (n + 1) / 2

    pairs = (
        F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            F.count("*").alias("n"),
            *(
                _cosine_similarity(f"{method} {a}", f"{method} {b}").alias(method)
                for method in _METHODS
            ),
        )
        for a, b in combinations(sorted(columns), 2)
    )
    return (
        ranked_df.withColumns(centred)
        .agg(F.array(*pairs).alias("pairs"))
        .select(F.inline("pairs"))
    )


def _values_per_block(
    indexed_df: DataFrame, columns: Sequence[str], n_blocks: int
) -> DataFrame:
    """Return each distinct `value` with its `count` and `row numbers`, per row block and column."""
    # Unlike `unpivot`, a generator preserves partitioning, so the aggregation needs no shuffle.
    cells = F.posexplode(F.array(*map(column, columns))).alias("column_id", "value")
    return (
        indexed_df.withColumn("row block", (F.col("row number") % n_blocks).cast("int"))
        .repartitionById(n_blocks, "row block")
        .select("row block", "row number", cells)
        .groupBy(*_BLOCK_VALUE_COLUMNS)
        .agg(
            F.count("*").alias("count"),
            F.collect_list("row number").alias("row numbers"),
        )
    )


def _ranked_rows(
    values: DataFrame, ranks: DataFrame, columns: Sequence[str], n_blocks: int
) -> DataFrame:
    """Pivot per-block values back into the original rows, with `value <name>` and `rank <name>`."""
    cells = (
        union_all([values, ranks])
        .repartitionById(n_blocks, "row block")
        .groupBy(*_BLOCK_VALUE_COLUMNS)
        .agg(
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in ("rank", "row numbers")
            )
        )
        .withColumn("row number", F.explode("row numbers"))
    )
    return cells.groupBy("row block", "row number").agg(
        *(
            F.max(F.when(F.col("column_id") == column_id, F.col(field))).alias(
                f"{field} {name}"
            )
            for field in ("value", "rank")
            for column_id, name in enumerate(columns)
        )
    )


def _average_ranks(counts: Stored) -> DataFrame:
    cumulative_df = with_preceding_aggregates(
        counts, ["column_id"], "value", F.sum, {"n_below": "count"}
    )
    rank = F.coalesce("n_below", F.lit(0)) + (F.col("count") + 1) / 2
    return cumulative_df.select("column_id", "value", rank.alias("rank"))


def _non_constant_column_stats(counts: DataFrame) -> list[Row]:
    """Collect (id, distinct count, row count, mean, max absolute value) per non-constant column."""
    stats = counts.groupBy("column_id").agg(
        F.count("*").alias("n_distinct"),
        F.sum("count"),
        F.sum(F.col("value") * F.col("count")) / F.sum("count"),
        F.max(F.abs("value")),
    )
    return sorted(stats.filter(F.col("n_distinct") > 1).collect())


def _cosine_similarity(a: str, b: str) -> Column:
    """Return a cosine similarity aggregate, which equals the correlation for centred columns."""
    return F.try_divide(
        F.sum(column(a) * column(b)), applied(_l2_norm, a) * applied(_l2_norm, b)
    )


def _l2_norm(values: Column) -> Column:
    return F.sqrt(F.sum(values * values))
