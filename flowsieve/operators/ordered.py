"""Running aggregates over ordered groups of any size.

A window processes each group in one task, which is only safe for a table known to be small.
Larger tables are split into consecutive blocks. Each block is aggregated, a window over those
aggregates computes each block's offset, and a window within each block produces the final values.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from flowsieve.functions.columns import column
from flowsieve.operators.reshape import union_all
from flowsieve.session import max_rows_per_task
from flowsieve.sources.scratch import Stored, store

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)

# Bounds the number of boundaries and the window over blocks. Past this limit, blocks grow instead.
_MAX_BLOCKS = 100_000


def with_preceding_aggregates(
    table: Stored,
    group_by: Sequence[str],
    order_by: str,
    agg_func: Callable[[Column], Column],
    outputs: Mapping[str, str],
) -> DataFrame:
    """For each `output: input` pair, add the aggregate of `input` over the group's preceding rows.

    `agg_func` must be able to merge its own partial results, like `F.sum` and `F.max`. Nulls sort
    first, and the first row of each group gets null.
    """
    group_cols = list(map(column, group_by))

    def aggregate_preceding(
        window: WindowSpec, columns: Mapping[str, str]
    ) -> dict[str, Column]:
        preceding = window.rowsBetween(*_PRECEDING_FRAME)
        return {
            name: agg_func(column(source)).over(preceding)
            for name, source in columns.items()
        }

    if table.n_rows <= max_rows_per_task(table.rows.sparkSession):
        group_window = Window.partitionBy(*group_cols).orderBy(column(order_by))
        return table.rows.withColumns(aggregate_preceding(group_window, outputs))

    blocked_df = _with_blocks(table, order_by)
    inputs = {name: name for name in outputs.values()}
    block_offsets = (
        blocked_df.groupBy(*group_cols, "_block")
        .agg(*(agg_func(column(name)).alias(name) for name in inputs))
        .withColumns(
            aggregate_preceding(
                Window.partitionBy(*group_cols).orderBy("_block"), inputs
            )
        )
    )
    # Prepend each block's offset to its window as an extra row to avoid a join.
    df = union_all([blocked_df.withColumn("_is_row", F.lit(True)), block_offsets])
    block_window = Window.partitionBy(*group_cols, "_block").orderBy(
        "_is_row", column(order_by)
    )
    return (
        df.withColumns(aggregate_preceding(block_window, outputs))
        .filter("_is_row")
        .drop("_is_row", "_block")
    )


def with_row_number(
    table: Stored, group_by: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Add `position`, the 1-based row number within each group in ascending `order_by` order."""
    df = table.rows.withColumns({"_order": F.struct(*order_by), "_one": F.lit(1)})
    counted_df = with_preceding_aggregates(
        table.narrowed(df), group_by, "_order", F.sum, {"position": "_one"}
    )
    position = F.coalesce("position", F.lit(0)) + 1
    return counted_df.withColumn("position", position).drop("_order", "_one")


def with_bins(
    df: DataFrame, output_col: str, input_col: str, n_rows: int, n_bins: float
) -> DataFrame:
    """Bucket `input_col` into about `n_bins` equal-frequency bins, numbered in ascending order.

    Bin boundaries are sampled from the table's `n_rows` rows. They only affect load balancing,
    never results.
    """
    numeric_df = df.withColumn("_place", column(input_col).cast("double") + 0.0)
    boundaries = set()
    if n_bins > 1:
        sample = (
            numeric_df.select("_place")
            .sample(n_bins / n_rows, seed=0)
            .dropna()
            .collect()
        )
        boundaries = {boundary for (boundary,) in sample if math.isfinite(boundary)}
    if not boundaries:
        return df.withColumn(output_col, F.lit(0.0))
    splits = [-math.inf, *sorted(boundaries), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol="_place", outputCol=output_col, handleInvalid="keep"
    )
    return bucketizer.transform(numeric_df).drop("_place").withMetadata(output_col, {})


def _with_blocks(table: Stored, order_by: str) -> DataFrame:
    """Add `_block` by bucketing a numeric sort key. Other types need a range-partitioning shuffle."""
    df = table.rows
    n_blocks = min(
        math.ceil(table.n_rows / max_rows_per_task(df.sparkSession)) * 2, _MAX_BLOCKS
    )
    if isinstance(df.schema[order_by].dataType, NumericType):
        return with_bins(
            df, "_block", order_by, table.n_rows, min(n_blocks, table.n_rows)
        )
    partitioned_df = df.repartitionByRange(n_blocks, column(order_by))
    return store(partitioned_df.withColumn("_block", F.spark_partition_id())).rows
