"""Helper for evaluating a column expression on a list of values."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flowsieve.sources.tables import create_small_dataframe
from tests.support.compare import collect_rows


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Sequence,
    data_type: str = "string",
) -> dict:
    """Evaluate a column expression and return a mapping from each input value to its result."""
    df = create_small_dataframe(spark, zip(values), f"value {data_type}")
    results = collect_rows(df.select(column_fn(F.col("value"))))
    return {value: result for value, (result,) in zip(values, results, strict=True)}
