"""DataFrame reshaping operations that do not require a shuffle."""

from collections.abc import Callable, Hashable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.functions.columns import applied, column


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in `columns` that exist in `df`."""
    existing = set(df.columns)
    return [name for name in columns if name in existing]


def map_columns(
    df: DataFrame, columns: Iterable[str], func: Callable[..., Column], *args: Hashable
) -> DataFrame:
    """Replace each given column with `func(column, *args)`, skipping missing columns."""
    exprs = {name: applied(func, name, *args) for name in existing_columns(df, columns)}
    return df.withColumns(exprs) if exprs else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns in `schema`, filling missing ones with null."""
    existing = set(df.columns)
    return df.select(
        *(
            (
                column(field.name)
                if field.name in existing
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for field in schema
        )
    )


def normalize_negative_zero(df: DataFrame, name: str) -> Column:
    """Convert -0.0 to 0.0 so that equal values have the same binary and string representations."""
    is_floating = df.schema[name].dataType.typeName() in ("double", "float")
    return column(name) + 0.0 if is_floating else column(name)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into `column_name` and `value` rows, retaining the `keep` columns."""
    return df.unpivot(
        list(map(column, keep)), list(map(column, columns)), "column_name", "value"
    )


def unpivot_as_strings(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot like `unpivot_columns`, casting values to strings to support mixed column types."""
    return unpivot_columns(cast_to_string(df, columns), columns, keep)


def cast_to_string(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the given columns to strings, ensuring that equal values produce equal strings."""
    dtypes = dict(df.dtypes)
    casts = {
        name: normalize_negative_zero(df, name).cast("string")
        for name in columns
        if dtypes[name] != "string"
    }
    return df.withColumns(casts) if casts else df


def with_placeholder_rows(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls per `column_name` so that empty columns still appear after grouping."""
    column_name = F.explode(F.lit(list(columns)).cast("array<string>")).alias(
        "column_name"
    )
    return union_all(
        [counts, counts.sparkSession.range(0, 1, 1, 1).select(column_name)]
    )


def per_column_aggregate(
    columns: Sequence[str], agg_func: Callable[[Column], Column]
) -> Column:
    """Build the aggregate for `summarize_columns`: an array of `agg_func` results, one per column."""
    return F.array(*(applied(agg_func, name) for name in columns)).alias("summaries")


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    agg_func: Callable[[Column], Column],
    metrics: DataFrame | None = None,
) -> DataFrame:
    """Return one summary row per column, computed in a single scan.

    `agg_func` maps a column to a struct of aggregates, whose fields follow `column_name` in the
    output. Pass `per_column_aggregate` results as `metrics` to skip the scan.
    """
    summaries = metrics or df.agg(per_column_aggregate(columns, agg_func))
    summary_map = F.map_from_arrays(F.lit(list(columns)), "summaries")
    return summaries.select(
        F.explode(summary_map).alias("column_name", "summary")
    ).select("column_name", "summary.*")
