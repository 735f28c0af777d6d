"""Column profiling: data types, null counts, constant columns and match rates between columns."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from flowsieve.functions.aggregates import (
    is_constant,
    most_frequent,
    sum_if,
    sum_or_zero,
)
from flowsieve.functions.columns import applied, column
from flowsieve.functions.numbers import percentage
from flowsieve.functions.parsing import (
    is_number,
    parse_boolean,
    parse_integer,
    parse_number,
)
from flowsieve.functions.text import strip
from flowsieve.functions.times import DAY, whole_seconds_between
from flowsieve.operators.frequencies import value_counts
from flowsieve.operators.reshape import (
    unpivot_columns,
    per_column_aggregate,
    map_columns,
    summarize_columns,
    with_placeholder_rows,
)
from flowsieve.sources.tables import create_small_dataframe

_PARSERS = {"bigint": parse_integer, "double": parse_number, "boolean": parse_boolean}


def table_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's `data_type`, along with the table's `n_rows` and `n_cols`."""
    return df.agg(F.count("*").alias("n_rows")).select(
        F.explode(_column_type_map(df, columns)).alias("column_name", "data_type"),
        "n_rows",
        F.lit(len(columns)).alias("n_cols"),
    )


def observe_aggregates(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Compute `df.agg(*aggregates)` as observed metrics, avoiding an extra scan.

    Returns the DataFrame to write in place of `df`, and a function that fetches the single-row
    result after the write.
    """
    observation = Observation()
    ddl = df.agg(*aggregates).schema.toDDL()

    def get_metrics() -> DataFrame:
        return create_small_dataframe(
            df.sparkSession, [tuple(observation.get.values())], ddl
        )

    return df.observe(observation, *aggregates), get_metrics


def null_counts(
    df: DataFrame, columns: Sequence[str], metrics: DataFrame | None = None
) -> DataFrame:
    """Return `n_null` per column. Pass `null_count_aggregate` results as `metrics` to skip the scan."""
    return summarize_columns(df, columns, _null_stats, metrics)


def null_count_aggregate(
    columns: Sequence[str], condition: Column | None = None
) -> Column:
    """Build the aggregate for `null_counts`, optionally limited to rows matching `condition`."""
    return per_column_aggregate(
        columns,
        (
            _null_stats
            if condition is None
            else partial(_conditional_null_stats, condition)
        ),
    )


def null_total(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with `n_null`, the total null count across the given columns."""
    return null_counts(df, columns).agg(F.sum("n_null").alias("n_null"))


def column_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows`, `n_null`, `is_constant` and `data_type` for each column.

    Null counts as a value: an all-null column is constant, but one value mixed with nulls is not.
    """
    summary = summarize_columns(df, columns, _null_and_constant_stats)
    return summary.withColumn(
        "data_type", _column_type_map(df, columns)[F.col("column_name")]
    )


def observe_column_summary(
    df: DataFrame, columns: Sequence[str], fault: str
) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Observe the `column_summary` of rows whose `fault` column is null, avoiding an extra scan.

    Returns the DataFrame to write in place of `df`, and a function that fetches the summary
    after the write.
    """
    observation = Observation()
    dtypes = dict(df.dtypes)
    column_stats = F.array(
        *(applied(_valid_value_stats, name, fault) for name in columns)
    )
    n_rows = F.count_if(column(fault).isNull())
    observed_df = df.observe(
        observation, n_rows.alias("n_rows"), column_stats.alias("figures")
    )

    def get_summary() -> DataFrame:
        metrics = observation.get
        n_rows = metrics["n_rows"]
        rows = (
            (
                name,
                n_rows,
                n_rows - n,
                n == 0 or (n == n_rows and all_equal),
                dtypes[name],
            )
            for name, (n, all_equal) in zip(columns, metrics["figures"], strict=True)
        )
        ddl = "column_name string, n_rows long, n_null long, is_constant boolean, data_type string"
        return create_small_dataframe(df.sparkSession, rows, ddl)

    return observed_df, get_summary


def drop_constant_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop any of the given columns that are constant. Eagerly scans the table once."""
    constant_stats = column_summary(df, columns).filter("is_constant").collect()
    return df.drop(*(row.column_name for row in constant_stats))


def type_inference_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's inferred type, null count and parseable value count per type.

    Picks the narrowest of `bigint`, `double` and `boolean` that fits all values, else `string`.
    A column with no values is inferred as `double`.
    """
    value = F.col("value")
    has_boolean_length = F.octet_length(value).between(len("true"), len("false"))
    unpivoted_df = unpivot_columns(df, columns).withColumn(
        "is_number", is_number(value)
    )
    counts = unpivoted_df.groupBy("column_name").agg(
        F.count("*").alias("n_rows"),
        F.count_if(value.isNull()).alias("n_missing"),
        F.count(F.when(F.col("is_number"), parse_integer(value))).alias("n_integer"),
        F.count_if("is_number").alias("n_number"),
        F.count(F.when(has_boolean_length, parse_boolean(value))).alias("n_boolean"),
    )
    count_cols = counts.columns[1:]
    n_values = F.col("n_rows") - F.col("n_missing")
    inferred_type = (
        F.when(n_values == 0, "double")
        .when(F.col("n_integer") == n_values, "bigint")
        .when(F.col("n_number") == n_values, "double")
        .when(F.col("n_boolean") == n_values, "boolean")
        .otherwise("string")
    )
    return (
        with_placeholder_rows(counts, columns)
        .groupBy("column_name")
        .agg(*(sum_or_zero(name).alias(name) for name in count_cols))
        .select("column_name", inferred_type.alias("inferred_type"), *count_cols)
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert each string column to its inferred type. Eagerly scans those columns once."""
    type_stats = type_inference_stats(df, columns).collect()
    for type_name, parse in _PARSERS.items():
        matching_cols = [
            row.column_name for row in type_stats if row.inferred_type == type_name
        ]
        df = map_columns(df, matching_cols, parse)
    return df


def value_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile string columns: exact value and distinct counts, top value, lengths and padding."""
    value, n = F.col("value"), F.col("n")
    return (
        with_placeholder_rows(value_counts(df, columns), columns)
        .groupBy("column_name")
        .agg(
            sum_or_zero(n).alias("n_values"),
            F.count(value).alias("n_distinct"),
            most_frequent(value, n).alias("top_value"),
            F.coalesce(F.max(n), F.lit(0)).alias("top_n"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            sum_if(strip(value) != value, n).alias("n_padded"),
        )
    )


def match_rates(
    df: DataFrame, column_pairs: Mapping[str, str], metrics: DataFrame | None = None
) -> DataFrame:
    """Return the fraction of rows with equal values for each `duplicate: main` column pair in `df`.

    A null on either side is a mismatch. Strings are parsed as numbers if the other column is
    numeric. Pairs with a constant column are uninformative and are excluded. Pass
    `match_rate_aggregate` results as `metrics` to skip the scan.
    """
    return (
        (metrics or df.agg(match_rate_aggregate(df, column_pairs)))
        .select(F.inline("pairs"))
        .filter(~F.col("is_void"))
        .drop("is_void")
        .withColumn("match_rate", F.col("n_match") / F.col("n_rows"))
    )


def match_rate_aggregate(df: DataFrame, column_pairs: Mapping[str, str]) -> Column:
    """Build the aggregate for `match_rates`."""
    pair_stats = [
        F.struct(
            F.lit(duplicate),
            F.lit(main),
            F.count("*"),
            F.count_if(
                _cast_for_comparison(df, duplicate, main)
                == _cast_for_comparison(df, main, duplicate)
            ),
            applied(is_constant, duplicate) | applied(is_constant, main),
        )
        for duplicate, main in column_pairs.items()
        if {duplicate, main} <= set(df.columns)
    ]
    fields = "twin_column string, main_column string, n_rows long, n_match long, is_void boolean"
    return F.array(*pair_stats).cast(f"array<struct<{fields}>>").alias("pairs")


def true_rate(df: DataFrame, flag_col: str) -> DataFrame:
    """Return one row with `n_rows`, `n_true` and `true_pct` for a boolean column."""
    counts = df.agg(
        F.count("*").alias("n_rows"), F.count_if(column(flag_col)).alias("n_true")
    )
    return counts.withColumn("true_pct", percentage(F.col("n_true"), F.col("n_rows")))


def time_coverage(
    df: DataFrame, timestamp_col: str, metrics: DataFrame | None = None
) -> DataFrame:
    """Return one row with the min and max timestamps, full 24-hour days spanned and null count.

    Pass `time_coverage_aggregates` results as `metrics` to skip the scan.
    """
    first_seen = F.timestamp_micros("first_micros")
    last_seen = F.timestamp_micros("last_micros")
    return (metrics or df.agg(*time_coverage_aggregates(timestamp_col))).select(
        first_seen.alias("first_seen"),
        last_seen.alias("last_seen"),
        F.floor(whole_seconds_between(first_seen, last_seen) / DAY).alias(
            "days_covered"
        ),
        "n_undated",
    )


def time_coverage_aggregates(timestamp_col: str) -> list[Column]:
    """Build the `time_coverage` aggregates. Epoch microseconds round-trip through Python losslessly."""
    micros = F.unix_micros(column(timestamp_col))
    return [
        F.min(micros).alias("first_micros"),
        F.max(micros).alias("last_micros"),
        F.count_if(column(timestamp_col).isNull()).alias("n_undated"),
    ]


def _column_type_map(df: DataFrame, columns: Sequence[str]) -> Column:
    dtypes = dict(df.dtypes)
    return F.map_from_arrays(
        F.lit(list(columns)), F.lit([dtypes[name] for name in columns])
    )


def _null_count(value: Column) -> Column:
    return (F.count("*") - F.count(value)).alias("n_null")


def _null_stats(value: Column) -> Column:
    return F.struct(_null_count(value))


def _conditional_null_stats(condition: Column, value: Column) -> Column:
    return F.struct(F.count_if(condition & value.isNull()).alias("n_null"))


def _null_and_constant_stats(value: Column) -> Column:
    return F.struct(
        F.count("*").alias("n_rows"),
        _null_count(value),
        is_constant(value).alias("is_constant"),
    )


def _valid_value_stats(value: Column, fault: str) -> Column:
    valid = F.when(column(fault).isNull(), value)
    return F.struct(
        F.count(valid).alias("n"), (F.min(valid) == F.max(valid)).alias("are_same")
    )


def _cast_for_comparison(df: DataFrame, name: str, other_name: str) -> Column:
    data_type = df.schema[name].dataType
    other_type = df.schema[other_name].dataType
    if isinstance(data_type, StringType) and isinstance(other_type, NumericType):
        return applied(parse_number, name)
    return column(name)
