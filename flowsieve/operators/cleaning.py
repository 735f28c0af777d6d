"""Row-level cleaning steps. They need no shuffle and work on batch and streaming DataFrames.

Columns missing from the input are skipped, except by `drop_null_rows`.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.addresses import has_ip_shape
from flowsieve.functions.columns import all_of, applied, column, evaluate_once
from flowsieve.functions.labels import ATTACK_LABEL_VALUES, is_attack
from flowsieve.functions.numbers import is_within
from flowsieve.functions.parsing import (
    parse_boolean,
    parse_number,
    parse_timestamp,
    parse_timestamp_as,
)
from flowsieve.functions.text import (
    MISSING_TOKENS,
    null_if_missing,
    strip_lower,
    strip_upper,
)
from flowsieve.operators.reshape import cast_to_string, map_columns, existing_columns

Bounds = Mapping[str, tuple[float | None, float | None]]


def nullify_tokens(
    df: DataFrame, names: Iterable[str], tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace string values that exactly match one of `tokens` with null."""
    return map_columns(
        df, _columns_of_type(df, names, "string"), null_if_missing, tuple(tokens)
    )


def coerce_numbers(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast the columns to double. Non-numeric values and NaN become null."""
    without_nan = map_columns(df, _columns_of_type(df, names, "double"), _null_if_nan)
    return _coerce(without_nan, names, "double", parse_number)


def coerce_timestamps(
    df: DataFrame, names: Sequence[str], layout: str | None = None
) -> DataFrame:
    """Parse the columns as ISO 8601 timestamps. Unparseable values become null.

    Pass a datetime pattern such as `MM/dd/yyyy HH:mm:ss` as `layout` to parse that format instead.
    """
    if layout:
        df = map_columns(
            df, _columns_of_type(df, names, "string"), parse_timestamp_as, layout
        )
    return _coerce(df, names, "timestamp", parse_timestamp)


def coerce_booleans(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast the columns to boolean. Values other than `true` or `false` become null."""
    return _coerce(df, names, "boolean", parse_boolean)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `ValueError` if any of the columns is missing from the DataFrame."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"the input lacks required columns: {', '.join(missing)}")


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return all_of(applied(F.isnotnull, name) for name in names)


def drop_null_rows(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the columns, which must all exist."""
    require_columns(df, names)
    return df.filter(all_not_null(names))


def fill_missing(df: DataFrame, fillers: Mapping[str, str | float]) -> DataFrame:
    """Replace nulls with each column's fill value."""
    filled = {
        name: applied(_fill_null, name, fillers[name])
        for name in existing_columns(df, fillers)
    }
    return df.withColumns(filled) if filled else df


def filter_valid_ip_rows(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep rows in which all the columns are formatted like an IP address."""
    return df.filter(
        all_of(applied(has_ip_shape, name) for name in existing_columns(df, names))
    )


def filter_in_range(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Keep rows whose values are non-null and within each column's inclusive bounds."""
    in_range = all_of(
        applied(is_within, name, *bounds[name]) for name in existing_columns(df, bounds)
    )
    # Without the generator, Spark would re-parse each number for every comparison.
    parsed = df.select(evaluate_once(F.struct(*map(column, df.columns))).alias("row"))
    return parsed.select("row.*").filter(in_range)


def standardize_text(
    df: DataFrame,
    lowercase_cols: Iterable[str] = (),
    uppercase_cols: Iterable[str] = (),
) -> DataFrame:
    """Trim the columns and convert them to lowercase or uppercase."""
    return map_columns(
        map_columns(df, lowercase_cols, strip_lower), uppercase_cols, strip_upper
    )


def normalize_label(
    df: DataFrame, name: str, attack_words: Sequence[str] = ATTACK_LABEL_VALUES
) -> DataFrame:
    """Replace a free-text label with a non-null attack flag."""
    return map_columns(
        cast_to_string(df, existing_columns(df, [name])),
        [name],
        is_attack,
        tuple(attack_words),
    )


def _columns_of_type(df: DataFrame, names: Iterable[str], type_name: str) -> list[str]:
    types = dict(df.dtypes)
    return [name for name in names if types.get(name) == type_name]


def _coerce(
    df: DataFrame,
    names: Sequence[str],
    type_name: str,
    parse: Callable[[Column], Column],
) -> DataFrame:
    typed_cols = _columns_of_type(df, names, type_name)
    cols_to_parse = [
        name for name in existing_columns(df, names) if name not in typed_cols
    ]
    return map_columns(cast_to_string(df, cols_to_parse), cols_to_parse, parse)


def _null_if_nan(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def _fill_null(value: Column, filler: str | float) -> Column:
    return F.coalesce(value, F.lit(filler))
