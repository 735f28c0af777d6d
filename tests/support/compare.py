"""Helpers for comparing DataFrames regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples of Python values, with timestamps converted to UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_to_utc, row)) for row in zip(*columns, strict=True)]


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries keyed by column name."""
    return [dict(zip(df.columns, row, strict=True)) for row in collect_rows(df)]


def read_table_records(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dictionaries without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `df` has exactly the expected rows, with a 1e-9 relative tolerance for floats."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted((tuple(map(_to_utc, row)) for row in expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or row == tuple(
            map(_with_tolerance, expected_row)
        ), f"{row}\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` matches the columns, types and rows of `sql` run in DuckDB on `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        result = conn.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, expected_types, strict=True)), (
            df.dtypes,
            expected_types,
        )
        assert_rows(df, result.fetchall())


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _with_tolerance(value):
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True)
    return value


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding errors do not reorder rows."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    float_values = [value for value in row if isinstance(value, float)]
    return exact_values, [
        (1, 0.0) if math.isnan(value) else (0, value) for value in float_values
    ]
