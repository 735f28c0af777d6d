"""DuckDB SQL reference queries for `flowsieve.queries.profiles`."""

from flowsieve.queries import sql_fragments as sql
from flowsieve.queries.sql_fragments import (
    STAGES,
    count_where,
    given,
    union_per_column,
    strip_whitespace,
)
from flowsieve.schema import FLOW_COLUMNS

FIRST_ROWS = """
SELECT (row_number() OVER (ORDER BY row_id))::INT AS position, * FROM raw_flows
QUALIFY position <= 5"""

_EVIDENCE = union_per_column(
    rf"""SELECT '$' AS column_name, count(*) AS n_rows, 32 AS n_cols,
        count(*) - count({given("$")}) AS n_missing,
        count(TRY_CAST(regexp_extract({strip_whitespace("$")}, '^[+-]?\d+\z') AS BIGINT)) AS n_integer,
        count({sql.number("$")}) AS n_number, count({sql.boolean("$")}) AS n_boolean
    FROM raw_flows""",
    FLOW_COLUMNS,
)

EXPLORE_RAW_FLOWS = f"""
SELECT column_name,
    CASE n_rows - n_missing WHEN 0 THEN 'double' WHEN n_integer THEN 'bigint'
        WHEN n_number THEN 'double' WHEN n_boolean THEN 'boolean' ELSE 'string'
    END AS inferred_type,
    * EXCLUDE (column_name)
FROM {_EVIDENCE}"""

_TYPES = union_per_column(
    """SELECT '$' AS column_name, lower(typeof(any_value($))) AS data_type, count(*) AS n_rows
    FROM typed""",
    FLOW_COLUMNS,
)

TABLE_PROFILE = f"""{STAGES}
SELECT column_name, replace(split_part(data_type, ' ', 1), 'varchar', 'string') AS data_type,
    n_rows, 32 AS n_cols
FROM {_TYPES}"""

_NULLS = union_per_column(
    "SELECT '$' AS column_name, count(*) - count($) AS n_null FROM filled", FLOW_COLUMNS
)

NULL_COUNTS = f"{STAGES} SELECT * FROM {_NULLS} WHERE n_null > 0"

NULL_TOTAL = f"{STAGES} SELECT sum(n_null)::BIGINT AS n_null FROM {_NULLS}"

_VALUE_PROFILE = f"""
SELECT '$' AS column_name, count(*) AS n_values, count(DISTINCT $) AS n_distinct,
    first($ ORDER BY n DESC, $) AS top_value, coalesce(max(n), 0) AS top_n,
    min(length($))::INT AS min_length, max(length($))::INT AS max_length,
    {count_where(f"$ <> {strip_whitespace('$')}")} AS n_padded
FROM (
    SELECT $, count(*) OVER (PARTITION BY $) AS n FROM raw_flows WHERE {given("$")} IS NOT NULL)"""

COLUMN_VALUE_PROFILE = f"SELECT * FROM {union_per_column(_VALUE_PROFILE, FLOW_COLUMNS)}"
