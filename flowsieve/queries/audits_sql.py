"""Reference DuckDB SQL for `flowsieve.queries.audits`."""

from flowsieve.queries import sql_fragments as sql
from flowsieve.queries.sql_fragments import (
    STAGES,
    count_where,
    render_per_column,
    given,
    union_per_column,
)
from flowsieve.schema import (
    ADDRESS_COLUMNS,
    FLOW_COLUMNS,
    LOCAL_FLAG_COLUMNS,
    PORT_COLUMNS,
)

_FATES = f"""{STAGES}, fates AS (
    SELECT typed.*, if({sql.IS_COMPLETE}, stage, 'required') AS stage, dedup_key, first_row_id
    FROM typed LEFT JOIN (SELECT row_id, stage, dedup_key, first_row_id FROM checked) USING (row_id)
)"""

QUARANTINE_REJECTED_ROWS = f"""{_FATES}, blamed AS (
    SELECT row_id, stage, if(stage = 'duplicate', first_row_id, NULL) AS first_row_id, CASE
        {render_per_column("WHEN $ IS NULL THEN '$'", (*ADDRESS_COLUMNS, "proto"), " ")}
        WHEN stage = 'duplicate' THEN dedup_key
        {render_per_column(f"WHEN NOT {sql.matches_ip_pattern('$')} THEN '$'", ADDRESS_COLUMNS, " ")}
        {render_per_column("WHEN $ IS NULL OR $ < 0 OR $ > 65535 THEN '$'", PORT_COLUMNS, " ")}
        {render_per_column("WHEN $ < 0 THEN '$'", sql.COUNTER_COLUMNS, " ")} END AS failed_column
    FROM fates WHERE stage IS NOT NULL
)
SELECT row_id, source_file, stage, failed_column,
    CASE failed_column {render_per_column("WHEN '$' THEN $", FLOW_COLUMNS, " ")} END AS raw_value, first_row_id
FROM blamed JOIN raw_flows USING (row_id)"""

RULE_VIOLATION_OVERLAP = f"""{STAGES}, flagged AS (
    SELECT row_id, NOT {sql.IS_COMPLETE} AS missing_required,
        uid IS NOT NULL AND row_id > min(row_id) OVER (PARTITION BY uid) AS repeated_uid,
        {render_per_column(f"($ IS NOT NULL AND NOT {sql.matches_ip_pattern('$')})", ADDRESS_COLUMNS, " OR ")} AS bad_address,
        NOT {sql.in_range(PORT_COLUMNS)} AS bad_port,
        NOT {sql.in_range(sql.COUNTER_COLUMNS)} AS negative_counter
    FROM typed
)
SELECT * EXCLUDE (row_id), count(*) AS n, min(row_id) AS first_row_id FROM flagged GROUP BY ALL"""

FILE_QUALITY_SCORECARD = f"""{_FATES}
SELECT source_file, count(*) AS rows_in,
    {render_per_column(count_where("stage = '$'") + " AS n_$", ("required", "duplicate", "address", "range"))},
    {count_where("stage IS NULL")} AS rows_kept, 100 * rows_kept / rows_in AS retention_pct,
    {count_where(f"stage IS NULL AND {sql.attack('label_binary')}")} AS n_attack,
    min(datetime) FILTER (WHERE stage IS NULL) AS first_seen,
    max(datetime) FILTER (WHERE stage IS NULL) AS last_seen
FROM fates GROUP BY source_file"""

_NULLS = union_per_column(
    """SELECT '$' AS column_name, (SELECT count(*) - count($) FROM raw_flows) AS n_raw,
        (SELECT count(*) - count($) FROM typed) AS n_typed,
        (SELECT count(*) - count($) FROM filled) AS n_filled,
        (SELECT count(*) - count($) FROM cleaned) AS n_clean""",
    FLOW_COLUMNS,
)

NULL_COUNTS_BY_STAGE = f"""{STAGES}
SELECT coalesce(column_name, '*') AS column_name,
    {render_per_column("sum($)::BIGINT AS $", ("n_raw", "n_typed", "n_filled", "n_clean"))}
FROM {_NULLS} GROUP BY ROLLUP (column_name)"""

_LOST_CELLS = union_per_column(
    f"""SELECT '$' AS column_name, raw_flows.$ AS raw_value FROM raw_flows JOIN typed USING (row_id)
        WHERE typed.$ IS NULL AND {given("raw_flows.$")} IS NOT NULL""",
    ("datetime", *sql.NUMBER_COLUMNS, *LOCAL_FLAG_COLUMNS),
)

CONVERSION_LOSSES = f"""{STAGES}
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, raw_value))::INT
        AS position,
    raw_value, count(*) AS n, (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS n_lost
FROM {_LOST_CELLS} GROUP BY column_name, raw_value QUALIFY position <= 10"""

_SPELLINGS = union_per_column(
    f"""SELECT '$' AS column_name, cleaned.$ AS value, {given("raw_flows.$")} AS spelling
        FROM cleaned JOIN raw_flows USING (row_id)""",
    ("proto", "conn_state"),
)

DISTINCT_PROTOCOLS_AND_STATES = f"""{STAGES}
SELECT column_name, value, list_sort(list_distinct(list(spelling))) AS spellings
FROM {_SPELLINGS} GROUP BY ALL"""

CLOCK_DISAGREEMENT = f"""{STAGES}, compared AS (
    SELECT source_file, CASE WHEN ts BETWEEN 0 AND 1e11
        THEN (floor(epoch(datetime)) - floor(ts))::BIGINT END AS shift
    FROM typed
)
SELECT source_file, count(*) AS n_rows, count(shift) AS n_compared,
    {count_where("abs(shift) > 1")} AS n_off,
    first(shift ORDER BY n DESC, shift) FILTER (WHERE abs(shift) > 1) AS usual_offset,
    max(abs(shift)) FILTER (WHERE abs(shift) > 1) AS max_abs_offset
FROM (SELECT *, count(*) OVER (PARTITION BY source_file, shift) AS n FROM compared)
GROUP BY source_file"""
