"""DuckDB SQL reference queries for `flowsieve.queries.reports`."""

from flowsieve.queries import sql_fragments as sql
from flowsieve.queries.sql_fragments import (
    STAGES,
    is_constant,
    count_where,
    union_per_column,
)
from flowsieve.schema import FLOW_COLUMNS

_COLUMNS = union_per_column(
    f"""SELECT '$' AS column_name, {is_constant("$")} AS is_constant, count($) = 0 AS all_null,
        count(*) - count($) AS n_null FROM cleaned""",
    FLOW_COLUMNS,
)

CONSTANT_COLUMNS = f"{STAGES} SELECT column_name, is_constant, all_null FROM {_COLUMNS}"

CLEANING_REPORT = f"""{STAGES}
SELECT rows_in, rows_out, rows_in - rows_out AS rows_removed,
    100 * rows_out / nullif(rows_in, 0) AS retention_pct, cols_in, cols_out, n_null, dedup_key
FROM (
    SELECT (SELECT count(*) FROM raw_flows) AS rows_in, (SELECT count(*) FROM cleaned) AS rows_out,
        count(*)::INT AS cols_in, ({count_where("NOT is_constant")})::INT AS cols_out,
        sum(if(is_constant, 0, n_null))::BIGINT AS n_null,
        (SELECT dedup_key FROM choice) AS dedup_key
    FROM {_COLUMNS})"""

STAGE_FUNNEL = f"""{STAGES}, stages(stage_no, stage) AS (
    VALUES (1, 'required'), (2, 'duplicate'), (3, 'address'), (4, 'range')
), removals AS (
    SELECT 'required' AS stage, row_id FROM typed WHERE NOT {sql.IS_COMPLETE}
    UNION ALL SELECT stage, row_id FROM checked
), counted AS (
    SELECT stage_no, stage, count(row_id) AS rows_removed,
        (SELECT count(*) FROM raw_flows) - (sum(count(row_id)) OVER (ORDER BY stage_no))::BIGINT
            AS rows_out
    FROM stages LEFT JOIN removals USING (stage) GROUP BY stage_no, stage
)
SELECT stage_no, stage, rows_out + rows_removed AS rows_in, rows_removed, rows_out FROM counted"""

INVALID_IP_TOP = f"""{STAGES}, bad AS (
    SELECT if({sql.matches_ip_pattern("src_ip_zeek")}, 'dest_ip_zeek', 'src_ip_zeek') AS column_name,
        if(column_name = 'src_ip_zeek', src_ip_zeek, dest_ip_zeek) AS value
    FROM checked WHERE stage = 'address'
)
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INT AS position,
    value, count(*) AS n, (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS n_invalid
FROM bad GROUP BY column_name, value QUALIFY position <= 10"""

LABEL_VALUE_AUDIT = f"""{STAGES}
SELECT label_binary AS raw_label, count(*) AS n, {sql.attack("label_binary")} AS mapped_to,
    label_binary IS NOT NULL AND NOT mapped_to
        AND {sql.token("label_binary")} NOT IN {sql.BENIGN_LABEL_VALUES} AS is_unknown
FROM checked WHERE stage IS NULL GROUP BY label_binary"""

UNKNOWN_LABEL_AUDIT = f"SELECT raw_label, n FROM ({LABEL_VALUE_AUDIT}) WHERE is_unknown"

_LABEL_COUNTS = union_per_column(
    "SELECT '$' AS column_name, $::VARCHAR AS value, count(*) AS n FROM cleaned GROUP BY $",
    ("label_binary", "label_tactic", "proto"),
)

LABEL_DISTRIBUTION = f"""{STAGES}
SELECT *, 100 * n / (SELECT count(*) FROM cleaned) AS pct,
    (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value))::INT AS position
FROM {_LABEL_COUNTS}
QUALIFY count(*) OVER (PARTITION BY column_name) > 1
    AND (position <= 10 OR column_name <> 'label_tactic')"""

ATTACK_RATIO = f"""{STAGES}
SELECT count(*) AS n_rows, {count_where("label_binary")} AS n_attack,
    100 * avg(label_binary::INT) AS attack_pct
FROM cleaned"""

_TWIN_MATCHES = f"""
SELECT '$' AS twin_column, '$_zeek' AS main_column, count(*) AS n_rows,
    {count_where("$_zeek = {twin}")} AS n_match, n_match / n_rows AS match_rate
FROM cleaned HAVING NOT {is_constant("$")} AND NOT {is_constant("$_zeek")}"""

TWIN_MATCH_RATES = f"""{STAGES}
SELECT * FROM {union_per_column(_TWIN_MATCHES.format(twin="$"), ("src_ip", "dest_ip"))} UNION ALL
SELECT * FROM {union_per_column(_TWIN_MATCHES.format(twin=sql.number("$")), ("src_port", "dest_port"))}"""

_VARYING_NUMBERS = union_per_column(
    f"""SELECT '$' AS column_name, $ AS value FROM cleaned
        WHERE NOT (SELECT {is_constant("$")} FROM cleaned)""",
    sql.NUMBER_COLUMNS,
)

NUMERIC_SUMMARY = f"""{STAGES}
SELECT column_name, {sql.VALUE_SUMMARY_AGGREGATES} FROM {_VARYING_NUMBERS} GROUP BY column_name"""

TIME_COVERAGE = f"""{STAGES}
SELECT min(datetime) AS first_seen, max(datetime) AS last_seen,
    (epoch_us(last_seen) - epoch_us(first_seen)) // 86400000000 AS days_covered,
    count(*) - count(datetime) AS n_undated
FROM cleaned"""
