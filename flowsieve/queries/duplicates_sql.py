"""Reference DuckDB SQL for `flowsieve.queries.duplicates`."""

from flowsieve.queries import sql_fragments as sql
from flowsieve.queries.sql_fragments import STAGES, render_per_column, given
from flowsieve.schema import FLOW_COLUMNS

_FIRST_PER_KEY = """
SELECT *, count(*) OVER copies AS n_copies {more} FROM {table}
WINDOW copies AS (PARTITION BY {key}) QUALIFY row_id = min(row_id) OVER copies"""

DEDUP_BY_UID = _FIRST_PER_KEY.format(table="raw_flows", key=given("uid"), more="")

DEDUP_BY_COMMUNITY_ID = _FIRST_PER_KEY.format(
    table="branch_flows", key=given("community_id"), more=""
)

DEDUP_ALL_COLUMNS = _FIRST_PER_KEY.format(
    table="raw_flows",
    key=render_per_column(given("$"), FLOW_COLUMNS),
    more=", count(DISTINCT source_file) OVER copies AS n_files",
)

DEDUP_ADAPTIVE = f"""{STAGES}
SELECT * EXCLUDE (first_row_id, stage) FROM checked WHERE row_id = first_row_id"""

_KEY_CHOICE = """({stages}
SELECT '{table}' AS table_name, (SELECT dedup_key FROM choice) AS dedup_key,
    ({missing})::BIGINT AS n_missing_uid, count(*) AS rows_in,
    count(DISTINCT first_row_id) AS rows_out, rows_in - rows_out AS rows_removed
FROM checked)"""

DEDUP_KEY_CHOICE = " UNION ALL ".join(
    _KEY_CHOICE.format(stages=stages, table=table, missing=missing)
    for stages, table, missing in (
        (STAGES, "raw_flows", "count(*) - count(uid)"),
        (sql.BRANCH_STAGES, "branch_flows", "count(*) - count(uid)"),
        (sql.PROBE_STAGES, "probe_flows", "NULL"),
    )
)

DUPLICATE_CONFLICTS = f"""{STAGES}
SELECT uid, count(*) AS n_rows, count(DISTINCT ({", ".join(FLOW_COLUMNS)})) AS n_versions,
    min(row_id) AS first_row_id,
    list_sort(list_distinct([{render_per_column(f"if({sql.is_constant('$')}, NULL, '$')", FLOW_COLUMNS)}]))
        AS differing_columns
FROM typed WHERE uid IS NOT NULL GROUP BY uid HAVING n_versions > 1"""

LOST_CONNECTIONS = f"""{STAGES}
SELECT uid, min(row_id) AS first_row_id, arg_min(verdict, row_id) AS failed_stage,
    min(row_id) FILTER (WHERE verdict = 'valid') AS rescue_row_id,
    {sql.count_where("verdict = 'valid'")} AS n_valid
FROM (
    SELECT *, CASE WHEN NOT {sql.HAS_VALID_ADDRESSES} THEN 'address'
                   WHEN NOT {sql.in_range()} THEN 'range' ELSE 'valid' END AS verdict
    FROM filled WHERE uid IS NOT NULL)
GROUP BY uid HAVING failed_stage <> 'valid' AND n_valid > 0"""

_LABEL_SET = f"list_sort(list_distinct(list(nullif({given('$')}, 'none'))))"

MERGE_DUPLICATE_LABELS = f"""
SELECT uid, count(*) AS n_rows, min(row_id) AS first_row_id,
    bool_or({sql.attack("label_binary")}) AS is_attack,
    {render_per_column(_LABEL_SET, ["label_tactic"])} AS tactics,
    {render_per_column(_LABEL_SET, ["label_technique"])} AS techniques
FROM raw_flows WHERE {given("uid")} IS NOT NULL GROUP BY uid"""
