"""Reference DuckDB SQL for `flowsieve.queries.cleaning`."""

from flowsieve.queries import sql_fragments as sql
from flowsieve.queries.sql_fragments import STAGES, render_per_column
from flowsieve.schema import FLOW_COLUMNS

_NULL_IF_CONSTANT = (
    f"CASE WHEN NOT (SELECT {sql.is_constant('$')} FROM cleaned) THEN $ END AS $"
)

CLEAN_FLOWS = f"{STAGES} SELECT * FROM cleaned"

CLEAN_BRANCH_FLOWS = f"""{sql.BRANCH_STAGES}
SELECT row_id, {render_per_column(_NULL_IF_CONSTANT, sql.BRANCH_COLUMNS)} FROM cleaned"""

CLEAN_PROBE_FLOWS = f"""{sql.PROBE_STAGES}
SELECT row_id, {render_per_column(_NULL_IF_CONSTANT, sql.PROBE_COLUMNS)} FROM cleaned"""

_REMEDIES = {
    "datetime": "CASE WHEN datetime IS NULL AND ts BETWEEN 0 AND 1e11 "
    "THEN to_timestamp(floor(ts)) END",
    **{
        f"{alias}_zeek": f"CASE WHEN NOT {sql.matches_ip_pattern(f'{alias}_zeek')} "
        f"AND {sql.matches_ip_pattern(alias)} THEN {alias} END"
        for alias in ("src_ip", "dest_ip")
    },
    **{
        f"{alias}_zeek": f"CASE WHEN ({alias}_zeek BETWEEN 0 AND 65535) IS NOT TRUE "
        f"AND {sql.number(alias)} BETWEEN 0 AND 65535 THEN {sql.number(alias)} END"
        for alias in ("src_port", "dest_port")
    },
}
_REPAIRED = f"""(
    SELECT * REPLACE ({render_per_column("coalesce(new_$, $) AS $", _REMEDIES)}),
        flatten([{render_per_column("if(new_$ IS NULL, [], ['$'])", sorted(_REMEDIES))}]) AS repaired_columns
    FROM ({STAGES}
        SELECT *, {", ".join(f"{value} AS new_{name}" for name, value in _REMEDIES.items())}
        FROM typed))"""
REPAIR_FLOWS = f"""
{sql.cleaning_stages(_REPAIRED, FLOW_COLUMNS, "row_id, source_file, repaired_columns", True)}
SELECT * EXCLUDE (repaired_columns), repaired_columns FROM cleaned"""

UNION_EXPORTS = render_per_column(
    "SELECT '$' AS table_name, * FROM $",
    ("raw_flows", "branch_flows", "probe_flows"),
    " UNION ALL BY NAME ",
)

CONVERT_TYPES = f"{STAGES} SELECT * EXCLUDE (source_file) FROM typed"

HANDLE_MISSING_VALUES = f"{STAGES} SELECT * EXCLUDE (source_file) FROM filled"

VALIDATE_IP_ADDRESSES = f"""
SELECT row_id, src_ip_zeek, dest_ip_zeek, {sql.matches_ip_pattern("src_ip_zeek")} AS src_valid,
    {sql.matches_ip_pattern("dest_ip_zeek")} AS dest_valid, src_valid AND dest_valid AS keep
FROM raw_flows"""

FILTER_VALID_IPS = f"SELECT * FROM raw_flows WHERE {sql.HAS_VALID_ADDRESSES}"

FILTER_PORTS_AND_COUNTERS = f"""{STAGES}
SELECT row_id, src_port_zeek, dest_port_zeek, {render_per_column("coalesce($, 0) AS $", sql.COUNTER_COLUMNS)}
FROM typed WHERE {sql.in_range()}"""

STANDARDIZE_TEXT_AND_LABELS = f"""{STAGES}
SELECT row_id, {sql.standardized_select_list(["proto", "service", "conn_state", "label_binary"])} FROM typed"""
