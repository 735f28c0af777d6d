"""DuckDB SQL reference queries for `flowsieve.queries.storage`."""

from flowsieve.queries.sql_fragments import (
    HAS_VALID_ADDRESSES,
    IS_COMPLETE,
    STAGES,
    attack,
    cleaning_stages,
    count_where,
    render_per_column,
    given,
    in_range,
)
from flowsieve.schema import (
    ADDRESS_COLUMNS,
    ARCHIVE_COLUMNS,
    CATEGORICAL_COLUMNS,
    FLOW_COLUMNS,
    ID_COLUMNS,
    TEXT_LABEL_COLUMNS,
)

EXPORT_FLOWS_CSV = f"""
SELECT * EXCLUDE (row_id)
    REPLACE ({render_per_column("nullif($, '') AS $", (*ID_COLUMNS, *ADDRESS_COLUMNS, *CATEGORICAL_COLUMNS, *TEXT_LABEL_COLUMNS))})
FROM flow_archive"""

PUBLISH_DAILY_TABLE = f"""{STAGES}
SELECT coalesce(strftime(make_timestamp(epoch_us(datetime)), '%Y-%m-%d'), 'undated') AS flow_day,
    count(*) AS n_flows, {count_where("label_binary")} AS n_attack,
    count(DISTINCT source_file) AS n_files, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM cleaned GROUP BY flow_day"""

MERGE_DELIVERY_INTO_ARCHIVE = f"""{STAGES}
SELECT 'archive' AS origin, row_id, {", ".join(ARCHIVE_COLUMNS)} FROM flow_archive
UNION ALL SELECT 'delivery', row_id, {", ".join(ARCHIVE_COLUMNS)}
FROM cleaned ANTI JOIN flow_archive USING (uid)"""

_IS_FAULTY = f"({IS_COMPLETE} AND {HAS_VALID_ADDRESSES} AND {in_range()}) IS NOT TRUE"

WITHDRAW_BAD_EXPORTS = f"""{STAGES}, sound_files AS (
    SELECT source_file FROM typed
    GROUP BY source_file HAVING 100 * {count_where(_IS_FAULTY)} <= 15 * count(*)
), remaining AS (
    FROM raw_flows SEMI JOIN sound_files USING (source_file)
), afterwards AS (
    {cleaning_stages("remaining", FLOW_COLUMNS, "row_id, source_file")} FROM cleaned
)
SELECT 'kept' AS change, * FROM afterwards SEMI JOIN cleaned USING (row_id)
UNION ALL SELECT 'added', * FROM afterwards ANTI JOIN cleaned USING (row_id)
UNION ALL SELECT 'removed', * FROM cleaned ANTI JOIN afterwards USING (row_id)"""

_CORRECTED_TEXT = (
    f"if(update_id IS NULL, flow.$, coalesce({given('latest.$')}, 'none')) AS $"
)

APPLY_LABEL_UPDATES = f"""
SELECT row_id, flow.uid,
    if(update_id IS NULL, flow.label_binary, {attack("latest.label_binary")}) AS label_binary,
    {render_per_column(_CORRECTED_TEXT, ("label_tactic", "label_technique", "label_cve"))}, update_id
FROM flow_archive AS flow LEFT JOIN (
    SELECT DISTINCT ON (uid) * FROM label_updates
    ORDER BY changed_at DESC NULLS LAST, update_id DESC
) AS latest ON flow.uid = latest.uid"""
