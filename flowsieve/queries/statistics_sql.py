"""DuckDB SQL reference queries for `flowsieve.queries.statistics`."""

from itertools import combinations, permutations

from flowsieve.queries.sql_fragments import (
    STAGES,
    VALUE_SUMMARY_AGGREGATES,
    count_where,
    render_per_column,
    union_per_column,
)
from flowsieve.schema import (
    ADDRESS_COLUMNS,
    CATEGORICAL_COLUMNS,
    LOCAL_FLAG_COLUMNS,
    MEASURE_COLUMNS,
)

_FINITE_MEASURES = union_per_column(
    "SELECT *, '$' AS column_name, $ AS value FROM flow_archive WHERE isfinite($)",
    MEASURE_COLUMNS,
)

NUMERIC_SUMMARY_BY_TACTIC = f"""
SELECT label_tactic, column_name, {VALUE_SUMMARY_AGGREGATES} FROM {_FINITE_MEASURES} GROUP BY ALL"""

_AVERAGE_RANK = (
    "rank() OVER (ORDER BY $) + (count(*) OVER (PARTITION BY $) - 1) / 2 AS rank_$"
)
_CORRELATION = """
SELECT '{0}' AS column_a, '{1}' AS column_b, count(*) AS n,
    if(min({0}) < max({0}) AND min({1}) < max({1}), corr({0}, {1}), NULL) AS pearson,
    if(pearson IS NULL, NULL, corr(rank_{0}, rank_{1})) AS spearman
FROM ranked"""

NUMERIC_CORRELATIONS = f"""
WITH ranked AS (
    SELECT *, {render_per_column(_AVERAGE_RANK, MEASURE_COLUMNS)} FROM flow_archive
    WHERE {render_per_column("isfinite($)", MEASURE_COLUMNS, " AND ")}
) {" UNION ALL ".join(_CORRELATION.format(*pair) for pair in combinations(sorted(MEASURE_COLUMNS), 2))}"""

NUMERIC_HISTOGRAMS = f"""
WITH buckets AS (
    SELECT bucket::INT AS bucket,
        CASE bucket WHEN -1 THEN '-inf'::DOUBLE WHEN 0 THEN 0 ELSE pow(2, bucket - 1) END AS lowest
    FROM range(-1, 1025) AS numbers(bucket)
)
SELECT column_name, label_binary, bucket, count(*) AS n,
    sum(count(*)) OVER (histogram ORDER BY bucket) / sum(count(*)) OVER histogram
        AS cumulative_share
FROM {_FINITE_MEASURES} ASOF JOIN buckets ON value >= lowest
GROUP BY column_name, label_binary, bucket
WINDOW histogram AS (PARTITION BY column_name, label_binary)"""

STATISTICAL_OUTLIERS = f"""
SELECT row_id, column_name, value, q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence, if(value < lower_fence, 'low', 'high') AS side
FROM (
    SELECT *, quantile_cont(value, 0.25) OVER peers AS q1,
        quantile_cont(value, 0.75) OVER peers AS q3
    FROM {_FINITE_MEASURES} WHERE column_name IN ('duration', 'orig_bytes', 'resp_bytes')
    WINDOW peers AS (PARTITION BY proto, service, column_name))
WHERE value < lower_fence OR value > upper_fence"""

_DEPENDENCY = """
SELECT '{0}' AS determinant, '{1}' AS dependent, count(*) AS n_groups,
    coalesce(sum(n - n_agreeing), 0)::BIGINT AS n_violations, 1 - n_violations / sum(n) AS strength
FROM (
    SELECT sum(n) AS n, max(n) AS n_agreeing
    FROM (SELECT {0}, count(*) AS n FROM flow_archive GROUP BY {0}, {1}) GROUP BY {0})"""
_DEPENDING = (
    *CATEGORICAL_COLUMNS,
    "dest_port_zeek",
    "label_binary",
    "label_tactic",
    "label_technique",
)

COLUMN_DEPENDENCIES = " UNION ALL ".join(
    _DEPENDENCY.format(*pair) for pair in permutations(_DEPENDING, 2)
)

_INFORMATION = """
SELECT '$' AS column_name, count(DISTINCT [$]) AS n_categories,
    coalesce(avg(log2(n_both * n_all / (n_value * n_label))), 0) AS information_bits,
    information_bits / nullif(avg(log2(n_all / n_label)), 0) AS explained_share
FROM (
    SELECT $, count(*) OVER () AS n_all, count(*) OVER (PARTITION BY $) AS n_value,
        count(*) OVER (PARTITION BY label_binary) AS n_label,
        count(*) OVER (PARTITION BY $, label_binary) AS n_both
    FROM flow_archive)"""
_INFORMING = (
    *ADDRESS_COLUMNS,
    "dest_port_zeek",
    *CATEGORICAL_COLUMNS,
    *LOCAL_FLAG_COLUMNS,
    "label_tactic",
)

LABEL_INFORMATION = f"SELECT * FROM {union_per_column(_INFORMATION, _INFORMING)}"

_DRIFT = f"""
SELECT '$' AS column_name, '{{metric}}' AS metric, coalesce(sum(n_old), 0)::BIGINT AS n_archive,
    coalesce(sum(n_new), 0)::BIGINT AS n_delivery, {{distance}} AS distance
FROM (
    SELECT {count_where("is_old")} AS n_old, {count_where("NOT is_old")} AS n_new,
        abs(sum(n_old) OVER ({{span}}) / nullif(sum(n_old) OVER (), 0)
            - sum(n_new) OVER ({{span}}) / nullif(sum(n_new) OVER (), 0)) AS gap
    FROM (SELECT true AS is_old, $ FROM flow_archive UNION ALL SELECT false, $ FROM cleaned)
    WHERE {{condition}} GROUP BY $)"""
_CATEGORY_DRIFT = _DRIFT.format(
    metric="total_variation",
    distance="sum(gap) / 2",
    span="PARTITION BY $",
    condition="true",
)
_MEASURE_DRIFT = _DRIFT.format(
    metric="kolmogorov_smirnov",
    distance="max(gap)",
    span="ORDER BY $",
    condition="isfinite($)",
)
_DRIFTING = ("proto", "service", "conn_state", "label_binary", "label_tactic")

DELIVERY_DRIFT = f"""{STAGES}
SELECT * FROM {union_per_column(_CATEGORY_DRIFT, _DRIFTING)} UNION ALL
SELECT * FROM {union_per_column(_MEASURE_DRIFT, MEASURE_COLUMNS)}"""
