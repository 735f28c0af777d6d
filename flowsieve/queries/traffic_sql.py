"""DuckDB SQL reference queries for `flowsieve.queries.traffic`."""

from flowsieve.queries.sql_fragments import (
    HOST_FLOWS,
    STAGES,
    count_where,
    strip_whitespace,
    token,
)

PROTOCOL_ATTACK_SUMMARY = f"""{STAGES}
SELECT CASE grouping(proto, service) WHEN 0 THEN 'service' WHEN 1 THEN 'proto' ELSE 'all' END
        AS level,
    coalesce(proto, '*') AS proto, coalesce(service, '*') AS service, count(*) AS n_flows,
    {count_where("label_binary")} AS n_attack, 100 * n_attack / n_flows AS attack_pct,
    count(DISTINCT {strip_whitespace("src_ip_zeek")}) AS n_sources
FROM cleaned GROUP BY ROLLUP (proto, service) HAVING n_flows > 0"""

HOURLY_TRAFFIC = f"""
WITH flows AS (
    SELECT floor(epoch(datetime) / 3600)::BIGINT AS hour, label_binary,
        if(isfinite(orig_bytes), orig_bytes, 0) + if(isfinite(resp_bytes), resp_bytes, 0) AS bytes
    FROM flow_archive WHERE datetime IS NOT NULL
), hours AS (
    SELECT DISTINCT floor(hour / 24)::BIGINT * 24 + unnest(range(24)) AS hour FROM flows
)
SELECT to_timestamp(hour * 3600) AS hour_start, count(bytes) AS n_flows,
    {count_where("label_binary")} AS n_attack, coalesce(sum(bytes), 0) AS total_bytes,
    (SELECT count(*) FROM flows AS past WHERE past.hour BETWEEN hours.hour - 23 AND hours.hour)
        AS flows_24h
FROM hours LEFT JOIN flows USING (hour) GROUP BY hours.hour"""

CAPTURE_GAPS = """
SELECT lag(datetime) OVER (ORDER BY datetime) AS gap_start, datetime AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM flow_archive WHERE datetime IS NOT NULL QUALIFY gap_seconds > 600"""

_LISTED_TACTICS = f"""(
    SELECT DISTINCT row_id, {token("item")} AS tactic
    FROM flow_archive, unnest(string_split(mitre_attack_tactics, ',')) AS items(item))"""

LABEL_CONTRADICTIONS = f"""
SELECT row_id, 'attack_without_tactic' AS problem, uid FROM flow_archive
WHERE label_binary AND label_tactic = 'none'
UNION ALL SELECT row_id, 'tactic_on_benign', uid FROM flow_archive
WHERE NOT label_binary AND label_tactic <> 'none'
UNION ALL SELECT row_id, 'technique_without_tactic', uid FROM flow_archive
WHERE label_tactic = 'none' AND label_technique <> 'none'
UNION ALL SELECT row_id, 'tactic_not_listed', uid
FROM (SELECT *, {token("label_tactic")} AS tactic FROM flow_archive WHERE label_tactic <> 'none')
ANTI JOIN {_LISTED_TACTICS} USING (row_id, tactic)"""

TACTIC_COOCCURRENCE = f"""
WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY tactic) AS n FROM {_LISTED_TACTICS}
    WHERE tactic NOT IN ('', 'none')
)
SELECT a.tactic AS tactic_a, b.tactic AS tactic_b, count(*) AS n_both,
    n_both / (max(a.n) + max(b.n) - n_both) AS jaccard
FROM listed AS a JOIN listed AS b ON a.row_id = b.row_id AND a.tactic <= b.tactic
GROUP BY a.tactic, b.tactic"""

HOST_TRAFFIC_PROFILE = f"""
SELECT host, {count_where("is_source")} AS flows_out, {count_where("NOT is_source")} AS flows_in,
    {count_where("is_source AND label_binary")} AS attacks_out,
    {count_where("NOT is_source AND label_binary")} AS attacks_in,
    sum(if(isfinite(sent), sent, 0)) AS bytes_sent,
    sum(if(isfinite(received), received, 0)) AS bytes_received,
    count(DISTINCT nullif(peer, host)) AS n_peers,
    min(datetime) AS first_seen, max(datetime) AS last_seen
FROM (
    SELECT source AS host, destination AS peer, true AS is_source, orig_bytes AS sent,
        resp_bytes AS received, label_binary, datetime FROM {HOST_FLOWS}
    UNION ALL SELECT destination, source, false, resp_bytes, orig_bytes, label_binary, datetime
    FROM {HOST_FLOWS})
GROUP BY host"""

TOP_TARGETS_PER_TACTIC = f"""
SELECT label_tactic,
    (row_number() OVER (tactic ORDER BY count(*) DESC, destination, dest_port_zeek))::INT
        AS position,
    destination AS host, dest_port_zeek AS port, count(*) AS n_flows,
    count(DISTINCT source) AS n_sources, count(*) / sum(count(*)) OVER tactic AS share
FROM {HOST_FLOWS} WHERE label_binary GROUP BY label_tactic, destination, dest_port_zeek
WINDOW tactic AS (PARTITION BY label_tactic) QUALIFY position <= 10"""
