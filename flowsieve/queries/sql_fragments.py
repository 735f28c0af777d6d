"""Pieces of DuckDB SQL that the `*_sql` modules share.

They spell out the cleaning rules a second time, without importing them, so that a mistake in
either place shows as a difference.
"""

from collections.abc import Iterable

from flowsieve.schema import (
    FLOW_COLUMNS,
    MEASURE_COLUMNS,
    PORT_COLUMNS,
    TEXT_LABEL_COLUMNS,
)

BRANCH_COLUMNS = tuple(
    "ts uid community_id proto src_ip_zeek src_port_zeek dest_ip_zeek dest_port_zeek service "
    "conn_state duration orig_bytes resp_bytes missed_bytes vlan label_binary label_cve "
    "mitre_attack_tactics tap_name".split()
)
PROBE_COLUMNS = tuple(
    "probe_name firmware datetime proto src_ip_zeek dest_ip_zeek dest_port_zeek orig_bytes "
    "orig_pkts".split()
)
NUMBER_COLUMNS = ("ts", *PORT_COLUMNS, *MEASURE_COLUMNS, "vlan")
COUNTER_COLUMNS = ("orig_bytes", "resp_bytes", "orig_pkts", "resp_pkts", "missed_bytes")

ATTACK_LABEL_VALUES = "('true', '1', 'yes', 'attack', 'malicious')"
BENIGN_LABEL_VALUES = "('false', '0', 'no', 'benign', 'normal')"
IS_COMPLETE = (
    "(src_ip_zeek IS NOT NULL AND dest_ip_zeek IS NOT NULL AND proto IS NOT NULL)"
)

_WHITESPACE = r"[\t-\r\x1c-\x1f\x85\pZ]+"
_OCTET = "([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"
_TIMESTAMP = rf"(\d\d\d\d-\d\d-\d\d)(?:[T ]({_TIME_OF_DAY})(Z|[+-]\d\d:\d\d)?)?"


def render_per_column(
    template: str, names: Iterable[str], separator: str = ", "
) -> str:
    """`template` once per column, with `$` standing for the column's name."""
    return separator.join(template.replace("$", name) for name in names)


def union_per_column(template: str, names: Iterable[str]) -> str:
    """The `SELECT` in `template` once per column, as one table."""
    return f"({render_per_column(template, names, ' UNION ALL ')})"


def given(text: str) -> str:
    """The text, or null for a placeholder."""
    return f"nullif(nullif({text}, ''), 'None')"


def strip_whitespace(text: str) -> str:
    """The text without white space around it."""
    return rf"regexp_replace({text}, '^{_WHITESPACE}|{_WHITESPACE}\z', '', 'g')"


def token(text: str) -> str:
    """The stripped text in lower case."""
    return f"lower({strip_whitespace(text)})"


def number(text: str) -> str:
    """The text as a double, or null."""
    pattern = r"(?i)[+-]?((\d+[.]?\d*|[.]\d+)(e[+-]?\d+)?|inf|infinity)"
    return f"TRY_CAST(regexp_extract({strip_whitespace(text)}, '^({pattern})\\z') AS DOUBLE)"


def timestamp(text: str) -> str:
    """The text as an instant, or null."""
    date, time, zone = (
        f"nullif(regexp_extract({strip_whitespace(text)}, '^{_TIMESTAMP}\\z', {group}), '')"
        for group in (1, 2, 3)
    )
    spelled = f"{date} || ' ' || left(coalesce({time}, '00:00:00'), 15) || coalesce({zone}, 'Z')"
    return f"CASE WHEN {date} >= '0001' THEN TRY_CAST({spelled} AS TIMESTAMPTZ) END"


def boolean(text: str) -> str:
    """The text as a flag, or null."""
    return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def attack(label: str) -> str:
    """Whether the label names an attack."""
    return f"coalesce({token(label)} IN {ATTACK_LABEL_VALUES}, false)"


def matches_ip_pattern(text: str) -> str:
    """Whether the text looks like an address."""
    pattern = (
        f"({_OCTET}[.]){{3}}{_OCTET}|[[:xdigit:]]{{0,4}}(:[[:xdigit:]]{{0,4}}){{2,7}}"
    )
    return f"coalesce(regexp_full_match({strip_whitespace(text)}, '{pattern}'), false)"


def is_constant(name: str) -> str:
    """An aggregate: whether the column has at most one distinct value, null included."""
    return f"(count(DISTINCT {name}) + (count({name}) < count(*))::INT <= 1)"


def count_where(condition: str) -> str:
    """An aggregate: the number of rows that meet the condition."""
    return f"count(*) FILTER (WHERE {condition})"


def in_range(columns: Iterable[str] = FLOW_COLUMNS) -> str:
    """Whether the ports and filled counters among the columns are possible."""
    tests = [f"{name} BETWEEN 0 AND 65535" for name in PORT_COLUMNS if name in columns]
    tests += [
        f"coalesce({name}, 0) >= 0" for name in COUNTER_COLUMNS if name in columns
    ]
    return f"coalesce({' AND '.join(tests)}, false)"


HAS_VALID_ADDRESSES = (
    f"({matches_ip_pattern('src_ip_zeek')} AND {matches_ip_pattern('dest_ip_zeek')})"
)

HOST_FLOWS = f"""(
    SELECT *, {strip_whitespace("src_ip_zeek")} AS source, {strip_whitespace("dest_ip_zeek")} AS destination
    FROM flow_archive)"""

VALUE_SUMMARY_AGGREGATES = """
    count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max"""


def _cast_expr(name: str) -> str:
    if name in NUMBER_COLUMNS:
        return number(name)
    if name in ("local_orig", "local_resp"):
        return boolean(name)
    return timestamp(name) if name == "datetime" else given(name)


def _fill_null_expr(name: str) -> str:
    fillers = {
        **dict.fromkeys((*MEASURE_COLUMNS, "vlan"), "0"),
        **dict.fromkeys(("service", "conn_state"), "'unknown'"),
        **dict.fromkeys(TEXT_LABEL_COLUMNS, "'none'"),
        "history": "''",
    }
    return f"coalesce({name}, {fillers[name]})" if name in fillers else name


def standardized_select_list(columns: Iterable[str]) -> str:
    """The select list that standardizes the columns of filled rows."""
    changed = {
        "proto": token("proto"),
        "service": token("service"),
        "conn_state": f"upper({strip_whitespace('conn_state')})",
        "label_binary": attack("label_binary"),
    }
    return ", ".join(f"{changed.get(name, name)} AS {name}" for name in columns)


def cleaning_stages(
    table: str, columns: tuple[str, ...], origin: str = "row_id", is_typed: bool = False
) -> str:
    """A `WITH` clause with the stages of cleaning: `typed`, `filled`, `checked` and `cleaned`.

    `checked` is `filled` with the `first_row_id` of its key and any `stage` that removes it.
    The one row of `choice` names the key.
    """
    if "uid" in columns:
        key_name = "if(count(uid) = count(*), 'uid', 'community_id')"
        key = "if(dedup_key = 'uid', uid, community_id)"
    else:
        key_name = "'all_columns'"
        key = ", ".join(columns)
    typing = ", ".join(
        name if is_typed else f"{_cast_expr(name)} AS {name}" for name in columns
    )
    return f"""
    WITH typed AS (
        SELECT {origin}, {typing} FROM {table}
    ), filled AS (
        SELECT {origin}, {", ".join(f"{_fill_null_expr(name)} AS {name}" for name in columns)}
        FROM typed WHERE {IS_COMPLETE}
    ), choice AS (
        SELECT {key_name} AS dedup_key, count(*) AS n_filled FROM filled
    ), checked AS (
        SELECT *, min(row_id) OVER (PARTITION BY {key}) AS first_row_id,
            CASE WHEN row_id > first_row_id THEN 'duplicate'
                 WHEN NOT {HAS_VALID_ADDRESSES} THEN 'address'
                 WHEN NOT {in_range(columns)} THEN 'range' END AS stage
        FROM (SELECT *, (SELECT dedup_key FROM choice) AS dedup_key FROM filled)
    ), cleaned AS (
        SELECT {origin}, {standardized_select_list(columns)} FROM checked WHERE stage IS NULL
    )"""


STAGES = cleaning_stages("raw_flows", FLOW_COLUMNS, "row_id, source_file")
BRANCH_STAGES = cleaning_stages("branch_flows", BRANCH_COLUMNS)
PROBE_STAGES = cleaning_stages("probe_flows", PROBE_COLUMNS)
