"""Generate small synthetic flow tables by sampling from pools of edge-case values."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsieve import schema
from flowsieve.queries.sql_fragments import BRANCH_COLUMNS, PROBE_COLUMNS

START = datetime(2025, 2, 22, 21, tzinfo=UTC)

MISSING_VALUES = [None, "", "None"]
EDGE_CASE_TEXT = [
    *MISSING_VALUES,
    "none",
    "-",
    " ",
    "\tTCP\u3000",
    "NA",
    "*",
    "télé",
    "😀",
    "～",
    "a\\",
    "#b",
]
EDGE_CASE_TEXT += [
    'say "hi", twice',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    '"',
    "Dd" * 3000,
]
EDGE_CASE_NUMBERS = [
    *MISSING_VALUES,
    "-",
    "NaN",
    "1,024",
    "7d",
    "0x1p4",
    "1_000",
    "٣",
    "1e",
    ".",
    "-Infinity",
]
EDGE_CASE_NUMBERS += [
    "-1",
    "-0",
    "65535",
    "65536",
    "443.5",
    "53.0",
    " 12\xa0",
    "1e3",
    ".5",
    "7.",
    "+8",
]
EDGE_CASE_ADDRESSES = [
    *MISSING_VALUES,
    " ",
    "256.0.0.1",
    "1.2.3",
    "10.0.0.0/8",
    "host",
    "::ffff:10.0.0.1",
]
EDGE_CASE_ADDRESSES += [
    " 10.0.0.1 ",
    "10.0.0.1\n",
    "010.001.000.099",
    ":::",
    "aa:bb:cc:dd:ee:ff",
]
EDGE_CASE_ADDRESSES += [
    "fe80::1%lan0",
    "FE80::1",
    *(f"10.0.0.{octet}" for octet in range(300, 312)),
]
EDGE_CASE_TIMESTAMPS = [
    *MISSING_VALUES,
    "08:15:00",
    "2025-02-30",
    "2025-03-01T24:00:00Z",
    "0000-00-00 00:00:00",
]
EDGE_CASE_TIMESTAMPS += [
    "2025-03-01",
    " 2025-03-01 10:00:00\t",
    "2025-03-01T04:59:59.9999999-05:30",
]
EDGE_CASE_TIMESTAMPS += ["1969-12-31T23:59:59.5Z"]
EDGE_CASE_LABELS = [
    *MISSING_VALUES,
    "Duplicate",
    " duplicate",
    "1.0",
    " ",
    " YES ",
    "Malicious",
    "Benign",
]
EDGE_CASE_FLAGS = [*MISSING_VALUES, "T", "1", " true", "TRUE", "False"]
EDGE_CASE_MEASURES = [
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    -3.5,
    0.25,
    1.0,
    1024.0,
    2.0**49 - 1,
    2.0**29,
]
TACTICS = [
    "none",
    "none",
    "Probing",
    "probing",
    " Foothold",
    *(f"Tactic {n}" for n in range(10)),
]
TACTIC_LISTS = [
    "none",
    "",
    "Probing",
    "Probing, Foothold,probing",
    "None,,Tactic 1,\xa0Foothold",
]


def write_tables(data_dir: Path, n_rows: int, seed: int = 1) -> str:
    """Write all input tables to `data_dir`, with shuffled rows and non-contiguous IDs."""
    rng = random.Random(seed)
    row_ids = sorted(rng.sample(range(-(10**12), 10**12), n_rows))
    raw_flows = [_make_raw_flow(rng, row_id) for row_id in row_ids]
    for index in range(0, n_rows - 1, 9):
        raw_flows[index] = {
            **rng.choice(raw_flows),
            "row_id": row_ids[index],
            "source_file": "again.csv",
        }
    archived_flows = [_make_archived_flow(rng, row_id) for row_id in row_ids]
    label_updates = [
        _make_label_update(rng, row_id, rng.choice(archived_flows))
        for row_id in row_ids[::3]
    ]
    tables = {
        "raw_flows": (raw_flows, schema.RAW_SCHEMA),
        "branch_flows": (
            [_make_branch_flow(rng, row) for row in raw_flows],
            _export_schema(BRANCH_COLUMNS),
        ),
        "probe_flows": (
            [_make_probe_flow(rng, row) for row in raw_flows],
            _export_schema(PROBE_COLUMNS),
        ),
        "flow_archive": (archived_flows, schema.ARCHIVE_SCHEMA),
        "label_updates": (
            label_updates + label_updates[::7],
            schema.LABEL_UPDATE_SCHEMA,
        ),
    }
    for table_name, (rows, table_schema) in tables.items():
        table = pa.Table.from_pylist(
            rng.sample(rows, len(rows)), to_arrow_schema(table_schema)
        )
        pq.write_table(table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def _export_schema(columns: tuple[str, ...]) -> StructType:
    return StructType([*schema.clean_schema("row_id"), *schema.string_schema(*columns)])


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.12
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _skewed_key(rng: random.Random, prefix: str, cardinality: int) -> str:
    return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp, often on or one microsecond past a ten-minute boundary, to test window edges."""
    boundary = START + timedelta(minutes=10 * int(_skewed_key(rng, "", 500)))
    return boundary + timedelta(
        microseconds=rng.choice([0, 0, 1, rng.randrange(6 * 10**8)])
    )


def _make_raw_flow(rng: random.Random, row_id: int) -> dict:
    event_time = _random_timestamp(rng)
    row = {
        "row_id": row_id,
        "source_file": _skewed_key(rng, "export-", 6),
        "uid": _skewed_key(rng, "C", 900) + _maybe_edge_case(rng, "", [" "]),
        "community_id": _maybe_edge_case(
            rng, _skewed_key(rng, "1:", 700), MISSING_VALUES
        ),
        "datetime": _maybe_edge_case(
            rng, event_time.isoformat(), EDGE_CASE_TIMESTAMPS, 0.25
        ),
        "ts": _maybe_edge_case(
            rng,
            str(event_time.timestamp() + rng.choice([0, 0, 1, 2, -3600])),
            EDGE_CASE_NUMBERS,
        ),
        "proto": _maybe_edge_case(
            rng, rng.choice(["tcp", "TCP", "udp"]), EDGE_CASE_TEXT
        ),
        "service": _maybe_edge_case(
            rng, rng.choice(["dns", "quic,ssl"]), EDGE_CASE_TEXT, 0.3
        ),
        "conn_state": _maybe_edge_case(
            rng, rng.choice(["SF", "s0 ", "unknown"]), EDGE_CASE_TEXT, 0.3
        ),
        "history": _maybe_edge_case(rng, "ShADadFf", EDGE_CASE_TEXT, 0.3),
        "vlan": rng.choice([*MISSING_VALUES, "0", "-0"]),
        "label_binary": _maybe_edge_case(
            rng, rng.choice(["True", "0"]), EDGE_CASE_LABELS, 0.4
        ),
        "label_tactic": _maybe_edge_case(rng, rng.choice(TACTICS), MISSING_VALUES),
        "label_technique": _maybe_edge_case(rng, "T1", EDGE_CASE_TEXT, 0.5),
        "label_cve": rng.choice(MISSING_VALUES),
        "mitre_attack_tactics": rng.choice(TACTIC_LISTS),
    }
    for column in schema.ADDRESS_COLUMNS:
        row[column] = _maybe_edge_case(
            rng, _skewed_key(rng, "10.0.0.", 200), EDGE_CASE_ADDRESSES
        )
    for column in (*schema.PORT_COLUMNS, *schema.MEASURE_COLUMNS):
        row[column] = _maybe_edge_case(
            rng, _skewed_key(rng, "", 5000), EDGE_CASE_NUMBERS
        )
    for column in schema.LOCAL_FLAG_COLUMNS:
        row[column] = _maybe_edge_case(rng, "true", EDGE_CASE_FLAGS, 0.5)
    for alias, canonical in schema.ALIAS_COLUMNS.items():
        row[alias] = (
            None
            if alias == "dest_ip"
            else _maybe_edge_case(rng, row[canonical], EDGE_CASE_NUMBERS)
        )
    return row


def _make_branch_flow(rng: random.Random, raw_flow: dict) -> dict:
    uid = _maybe_edge_case(
        rng, f"C{rng.randrange(500)}", [*MISSING_VALUES, raw_flow["community_id"]]
    )
    return {**raw_flow, "uid": uid, "tap_name": rng.choice(EDGE_CASE_TEXT)}


def _make_probe_flow(rng: random.Random, raw_flow: dict) -> dict:
    equivalent_timestamps = ["2025-03-01 10:00:00", "2025-03-01T15:30:00+05:30", None]
    return {
        **raw_flow,
        "probe_name": rng.choice(MISSING_VALUES),
        "firmware": "one",
        "datetime": rng.choice(equivalent_timestamps),
        "dest_port_zeek": rng.choice(["53", "53.0", "-0", "0", "x"]),
        "orig_bytes": rng.choice([None, "0", "-0"]),
        "orig_pkts": _maybe_edge_case(rng, "1", EDGE_CASE_NUMBERS),
    }


def _make_archived_flow(rng: random.Random, row_id: int) -> dict:
    event_time = _random_timestamp(rng)
    non_null_texts = EDGE_CASE_TEXT[1:]
    row = {
        "row_id": row_id,
        "uid": _maybe_edge_case(rng, _skewed_key(rng, "C", 1500), MISSING_VALUES),
        "community_id": rng.choice(EDGE_CASE_TEXT),
        "datetime": _maybe_edge_case(
            rng, event_time, [None, None, datetime(1969, 12, 31, 23, 59, 59, 5, UTC)]
        ),
        "ts": _maybe_edge_case(rng, event_time.timestamp(), [None, math.nan]),
        "proto": _maybe_edge_case(rng, rng.choice(["tcp", "udp"]), non_null_texts),
        "service": _maybe_edge_case(
            rng, rng.choice(["dns", "ssl", "unknown"]), non_null_texts
        ),
        "conn_state": rng.choice(["SF", "S0", "UNKNOWN"]),
        "history": _maybe_edge_case(rng, "Dd", non_null_texts, 0.3),
        "label_binary": rng.random() < 0.6,
        "label_tactic": rng.choice(TACTICS),
        "label_technique": rng.choice(["none", "T1"]),
        "label_cve": rng.choice(non_null_texts),
        "mitre_attack_tactics": rng.choice(TACTIC_LISTS),
    }
    for column in schema.ADDRESS_COLUMNS:
        row[column] = _skewed_key(rng, "10.0.0.", 250) + _maybe_edge_case(
            rng, "", [" ", " "]
        )
    for column in schema.PORT_COLUMNS:
        row[column] = _maybe_edge_case(
            rng, float(rng.randrange(4)), [-0.0, 443.5, math.nan]
        )
    for column in schema.MEASURE_COLUMNS:
        row[column] = _maybe_edge_case(
            rng, float(round(rng.lognormvariate(4, 2))), EDGE_CASE_MEASURES, 0.08
        )
    for column in schema.LOCAL_FLAG_COLUMNS:
        row[column] = rng.choice([True, False, None])
    return {**row, "missed_bytes": rng.choice([0.0, -0.0])}


def _make_label_update(rng: random.Random, update_id: int, flow: dict) -> dict:
    delay = timedelta(
        hours=rng.choice([0, 5, 168]), microseconds=rng.choice([-1, 0, 0, 1])
    )
    return {
        "update_id": update_id,
        "uid": _maybe_edge_case(rng, flow["uid"], ["unheard of", None]),
        "changed_at": _maybe_edge_case(
            rng, (flow["datetime"] or START) + delay, [None]
        ),
        "label_binary": rng.choice(EDGE_CASE_LABELS),
        "label_tactic": _maybe_edge_case(rng, rng.choice(TACTICS), MISSING_VALUES),
        "label_technique": rng.choice(EDGE_CASE_TEXT),
        "label_cve": rng.choice(EDGE_CASE_TEXT),
    }
