"""Tests for cleaning stage order, deduplication key selection and alternative schemas."""

import math
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from flowsieve import FLOW_RULES, FlowCleaning, clean_flows
from flowsieve.operators.cleaning import coerce_numbers, coerce_timestamps
from flowsieve.plans.repair import repair_and_clean
from flowsieve.queries.inputs import cleaned_flows, raw_flows
from flowsieve.sources.tables import create_small_dataframe
from tests.support.compare import assert_rows, collect_rows

VALID_FLOW = {"src_ip_zeek": "10.0.0.1", "dest_ip_zeek": "10.0.0.2", "proto": "tcp"}


def delivery(spark, *overrides: dict):
    """Build a DataFrame by applying each override to VALID_FLOW, with row_id starting at 1."""
    rows = [VALID_FLOW | override for override in overrides]
    columns = list(dict.fromkeys(name for row in rows for name in row))
    ddl = "row_id long, " + ", ".join(f"`{name}` string" for name in columns)
    return create_small_dataframe(
        spark, [(n, *map(row.get, columns)) for n, row in enumerate(rows, 1)], ddl
    )


def ids(uid, community_id, **overrides):
    return {"uid": uid, "community_id": community_id, **overrides}


DEDUP_CASES = {
    "complete uids are the key": (
        [ids("a", "x"), ids("a", "y"), ids("b", "x")],
        "uid",
        [1, 3],
    ),
    "one missing uid changes the key of all rows": (
        [ids("a", "x"), ids("b", "x"), ids("None", "y")],
        "community_id",
        [1, 3],
    ),
    "rows without the fallback key form one group": (
        [ids("a", None), ids("b", ""), ids(None, "y")],
        "community_id",
        [1, 3],
    ),
    "an incomplete row neither wins a key nor changes it": (
        [
            ids("a", "x", proto=""),
            ids("a", "x"),
            ids("b", "x"),
            ids(None, "y", proto=None),
        ],
        "uid",
        [2, 3],
    ),
    "a key whose first row is invalid is gone": (
        [ids("a", "x", src_ip_zeek="host"), ids("a", "x")],
        "uid",
        [],
    ),
    "rows are compared after filling and before standardizing": (
        [
            {"orig_bytes": None},
            {"orig_bytes": "-0"},
            {"orig_bytes": "0", "proto": "TCP"},
        ],
        "all_columns",
        [1, 3],
    ),
    "incomplete uids without a fallback compare whole rows": (
        [{"uid": None}, {"uid": ""}, {"uid": "a"}, {"uid": "a", "proto": "udp"}],
        "all_columns",
        [1, 3, 4],
    ),
    "a missing port fails while a missing counter passes": (
        [
            {"dest_port_zeek": None},
            {"dest_port_zeek": "80.5", "orig_pkts": "x", "duration": "-1"},
        ],
        "all_columns",
        [2],
    ),
}


@pytest.mark.parametrize(
    ("rows", "key", "survivors"), DEDUP_CASES.values(), ids=DEDUP_CASES
)
def test_cleaning_selects_expected_dedup_key_and_rows(spark, rows, key, survivors):
    cleaning = FlowCleaning(delivery(spark, *rows))
    assert cleaning.key.name == key
    assert_rows(cleaning.cleaned.select("row_id"), zip(survivors))


def test_missing_required_column_raises(spark):
    with pytest.raises(ValueError, match="lacks required columns: proto"):
        clean_flows(delivery(spark, {}).drop("proto"))


def test_unknown_columns_pass_through(spark):
    raw_df = delivery(spark, {"tap.port": " 7"}, {"tap.port": "None"})
    assert_rows(clean_flows(raw_df).drop(*VALID_FLOW), [(1, " 7"), (2, None)])


def test_cleaning_applies_custom_rules(spark):
    rules = replace(FLOW_RULES, bounds={"duration": (None, 60)}, attack_words=("evil",))
    raw_df = delivery(
        spark, {"duration": "61"}, {"duration": "-5", "label_binary": "Evil"}
    )
    assert_rows(
        clean_flows(raw_df, rules).select("row_id", "label_binary"), [(2, True)]
    )


def test_numeric_sentinel_is_treated_as_missing(spark):
    rules = replace(FLOW_RULES, missing_tokens=("", "-1"))
    cleaned_df = clean_flows(delivery(spark, {"orig_bytes": "-1"}), rules)
    assert_rows(cleaned_df.select("orig_bytes"), [(0.0,)])


def test_cleaning_is_idempotent(spark, sample_dir):
    cleaned_df = cleaned_flows(spark, sample_dir).filter(
        "'' NOT IN (proto, service, conn_state)"
    )
    assert_rows(clean_flows(cleaned_df), collect_rows(cleaned_df))


def test_cleaning_is_independent_of_partitioning(spark, odd_dir):
    raw_df = raw_flows(spark, odd_dir)
    assert_rows(clean_flows(raw_df.repartition(13)), collect_rows(clean_flows(raw_df)))


def test_coerce_numbers_accepts_numeric_columns(spark):
    df = create_small_dataframe(spark, [(math.nan, 3), (1.5, None)], "a double, b int")
    assert_rows(coerce_numbers(df, ["a", "b", "absent"]), [(None, 3.0), (1.5, None)])


def test_coerce_timestamps_accepts_custom_format(spark):
    df = create_small_dataframe(
        spark, [("01.03.2024 12:00 +02:00",), ("soon",)], "time string"
    )
    parsed_df = coerce_timestamps(df, ["time"], "dd.MM.yyyy HH:mm XXX")
    assert_rows(parsed_df, [(datetime(2024, 3, 1, 10, tzinfo=UTC),), (None,)])


def test_invalid_values_are_repaired_from_fallback_columns(spark):
    ports = {"src_port_zeek": "1", "dest_port_zeek": "2"}
    overrides = [
        {"uid": "wins", "src_ip_zeek": None, "src_ip": "10.0.0.7"},
        {"uid": "wins"},
        {
            "uid": "port",
            "dest_port_zeek": "65536",
            "dest_port": "53.0",
            "ts": "86400.9",
        },
        {"uid": "disagrees", "src_ip": "10.0.0.8", "datetime": "1970-01-03", "ts": "0"},
        {"uid": "both are bad", "src_ip_zeek": "host", "src_ip": "other host"},
        {"uid": "too early", "datetime": "never", "ts": "-1"},
    ]
    repaired_df = repair_and_clean(
        delivery(spark, *(ports | override for override in overrides))
    )
    select_exprs = (
        "row_id",
        "src_ip_zeek",
        "dest_port_zeek",
        "unix_millis(datetime)",
        "repaired_columns",
    )
    assert_rows(
        repaired_df.selectExpr(*select_exprs),
        [
            (1, "10.0.0.7", 2.0, None, ["src_ip_zeek"]),
            (3, "10.0.0.1", 53.0, 86_400_000, ["datetime", "dest_port_zeek"]),
            (4, "10.0.0.1", 2.0, 172_800_000, []),
            (6, "10.0.0.1", 2.0, None, []),
        ],
    )
