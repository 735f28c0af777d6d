"""Test that withdrawing files is equivalent to cleaning the remaining ones. All data is synthetic."""

from dataclasses import replace

import pytest

from flowsieve import FLOW_RULES, clean_flows
from flowsieve.plans.withdrawal import CleanedTable, find_bad_exports, file_fault_rates
from flowsieve.queries.storage import withdraw_bad_exports
from flowsieve.sources.tables import create_small_dataframe
from tests.support.compare import assert_rows, collect_rows
from tests.support.files import write_files
from tests.support.metrics import count_rows_read

COLUMNS = "row_id long, source_file string, uid string, community_id string, src_ip_zeek string"

# Without c.csv no uid is null, so row 2 is dropped as a duplicate of row 1.
# It is restored once a.csv is also withdrawn.
ROWS = [
    (1, "a.csv", "u1", "x", "::1"),
    (2, "b.csv", "u1", "y", "::1"),
    (3, "b.csv", "u2", "x", "::1"),
    (4, "a.csv", "u3", None, "host"),
    (5, "b.csv", "u3", None, "::1"),
    (6, "c.csv", None, "z", "::1"),
    (7, "b.csv", "u4", "w", "::1"),
]


def delivery(spark, rows):
    df = create_small_dataframe(spark, rows, COLUMNS)
    return df.selectExpr("*", "'::2' AS dest_ip_zeek", "'TCP' AS proto")


@pytest.mark.parametrize("steps", [["a", "c"], ["c", "a", "ac"]], ids="-".join)
def test_withdrawal_in_any_order_matches_cleaning_remaining_files(
    spark, tmp_path, steps
):
    raw_df, withdrawn = delivery(spark, ROWS), ""
    for step in steps:
        table = CleanedTable(raw_df, str(tmp_path))
        withdrawn = withdrawn + step
        table.create()
        table.withdraw(
            file_fault_rates(raw_df).filter(f"source_file RLIKE '^[{step}]'")
        )
        remaining_df = raw_df.filter(f"source_file RLIKE '^[^{withdrawn}]'")
        assert_rows(table.read(), collect_rows(clean_flows(remaining_df)))
    expected_changes = {
        1: "removed",
        2: "kept",
        3: "added",
        5: "added",
        6: "removed",
        7: "kept",
    }
    assert_rows(table.changes().select("row_id", "change"), expected_changes.items())
    assert_rows(
        table.withdrawn().drop("version"), [("a.csv", 2, 1, 50.0), ("c.csv", 1, 0, 0.0)]
    )


def test_interrupted_withdrawal_is_ignored_and_all_files_can_be_withdrawn(
    spark, tmp_path
):
    raw_df = delivery(spark, ROWS)
    table = CleanedTable(raw_df, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.withdraw(file_fault_rates(raw_df))
    table.create()
    write_files(tmp_path, {"added/version=1/part-00000-x.parquet": b"half a file"})
    assert_rows(table.changes().select("change"), [("kept",)] * 4)
    table.withdraw(file_fault_rates(raw_df))
    assert_rows(table.changes().select("change"), [("removed",)] * 4)


def test_bad_exports_must_exceed_threshold_and_duplicates_are_not_faults(spark):
    file_row_pairs = [(name, n) for name in ("3.csv", "4.csv") for n in range(20)]
    rows = [
        (0, name, "u", "x", "host" if n < int(name[0]) else "::1")
        for name, n in file_row_pairs
    ]
    assert_rows(find_bad_exports(delivery(spark, rows), 15), [("4.csv", 20, 4, 20.0)])


def get_withdrawal_changes(spark, tmp_path, rows):
    delivery(spark, rows).write.parquet(f"{tmp_path}/raw_flows.parquet")
    return withdraw_bad_exports(spark, str(tmp_path)).select("change", "row_id", "uid")


def test_withdrawal_scans_input_four_times_and_cleaned_table_twice(spark, tmp_path):
    n_rows = 2000
    rows = [(n, "good.csv", f"u{n}", "x", "::1") for n in range(2, n_rows)]
    rows += [(0, "bad.csv", "u2", "x", "::1"), (1, "bad.csv", "u3", "x", "host")]
    assert (
        count_rows_read(
            spark, lambda: get_withdrawal_changes(spark, tmp_path, rows).collect()
        )
        < 6.5 * n_rows
    )


def test_key_lookup_for_bad_file_skips_other_files(spark, tmp_path):
    n_rows = 2000
    raw_path = f"{tmp_path}/raw_flows.parquet"
    good_file_rows = [(n, "good.csv", f"u{n}", "x", "::1") for n in range(2, n_rows)]
    bad_file_rows = [
        (0, "bad.csv", "u2", "x", "::1"),
        (1, "bad.csv", "u3", "x", "host"),
    ]
    for rows in (good_file_rows, bad_file_rows, [(-1, None, "u4", "x", "host")] * 2):
        delivery(spark, rows).write.mode("append").parquet(raw_path)
    changed_rows = []

    def run_withdrawal():
        changes_df = withdraw_bad_exports(spark, str(tmp_path)).select(
            "row_id", "change"
        )
        changed_rows.extend(
            tuple(row) for row in changes_df.collect() if row.change != "kept"
        )

    assert count_rows_read(spark, run_withdrawal) < 5.5 * n_rows
    assert sorted(changed_rows) == [
        (0, "removed"),
        (2, "added"),
        (3, "added"),
        (4, "added"),
    ]


def test_handles_null_file_names_null_ids_and_duplicate_ids(
    spark, tmp_path, at_any_size
):
    rows = [
        (1, None, "u1", "x", "::1"),
        (2, "b.csv", "u1", "y", "::1"),
        (2, "b.csv", "u2", None, "::1"),
        (3, None, None, "z", None),
        (None, "b.csv", "u4", "w", "::1"),
    ]
    # Rows are identified by row_id, so a row with the same ID as an added row is counted in both tables.
    duplicate_id_rows = [("added", 2, "u2")] * 2
    expected = [
        ("removed", 1, "u1"),
        ("added", 2, "u1"),
        *duplicate_id_rows,
        ("kept", None, "u4"),
    ]
    assert_rows(get_withdrawal_changes(spark, tmp_path, rows), expected)


def test_empty_input_produces_no_changes(spark, tmp_path):
    assert_rows(get_withdrawal_changes(spark, tmp_path, []), [])


def test_fill_value_for_null_uid_does_not_affect_dedup_key_selection(spark, tmp_path):
    raw_df = delivery(spark, ROWS)
    rules = replace(FLOW_RULES, fillers={"uid": "none"})
    table = CleanedTable(raw_df, str(tmp_path), rules)
    table.create()
    assert_rows(table.read().select("row_id"), zip([1, 2, 6, 7]))
