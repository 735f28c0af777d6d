"""Stored tables end up the same when steps are repeated, split or interrupted."""

import pytest

from flowsieve.operators.reshape import conform_to_schema
from flowsieve.plans import archive
from flowsieve.queries import audits, storage
from flowsieve.queries.inputs import archived_flows, cleaned_flows, raw_flows
from flowsieve.schema import (
    ADDRESS_COLUMNS,
    ARCHIVE_SCHEMA,
    ID_COLUMNS,
    PORT_COLUMNS,
    RAW_SCHEMA,
    string_schema,
)
from flowsieve.sources.tables import read_table, create_small_dataframe
from tests.support.compare import assert_rows, collect_rows, read_table_records
from tests.support.files import write_files


def test_publishing_a_day_again_leaves_the_other_days_alone(spark, odd_dir, tmp_path):
    flows = cleaned_flows(spark, odd_dir).select("row_id", "datetime")
    archive.write_daily_partitions(flows, str(tmp_path))
    dated_files = set(tmp_path.glob("flow_day=2*/*"))

    undated = create_small_dataframe(
        spark, [(7, None)], "row_id long, datetime timestamp"
    )
    archive.write_daily_partitions(undated, str(tmp_path))
    table = archive.read_daily_partitions(spark, str(tmp_path), flows.schema)
    assert_rows(table.drop("flow_day"), [*collect_rows(flows.dropna()), (7, None)])
    assert dated_files and set(tmp_path.glob("flow_day=2*/*")) == dated_files


def test_merges_can_be_repeated_and_restarted(spark, tmp_path):
    def flows(*uids):
        return create_small_dataframe(spark, enumerate(uids), "row_id long, uid string")

    # Made up: what a merge leaves when it stops before its write is complete.
    write_files(tmp_path, {"origin=monday/part-00000-x.parquet": b"half a file"})
    table = archive.Archive(spark, str(tmp_path))
    table.start_from(flows("a", "a", None))
    assert table.merge(flows("a", "b", None), "monday") == (2, 1)

    table.start_from(flows("a", "a", None))
    assert table.merge(flows("a", "b", None), "monday") == (0, 3)
    assert table.merge(flows("a", "b", None).repartition(2), "sent_again") == (0, 3)
    assert table.merge(flows("b", "b "), "2025-03-04") == (1, 1)
    assert table.merge(flows("b "), "nothing_new") == (0, 1)
    assert_rows(
        table.read().filter("origin <> 'archive'").select("origin", "uid"),
        [("monday", "b"), ("monday", None), ("2025-03-04", "b ")],
    )
    assert table.read().count() == 6


def test_a_second_delivery_is_added_and_the_first_is_recognised(
    spark, tmp_path, caplog
):
    # Made-up deliveries, in which one flow each has no uid.
    def data_dir(name, *uids):
        flows = [
            (n, "a.csv", uid, f"{name}{n}", "::1", "::2", "tcp", "1", "2")
            for n, uid in uids
        ]
        names = ("source_file", *ID_COLUMNS, *ADDRESS_COLUMNS, "proto", *PORT_COLUMNS)
        raw = create_small_dataframe(
            spark, flows, f"row_id long, {string_schema(*names).toDDL()}"
        )
        conform_to_schema(raw, RAW_SCHEMA).write.parquet(
            f"{tmp_path}/{name}/raw_flows.parquet"
        )
        stored = create_small_dataframe(spark, [(0, "old")], "row_id long, uid string")
        conform_to_schema(stored, ARCHIVE_SCHEMA).write.parquet(
            f"{tmp_path}/{name}/flow_archive.parquet"
        )
        return f"{tmp_path}/{name}"

    first = data_dir("a", (1, "old"), (2, "x"), (3, None))
    second = data_dir("b", (1, "x"), (2, "y"), (3, None), (4, "z"))
    with caplog.at_level("INFO", "flowsieve"):
        for folder in (first, second, first):
            merged = storage.merge_delivery_into_archive(
                spark, folder, f"{tmp_path}/merged"
            )
    added = [("x", "a2"), (None, "a3"), ("y", "b2"), (None, "b3"), ("z", "b4")]
    assert_rows(
        merged.select("origin", "uid", "community_id"),
        [("archive", "old", None), *(("delivery", *flow) for flow in added)],
    )
    counts = [
        record.args[1:] for record in caplog.records if record.name == archive.__name__
    ]
    assert counts == [(2, 1), (3, 1), (0, 3)]


def test_an_origin_cannot_name_another_folder(spark, tmp_path):
    with pytest.raises(ValueError, match="an origin may hold"):
        archive.Archive(spark, str(tmp_path)).merge(spark.range(1), "../elsewhere")


def test_label_updates_can_come_in_any_order_and_again(spark, odd_dir):
    flows = archived_flows(spark, odd_dir)
    updates = read_table(spark, odd_dir, "label_updates")
    at_once = collect_rows(archive.with_label_updates(flows, updates))
    for batch in ("update_id >= 0", "update_id < 0", "changed_at IS NULL"):
        flows = archive.with_label_updates(flows, updates.filter(batch))
    assert_rows(flows, at_once)


def test_updates_without_a_flow_are_set_aside(spark, odd_dir, tmp_path):
    storage.apply_label_updates(spark, odd_dir, str(tmp_path))
    uids = {flow["uid"] for flow in read_table_records(odd_dir, "flow_archive")} - {
        None
    }
    updates = read_table_records(odd_dir, "label_updates")
    unmatched = {
        tuple(update.values()) for update in updates if update["uid"] not in uids
    }
    assert_rows(spark.read.parquet(f"{tmp_path}/unmatched_updates"), unmatched)


def test_the_quarantine_holds_exactly_the_removed_rows_as_delivered(
    spark, odd_dir, tmp_path
):
    audits.quarantine_rejected_rows(spark, odd_dir, str(tmp_path))
    raw = raw_flows(spark, odd_dir)
    removed = raw.join(cleaned_flows(spark, odd_dir), "row_id", "left_anti")
    assert_rows(
        spark.read.parquet(str(tmp_path)).select(*raw.columns), collect_rows(removed)
    )
