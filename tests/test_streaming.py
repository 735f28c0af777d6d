"""Tests for streaming jobs, run batch by batch with a crash and restart on the last batch."""

from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from flowsieve.schema import ARCHIVE_SCHEMA, LABEL_UPDATE_SCHEMA, RAW_SCHEMA
from flowsieve.sources.tables import create_small_dataframe
from flowsieve.streaming.csv_intake import CsvIngestion
from flowsieve.streaming.episodes import AttackEpisodes
from flowsieve.streaming.first_arrivals import CleanFlowStream, UnknownLabelWarnings
from flowsieve.streaming.history import HistoryTable
from flowsieve.streaming.job import read_stream
from flowsieve.streaming.label_join import LabelJoin
from flowsieve.streaming.late_rows import LateRows
from flowsieve.streaming.ledger import CompactingTable
from flowsieve.streaming.monitors import AttackRatioMonitor, QualityMonitor
from flowsieve.streaming.scan_alerts import ScanAlerts
from tests.support.compare import assert_rows
from tests.support.files import write_files
from tests.support.odd_tables import START

VALID_FLOW = {"src_ip_zeek": "10.0.0.1", "dest_ip_zeek": "10.0.0.2", "proto": "tcp"}


def at(minutes: float):
    return START + timedelta(minutes=minutes)


def raw(row_id: int, **overrides) -> dict:
    ports = {"src_port_zeek": "1", "dest_port_zeek": "2"}
    return {
        "row_id": row_id,
        "source_file": "a.csv",
        **VALID_FLOW,
        **ports,
        **overrides,
    }


def make_flow(minutes: float | None, **overrides) -> dict:
    attack_fields = {
        "label_binary": True,
        "label_tactic": "Probing",
        "dest_port_zeek": 22.0,
    }
    return {
        "datetime": None if minutes is None else at(minutes),
        **VALID_FLOW,
        **attack_fields,
        **overrides,
    }


def with_crash_before_commit(job_class):
    """Return a job subclass that fails after writing a batch but before Spark commits it."""

    class CrashingJob(job_class):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            raise RuntimeError("made-up crash")

    return CrashingJob


def run_batches(spark, base_dir: Path, job_class, schemas, *batches):
    """Write each batch (one list of rows per input stream) and restart the job to process it."""

    def run_job(cls):
        streams = (
            read_stream(spark, f"{base_dir}/in{n}", schema)
            for n, schema in enumerate(schemas)
        )
        cls(spark, f"{base_dir}/job").start(*streams).awaitTermination()

    for batch_number, batch in enumerate(batches, start=1):
        for input_index, (rows, schema) in enumerate(zip(batch, schemas, strict=True)):
            (base_dir / f"in{input_index}").mkdir(exist_ok=True)
            table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
            pq.write_table(table, base_dir / f"in{input_index}/{batch_number}.parquet")
        if batch_number == len(batches):
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                run_job(with_crash_before_commit(job_class))
        run_job(job_class)
    return job_class(spark, f"{base_dir}/job").result()


def run_single_input(spark, base_dir: Path, job_class, schema, *batches):
    return run_batches(spark, base_dir, job_class, [schema], *zip(batches))


def test_deduplication_keeps_first_record_per_connection_across_batches(
    spark, tmp_path
):
    batch1 = [raw(2, uid="a"), raw(1, uid="a"), raw(3, uid="b", dest_ip_zeek="host")]
    batch1 += [raw(4, uid="c", proto=None), raw(5, uid=None)]
    batch2 = [
        raw(6, uid="a"),
        raw(7, uid="b"),
        raw(8, uid="c", proto=" UDP"),
        raw(9, uid="None"),
    ]
    result = run_single_input(
        spark, tmp_path, CleanFlowStream, RAW_SCHEMA, batch1, batch2
    )
    assert_rows(
        result.select("row_id", "proto"),
        [(1, "tcp"), (5, "tcp"), (8, "udp"), (9, "tcp")],
    )


def test_each_unknown_label_is_reported_once(spark, tmp_path):
    batch1 = [
        raw(2, label_binary="odd"),
        raw(1, label_binary=" Odd"),
        raw(3, label_binary="None"),
    ]
    batch2 = [
        raw(4, label_binary="ODD"),
        raw(5, label_binary=" "),
        raw(6, label_binary="Yes"),
    ]
    result = run_single_input(
        spark, tmp_path, UnknownLabelWarnings, RAW_SCHEMA, batch1, batch2
    )
    assert_rows(result, [("odd", 1, "a.csv", " Odd"), ("", 5, "a.csv", " ")])


def test_quality_counts_include_late_rows_and_missing_timestamps(spark, tmp_path):
    earlier_ts = at(0).isoformat()
    later_ts = at(6000).isoformat()
    batch1 = [
        raw(1, datetime=earlier_ts),
        raw(2, datetime=later_ts, proto=""),
        raw(3, orig_pkts="-1"),
    ]
    batch2 = [
        raw(4, datetime=earlier_ts, src_ip_zeek="x", orig_pkts="-1"),
        raw(5, datetime="never"),
    ]
    result = run_single_input(
        spark, tmp_path, QualityMonitor, RAW_SCHEMA, batch1, batch2
    )
    assert_rows(
        result,
        [(at(0), 2, 0, 1, 0, 1), (at(6000), 1, 1, 0, 0, 0), (None, 2, 0, 0, 1, 1)],
    )


def test_late_rows_are_detected_per_source_file(spark, tmp_path, at_any_size):
    batch1 = [raw(2, datetime=at(0).isoformat()), raw(1, datetime=at(60).isoformat())]
    batch2 = [raw(row_id, datetime=at(30).isoformat()) for row_id in range(3, 200)]
    batch2 += [raw(200, datetime=at(-0.01).isoformat()), raw(201, datetime=None)]
    batch2 += [raw(202, datetime=at(-500).isoformat(), source_file="b.csv")]
    result = run_single_input(spark, tmp_path, LateRows, RAW_SCHEMA, batch1, batch2)
    assert_rows(result, [(200, "a.csv", at(-0.01), at(60), 3600)])


def test_attack_ratio_uses_sliding_windows(spark, tmp_path):
    batch1 = [make_flow(15), make_flow(None)]
    batch2 = [make_flow(14.99, label_binary=False)]
    result = run_single_input(
        spark, tmp_path, AttackRatioMonitor, ARCHIVE_SCHEMA, batch1, batch2
    )
    expected = {-45: 0.0, -30: 50.0, -15: 50.0, 0: 50.0, 15: 100.0}
    assert_rows(
        result.select("window_start", "attack_pct"),
        zip(map(at, expected), expected.values()),
    )


def test_late_flow_merges_two_episodes(spark, tmp_path):
    batch1 = [
        make_flow(150),
        make_flow(210, dest_ip_zeek="10.0.0.3"),
        make_flow(240.01),
        make_flow(9000),
    ]
    batch2 = [make_flow(9010), make_flow(8990), make_flow(225, label_binary=False)]
    batch3 = [
        make_flow(180, src_ip_zeek=" 10.0.0.1", label_tactic="Foothold"),
        make_flow(8980),
    ]
    result = run_single_input(
        spark, tmp_path, AttackEpisodes, ARCHIVE_SCHEMA, batch1, batch2, batch3
    )
    assert_rows(
        result.drop("host"),
        [
            (at(150), at(210), 3, 2, ["Foothold", "Probing"]),
            (at(240.01), at(240.01), 1, 1, ["Probing"]),
            (at(8980), at(9010), 4, 1, ["Probing"]),
        ],
    )


def test_scan_targets_are_counted_once_across_batches(spark, tmp_path):
    def make_scan_flows(minute, ports):
        return [make_flow(minute, dest_port_zeek=float(port)) for port in ports]

    batch1 = (
        make_scan_flows(0, range(15))
        + make_scan_flows(10, range(15))
        + make_scan_flows(9000, [1])
    )
    batch2 = make_scan_flows(9.99, range(10, 20)) + make_scan_flows(10, range(4, 19))
    result = run_single_input(
        spark, tmp_path, ScanAlerts, ARCHIVE_SCHEMA, batch1, batch2
    )
    assert_rows(result, [(at(0), "10.0.0.1", 20, 25, 25)])


def test_flows_join_label_updates_regardless_of_arrival_order(spark, tmp_path):
    def make_update(update_id, uid, minutes):
        return {
            "update_id": update_id,
            "uid": uid,
            "changed_at": at(minutes),
            "label_binary": "no",
        }

    week_minutes = 7 * 24 * 60
    batch1 = (
        [make_flow(0, row_id=1, uid="a")],
        [make_update(1, "b", week_minutes), make_update(2, "a", 0)],
    )
    later_updates = [
        make_update(2, "a", 0),
        make_update(3, "a", week_minutes),
        make_update(4, "a", week_minutes + 0.01),
    ]
    batch2 = (
        [make_flow(0, row_id=2, uid="b")],
        [*later_updates, *later_updates, make_update(5, "a", -1)],
    )
    result = run_batches(
        spark,
        tmp_path,
        LabelJoin,
        [ARCHIVE_SCHEMA, LABEL_UPDATE_SCHEMA],
        batch1,
        batch2,
    )
    assert_rows(
        result.where("old_label AND NOT new_label").select(
            "row_id", "update_id", "delay_seconds"
        ),
        [(1, 2, 0), (1, 3, week_minutes * 60), (2, 1, week_minutes * 60)],
    )


def test_history_table_compacts_files_and_prunes_by_day(spark, tmp_path):
    def open_history_table() -> HistoryTable:
        history = HistoryTable(
            spark, str(tmp_path), "n long, time timestamp", "time", 600
        )
        history.parts_per_merge = 3
        return history

    history, period = open_history_table(), int(START.timestamp()) // 600
    for batch_id in [*range(5), *range(4, 11)]:
        history = open_history_table() if batch_id == 4 else history
        rows = [(batch_id, at(0)), (-1, at(10)), (-2, at(1440 * (batch_id + 1)))]
        history.add(
            history.stage(
                create_small_dataframe(spark, rows, "n long, time timestamp")
            ),
            batch_id,
        )
    assert_rows(history.read([period], before=10), [(n, at(0)) for n in range(10)])
    assert len(history.read([period], before=10).inputFiles()) == 2
    assert len(history.read([period + 144], before=10).inputFiles()) == 1


def write_batch_history(table_dir: Path, rows: list[dict]) -> None:
    """Write a synthetic history with one completed batch per row."""
    for batch_id, row in enumerate(rows):
        write_files(table_dir, {f"batch_id={batch_id}/_SUCCESS": b""})
        pq.write_table(
            pa.Table.from_pylist([row]),
            table_dir / f"batch_id={batch_id}/part-0-.parquet",
        )


def test_compacting_table_reads_few_files_for_many_batches(spark, tmp_path):
    write_batch_history(tmp_path / "table", [{"n": n} for n in range(200)])
    # Simulate the partial output of an interrupted compaction.
    write_files(tmp_path, {"table_merged/0_15/stopped/part-0-.parquet": b"half a file"})
    table = CompactingTable(spark, f"{tmp_path}/table", "n long")
    assert table.n_batches() == 200
    assert [len(table.read(before).inputFiles()) for before in (0, 3, 20, 200)] == [
        0,
        3,
        2,
        5,
    ]
    assert_rows(table.read(), zip(range(200)))
    assert_rows(table.read(before=71), zip(range(71)))


def test_late_rows_use_per_file_timestamps_from_compacted_batches(spark, tmp_path):
    latest_per_file = [
        {"source_file": f"{n % 2}.csv", "datetime": at(200 - n)} for n in range(16)
    ]
    write_batch_history(tmp_path / "newest_per_file", latest_per_file)
    rows = [(1, "0.csv", at(139)), (2, "1.csv", at(139)), (3, "2.csv", at(0))]
    batch_df = create_small_dataframe(
        spark, rows, "row_id long, source_file string, datetime timestamp"
    )
    job = LateRows(spark, str(tmp_path))
    job.process(batch_df, 16)
    assert_rows(job.result(), [(1, "0.csv", at(139), at(200), 3660)])
    assert_rows(job._newest.read(before=16), [("0.csv", at(200)), ("1.csv", at(199))])


def test_ingestion_skips_files_recorded_in_compacted_batches(spark, tmp_path):
    loaded_files = [{"file_path": f"{n}.csv", "status": "loaded"} for n in range(9)]
    write_batch_history(tmp_path / "job/files", loaded_files)
    write_files(tmp_path / "in", {f"{n}.csv": b"proto\ntcp\n" for n in range(10)})
    job = CsvIngestion(spark, f"{tmp_path}/in", f"{tmp_path}/job")
    job.start().awaitTermination()
    assert_rows(job.rejected().select("file_path"), [("9.csv",)])
    assert (
        job.result().count() == 10 and len(job._files.read(before=9).inputFiles()) == 3
    )
