"""The approximate queries stay within their error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from flowsieve.operators import sketches
from flowsieve.plans.summaries import probe_uid_filter, write_uid_filter
from flowsieve.queries import profiles, statistics, storage
from flowsieve.schema import ADDRESS_COLUMNS, FLOW_COLUMNS, ID_COLUMNS
from tests.support.compare import collect_rows, read_table_records
from tests.support.odd_tables import MISSING_VALUES


def non_missing_values(rows: list[dict], column: str) -> list[str]:
    return [row[column] for row in rows if row[column] not in MISSING_VALUES]


def approx_count(n_distinct: int):
    return pytest.approx(n_distinct, rel=0.05, abs=2)


def test_distinct_counts(spark, data_dir):
    raw_rows = read_table_records(data_dir, "raw_flows")
    column_values = {
        name: non_missing_values(raw_rows, name) for name in sorted(FLOW_COLUMNS)
    }
    expected = [
        (name, len(values), approx_count(len(set(values))))
        for name, values in column_values.items()
    ]
    assert (
        sorted(collect_rows(profiles.approx_distinct_counts(spark, data_dir)))
        == expected
    )


def test_frequent_values(spark, data_dir):
    raw_rows = read_table_records(data_dir, "raw_flows")
    estimates = defaultdict(dict)
    for name, value, n_values, count in collect_rows(
        profiles.approx_frequent_values(spark, data_dir)
    ):
        estimates[name][value] = (n_values, count)
    for name in (*ID_COLUMNS, *ADDRESS_COLUMNS, "dest_port_zeek"):
        exact_counts = Counter(non_missing_values(raw_rows, name))
        n = exact_counts.total()
        assert {
            value for value, count in exact_counts.items() if count >= 0.005 * n
        } <= set(estimates[name])
        for value, stats in estimates[name].items():
            assert exact_counts[value] >= 0.004 * n
            assert stats == (n, pytest.approx(exact_counts[value], abs=0.001 * n))


def test_quantiles(spark, data_dir):
    archive = read_table_records(data_dir, "flow_archive")
    quantiles = collect_rows(statistics.approx_numeric_quantiles(spark, data_dir))
    assert len(quantiles) == (11 * 5 if archive else 0)
    for name, percentile, n, value in quantiles:
        values = list(filter(math.isfinite, non_missing_values(archive, name)))
        assert n == len(values) and value in values
        assert sum(x < value for x in values) <= (percentile / 100 + 0.001) * n + 1
        assert sum(x <= value for x in values) >= (percentile / 100 - 0.001) * n - 1


def test_rolling_distinct_pairs(spark, data_dir):
    daily_pairs = defaultdict(list)
    for flow in read_table_records(data_dir, "flow_archive"):
        if flow["datetime"]:
            daily_pairs[flow["datetime"].date()].append(
                tuple(flow[name].strip() for name in ADDRESS_COLUMNS)
            )
    expected = []
    for day in sorted(daily_pairs):
        window_pairs = {
            pair
            for lag in range(7)
            for pair in daily_pairs.get(day - timedelta(lag), [])
        }
        expected.append(
            (
                day,
                len(daily_pairs[day]),
                approx_count(len(set(daily_pairs[day]))),
                approx_count(len(window_pairs)),
            )
        )
    assert (
        sorted(collect_rows(storage.approx_rolling_distinct(spark, data_dir)))
        == expected
    )


def test_archive_membership(spark, data_dir):
    archived_uids = {
        flow["uid"] for flow in read_table_records(data_dir, "flow_archive")
    }
    actual = collect_rows(storage.approx_archive_membership(spark, data_dir))
    uids = non_missing_values(read_table_records(data_dir, "raw_flows"), "uid")
    assert sorted(uid for _, uid, _ in actual) == sorted(uids)
    assert all(flag is True for _, uid, flag in actual if uid in archived_uids)
    false_positives = {
        uid for _, uid, flag in actual if flag is not False
    } - archived_uids
    assert len(false_positives) <= 0.01 * len(set(uids) - archived_uids) + 5


def test_uid_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    uids_df = spark.range(200_000).selectExpr(
        "id", "concat('C', left(md5(string(id)), 16)) AS uid"
    )
    uid_filter = write_uid_filter(uids_df.filter("id < 100000"), str(tmp_path))
    flagged_df = probe_uid_filter(uids_df, uid_filter).filter("maybe_archived")
    assert flagged_df.filter("id < 100000").count() == 100_000
    assert flagged_df.filter("id >= 100000").count() < 400
    assert sum(path.stat().st_size for path in Path(tmp_path).iterdir()) < 3 * 100_000


def test_error_bounds_hold_when_sketches_reach_capacity(spark):
    n = 1_000_000
    df = spark.range(n, numPartitions=16).selectExpr(
        "id",
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 256 = 1 THEN -2 ELSE id END AS mixed",
    )
    assert collect_rows(sketches.approx_distinct_counts(df, ["id"])) == [
        ("id", n, approx_count(n))
    ]
    assert collect_rows(sketches.frequent_values(df, ["mixed"], share=0.005)) == [
        ("mixed", -1, n, pytest.approx(0.005 * n, abs=0.0005 * n))
    ]
    for _, percentile, _, value in collect_rows(
        sketches.approx_quantiles(df, ["id"], range(1, 100))
    ):
        assert value == pytest.approx(percentile / 100 * n, abs=0.001 * n)
