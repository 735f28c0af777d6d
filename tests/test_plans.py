"""Tests for physical plan properties that matter at scale, and for scratch storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from flowsieve.operators.correlation import correlations
from flowsieve.operators.joins import skew_join
from flowsieve.queries import cleaning, reports
from flowsieve.queries.inputs import archived_flows, cleaned_flows
from flowsieve.schema import MEASURE_COLUMNS
from flowsieve.session import settings
from flowsieve.sources.scratch import scratch_scope, shared_folder, store


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def shuffle_column_counts(plan: str) -> list[int]:
    """Return the number of input columns for each shuffle in the plan."""
    return [
        int(n_columns)
        for n_columns in re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)
    ]


def test_cleaning_shuffles_once_with_map_side_dedup_and_no_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(cleaned_flows(spark, sample_dir))
    assert len(shuffle_column_counts(plan)) == 1
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert "Python" not in plan


def test_report_prunes_unused_columns_from_scan_and_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(reports.attack_ratio(spark, sample_dir))
    assert max(shuffle_column_counts(plan)) == len(
        ["uid", "row_id", "fault", "label_binary"]
    )
    assert "history" not in plan and "datetime" not in plan


def test_range_filter_parses_each_number_once(spark, sample_dir, plan_of):
    plan = plan_of(cleaning.filter_ports_and_counters(spark, sample_dir))
    assert len(re.findall(r"trim\(orig_bytes#", plan)) == 1


def test_correlation_shuffle_count_is_independent_of_column_count(
    spark, odd_dir, plan_of, as_if_large
):
    flows = archived_flows(spark, odd_dir)
    narrow, wide = (
        shuffle_column_counts(plan_of(correlations(flows, MEASURE_COLUMNS[:n])))
        for n in (2, 8)
    )
    assert len(narrow) == len(wide) == 4


def test_skew_join_splits_right_side_hot_key(spark, as_if_large):
    left_df = spark.range(40).selectExpr("id % 20 AS key", "id AS flow")
    right_df = spark.range(1000).selectExpr(
        "if(id < 900, 7, id) AS key", "id AS update"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_rows = (
            skew_join(left_df, right_df, ["key"])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sorted(row[:3] for row in joined_rows) == [
        (7, f, u) for f in (7, 27) for u in range(900)
    ]
    assert len({row.task for row in joined_rows}) > 1


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def exists_on_disk(table):
        return Path(re.sub("^file:/+", "/", table.rows.inputFiles()[0])).exists()

    outer_table = store(spark.range(3).withColumn("${a}.`b", F.lit("any name")))
    with scratch_scope(spark):
        inner_table = store(spark.range(3))
        assert exists_on_disk(inner_table)
    assert exists_on_disk(outer_table) and not exists_on_disk(inner_table)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=stub_context))
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        shared_folder(SimpleNamespace(conf=conf, sparkContext=stub_context))
        == "hdfs:///shared"
    )
