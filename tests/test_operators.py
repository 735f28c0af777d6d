"""Tests for generic operators on cases that the named queries do not cover."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from flowsieve.operators import profiling
from flowsieve.operators.frequencies import value_counts
from flowsieve.operators.joins import lookup_join
from flowsieve.operators.ordered import with_row_number, with_preceding_aggregates
from flowsieve.plans.duplicates import deduplicate_by_content
from flowsieve.queries import audits, cleaning
from flowsieve.schema import ADDRESS_COLUMNS, RAW_SCHEMA
from flowsieve.session import settings
from flowsieve.sources.scratch import store
from flowsieve.sources.tables import create_small_dataframe
from tests.support.compare import assert_rows, collect_rows, read_table_records
from tests.support.odd_tables import MISSING_VALUES


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, at_any_size, how):
    df = spark.range(300).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(100).selectExpr("nullif(id, 50) AS key", "-id AS value")
    assert_rows(
        lookup_join(df, lookup_df, ["key"], how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(8000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        joined_df = lookup_join(skewed_df, spark.range(8000).toDF("key"), ["key"])
        partition_sizes = Counter(
            collect_rows(joined_df.select(F.spark_partition_id()))
        )
    assert partition_sizes.total() == 8000 and max(partition_sizes.values()) < 1500


def test_running_totals_carry_across_partitions(spark, at_any_size):
    groups = {
        group: sorted(random.Random(group).sample(range(999), 200))
        for group in ("a", "")
    }
    rows = [(group or None, n) for group, values in groups.items() for n in values]
    table = store(create_small_dataframe(spark, rows, "group string, n long"))
    expected = [
        (group or None, n, preceding_sum)
        for group, values in groups.items()
        for n, preceding_sum in zip(values, [None, *accumulate(values)])
    ]
    assert_rows(
        with_preceding_aggregates(table, ["group"], "n", F.sum, {"before": "n"}),
        expected,
    )


def test_row_numbering_distributes_large_tie_group_across_partitions(
    spark, as_if_large
):
    table = store(
        spark.range(2000).selectExpr("7 AS n", "lpad(string(id), 4, '0') AS name")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = with_row_number(table, [], "n", "name").withColumn(
            "task", F.spark_partition_id()
        )
        _, names, row_numbers, partition_ids = zip(
            *collect_rows(numbered_df), strict=True
        )
    assert len(names) == 2000 and list(row_numbers) == [int(name) + 1 for name in names]
    assert max(Counter(partition_ids).values()) < 700


def test_column_with_one_value_and_nulls_is_not_constant(spark):
    df = create_small_dataframe(
        spark, [(1, 1, None, 1), (1, None, None, 2)], "a int, b int, c int, d int"
    )
    assert profiling.drop_constant_columns(df, df.columns).columns == ["b", "d"]


def test_drops_constant_columns_from_cleaned_flows(spark, odd_dir):
    remaining_columns = cleaning.drop_constant_columns(spark, odd_dir).columns
    assert set(RAW_SCHEMA.names) - set(remaining_columns) == {
        "vlan",
        "label_cve",
        "dest_ip",
    }


def test_types_are_inferred_from_all_values(spark):
    rows = [
        (" 1", "1", "True", "1", None),
        ("-2", "1e3", "false", "x", None),
        (None,) * 5,
    ]
    df = create_small_dataframe(
        spark, rows, "a string, b string, c string, d string, e string"
    )
    typed_df = profiling.infer_types(df, df.columns)
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "double",
    ]
    assert_rows(
        typed_df,
        [(1, 1.0, True, "1", None), (-2, 1000.0, False, "x", None), (None,) * 5],
    )


def test_type_inference_preserves_non_missing_counts(spark, sample_dir):
    typed_df = cleaning.infer_column_types(spark, sample_dir)
    assert [dtype for _, dtype in typed_df.dtypes[1:]] == [
        "string",
        "string",
        "bigint",
        "string",
    ]
    raw_rows = read_table_records(sample_dir, "raw_flows")
    expected = [
        sum(row[name] not in MISSING_VALUES for row in raw_rows)
        for name in typed_df.columns
    ]
    assert_rows(typed_df.agg(*map(F.count, typed_df.columns)), [expected])


def test_value_counts_can_include_nulls(spark):
    df = create_small_dataframe(spark, zip(["a", "a", None]), "label string")
    counts_df = value_counts(df, ["label"], keep_nulls=True)
    assert_rows(counts_df, [("label", "a", 2), ("label", None, 1)])


def test_content_deduplication_respects_column_boundaries(spark):
    value_pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("abc", None),
        (None, "abc"),
        ("None", "abc"),
    ]
    rows = [(row_id, "a.csv", *pair) for row_id, pair in enumerate(value_pairs)]
    df = create_small_dataframe(
        spark, rows, "row_id long, source_file string, a string, b string"
    )
    deduplicated_df = deduplicate_by_content(df)
    assert_rows(
        deduplicated_df.select("row_id", "n_copies"), [(0, 1), (1, 1), (2, 1), (3, 2)]
    )


def test_ip_audit_lists_every_raw_address_with_its_count(spark, odd_dir):
    raw_rows = read_table_records(odd_dir, "raw_flows")
    counts = Counter(
        row[name]
        for row in raw_rows
        for name in ADDRESS_COLUMNS
        if row[name] not in MISSING_VALUES
    )
    actual = {
        row[0]: row[1:]
        for row in collect_rows(audits.canonical_ip_addresses(spark, odd_dir))
    }
    assert {address: row[0] for address, row in actual.items()} == counts
    assert actual["010.001.000.099"][1:] == (True, 4, "10.1.0.99")
    assert actual[":::"][1:] == (True, None, None)
    assert actual["fe80::1%lan0"][1:3] == (False, 6)
