"""Data profiling queries for a delivery before it is cleaned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.operators import frequencies, profiling, sketches
from flowsieve.queries.inputs import (
    build_flow_cleaning,
    load_nullified_flows,
    raw_flows,
)
from flowsieve.schema import ADDRESS_COLUMNS, FLOW_COLUMNS, ID_COLUMNS


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows in load order."""
    return frequencies.first_rows(raw_flows(spark, data_dir), ["row_id"])


def explore_raw_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery's shape and each column's missing value count and inferred type."""
    type_stats = profiling.type_inference_stats(
        load_nullified_flows(spark, data_dir), FLOW_COLUMNS
    )
    shape_columns = "n_rows", F.lit(len(FLOW_COLUMNS)).alias("n_cols")
    return type_stats.select(
        "column_name",
        "inferred_type",
        *shape_columns,
        "n_missing",
        "n_integer",
        "n_number",
        "n_boolean"
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery's shape and each column's data type after casting."""
    return profiling.table_profile(
        build_flow_cleaning(spark, data_dir).typed, FLOW_COLUMNS
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for the columns that still contain nulls after the fill stage."""
    counts = profiling.null_counts(
        build_flow_cleaning(spark, data_dir).filled, FLOW_COLUMNS
    )
    return counts.filter(F.col("n_null") > 0)


def null_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls remaining across all flow columns after the fill stage."""
    return profiling.null_total(
        build_flow_cleaning(spark, data_dir).filled, FLOW_COLUMNS
    )


def column_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's distinct count, mode, value lengths and whitespace padding."""
    return profiling.value_profile(load_nullified_flows(spark, data_dir), FLOW_COLUMNS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to cheaply identify keys and near-constant columns."""
    return sketches.approx_distinct_counts(
        load_nullified_flows(spark, data_dir), FLOW_COLUMNS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent IDs, addresses and destination ports using a 0.5% support threshold."""
    columns = (*ID_COLUMNS, *ADDRESS_COLUMNS, "dest_port_zeek")
    return sketches.frequent_values(
        load_nullified_flows(spark, data_dir), columns, share=0.005
    )
