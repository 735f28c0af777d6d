"""Standalone queries for the cleaning job's reports. None of them writes job output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.operators import profiling
from flowsieve.plans import reports
from flowsieve.queries.inputs import cleaned_flows, build_flow_cleaning
from flowsieve.schema import FLOW_COLUMNS, NUMERIC_COLUMNS, ALIAS_COLUMNS
from flowsieve.sources.scratch import store


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and column counts before and after cleaning, retention and remaining nulls."""
    return reports.retention(build_flow_cleaning(spark, data_dir))


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each filtering stage."""
    return reports.stage_funnel(build_flow_cleaning(spark, data_dir))


def invalid_ip_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address column's rejected row count and ten most frequent invalid values."""
    return reports.invalid_addresses(build_flow_cleaning(spark, data_dir))


def label_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw attack label, its mapped value and whether it is recognized."""
    return reports.label_audit(build_flow_cleaning(spark, data_dir))


def unknown_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that defaulted to benign for each unrecognized attack label."""
    return reports.unknown_labels(build_flow_cleaning(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of cleaned flows by label, tactic (top ten) and protocol."""
    return reports.label_distribution(cleaned_flows(spark, data_dir))


def attack_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of cleaned flows labelled as attacks."""
    rate = profiling.true_rate(cleaned_flows(spark, data_dir), "label_binary")
    return rate.toDF("n_rows", "n_attack", "attack_pct")


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the columns that are constant or entirely null after cleaning."""
    summary = profiling.column_summary(cleaned_flows(spark, data_dir), FLOW_COLUMNS)
    all_null = F.col("n_null") == F.col("n_rows")
    return summary.select("column_name", "is_constant", all_null.alias("all_null"))


def twin_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match rate between each address or port alias column and its main column."""
    return profiling.match_rates(cleaned_flows(spark, data_dir), ALIAS_COLUMNS)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of the cleaned numeric columns."""
    materialized = store(cleaned_flows(spark, data_dir).select(*NUMERIC_COLUMNS))
    return reports.numeric_summary(
        materialized.rows, NUMERIC_COLUMNS, materialized.n_rows
    )


def time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range of the cleaned flows and its length in whole days."""
    return profiling.time_coverage(cleaned_flows(spark, data_dir), "datetime")
