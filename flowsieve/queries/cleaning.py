"""Queries that run the full cleaning job or its individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.operators import profiling
from flowsieve.operators.cleaning import (
    fill_missing,
    filter_in_range,
    filter_valid_ip_rows,
)
from flowsieve.operators.reshape import conform_to_schema, union_all
from flowsieve.plans import audits, cleaning
from flowsieve.plans.cleaning_job import clean_table
from flowsieve.plans.repair import repair_and_clean
from flowsieve.queries.inputs import (
    EXPORTS,
    build_flow_cleaning,
    load_nullified_flows,
    raw_flows,
)
from flowsieve.rules import BOUNDS, FILL_VALUES
from flowsieve.schema import ADDRESS_COLUMNS, FLOW_COLUMNS, ALIAS_COLUMNS
from flowsieve.sources.scratch import new_scratch_folder
from flowsieve.sources.tables import read_table, overwrite_table


def clean_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the cleaning job on the delivery and return the result, including constant columns."""
    return clean_table(
        raw_flows(spark, data_dir), output_dir or new_scratch_folder(spark)
    ).with_constants()


def clean_branch_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the legacy-schema flows, deduplicating on `community_id` because of missing uids."""
    return _run_cleaning_job(read_table(spark, data_dir, "branch_flows"), output_dir)


def clean_probe_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the minimal-schema flows, which have no ids, so only identical rows are duplicates."""
    return _run_cleaning_job(read_table(spark, data_dir, "probe_flows"), output_dir)


def repair_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair addresses, ports and timestamps from redundant columns, then clean and write."""
    repaired = repair_and_clean(raw_flows(spark, data_dir))
    return overwrite_table(repaired, output_dir or new_scratch_folder(spark))


def union_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three export tables by column name."""
    return union_all(
        read_table(spark, data_dir, name).select(F.lit(name).alias("table_name"), "*")
        for name in EXPORTS
    )


def convert_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timestamps, numbers and booleans in every row. Unparseable values become null."""
    return cleaning.convert_types(raw_flows(spark, data_dir).drop("source_file"))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the alias columns, which have no declared type, to types inferred from all values."""
    aliases = load_nullified_flows(spark, data_dir).select("row_id", *ALIAS_COLUMNS)
    return profiling.infer_types(aliases, list(ALIAS_COLUMNS))


def handle_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop typed rows missing an address or protocol, and fill other nulls with defaults."""
    return build_flow_cleaning(spark, data_dir).filled.drop("source_file")


def validate_ip_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each row's addresses match the IPv4 or IPv6 pattern."""
    return audits.address_flags(
        raw_flows(spark, data_dir).select("row_id", *ADDRESS_COLUMNS)
    )


def filter_valid_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose source and destination both match an IP address pattern."""
    return filter_valid_ip_rows(raw_flows(spark, data_dir), ADDRESS_COLUMNS)


def filter_ports_and_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed ports and counters for rows where all of them are in range."""
    typed = cleaning.convert_types(raw_flows(spark, data_dir).select("row_id", *BOUNDS))
    return filter_in_range(fill_missing(typed, FILL_VALUES), BOUNDS)


def standardize_text_and_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each row's protocol, service and state, and parse its label as an attack flag."""
    columns = ("row_id", "proto", "service", "conn_state", "label_binary")
    return cleaning.standardize(load_nullified_flows(spark, data_dir).select(*columns))


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned delivery without its constant columns."""
    flows = build_flow_cleaning(spark, data_dir).stored().cleaned
    return profiling.drop_constant_columns(flows, FLOW_COLUMNS)


def _run_cleaning_job(raw: DataFrame, output_dir: str | None) -> DataFrame:
    """Run the cleaning job and return its output, with null in the dropped constant columns."""
    result = clean_table(raw, output_dir or new_scratch_folder(raw.sparkSession))
    return conform_to_schema(result.flows, result.schema)
