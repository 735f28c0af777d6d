"""Loaders for the input tables of a data folder, at the cleaning stages that the queries need."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.plans.cleaning import FlowCleaning, nullify_placeholders
from flowsieve.sources.tables import read_table

EXPORTS = ("raw_flows", "branch_flows", "probe_flows")


def raw_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw flows of the current delivery."""
    return read_table(spark, data_dir, "raw_flows")


def load_nullified_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery as strings, replacing placeholders with null."""
    return nullify_placeholders(raw_flows(spark, data_dir))


def build_flow_cleaning(spark: SparkSession, data_dir: str) -> FlowCleaning:
    """Build the delivery's cleaning pipeline, which exposes every stage."""
    return FlowCleaning(raw_flows(spark, data_dir))


def cleaned_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned flows of the current delivery."""
    return build_flow_cleaning(spark, data_dir).cleaned


def archived_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived flows of earlier deliveries."""
    return read_table(spark, data_dir, "flow_archive")
