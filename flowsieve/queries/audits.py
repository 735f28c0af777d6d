"""Audit queries showing how cleaning affects the rows, values and files of a delivery."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.plans import audits
from flowsieve.queries.inputs import build_flow_cleaning, raw_flows
from flowsieve.sources.scratch import new_scratch_folder
from flowsieve.sources.tables import overwrite_table


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rejected raw rows to a quarantine table and return the rejection reasons."""
    rejected = audits.rejected_rows(raw_flows(spark, data_dir))
    return overwrite_table(rejected, output_dir or new_scratch_folder(spark)).select(
        "row_id", "source_file", "stage", "failed_column", "raw_value", "first_row_id"
    )


def rule_violation_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every rule on every row and count each combination of violations."""
    return audits.rule_violation_overlap(raw_flows(spark, data_dir))


def file_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows rejected from each source file, to help identify bad exports."""
    return audits.file_scorecard(build_flow_cleaning(spark, data_dir))


def null_counts_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column after loading, type conversion, null filling and full cleaning."""
    return audits.null_counts_by_stage(raw_flows(spark, data_dir))


def conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-missing values that type conversion turns into null, before filling masks them."""
    return audits.conversion_losses(raw_flows(spark, data_dir))


def distinct_protocols_and_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the standardized protocols and connection states with their raw variants."""
    return audits.raw_value_variants(
        raw_flows(spark, data_dir), ["proto", "conn_state"]
    )


def clock_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between `datetime` and the Unix timestamp `ts` for each file."""
    return audits.clock_disagreement(raw_flows(spark, data_dir))


def canonical_ip_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse each distinct IP address to show where the pattern check is wrong."""
    return audits.canonical_addresses(raw_flows(spark, data_dir))
