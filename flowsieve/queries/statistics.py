"""Distributions of the archive's columns and their associations with each other and the label."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import association, statistics
from flowsieve.operators.correlation import correlations
from flowsieve.operators.sketches import approx_quantiles
from flowsieve.operators.trimming import trim_outliers
from flowsieve.plans import traffic
from flowsieve.queries.inputs import archived_flows, cleaned_flows
from flowsieve.schema import (
    ADDRESS_COLUMNS,
    CATEGORICAL_COLUMNS,
    LOCAL_FLAG_COLUMNS,
    MEASURE_COLUMNS,
    PORT_COLUMNS,
)


def numeric_summary_by_tactic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each measure by tactic, including benign traffic."""
    return statistics.describe_numeric(
        archived_flows(spark, data_dir), MEASURE_COLUMNS, ["label_tactic"]
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles and tail quantiles of every numeric column in a single pass."""
    columns = ("ts", *PORT_COLUMNS, *MEASURE_COLUMNS)
    return approx_quantiles(
        archived_flows(spark, data_dir), columns, percents=(1, 25, 50, 75, 99)
    )


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations to identify redundant measures."""
    return correlations(archived_flows(spark, data_dir), MEASURE_COLUMNS)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build log2-scale histograms of each measure for attack and benign flows."""
    flows = archived_flows(spark, data_dir)
    return statistics.doubling_histograms(flows, MEASURE_COLUMNS, ["label_binary"])


def statistical_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find durations and byte counts outside the IQR fences for their protocol and service."""
    flows = archived_flows(spark, data_dir)
    columns = ("duration", "orig_bytes", "resp_bytes")
    return statistics.fence_outliers(flows, columns, ["proto", "service"], "row_id")


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's range of bytes sent after trimming outliers until none remain."""
    return trim_outliers(archived_flows(spark, data_dir), "orig_bytes", by="service")


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure functional dependency strength for each ordered pair of categorical columns."""
    columns = (
        *CATEGORICAL_COLUMNS,
        "dest_port_zeek",
        "label_binary",
        "label_tactic",
        "label_technique",
    )
    return association.column_dependencies(archived_flows(spark, data_dir), columns)


def label_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mutual information between each categorical column and the attack label."""
    columns = (
        *ADDRESS_COLUMNS,
        "dest_port_zeek",
        *CATEGORICAL_COLUMNS,
        *LOCAL_FLAG_COLUMNS,
        "label_tactic",
    )
    return association.label_mutual_information(
        archived_flows(spark, data_dir), columns, "label_binary"
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the archive and the cleaned delivery."""
    return traffic.delivery_drift(
        archived_flows(spark, data_dir), cleaned_flows(spark, data_dir)
    )
