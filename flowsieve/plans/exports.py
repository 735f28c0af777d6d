"""Header drift detection and failed-file recovery for a directory of CSV exports."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.rules import FLOW_RULES
from flowsieve.schema import FLOW_COLUMNS
from flowsieve.sources.csv_folder import CsvLoad
from flowsieve.sources.folders import check_no_overlap
from flowsieve.sources.scratch import scratch_scope
from flowsieve.sources.tables import overwrite_table


class SalvageResult(NamedTuple):
    """The recovery output tables: well-formed records with all their columns, and malformed ones."""

    recovered: DataFrame
    quarantined: DataFrame


def header_drift(load: CsvLoad) -> DataFrame:
    """Return each distinct loaded header with its file and row counts and missing or unknown columns."""
    actual = F.col("names")
    expected = F.lit(list(FLOW_COLUMNS))
    files = load.headers().withColumnRenamed("header", "names")
    header_stats = files.groupBy(F.array_join(actual, ",").alias("header")).agg(
        F.count("*").alias("n_files"),
        F.sum("n_rows").alias("n_rows"),
        F.min("file_path").alias("first_file"),
        F.min_by(actual, "file_path").alias("names"),
    )
    drift_columns = {
        "missing_columns": F.sort_array(F.array_except(expected, actual)),
        "unknown_columns": F.sort_array(F.array_except(actual, expected)),
        "has_required": F.size(F.array_except(F.lit(list(FLOW_RULES.required)), actual))
        == 0,
    }
    return header_stats.withColumns(drift_columns).drop("names")


def salvage_failed_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> SalvageResult:
    """Split the records of files that the loader skips into `recovered/` and `quarantine/`."""
    check_no_overlap(spark, output_dir, [input_dir])
    with scratch_scope(spark):
        load = CsvLoad.of_folder(spark, input_dir, FLOW_COLUMNS)
        return SalvageResult(
            overwrite_table(load.recovered_rows(), f"{output_dir}/recovered"),
            overwrite_table(load.broken_records(), f"{output_dir}/quarantine"),
        )
