"""Queries that deduplicate a delivery and report on its duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.operators.reshape import union_all
from flowsieve.plans import duplicates
from flowsieve.plans.cleaning import FlowCleaning
from flowsieve.plans.reports import key_choice
from flowsieve.queries.inputs import EXPORTS, build_flow_cleaning, raw_flows
from flowsieve.sources.tables import read_table


def dedup_by_uid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first loaded record for each uid, with its number of copies."""
    return duplicates.deduplicate_by_id(raw_flows(spark, data_dir), "uid")


def dedup_by_community_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first legacy-schema record for each community id, with its number of copies."""
    return duplicates.deduplicate_by_id(
        read_table(spark, data_dir, "branch_flows"), "community_id"
    )


def dedup_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on all data columns rather than on an id, keeping the first record."""
    return duplicates.deduplicate_by_content(raw_flows(spark, data_dir))


def dedup_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the typed and filled rows, valid or not, on the key chosen for the delivery."""
    cleaning = build_flow_cleaning(spark, data_dir)
    deduplicated = cleaning.deduplicated.drop(cleaning.validation.fault)
    return deduplicated.withColumn("dedup_key", F.lit(cleaning.key.name))


def dedup_key_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the deduplication key chosen for each export table and the number of rows removed."""
    cleanings = {
        name: FlowCleaning(read_table(spark, data_dir, name)) for name in EXPORTS
    }
    return union_all(
        key_choice(cleaning).select(F.lit(name).alias("table_name"), "*")
        for name, cleaning in cleanings.items()
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connections with conflicting records, where keeping only the first loses information."""
    return duplicates.conflicting_records(raw_flows(spark, data_dir))


def lost_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connections whose first record is invalid although a later duplicate is valid."""
    return duplicates.lost_connections(build_flow_cleaning(spark, data_dir))


def merge_duplicate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the labels from all records of each connection into one label set."""
    return duplicates.merged_labels(raw_flows(spark, data_dir))


def linked_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group legacy-schema records into connected components by shared uid or community id."""
    return duplicates.linked_groups(read_table(spark, data_dir, "branch_flows"))
