"""Jobs that write flows or flow summaries. Each reads its output back to build its result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.plans import archive, summaries, withdrawal
from flowsieve.queries.inputs import archived_flows, cleaned_flows, raw_flows
from flowsieve.sources.csv_sink import write_csv
from flowsieve.sources.scratch import new_scratch_folder, store
from flowsieve.sources.tables import check_no_inputs_within, read_table


def export_flows_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the archive as CSV that other tools can read without data loss."""
    flows = archived_flows(spark, data_dir).drop("row_id")
    return write_csv(flows, output_dir or new_scratch_folder(spark))


def publish_daily_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned delivery as daily partitions, rewrite the latest and summarize each day."""
    flows = cleaned_flows(spark, data_dir)
    table_dir = output_dir or new_scratch_folder(spark)
    check_no_inputs_within(table_dir, flows)
    archive.write_daily_partitions(flows, table_dir)

    table = archive.read_daily_partitions(spark, table_dir, flows.schema)
    (latest_day,) = (
        table.filter(F.col("flow_day") != archive.UNDATED)
        .agg(F.max("flow_day"))
        .first()
    )
    archive.write_daily_partitions(
        table.filter(F.col("flow_day") == latest_day), table_dir
    )

    return (
        archive.read_daily_partitions(spark, table_dir, flows.schema)
        .groupBy("flow_day")
        .agg(
            F.count("*").alias("n_flows"),
            F.count_if("label_binary").alias("n_attack"),
            F.count_distinct("source_file").alias("n_files"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )


def merge_delivery_into_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    origin: str = "delivery",
) -> DataFrame:
    """Insert the cleaned delivery's new connections into a copy of the archive.

    Row IDs are unique only within a delivery, so each delivery needs a distinct `origin`.
    """
    archived = archived_flows(spark, data_dir)
    delivery = cleaned_flows(spark, data_dir)
    table_dir = output_dir or new_scratch_folder(spark)
    check_no_inputs_within(table_dir, archived, delivery)
    table = archive.Archive(spark, table_dir)
    table.start_from(archived)
    table.merge(delivery, origin)
    return table.read()


def withdraw_bad_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_invalid_pct: float = 15,
) -> DataFrame:
    """Write the cleaned delivery, roll back its bad source files and return each flow's `change`."""
    raw = raw_flows(spark, data_dir)
    file_counts = store(withdrawal.file_counts(raw)).rows
    table = withdrawal.CleanedTable(
        raw, output_dir or new_scratch_folder(spark), counts=file_counts
    )
    table.create()
    table.withdraw(
        withdrawal.find_bad_exports(raw, max_invalid_pct, counts=file_counts)
    )
    return table.changes()


def apply_label_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive with the analysts' latest label updates and return every flow's labels."""
    flows = archived_flows(spark, data_dir)
    updates = read_table(spark, data_dir, "label_updates")
    updated_flows = archive.apply_label_updates(
        flows, updates, output_dir or new_scratch_folder(spark)
    )
    return updated_flows.select("row_id", "uid", *archive.CORRECTED_LABELS, "update_id")


def approx_rolling_distinct(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate distinct host pairs per day and rolling 7-day window."""
    flows = archived_flows(spark, data_dir)
    daily_sketches = summaries.write_daily_pair_sketches(
        flows, output_dir or new_scratch_folder(spark)
    )
    rolling_counts = summaries.rolling_distinct_pairs(daily_sketches, n_days=7)
    return rolling_counts.withColumnRenamed("pairs_trailing", "pairs_week")


def approx_archive_membership(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an approximate membership filter of archive UIDs and probe it with delivery UIDs."""
    flows = archived_flows(spark, data_dir)
    uid_filter = summaries.write_uid_filter(
        flows, output_dir or new_scratch_folder(spark)
    )
    return summaries.probe_uid_filter(
        raw_flows(spark, data_dir).select("row_id", "uid"), uid_filter
    )
