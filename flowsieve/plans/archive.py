"""Storage for cleaned flows: daily partitions, incremental batch merges and label corrections."""

import logging
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.functions.times import utc_date
from flowsieve.operators.cleaning import fill_missing, normalize_label, nullify_tokens
from flowsieve.operators.dedup import keep_first
from flowsieve.operators.joins import lookup_join
from flowsieve.operators.reshape import conform_to_schema
from flowsieve.rules import FILL_VALUES
from flowsieve.schema import ARCHIVE_SCHEMA, string_schema
from flowsieve.sources.folders import list_complete_partitions, is_complete
from flowsieve.sources.scratch import Stored, scratch_scope, store
from flowsieve.sources.tables import (
    check_no_inputs_within,
    read_parquet,
    read_partitions,
    overwrite_report,
    overwrite_table,
    create_small_dataframe,
)

logger = logging.getLogger(__name__)

UNDATED = "undated"
CORRECTED_LABELS = ("label_binary", "label_tactic", "label_technique", "label_cve")
_VERSION_SCHEMA = StructType().add("changed_at", "timestamp").add("update_id", "long")


def write_daily_partitions(flows: DataFrame, table_dir: str) -> None:
    """Write flows partitioned by UTC `flow_day`, overwriting only the partitions in the input.

    Rebalancing keeps the file count per day low, while still splitting a skewed day across tasks.
    """
    flow_day = F.coalesce(utc_date(F.col("datetime")).cast("string"), F.lit(UNDATED))
    writer = flows.withColumn("flow_day", flow_day).hint("rebalance", "flow_day").write
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        table_dir, mode="overwrite", partitionBy="flow_day"
    )


def read_daily_partitions(
    spark: SparkSession, table_dir: str, flow_schema: StructType
) -> DataFrame:
    """Read a table written by `write_daily_partitions`. Filters on `flow_day` prune partitions."""
    return read_parquet(
        spark, table_dir, StructType([*flow_schema, *string_schema("flow_day")])
    )


class MergeReport(NamedTuple):
    """Counts of a batch's rows that were inserted, and that were skipped as already archived."""

    n_added: int
    n_skipped: int


class Archive:
    """An append-only flow table, loaded in batches, that keeps the first record of each connection.

    Each batch is one partition, named after its `origin` and a digest of its content. Existing rows
    are never rewritten, and a partition is visible only once its write completes, so any step can
    be retried after an interruption.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self._spark = spark
        self._table_dir = table_dir

    def read(self) -> DataFrame:
        """Return all archived flows with their `origin`."""
        schema = StructType([*ARCHIVE_SCHEMA, *string_schema("origin")])
        partitions = list_complete_partitions(self._spark, self._table_dir)
        flows = read_partitions(self._spark, self._table_dir, partitions, schema)
        origin = F.substring_index("origin", "~", 1).alias("origin")
        return flows.select(origin, *ARCHIVE_SCHEMA.names)

    def start_from(self, flows: DataFrame, origin: str = "archive") -> None:
        """Seed the archive with existing flows as is, unless this origin was already seeded."""
        if not is_complete(self._spark, self._part(origin)):
            overwrite_table(
                conform_to_schema(flows, ARCHIVE_SCHEMA), self._part(origin)
            )

    def merge(self, batch: DataFrame, origin: str) -> MergeReport:
        """Insert the cleaned flows whose uid is not archived yet. Null uids never match.

        The merge is idempotent, with or without uids: a batch is identified by its content,
        regardless of row order or `origin`. Different batches may share an origin. The counts from
        a batch's first merge are also written to the `_reports` directory.
        """
        partition_prefix = self._part(origin)
        with scratch_scope(self._spark):
            staged, digest = _with_digest(conform_to_schema(batch, ARCHIVE_SCHEMA))
            if any(
                path.endswith(digest)
                for path in list_complete_partitions(self._spark, self._table_dir)
            ):
                report = MergeReport(n_added=0, n_skipped=staged.n_rows)
            else:
                report = self._add_unseen(staged.rows, partition_prefix + digest)
                report_df = create_small_dataframe(
                    self._spark, [report], "n_added long, n_skipped long"
                )
                overwrite_report(
                    report_df, f"{self._table_dir}/_reports/{origin}{digest}"
                )
        logger.info("merged %s: %d rows added, %d skipped as known", origin, *report)
        return report

    def _add_unseen(self, batch: DataFrame, partition_dir: str) -> MergeReport:
        """Write the rows whose uid is not archived yet to a new partition.

        The archive grows larger than any batch, so it is first semi-joined to the batch's uids.
        """
        archived_uids = self.read().select("uid")
        batch_uids = batch.select("uid").distinct()
        matched_uids = lookup_join(
            archived_uids, batch_uids, ["uid"], "left_semi"
        ).distinct()
        matched_uids = matched_uids.withColumn("is_known", F.lit(True))
        is_new = F.col("is_known").isNull()
        observation = Observation()
        flagged = lookup_join(batch, matched_uids, ["uid"], "left").observe(
            observation,
            F.count_if(is_new).alias("n_added"),
            F.count("is_known").alias("n_skipped"),
        )
        overwrite_table(flagged.filter(is_new).drop("is_known"), partition_dir)
        return MergeReport(**observation.get)

    def _part(self, origin: str) -> str:
        if not re.fullmatch(r"[\w.-]+", origin, re.ASCII):
            raise ValueError(
                f"an origin may hold only letters, digits and _.-, not {origin!r}"
            )
        return f"{self._table_dir}/origin={origin}"


def _with_digest(batch: DataFrame) -> tuple[Stored, str]:
    """Materialize a batch and build its digest from the row count and the sum of row hashes."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*batch.columns, *map(F.isnull, batch.columns))
    staged = store(batch, total=F.sum(row_hash.cast("decimal(20, 0)")))
    return staged, f"~{staged.n_rows}-{int(staged.figures['total'] or 0) % 2**64:016x}"


def with_label_updates(flows: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest label update for each uid, ordered by `changed_at` and `update_id`.

    Both values are stored on the flow as its version, so updates can arrive in any order or
    batching, and replayed or stale updates have no effect.
    """
    corrections = (
        nullify_tokens(updates.filter(F.col("uid").isNotNull()), CORRECTED_LABELS)
        .transform(fill_missing, FILL_VALUES)
        .transform(normalize_label, "label_binary")
    )
    update_columns = (*CORRECTED_LABELS, *_VERSION_SCHEMA.names)
    latest = keep_first(
        corrections,
        ["uid"],
        [F.desc_nulls_last(name) for name in _VERSION_SCHEMA.names],
    )
    latest = latest.select(
        "uid", *(F.col(name).alias(f"new_{name}") for name in update_columns)
    )

    if "update_id" not in flows.columns:
        flows = conform_to_schema(flows, StructType([*flows.schema, *_VERSION_SCHEMA]))
    is_newer = F.struct("new_changed_at", "new_update_id") > F.struct(
        "changed_at", "update_id"
    )
    changes = {
        name: F.when(is_newer, F.col(f"new_{name}")).otherwise(F.col(name))
        for name in update_columns
    }
    return conform_to_schema(
        lookup_join(flows, latest, ["uid"], "left").withColumns(changes), flows.schema
    )


def apply_label_updates(
    flows: DataFrame, updates: DataFrame, output_dir: str
) -> DataFrame:
    """Write the corrected `flows/` and the `unmatched_updates/`, and return the written flows."""
    check_no_inputs_within(output_dir, flows, updates)
    with scratch_scope(flows.sparkSession):
        updated_flows = overwrite_table(
            with_label_updates(flows, updates), f"{output_dir}/flows"
        )
        matched_uids = (
            updated_flows.filter(F.col("update_id").isNotNull())
            .select("uid")
            .distinct()
        )
        unmatched_updates = lookup_join(
            updates, matched_uids, ["uid"], "left_anti"
        ).distinct()
        overwrite_table(unmatched_updates, f"{output_dir}/unmatched_updates")
    return updated_flows
