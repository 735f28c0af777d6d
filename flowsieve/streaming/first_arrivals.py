"""Streaming deduplication that keeps the first record per key, however late duplicates arrive.

`dropDuplicates` would keep an arbitrary record from the first batch, and shuffle all rows for a key
to one task. Instead, the state is the minimum row ID per key, which is partially aggregated before
the shuffle. State updates are unioned into the batch as first-seen markers (`_is_ticket`), and a
row is kept if a marker matches its ID. The marker for a late duplicate refers to a row from an
earlier batch, so it matches nothing. Batches must arrive in ascending order of `row_id`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsieve.functions.labels import is_unknown_label
from flowsieve.functions.text import null_if_missing, strip_lower
from flowsieve.operators.reshape import union_all
from flowsieve.plans.cleaning import FAULT_COLUMN, FlowCleaning, standardize
from flowsieve.schema import RAW_SCHEMA, clean_schema
from flowsieve.session import get_unset_settings, settings
from flowsieve.streaming.job import BatchTable, StreamJob

# One state entry per connection would exhaust the heap, so use RocksDB on the executors' disks.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class CleanFlowStream(StreamJob):
    """Clean and deduplicate raw flows as they arrive, and append valid rows to the `flows` table.

    The deduplication key is always `uid`, as a stream cannot check up front that every row has one.
    Rows without a uid are never treated as duplicates.
    """

    def start(self, raw_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw flows."""
        cleaning = FlowCleaning(raw_df)
        validated_df = cleaning.validation.with_fault(cleaning.filled)
        with settings(self.spark, get_unset_settings(self.spark, _ROCKSDB_STATE_CONF)):
            return self._start(_with_first_seen_markers(validated_df, "uid"), "update")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = _filter_first_seen(batch_df, "uid").filter(
            F.col(FAULT_COLUMN).isNull()
        )
        self._flows.write(standardize(valid_df), batch_id)

    def result(self) -> DataFrame:
        return self._flows.read()

    @property
    def _flows(self) -> BatchTable:
        return self._table("flows", clean_schema(*RAW_SCHEMA.names))


class UnknownLabelWarnings(StreamJob):
    """Append the first occurrence of each unrecognized label value to the `warnings` table."""

    def start(self, raw_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw flows."""
        label = F.col("label_binary")
        unknown_labels_df = raw_df.filter(
            is_unknown_label(null_if_missing(label))
        ).select(
            strip_lower(label).alias("token"),
            "row_id",
            "source_file",
            label.alias("raw_label"),
        )
        return self._start(
            _with_first_seen_markers(unknown_labels_df, "token"), "update"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._warnings.write(_filter_first_seen(batch_df, "token"), batch_id)

    def result(self) -> DataFrame:
        return self._warnings.read()

    @property
    def _warnings(self) -> BatchTable:
        ddl = "token string, row_id long, source_file string, raw_label string"
        return self._table("warnings", ddl)


def _with_first_seen_markers(df: DataFrame, key: str) -> DataFrame:
    min_ids_df = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min("row_id").alias("row_id"))
    )
    return union_all([df, min_ids_df.select("row_id", F.lit(True).alias("_is_ticket"))])


def _filter_first_seen(batch_df: DataFrame, key: str) -> DataFrame:
    has_marker = F.max("_is_ticket").over(Window.partitionBy("row_id"))
    records_df = batch_df.withColumn("_has_ticket", has_marker).filter(
        F.col("_is_ticket").isNull()
    )
    return records_df.filter(F.col("_has_ticket") | F.col(key).isNull())
