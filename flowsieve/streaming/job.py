"""Shared building blocks for streaming jobs: checkpointing and tables partitioned by micro-batch."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flowsieve.operators.dedup import keep_first
from flowsieve.operators.reshape import conform_to_schema
from flowsieve.session import configure_codegen
from flowsieve.sources.folders import list_complete_partitions, without_wildcards
from flowsieve.sources.scratch import scratch_scope
from flowsieve.sources.tables import read_partitions, overwrite_table


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files in `path` as a stream with an explicit schema."""
    reader = configure_codegen(spark).readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(without_wildcards(path))


class BatchTable:
    """A Parquet table with one partition per micro-batch.

    A batch replayed after a restart overwrites its own partition, and readers skip incomplete
    partitions. Together these give exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._folder = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the batch's partition and return the written rows."""
        return overwrite_table(
            conform_to_schema(df, self._schema), self._batch_folder(batch_id)
        )

    def batch_ids(self) -> list[int]:
        """Return the IDs of all fully written batches."""
        return [
            int(path.rpartition("=")[2])
            for path in list_complete_partitions(self._spark, self._folder)
        ]

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than `before`."""
        return self._with_batch_ids(before).drop("batch_id")

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the most recently written row per key, for tables of running aggregates."""
        return keep_first(self._with_batch_ids(None), keys, [F.desc("batch_id")]).drop(
            "batch_id"
        )

    def _with_batch_ids(self, before: int | None) -> DataFrame:
        batch_ids = [
            batch_id
            for batch_id in self.batch_ids()
            if before is None or batch_id < before
        ]
        schema = StructType([*self._schema, *StructType.fromDDL("batch_id bigint")])
        return read_partitions(
            self._spark, self._folder, list(map(self._batch_folder, batch_ids)), schema
        )

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self._folder}/batch_id={batch_id}"


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in `job_dir`.

    Restarting with the same directory resumes from the checkpoint. With a trigger `interval` such
    as `1 minute` the job keeps running; without one it processes the available data and stops.
    """

    def __init__(self, spark: SparkSession, job_dir: str, interval: str | None = None):
        self.spark = spark
        self.job_dir = job_dir
        self.interval = interval

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output. Must be idempotent."""

    def _table(self, name: str, schema: StructType | str) -> BatchTable:
        return BatchTable(self.spark, f"{self.job_dir}/{name}", schema)

    def _start(
        self, stream_df: DataFrame, output_mode: str = "append"
    ) -> StreamingQuery:
        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.process(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.job_dir}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_with_cleanup)
            .start()
        )
