"""Detect late-arriving records within each source file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsieve.functions.times import HOUR, gap_exceeds, whole_seconds_between
from flowsieve.operators.cleaning import coerce_timestamps
from flowsieve.operators.ordered import with_preceding_aggregates
from flowsieve.operators.reshape import union_all
from flowsieve.sources.scratch import store
from flowsieve.streaming.job import BatchTable, StreamJob
from flowsieve.streaming.ledger import CompactingTable


class LateRows(StreamJob):
    """Append rows more than an hour behind the running max event time to the `late_rows` table.

    Rows are compared per `source_file` in `row_id` order, and batches must arrive in that order too.
    The only state kept from a batch is the max event time per file. Within a batch the running
    maximum is computed in blocks, so a single large file is distributed across many tasks.
    """

    late_after_seconds = HOUR

    def start(self, raw_flows: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw flows."""
        event_times = raw_flows.select("row_id", "source_file", "datetime")
        return self._start(coerce_timestamps(event_times, ["datetime"]))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        staged_batch = store(batch_df)
        files = self._newest.write(
            _max_event_time_per_file(staged_batch.rows), batch_id
        ).select("source_file")

        # Seed the running maximum with one row per file from earlier batches; its null row_id sorts first.
        history = self._newest.read(before=batch_id)
        file_history = history.join(
            files, history.source_file.eqNullSafe(files.source_file), "left_semi"
        )
        seeded = staged_batch.narrowed(
            union_all([staged_batch.rows, _max_event_time_per_file(file_history)])
        )
        event_time = F.col("datetime")
        running_max = F.col("newest_before")
        late_rows = (
            with_preceding_aggregates(
                seeded, ["source_file"], "row_id", F.max, {"newest_before": "datetime"}
            )
            .filter(gap_exceeds(event_time, running_max, self.late_after_seconds))
            .withColumn("lag_seconds", whole_seconds_between(event_time, running_max))
        )
        self._late.write(late_rows, batch_id)

    def result(self) -> DataFrame:
        return self._late.read()

    @property
    def _newest(self) -> CompactingTable:
        schema = "source_file string, datetime timestamp"
        return CompactingTable(
            self.spark,
            f"{self.job_dir}/newest_per_file",
            schema,
            _max_event_time_per_file,
        )

    @property
    def _late(self) -> BatchTable:
        return self._table(
            "late_rows",
            "row_id long, source_file string, datetime timestamp, newest_before timestamp, "
            "lag_seconds long",
        )


def _max_event_time_per_file(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source_file").agg(F.max("datetime").alias("datetime"))
