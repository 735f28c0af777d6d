"""Join a stream of flows with a stream of label updates."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsieve.functions.labels import is_attack
from flowsieve.functions.times import DAY, HOUR, gap_exceeds, whole_seconds_between
from flowsieve.operators.joins import skew_join
from flowsieve.operators.reshape import union_all
from flowsieve.streaming.history import HistoryTable
from flowsieve.streaming.job import BatchTable, StreamJob


class LabelJoin(StreamJob):
    """Join flows on `uid` to label updates made up to a week later, appending to the `matches` table.

    Either side may arrive first, and the other arbitrarily late. A stream-stream join would need
    unbounded state, so each batch is instead joined with the stored hours within its time range:
    new flows with all updates, and new updates with earlier flows. No pair is evaluated twice.
    """

    within_days = 7

    def start(self, flows: DataFrame, updates: DataFrame) -> StreamingQuery:
        """Start the query on a stream of cleaned flows and a stream of label updates."""
        flows = flows.select(
            "row_id", "uid", "datetime", F.col("label_binary").alias("old_label")
        )
        new_label = is_attack(F.col("label_binary")).alias("new_label")
        updates = updates.select("update_id", "uid", "changed_at", new_label)
        return self._start(union_all([flows.dropna(), updates.dropna()]))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Duplicate updates are identical, so deduplication only needs to read the same hours.
        staged_batch = self._updates.stage(batch_df)
        seen_updates = self._updates.read(
            staged_batch.figures["periods"], before=batch_id
        )
        updates = staged_batch.rows.select(*seen_updates.columns).dropna().distinct()
        updates = self._updates.stage(
            updates.join(seen_updates, "update_id", "left_anti")
        )
        flows = staged_batch.rows.select(
            "row_id", "uid", "datetime", "old_label"
        ).dropna()
        flows = self._flows.stage(flows)
        self._updates.add(updates, batch_id)
        self._flows.add(flows, batch_id)

        hour_lags = range(self.within_days * DAY // HOUR + 1)
        flow_hours = {
            hour - lag for hour in updates.figures["periods"] for lag in hour_lags
        }
        update_hours = {
            hour + lag for hour in flows.figures["periods"] for lag in hour_lags
        }
        earlier_flows = self._flows.read(flow_hours, before=batch_id)
        all_updates = self._updates.read(update_hours, before=batch_id).unionByName(
            updates.rows
        )
        flow_time = F.col("datetime")
        update_time = F.col("changed_at")
        matches = (
            skew_join(all_updates, flows, ["uid"])
            .unionByName(skew_join(earlier_flows, updates, ["uid"]))
            .filter(
                (flow_time <= update_time)
                & ~gap_exceeds(flow_time, update_time, self.within_days * DAY)
            )
            .withColumn("delay_seconds", whole_seconds_between(flow_time, update_time))
        )
        self._matches.write(matches, batch_id)

    def result(self) -> DataFrame:
        return self._matches.read()

    @cached_property
    def _flows(self) -> HistoryTable:
        schema = "row_id long, uid string, datetime timestamp, old_label boolean"
        return HistoryTable(
            self.spark, f"{self.job_dir}/flows", schema, "datetime", HOUR
        )

    @cached_property
    def _updates(self) -> HistoryTable:
        schema = "update_id long, uid string, changed_at timestamp, new_label boolean"
        return HistoryTable(
            self.spark, f"{self.job_dir}/updates", schema, "changed_at", HOUR
        )

    @property
    def _matches(self) -> BatchTable:
        return self._table(
            "matches",
            "row_id long, update_id long, uid string, delay_seconds long, old_label boolean, "
            "new_label boolean",
        )
