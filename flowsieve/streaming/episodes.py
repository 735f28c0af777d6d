"""Sessionize each source's attack flows into episodes separated by an inactivity gap.

Spark's session windows would shuffle all flows of a source to one task. Instead, flows are
pre-aggregated into time slots as long as the maximum gap. All flows in a slot belong to the same
episode, so sessionization runs over a source's slots, whose count is bounded by the time range.
"""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsieve.functions.times import (
    DAY,
    MINUTE,
    gap_exceeds,
    period_index,
    period_start,
)
from flowsieve.operators.joins import lookup_join
from flowsieve.operators.reshape import union_all
from flowsieve.plans.hosts import with_hosts
from flowsieve.sources.scratch import store
from flowsieve.streaming.history import HistoryTable
from flowsieve.streaming.job import BatchTable, StreamJob


class AttackEpisodes(StreamJob):
    """Maintain each source's episodes in the `episodes` table. A late flow can merge two episodes.

    A batch upserts only the episodes that it adds flows to. An episode merged into another is
    deleted by writing a tombstone, a row with null metrics.
    """

    max_pause_seconds = 30 * MINUTE

    def start(self, flows_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream of cleaned flows."""
        attacks_df = with_hosts(
            flows_df.filter(F.col("label_binary") & F.col("datetime").isNotNull())
        )
        return self._start(
            attacks_df.select(
                F.col("source").alias("host"), "destination", "label_tactic", "datetime"
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        slot = period_start(F.col("datetime"), self.max_pause_seconds).alias("slot")
        contacts_df = batch_df.groupBy("host", slot, "destination", "label_tactic").agg(
            F.count("*").alias("n_flows"),
            F.min("datetime").alias("first_seen"),
            F.max("datetime").alias("last_seen"),
        )
        new_contacts = self._contacts.stage(contacts_df)
        if not new_contacts.n_rows:
            return
        self._contacts.add(new_contacts, batch_id)
        max_gap = self.max_pause_seconds
        slots = new_contacts.figures["periods"]
        day_ranges = (
            range((slot - 1) * max_gap // DAY, (slot + 2) * max_gap // DAY + 1)
            for slot in slots
        )
        existing_spans_df = self._spans.read(set().union(*day_ranges), before=batch_id)
        spans_df = store(self._changed_spans(new_contacts.rows, existing_spans_df)).rows

        superseded_df = spans_df.filter(
            F.col("is_new").isNull() & (F.col("first_seen") > F.col("episode"))
        )
        tombstones_df = superseded_df.select("host", "first_seen").distinct()
        updated_df = self._recount(spans_df, new_contacts.rows, batch_id)
        written_df = self._episodes.write(
            union_all([updated_df, tombstones_df]), batch_id
        )
        days = F.sequence(
            *(period_index(F.col(name), DAY) for name in ("first_seen", "last_seen"))
        )
        daily_df = written_df.withColumn("day", F.explode(days))
        daily_df = daily_df.withColumn(
            "midnight", F.timestamp_seconds(F.col("day") * DAY)
        )
        self._spans.add(self._spans.stage(daily_df), batch_id)

    def result(self) -> DataFrame:
        return self._episodes.latest(["host", "first_seen"]).filter(
            F.col("n_flows").isNotNull()
        )

    def _changed_spans(
        self, contacts_df: DataFrame, existing_spans_df: DataFrame
    ) -> DataFrame:
        """Return the batch's slots and the existing episodes they affect.

        `episode` is the start time of the merged episode. Stale versions of an episode fall within
        the current version's time range, so they do not affect the result.
        """
        slots_df = contacts_df.groupBy("host", "slot").agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.lit(True).alias("is_new"),
        )
        latest_df = existing_spans_df.groupBy("host", "first_seen").agg(
            F.max("last_seen").alias("last_seen")
        )
        spans_df = union_all([slots_df.drop("slot"), latest_df])
        host_window = Window.partitionBy("host").orderBy("first_seen", "last_seen")
        prev_end = F.max("last_seen").over(
            host_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_same_episode = ~gap_exceeds(
            prev_end, F.col("first_seen"), self.max_pause_seconds
        )
        return (
            spans_df.withColumn(
                "start", F.when(is_same_episode, None).otherwise(F.col("first_seen"))
            )
            .withColumn("episode", F.max("start").over(host_window))
            .withColumn(
                "is_changed",
                F.max("is_new").over(Window.partitionBy("host", "episode")),
            )
            .filter("is_changed")
            .select("host", "episode", "first_seen", "last_seen", "is_new")
        )

    def _recount(
        self, spans_df: DataFrame, new_contacts_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Recompute the metrics of changed episodes from new and stored contacts in their slots."""
        max_gap = self.max_pause_seconds
        start, end = F.col("episode"), F.max("last_seen")
        slot_indices = F.sequence(
            period_index(start, max_gap), period_index(end, max_gap)
        )
        slots = self._contacts.stage(
            spans_df.groupBy("host", "episode")
            .agg(F.explode(slot_indices).alias("number"))
            .select(
                "host",
                "episode",
                F.timestamp_seconds(F.col("number") * max_gap).alias("slot"),
            )
        )
        contacts_df = self._contacts.read(
            slots.figures["periods"], before=batch_id
        ).unionByName(new_contacts_df)
        return (
            lookup_join(contacts_df, slots, ["host", "slot"])
            .groupBy("host", F.col("episode").alias("first_seen"))
            .agg(
                F.max("last_seen").alias("last_seen"),
                F.sum("n_flows").alias("n_flows"),
                F.count_distinct("destination").alias("n_targets"),
                F.sort_array(F.collect_set("label_tactic")).alias("tactics"),
            )
        )

    @cached_property
    def _contacts(self) -> HistoryTable:
        return HistoryTable(
            self.spark,
            f"{self.job_dir}/contacts",
            "host string, slot timestamp, destination string, label_tactic string, n_flows long, "
            "first_seen timestamp, last_seen timestamp",
            time_column="slot",
            period_seconds=self.max_pause_seconds,
        )

    @cached_property
    def _spans(self) -> HistoryTable:
        """The history of episode versions, with one row for each day that a version covers."""
        ddl = (
            "host string, first_seen timestamp, last_seen timestamp, midnight timestamp"
        )
        return HistoryTable(self.spark, f"{self.job_dir}/spans", ddl, "midnight", DAY)

    @property
    def _episodes(self) -> BatchTable:
        return self._table(
            "episodes",
            "host string, first_seen timestamp, last_seen timestamp, n_flows long, "
            "n_targets long, tactics array<string>",
        )
