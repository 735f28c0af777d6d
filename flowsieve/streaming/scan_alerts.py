"""Detect network scans: sources that contact many hosts or ports within minutes."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsieve.functions.times import MINUTE, period_start
from flowsieve.operators.joins import lookup_join
from flowsieve.plans.hosts import with_hosts
from flowsieve.streaming.history import HistoryTable
from flowsieve.streaming.job import BatchTable, StreamJob

_ALERT_KEY_COLUMNS = ["window_start", "host"]
_TARGET_COLUMNS = ["destination", "dest_port_zeek"]


class ScanAlerts(StreamJob):
    """Write sources with many distinct targets in a ten-minute window to the `alerts` table.

    Distinct counts are exact. Targets are stored as rows rather than as a set per source, and each
    batch recomputes counts only for the sources and windows it contains.
    """

    window_seconds = 10 * MINUTE
    min_targets = 20

    def start(self, flows: DataFrame) -> StreamingQuery:
        """Start the query on a stream of cleaned flows."""
        timestamped_flows = with_hosts(flows.filter(F.col("datetime").isNotNull()))
        window_start = period_start(F.col("datetime"), self.window_seconds).alias(
            "window_start"
        )
        host = F.col("source").alias("host")
        return self._start(
            timestamped_flows.select(
                window_start, host, *_TARGET_COLUMNS, "label_binary"
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        contacts = batch_df.groupBy(*_ALERT_KEY_COLUMNS, *_TARGET_COLUMNS).agg(
            F.count("*").alias("n_flows"), F.count_if("label_binary").alias("n_attack")
        )
        staged = self._contacts.stage(contacts)
        self._contacts.add(staged, batch_id)
        history = self._contacts.read(staged.figures["periods"], before=batch_id)
        totals = (
            lookup_join(
                history,
                staged.rows.select(*_ALERT_KEY_COLUMNS).distinct(),
                _ALERT_KEY_COLUMNS,
                "left_semi",
            )
            .unionByName(staged.rows)
            .groupBy(*_ALERT_KEY_COLUMNS)
            .agg(
                F.count_distinct(*_TARGET_COLUMNS).alias("n_targets"),
                F.sum("n_flows").alias("n_flows"),
                F.sum("n_attack").alias("n_attack"),
            )
        )
        self._alerts.write(
            totals.filter(F.col("n_targets") >= self.min_targets), batch_id
        )

    def result(self) -> DataFrame:
        return self._alerts.latest(_ALERT_KEY_COLUMNS)

    @cached_property
    def _contacts(self) -> HistoryTable:
        return HistoryTable(
            self.spark,
            f"{self.job_dir}/contacts",
            "window_start timestamp, host string, destination string, dest_port_zeek double, "
            "n_flows long, n_attack long",
            time_column="window_start",
            period_seconds=self.window_seconds,
        )

    @property
    def _alerts(self) -> BatchTable:
        return self._table(
            "alerts",
            "window_start timestamp, host string, n_targets long, n_flows long, n_attack long",
        )
