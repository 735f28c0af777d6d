"""Windowed streaming metrics. State is one small row per window, so no watermark is used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsieve.functions.numbers import percentage
from flowsieve.functions.times import HOUR, period_start
from flowsieve.operators.cleaning import fill_missing
from flowsieve.plans.cleaning import ADDRESS, RANGE, REQUIRED, Validation, convert_types
from flowsieve.rules import FILL_VALUES
from flowsieve.session import settings, shuffle_partitions
from flowsieve.streaming.job import BatchTable, StreamJob

# Only partial aggregates are shuffled, and state grows with the time range rather than data volume.
# A cluster's thousands of shuffle partitions would each write nearly empty files in every batch.
_PARTITIONS_PER_STATE_STORE = 50


class QualityMonitor(StreamJob):
    """Count raw flows per UTC hour and first failed validation check, writing to the `hours` table.

    Rows without a timestamp are counted under a null hour.
    """

    def start(self, raw_flows: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw flows."""
        validation = Validation(raw_flows)
        validated_flows = validation.with_fault(
            fill_missing(convert_types(raw_flows), FILL_VALUES)
        )
        failed_stage = validation.failed_stage
        counts = validated_flows.groupBy(
            period_start(F.col("datetime"), HOUR).alias("hour_start")
        ).agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(failed_stage == stage).alias(f"n_{stage}")
                for stage in (REQUIRED, ADDRESS, RANGE)
            ),
            F.count_if(failed_stage.isNull()).alias("n_valid"),
        )
        with settings(self.spark, _state_partition_conf(self.spark)):
            return self._start(counts, "update")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._hours.latest(["hour_start"])

    @property
    def _hours(self) -> BatchTable:
        return self._table(
            "hours",
            "hour_start timestamp, n_rows long, n_required long, n_address long, n_range long, "
            "n_valid long",
        )


class AttackRatioMonitor(StreamJob):
    """Track the attack percentage per protocol over a sliding window, writing to the `windows` table."""

    def start(
        self, flows: DataFrame, length: str = "60 minutes", slide: str = "15 minutes"
    ) -> StreamingQuery:
        """Start the query on a stream of cleaned flows."""
        counts = flows.groupBy(F.window("datetime", length, slide), "proto").agg(
            F.count("*").alias("n_flows"), F.count_if("label_binary").alias("n_attack")
        )
        derived_columns = {
            "window_start": F.col("window.start"),
            "attack_pct": percentage(F.col("n_attack"), F.col("n_flows")),
        }
        with settings(self.spark, _state_partition_conf(self.spark)):
            return self._start(counts.withColumns(derived_columns), "update")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._windows.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._windows.latest(["window_start", "proto"])

    @property
    def _windows(self) -> BatchTable:
        return self._table(
            "windows",
            "window_start timestamp, proto string, n_flows long, n_attack long, attack_pct double",
        )


def _state_partition_conf(spark: SparkSession) -> dict[str, str]:
    n_state_stores = max(shuffle_partitions(spark) // _PARTITIONS_PER_STATE_STORE, 2)
    return {"spark.sql.shuffle.partitions": str(n_state_stores)}
