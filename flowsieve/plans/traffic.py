"""Summaries of cleaned flows by protocol and over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.aggregates import sum_if
from flowsieve.functions.numbers import finite_or_zero, percentage
from flowsieve.functions.text import strip
from flowsieve.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    gap_exceeds,
    micros_between,
    period_index,
)
from flowsieve.operators.drift import kolmogorov_smirnov, total_variation
from flowsieve.operators.ordered import with_preceding_aggregates
from flowsieve.operators.reshape import union_all
from flowsieve.schema import MEASURE_COLUMNS
from flowsieve.sources.scratch import store

_DRIFT_CATEGORIES = ("proto", "service", "conn_state", "label_binary", "label_tactic")


def protocol_attack_summary(flows: DataFrame) -> DataFrame:
    """Roll up flow, attack and distinct source counts by `level`: service, protocol and total."""
    sources = flows.groupBy(
        "proto", "service", strip(F.col("src_ip_zeek")).alias("source")
    ).agg(F.count("*").alias("n_flows"), F.count_if("label_binary").alias("n_attack"))
    level = (
        F.when(F.grouping("proto") == 1, "all")
        .when(F.grouping("service") == 1, "proto")
        .otherwise("service")
    )
    summary = sources.rollup("proto", "service").agg(
        level.alias("level"),
        F.sum("n_flows").alias("n_flows"),
        F.sum("n_attack").alias("n_attack"),
        percentage(F.sum("n_attack"), F.sum("n_flows")).alias("attack_pct"),
        F.count_distinct("source").alias("n_sources"),
    )
    return summary.fillna("*").select(
        "level", "proto", "service", "n_flows", "n_attack", "attack_pct", "n_sources"
    )


def hourly_traffic(flows: DataFrame) -> DataFrame:
    """Return hourly flow, attack and byte totals, and the trailing 24-hour flow count.

    The result covers every hour of each day that has flows.
    """
    n_bytes = finite_or_zero(F.col("orig_bytes")) + finite_or_zero(F.col("resp_bytes"))
    active_hours = (
        flows.filter(F.col("datetime").isNotNull())
        .groupBy(period_index(F.col("datetime"), HOUR).alias("busy_hour"))
        .agg(
            F.count("*").alias("n_flows"),
            F.count_if("label_binary").alias("n_attack"),
            F.sum(n_bytes).alias("total_bytes"),
        )
    )
    # Explode each active hour into all hours of its day and the 23 hours after it. This fills in
    # empty hours and computes the trailing totals without a calendar table or a global window.
    hour = F.col("hour")
    active_hour = F.col("busy_hour")
    midnight = active_hour - F.pmod(active_hour, 24)
    metrics = ("n_flows", "n_attack", "total_bytes")
    return (
        active_hours.withColumn(
            "hour", F.explode(F.sequence(midnight, active_hour + 23))
        )
        .groupBy(F.timestamp_seconds(hour * HOUR).alias("hour_start"))
        .agg(
            *(sum_if(hour == active_hour, F.col(name)).alias(name) for name in metrics),
            sum_if(hour >= active_hour, F.col("n_flows")).alias("flows_24h"),
            F.bool_or(hour < midnight + 24).alias("day_has_flows"),
        )
        .filter("day_has_flows")
        .drop("day_has_flows")
    )


def capture_gaps(flows: DataFrame, longer_than_seconds: int = 600) -> DataFrame:
    """Find gaps between consecutive flows that exceed `longer_than_seconds`."""
    # A gap cannot fit inside a threshold-sized bucket, so only its min and max timestamps matter.
    buckets = store(
        flows.filter(F.col("datetime").isNotNull())
        .groupBy(period_index(F.col("datetime"), longer_than_seconds).alias("period"))
        .agg(F.min("datetime").alias("gap_end"), F.max("datetime").alias("last_seen"))
    )
    start, end = F.col("gap_start"), F.col("gap_end")
    return (
        with_preceding_aggregates(
            buckets, [], "period", F.max, {"gap_start": "last_seen"}
        )
        .filter(gap_exceeds(start, end, longer_than_seconds))
        .select(
            start,
            end,
            (micros_between(start, end) / MICROS_PER_SECOND).alias("gap_seconds"),
        )
    )


def delivery_drift(archive: DataFrame, delivery: DataFrame) -> DataFrame:
    """Measure a cleaned delivery's drift from the archive, per categorical and numeric column."""
    delivery = store(delivery.select(*_DRIFT_CATEGORIES, *MEASURE_COLUMNS)).rows
    distances = {
        "total_variation": total_variation(archive, delivery, _DRIFT_CATEGORIES),
        "kolmogorov_smirnov": kolmogorov_smirnov(archive, delivery, MEASURE_COLUMNS),
    }
    drift = union_all(
        df.withColumn("metric", F.lit(name)) for name, df in distances.items()
    )
    return drift.selectExpr(
        "column_name", "metric", "n_old AS n_archive", "n_new AS n_delivery", "distance"
    )
