"""Precomputed sketches and Bloom filters for querying the archive without scanning its flows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import applied
from flowsieve.functions.text import null_if_missing
from flowsieve.functions.times import utc_date
from flowsieve.operators.membership import build_bloom_filter, probe_bloom_filter
from flowsieve.operators.sketches import distinct_sketches
from flowsieve.plans.hosts import with_hosts
from flowsieve.sources.tables import overwrite_table


def write_daily_pair_sketches(flows: DataFrame, folder: str) -> DataFrame:
    """Write the flow count `n` and an HLL `sketch` of source-destination pairs per UTC `flow_day`."""
    dated = with_hosts(flows.filter(F.col("datetime").isNotNull()))
    dated = dated.withColumn("flow_day", utc_date(F.col("datetime")))
    return overwrite_table(
        distinct_sketches(dated, ["flow_day"], F.col("source"), F.col("destination")),
        folder,
    )


def rolling_distinct_pairs(daily_pairs: DataFrame, n_days: int = 7) -> DataFrame:
    """Estimate distinct pairs for each stored day and for the `n_days` window ending on that day."""
    lag = F.col("lag")
    return (
        daily_pairs.withColumn(
            "lag", F.explode(F.sequence(F.lit(0), F.lit(n_days - 1)))
        )
        .groupBy(F.date_add("flow_day", lag).alias("flow_day"))
        .agg(
            F.max(F.when(lag == 0, F.col("n"))).alias("n_flows"),
            F.max(F.when(lag == 0, F.hll_sketch_estimate("sketch"))).alias("pairs_day"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("pairs_trailing"),
        )
        .filter(F.col("n_flows").isNotNull())
    )


def write_uid_filter(flows: DataFrame, folder: str) -> DataFrame:
    """Write a Bloom filter of the flows' uids, using about two bytes per flow."""
    return overwrite_table(build_bloom_filter(flows, "uid"), folder)


def probe_uid_filter(raw: DataFrame, uid_filter: DataFrame) -> DataFrame:
    """Return the raw rows that have a uid, with a `maybe_archived` flag (no false negatives)."""
    rows_with_uid = raw.filter(applied(null_if_missing, "uid").isNotNull())
    return probe_bloom_filter(rows_with_uid, "uid", uid_filter, "maybe_archived")
