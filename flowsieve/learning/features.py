"""Feature engineering for flow models."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import applied
from flowsieve.functions.numbers import doubling_bucket, finite_or_zero, log_size
from flowsieve.functions.times import MINUTE, period_index
from flowsieve.operators.joins import lookup_join
from flowsieve.plans.hosts import with_hosts
from flowsieve.schema import LOCAL_FLAG_COLUMNS, MEASURE_COLUMNS, PORT_COLUMNS

_SIZE_COLUMNS = ("duration", "orig_bytes", "resp_bytes", "orig_pkts", "resp_pkts")

# Size bucket columns added by `with_categorical_features`.
SIZE_CLASSES = tuple(f"{name}_class" for name in _SIZE_COLUMNS)

_FIRST_UNPRIVILEGED_PORT = 1024
_BURST_SECONDS = 10 * MINUTE


def numeric_features() -> dict[str, Column]:
    """Return finite numeric features for tree models: ports, flags, log sizes and log ratios."""
    log_sizes = {name: applied(log_size, name) for name in MEASURE_COLUMNS}
    return {
        **{name: applied(finite_or_zero, name) for name in PORT_COLUMNS},
        **{
            name: F.coalesce(F.col(name).cast("double"), F.lit(0.5))
            for name in LOCAL_FLAG_COLUMNS
        },
        **log_sizes,
        "sent_per_packet": log_sizes["orig_ip_bytes"] - log_sizes["orig_pkts"],
        "received_per_packet": log_sizes["resp_ip_bytes"] - log_sizes["resp_pkts"],
        "sent_per_received": log_sizes["orig_bytes"] - log_sizes["resp_bytes"],
    }


def with_categorical_features(flows: DataFrame) -> DataFrame:
    """Add coarse categorical features for grouping similar flows.

    Each size bucket spans a factor of four. `direction` combines both local flags. `port_class` is
    the destination port for well-known ports; all higher ports share one bucket.
    """
    size_buckets = (
        F.floor(applied(log_size, name) / math.log(4)).cast("int")
        for name in _SIZE_COLUMNS
    )
    port = applied(finite_or_zero, "dest_port_zeek")
    return flows.withColumns(
        {
            **dict(zip(SIZE_CLASSES, size_buckets, strict=True)),
            "direction": F.array(*LOCAL_FLAG_COLUMNS).cast("string"),
            "port_class": F.least(F.abs(port), F.lit(_FIRST_UNPRIVILEGED_PORT)).cast(
                "int"
            ),
        }
    )


def with_burst_features(flows: DataFrame) -> DataFrame:
    """Add the `source` host, ten-minute window (`period`) and flow count bucket (`burst_class`).

    A single scan probe looks like any failed connection, so detection relies on flow volume.
    `burst_class` is floor(log2(flow count)) per source, window, protocol and service. It is null
    for flows without a timestamp. The input is scanned twice.
    """
    burst_keys = ["source", "period", "proto", "service"]
    windowed_df = with_hosts(flows).withColumn(
        "period", period_index(F.col("datetime"), _BURST_SECONDS)
    )
    count_bucket = doubling_bucket(F.count("*")) - 1
    bursts_df = (
        windowed_df.groupBy(*burst_keys)
        .agg(count_bucket.alias("burst_class"))
        .filter("burst_class > 0")
    )
    default_bucket = F.when(F.col("period").isNotNull(), 0)
    joined_df = lookup_join(windowed_df, bursts_df, burst_keys, "left")
    return joined_df.withColumn(
        "burst_class", F.coalesce("burst_class", default_bucket)
    )
