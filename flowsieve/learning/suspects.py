"""Detect flows whose attack label disagrees with the labels of similar flows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.learning.features import with_burst_features, with_categorical_features
from flowsieve.operators.joins import lookup_join
from flowsieve.operators.ordered import with_row_number
from flowsieve.sources.scratch import store

# Grouping keys for similar flows, coarse to fine: flow type, behaviour, source and time period.
_GROUP_COLUMNS = ("proto", "service", "conn_state")
_BEHAVIOUR_COLUMNS = (*_GROUP_COLUMNS, "port_class", "direction", "burst_class")
_SOURCE_PERIOD_COLUMNS = ("source", "period")

# Smoothing weight: the prior from coarser groups counts as this many flows in the next finer group.
_PRIOR_WEIGHT = 2.0


def find_suspect_labels(flows: DataFrame, min_suspicion: float = 0.8) -> DataFrame:
    """Return flows that are likely mislabelled, with the most suspicious at `position` 1.

    `suspicion` is the estimated fraction of similar flows with the opposite label. The estimate
    excludes the flow itself, and small groups are smoothed towards the next coarser group.
    `n_similar` counts the other flows from the same source in the same ten-minute period, and
    `n_disagreeing` counts how many of those have a different label.
    """
    features = with_burst_features(with_categorical_features(flows))
    rows = store(
        features.select(
            "row_id",
            "uid",
            "label_binary",
            *_BEHAVIOUR_COLUMNS,
            *_SOURCE_PERIOD_COLUMNS
        )
    ).rows
    scored = rows.withColumn("suspicion", F.lit(0.5))
    for group_keys in (_GROUP_COLUMNS, _BEHAVIOUR_COLUMNS, _SOURCE_PERIOD_COLUMNS):
        label_counts = rows.groupBy(*group_keys).agg(
            F.count_if("label_binary").alias("n_attack"),
            F.count_if(~F.col("label_binary")).alias("n_benign"),
        )
        label_counts = label_counts.filter(F.col("n_attack") + F.col("n_benign") > 1)
        scored = _weigh_votes(
            lookup_join(scored, label_counts, group_keys, "left", keys_from=rows)
        )
    suspects = scored.filter(F.col("suspicion") >= min_suspicion).select(
        "row_id", "uid", "label_binary", "suspicion", "n_similar", "n_disagreeing"
    )
    return with_row_number(store(suspects), [], -F.col("suspicion"), "row_id")


def _weigh_votes(scored: DataFrame) -> DataFrame:
    n_opposite = F.when(F.col("label_binary"), F.col("n_benign")).otherwise(
        F.col("n_attack")
    )
    n_disagreeing = F.coalesce(n_opposite, F.lit(0))
    n_similar = F.coalesce(F.col("n_attack") + F.col("n_benign") - 1, F.lit(0))
    suspicion = (n_disagreeing + _PRIOR_WEIGHT * F.col("suspicion")) / (
        n_similar + _PRIOR_WEIGHT
    )
    updates = {
        "suspicion": suspicion,
        "n_similar": n_similar,
        "n_disagreeing": n_disagreeing,
    }
    return scored.withColumns(updates).drop("n_attack", "n_benign")
