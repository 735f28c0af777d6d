"""Anomaly detection for flows, based on histograms of benign traffic.

For each protocol and service, the model counts the values of each feature among benign flows, as in
the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012). A feature's surprisal is the
negative log2 probability of its value under these counts. A flow's score is the L2 norm of its
surprisals, so one highly anomalous feature outweighs several mildly anomalous ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.learning.features import (
    SIZE_CLASSES,
    with_burst_features,
    with_categorical_features,
)
from flowsieve.operators.joins import lookup_join
from flowsieve.operators.reshape import unpivot_as_strings
from flowsieve.schema import ADDRESS_COLUMNS, LOCAL_FLAG_COLUMNS
from flowsieve.sources.scratch import store

_GROUP_COLUMNS = ("proto", "service")
_FLOW_FEATURES = (
    "dest_port_zeek",
    "conn_state",
    "history",
    *LOCAL_FLAG_COLUMNS,
    *SIZE_CLASSES,
)
_FEATURES = (*_FLOW_FEATURES, "burst_class")
_PATTERN_COLUMNS = (*_GROUP_COLUMNS, *_FEATURES)

# Pseudocount for values that never occur in the benign baseline.
_UNSEEN_PSEUDOCOUNT = 0.5


def build_baseline_profile(historical_flows: DataFrame) -> DataFrame:
    """Count benign flows (`n`) by protocol, service, feature (`column_name`) and `value`."""
    benign_df = with_burst_features(
        with_categorical_features(historical_flows.filter(~F.col("label_binary")))
    )
    return (
        unpivot_as_strings(
            benign_df.groupBy(*_PATTERN_COLUMNS).count(),
            _FEATURES,
            keep=[*_GROUP_COLUMNS, "count"],
        )
        .groupBy(*_GROUP_COLUMNS, "column_name", "value")
        .agg(F.sum("count").alias("n"))
    )


def score_anomalies(profile: DataFrame, flows: DataFrame) -> DataFrame:
    """Return each flow's `score` (higher is more anomalous) and top feature (`main_cause`).

    Each distinct feature combination is scored once, then joined back to the flows.
    """
    required_columns = (
        "row_id",
        "label_binary",
        "datetime",
        *ADDRESS_COLUMNS,
        *_GROUP_COLUMNS,
        *_FLOW_FEATURES,
    )
    features_df = with_burst_features(
        store(with_categorical_features(flows).select(*required_columns)).rows
    )
    scores_df = _score_patterns(
        profile, features_df.select(*_PATTERN_COLUMNS).distinct()
    )
    return lookup_join(
        features_df, scores_df, _PATTERN_COLUMNS, match_nulls=True
    ).select("row_id", "label_binary", "score", "main_cause")


def _score_patterns(profile: DataFrame, patterns: DataFrame) -> DataFrame:
    value_counts = store(profile)
    first_feature_df = value_counts.rows.filter(F.col("column_name") == _FEATURES[0])
    group_counts = store(
        first_feature_df.groupBy(*_GROUP_COLUMNS).agg(F.sum("n").alias("n_kind")),
        n_all=F.sum("n_kind"),
    )
    n_total = F.lit(group_counts.figures["n_all"] or 0)

    patterns = lookup_join(patterns, group_counts, _GROUP_COLUMNS, "left").withColumn(
        "pattern", F.struct(*_PATTERN_COLUMNS)
    )
    features_df = unpivot_as_strings(
        patterns, _FEATURES, keep=[*_GROUP_COLUMNS, "pattern", "n_kind"]
    )
    features_df = lookup_join(
        features_df.dropna(subset="value"),
        value_counts,
        [*_GROUP_COLUMNS, "column_name", "value"],
        "left",
    )

    # For an unseen protocol/service pair, every feature gets the maximum surprisal.
    surprisal = _surprisal_bits(F.col("n"), F.coalesce("n_kind", n_total))
    top_feature = F.max(F.struct(surprisal, "column_name"))["column_name"]
    scores_df = features_df.groupBy("pattern").agg(
        F.sqrt(
            _surprisal_bits(F.max("n_kind"), n_total) ** 2 + F.sum(surprisal**2)
        ).alias("score"),
        F.when(F.max("n_kind").isNull(), "service")
        .otherwise(top_feature)
        .alias("main_cause"),
    )
    return scores_df.select("pattern.*", "score", "main_cause")


def _surprisal_bits(n: Column, n_total: Column) -> Column:
    return F.log2((n_total + 1) / F.coalesce(n, F.lit(_UNSEEN_PSEUDOCOUNT)))
