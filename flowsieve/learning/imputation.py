"""Imputation of missing service values from similar flows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.aggregates import most_frequent
from flowsieve.learning.features import with_categorical_features
from flowsieve.operators.joins import lookup_join
from flowsieve.sources.scratch import store

MISSING_SERVICE_VALUES = ("unknown", "-", "")

# Backoff levels as (join keys, minimum training examples), from most to least specific.
_SIGNATURE_COLUMNS = ("proto", "history", "orig_bytes_class", "resp_bytes_class")
_BACKOFF_LEVELS = (
    ((*_SIGNATURE_COLUMNS, "dest_port_zeek"), 5),
    (("proto", "dest_port_zeek"), 1),
    (_SIGNATURE_COLUMNS, 3),
    (("proto",), 1),
)


def with_split_roles(flows: DataFrame, test_start: datetime) -> DataFrame:
    """Add `role`: `impute` if the service is missing, `test` from `test_start` on, else `train`."""
    role = (
        F.when(F.col("service").isin(*MISSING_SERVICE_VALUES), "impute")
        .when(F.col("datetime") >= test_start, "test")
        .otherwise("train")
    )
    return flows.withColumn("role", role)


def predict_services(train_df: DataFrame, flows: DataFrame) -> DataFrame:
    """Add `predicted_service`: the most frequent service among the most similar training rows.

    The model is a set of frequency tables, so it trains in a single pass and supports any number
    of services and ports.
    """
    all_keys, _ = _BACKOFF_LEVELS[0]
    counts_df = store(
        with_categorical_features(train_df).groupBy(*all_keys, "service").count()
    ).rows
    service_mode = most_frequent(F.col("service"), F.col("n"))

    def count_services_by(keys: tuple[str, ...]) -> DataFrame:
        return counts_df.groupBy(*keys, "service").agg(F.sum("count").alias("n"))

    features_df = with_categorical_features(flows)
    joined_df, candidate_columns = features_df, []
    for keys, min_examples in _BACKOFF_LEVELS:
        candidate_columns.append(f"_guess_{len(candidate_columns)}")
        candidate = F.when(F.sum("n") >= min_examples, service_mode).alias(
            candidate_columns[-1]
        )
        modes_df = count_services_by(keys).groupBy(*keys).agg(candidate).dropna()
        joined_df = lookup_join(
            joined_df, modes_df, keys, "left", keys_from=features_df
        )
    (global_mode,) = count_services_by(()).agg(service_mode).first()
    prediction = F.coalesce(*candidate_columns, F.lit(global_mode)).alias(
        "predicted_service"
    )
    return joined_df.select(*flows.columns, prediction)
