"""Queries that train models on the archive and apply them to the delivery or the archive itself."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.learning import anomalies, classifier, evaluation, imputation, suspects
from flowsieve.learning.clusters import cluster_flows
from flowsieve.plans.labels import NO_LABEL
from flowsieve.queries.inputs import archived_flows, cleaned_flows
from flowsieve.sources.scratch import new_scratch_folder
from flowsieve.sources.tables import overwrite_report, overwrite_table

# Archived flows from this time on are held out to test the service predictions.
SERVICE_TEST_START = datetime(2025, 2, 24, tzinfo=UTC)


def attack_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an attack classifier on the archive and score the delivery.

    Writes the model, scores and evaluation metrics.
    """
    output_dir = output_dir or new_scratch_folder(spark)
    model = classifier.train_attack_classifier(archived_flows(spark, data_dir))
    model.save(f"{output_dir}/model")
    scores = classifier.score_attacks(model, cleaned_flows(spark, data_dir))
    scores = overwrite_table(scores, f"{output_dir}/scores")
    metrics = evaluation.compute_binary_metrics(scores, "label_binary", "score")
    overwrite_report(metrics, f"{output_dir}/quality")
    return scores


def tactic_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a tactic classifier on the archive and suggest a tactic for each attack in the delivery.

    Writes the model, suggestions and evaluation metrics.
    """
    output_dir = output_dir or new_scratch_folder(spark)
    model = classifier.train_tactic_classifier(archived_flows(spark, data_dir))
    model.save(f"{output_dir}/model")
    suggestions = classifier.suggest_tactics(model, cleaned_flows(spark, data_dir))
    suggestions = overwrite_table(suggestions, f"{output_dir}/suggestions")
    labelled = suggestions.filter(F.col("label_tactic") != NO_LABEL)
    metrics = evaluation.compute_per_class_metrics(
        labelled, "label_tactic", "predicted_tactic"
    )
    overwrite_report(metrics, f"{output_dir}/quality")
    return suggestions


def service_imputation(
    spark: SparkSession, data_dir: str, test_from: datetime = SERVICE_TEST_START
) -> DataFrame:
    """Predict each archived flow's service, as an alternative to a constant fill value."""
    flows = imputation.with_split_roles(archived_flows(spark, data_dir), test_from)
    predictions = imputation.predict_services(
        flows.filter(F.col("role") == "train"), flows
    )
    return predictions.select("row_id", "service", "role", "predicted_service")


def flow_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the archived flows into eight clusters by size and duration."""
    return cluster_flows(archived_flows(spark, data_dir))


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cleaned flow's anomaly score against a baseline of benign archived traffic."""
    profile = anomalies.build_baseline_profile(archived_flows(spark, data_dir))
    return anomalies.score_anomalies(profile, cleaned_flows(spark, data_dir))


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the archived flows whose attack label disagrees with similar flows."""
    return suspects.find_suspect_labels(archived_flows(spark, data_dir))
