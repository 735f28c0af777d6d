"""The models outperform simple baselines on held-out flows."""

import math
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsieve.learning import classifier
from flowsieve.learning.clusters import cluster_flows
from flowsieve.learning.suspects import find_suspect_labels
from flowsieve.queries import learning
from flowsieve.queries.inputs import archived_flows, cleaned_flows
from tests.support.compare import (
    assert_rows,
    collect_records,
    collect_rows,
    read_table_records,
)


def group_labels_by_features(
    rows: list[dict], feature_columns: tuple[str, ...], label_column: str
) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(map(row.get, feature_columns))].append(row[label_column])
    return dict(groups)


def baseline_accuracy(
    train: list[dict],
    test: list[dict],
    feature_columns: tuple[str, ...],
    label_column: str,
):
    """Return the test accuracy of predicting the most frequent training label per feature combination."""
    most_frequent_labels = {
        key: Counter(sorted(labels)).most_common(1)[0][0]
        for key, labels in group_labels_by_features(
            train, feature_columns, label_column
        ).items()
    }
    return mean(
        most_frequent_labels.get(tuple(map(row.get, feature_columns)))
        == row[label_column]
        for row in test
    )


def test_tactic_classifier(spark, sample_dir, tmp_path):
    def filter_attacks_with_tactic(flows):
        return [
            flow
            for flow in flows
            if flow["label_binary"] and flow["label_tactic"] != "none"
        ]

    predictions = collect_rows(
        learning.tactic_classifier(spark, sample_dir, str(tmp_path))
    )
    is_correct = [
        tactic == predicted for _, tactic, predicted in predictions if tactic != "none"
    ]
    train = filter_attacks_with_tactic(read_table_records(sample_dir, "flow_archive"))
    test = filter_attacks_with_tactic(collect_records(cleaned_flows(spark, sample_dir)))
    assert len(is_correct) == len(test)
    assert (
        mean(is_correct)
        > baseline_accuracy(train, test, ("service",), "label_tactic") + 0.05
    )
    metrics = collect_records(spark.read.json(f"{tmp_path}/quality"))
    assert sum(row["n_right"] for row in metrics) == sum(is_correct)


def test_high_cardinality_classifier_predicts_only_training_labels(spark, odd_dir):
    flows = archived_flows(spark, odd_dir)
    model = classifier.FlowClassifier.fit(flows, "row_id", n_trees=2, max_depth=3)
    predictions = dict(
        collect_rows(model.predict(flows).select("row_id", "most_likely"))
    )
    assert set(predictions.values()) <= set(map(str, predictions))
    assert len(model.predict(flows).first().probabilities) == 600


def test_classifier_learns_100_tactics_from_service_feature(
    spark, sample_dir, tmp_path
):
    # Synthetic labels: each of 100 services maps to its own tactic, regardless of other features.
    synthetic_columns = {
        "service": F.expr("'service ' || pmod(hash(row_id), 100)"),
        "label_tactic": F.expr("'tactic ' || pmod(hash(row_id), 100) * 37 % 100"),
        "label_binary": F.lit(True),
    }
    flows = archived_flows(spark, sample_dir).withColumns(synthetic_columns)
    model = classifier.train_tactic_classifier(flows.filter("row_id % 2 = 0"))
    model.save(str(tmp_path))
    model.save(str(tmp_path))
    loaded_model = classifier.FlowClassifier.load(spark, str(tmp_path))
    predictions = collect_rows(
        classifier.suggest_tactics(loaded_model, flows.filter("row_id % 2 = 1"))
    )
    assert mean(tactic == predicted for _, tactic, predicted in predictions) >= 0.95
    assert len({predicted for *_, predicted in predictions}) == 100


def test_training_accepts_single_flow_and_rejects_empty_input(spark, odd_dir):
    flows = archived_flows(spark, odd_dir)
    model = classifier.train_attack_classifier(
        flows.filter("NOT label_binary").limit(1)
    )
    assert_rows(
        classifier.score_attacks(model, flows).select("score").distinct(), [(0.0,)]
    )
    with pytest.raises(ValueError, match="no flows"):
        classifier.train_tactic_classifier(flows.filter("NOT label_binary"))


def test_service_imputation(spark, data_dir):
    flows_by_id = {
        flow["row_id"]: flow for flow in read_table_records(data_dir, "flow_archive")
    }
    flows_by_role = defaultdict(list)
    for row in collect_records(learning.service_imputation(spark, data_dir)):
        flows_by_role[row["role"]].append(flows_by_id.pop(row["row_id"]) | row)
    assert not flows_by_id
    assert all(
        flow["service"] in ("unknown", "-", "") for flow in flows_by_role["impute"]
    )
    assert all(
        flow["datetime"] >= learning.SERVICE_TEST_START
        for flow in flows_by_role["test"]
    )
    predicted_services = {
        flow["predicted_service"] for flows in flows_by_role.values() for flow in flows
    }
    assert predicted_services <= {flow["service"] for flow in flows_by_role["train"]}
    train = flows_by_role["train"]
    test = flows_by_role["test"]
    if len(train) >= 2000:
        baseline = baseline_accuracy(
            train, test, ("proto", "dest_port_zeek"), "service"
        )
        assert (
            mean(flow["predicted_service"] == flow["service"] for flow in test)
            >= baseline
        )


def test_flow_clusters(spark, data_dir):
    flows = sorted(
        read_table_records(data_dir, "flow_archive"), key=lambda flow: flow["row_id"]
    )
    assignments = sorted(collect_rows(learning.flow_clusters(spark, data_dir)))
    assert [row[0] for row in assignments] == [flow["row_id"] for flow in flows]
    if not flows:
        return
    feature_columns = ("duration", "orig_bytes", "resp_bytes", "orig_pkts", "resp_pkts")
    points = np.log1p(
        [
            [flow[c] if 0 < flow[c] < math.inf else 0 for c in feature_columns]
            for flow in flows
        ]
    )
    _, clusters, distances = map(np.array, zip(*assignments, strict=True))
    centroids = np.array(
        [points[clusters == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), clusters]
    )
    assert (centroid_distances.argmin(axis=1) == clusters).mean() > 0.98

    baseline_clusters = np.array_split(
        points[np.argsort(points.sum(axis=1), kind="stable")], 8
    )
    assert (distances**2).sum() < 0.9 * sum(
        cluster.var(axis=0).sum() * len(cluster) for cluster in baseline_clusters
    )


@pytest.mark.parametrize("n_flows", [1, 3])
def test_fewer_flows_than_clusters(spark, odd_dir, n_flows):
    flows = archived_flows(spark, odd_dir).orderBy("row_id").limit(n_flows)
    assert_rows(cluster_flows(flows).select("distance"), [(0.0,)] * n_flows)


def test_every_cleaned_flow_gets_an_anomaly_score(spark, data_dir):
    scored_df = learning.anomaly_scores(spark, data_dir)
    valid_df = scored_df.filter("score BETWEEN 0 AND 1000 AND main_cause IS NOT NULL")
    assert_rows(
        valid_df.select("row_id"),
        collect_rows(cleaned_flows(spark, data_dir).select("row_id")),
    )


def test_suspect_labels_flags_few_rows_but_most_label_tactic_conflicts(
    spark, sample_dir
):
    archive = read_table_records(sample_dir, "flow_archive")
    conflicting_ids = {
        flow["row_id"]
        for flow in archive
        if flow["label_binary"] == (flow["label_tactic"] == "none")
    }
    suspects = collect_records(
        learning.suspect_labels(spark, sample_dir).orderBy("position")
    )
    assert suspects == sorted(suspects, key=lambda row: -row["suspicion"])
    assert len(suspects) < 0.03 * len(archive)
    assert sum(row["row_id"] in conflicting_ids for row in suspects) > 0.5 * len(
        conflicting_ids
    )


def test_detects_injected_label_noise(spark, sample_dir):
    flows = archived_flows(spark, sample_dir)
    is_flipped = F.xxhash64("row_id") % 50 == 0
    noisy_flows = flows.withColumn("label_binary", F.col("label_binary") != is_flipped)
    flagged_before, flagged_after, flipped_ids = (
        set(collect_rows(df.select("row_id")))
        for df in (
            find_suspect_labels(flows),
            find_suspect_labels(noisy_flows),
            flows.filter(is_flipped),
        )
    )
    n_detected = len((flagged_after - flagged_before) & flipped_ids)
    assert n_detected > 0.6 * len(
        flagged_after - flagged_before
    ) and n_detected > 0.5 * len(flipped_ids)


def test_detects_flipped_label_among_identical_flows_with_nan_duration(
    spark, odd_dir, as_if_large
):
    nan_flow = (
        archived_flows(spark, odd_dir)
        .filter("isnan(duration)")
        .orderBy("row_id")
        .limit(1)
    )
    replicated_df = nan_flow.withColumn("row_id", F.expr("explode(sequence(1, 90))"))
    suspects_df = find_suspect_labels(
        replicated_df.withColumn("label_binary", F.col("row_id") != 5)
    )
    assert_rows(
        suspects_df.select("row_id", "n_similar", "n_disagreeing"), [(5, 89, 89)]
    )
