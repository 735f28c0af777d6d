import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowsieve.llm import queries
from flowsieve.llm.quality import drop_low_quality, score_quality, train_quality_model
from flowsieve.llm.text_terms import term_weights
from flowsieve.sources.tables import read_table, create_small_dataframe
from tests.llm import by_definition
from tests.llm.corpora import (
    sort_rows,
    given,
    edge_case_docs,
    get_physical_plan,
    generate_text,
    table,
)


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic text with one of three quality defects, chosen by the seed."""
    words = generate_text(seed, 90).split()
    return ["!! ".join(words).upper(), "$$$ ".join(words), f"{words[0]} " * 90][
        seed % 3
    ]


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, generate_low_quality_text(n) if n % 4 == 0 else generate_text(n, 20 + n))
        for n in range(100, 340)
    ]
    labels = [(n, int(n % 4 != 0)) for n, _ in docs]
    edge_case_labels = [
        (None, 0),
        (101, None),
        (102, 7),
        (999, 0),
        (103, 1),
        (1, 1),
        (7, 1),
    ]
    labels = make_labels_df(spark, labels + edge_case_labels)
    return train_quality_model(table(spark, docs + edge_case_docs()), labels)


def test_drops_unseen_low_quality_docs_and_preserves_columns(spark, model):
    high_quality_docs = [(n, generate_text(n, 150)) for n in range(500, 530)]
    docs_df = table(
        spark,
        high_quality_docs
        + [(n, generate_low_quality_text(n)) for n in range(600, 630)],
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(filtered_df.select("doc_id", "text")) == sort_rows(
        high_quality_docs
    )


def test_scores_are_weighted_average_of_nearest_neighbour_labels(model):
    texts = [
        generate_text(n, 50) + " " + generate_low_quality_text(n)[: 25 * (n - 700)]
        for n in range(700, 730)
    ]
    expected = []
    for text in texts:
        vector = term_weights(pa.array([text]))[0] @ model.projection
        similarities = model.vectors @ vector / np.linalg.norm(vector)
        neighbours = np.argsort(-similarities)[: model.n_neighbours]
        expected.append(
            np.average(
                model.labels[neighbours], weights=2 ** (similarities[neighbours] / 0.05)
            )
        )
    assert model.scores(pa.array(texts)) == pytest.approx(expected, abs=1e-8)
    assert any(0.01 < score < 0.99 for score in expected)


def test_training_and_scoring_match_reference_including_large_text(spark):
    examples = [
        (generate_text(n, 20 + n), 1) if n % 4 else (generate_low_quality_text(n), 0)
        for n in range(100, 220)
    ]
    texts = [
        f"{generate_text(n, 50)} {generate_low_quality_text(n)[: 25 * n]}"
        for n in range(30)
    ] + [generate_text(1, 300_000)]
    docs_df = table(spark, enumerate(text for text, _ in examples))
    trained_model = train_quality_model(
        docs_df, make_labels_df(spark, enumerate(label for _, label in examples))
    )
    rows = sorted(
        score_quality(table(spark, enumerate(texts)), trained_model).collect()
    )
    expected = by_definition.quality_scores(examples, texts)
    assert [row.score for row in rows] == pytest.approx(expected, abs=1e-4)
    assert any(0.01 < score < 0.99 for score in expected)


def test_scores_edge_case_rows_independently_without_shuffle(spark, model):
    scored_df = score_quality(table(spark, edge_case_docs()), model)
    expected = [
        (i, float(model.scores(pa.array([text], pa.string()))[0]))
        for i, text in edge_case_docs()
    ]
    assert sort_rows(scored_df) == sort_rows(
        (i, score, int(score >= 0.7)) for i, score in expected
    )
    assert expected[:2] == [(1, 0), (2, 0)] and all(
        0 <= score <= 1 for _, score in expected
    )
    assert "hashpartitioning" not in get_physical_plan(scored_df)


def test_scoring_does_not_truncate_long_text(model):
    prefix = generate_text(1, 2_000)
    assert model.scores(
        pa.array([prefix, prefix + generate_low_quality_text(3) * 500])
    ).round().tolist() == [1, 0]


def test_training_respects_max_examples_and_handles_empty_input(spark, caplog):
    docs_df = table(spark, [(n, generate_text(n, 30)) for n in range(40)])
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(40)])
    assert len(train_quality_model(docs_df, labels_df, max_examples=7).labels) == 7
    untrained_model = train_quality_model(table(spark, []), make_labels_df(spark, []))
    assert "only 0 examples" in caplog.text
    assert drop_low_quality(docs_df, untrained_model).count() == 40
    assert score_quality(table(spark, []), untrained_model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = dict(given(sample_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out_pairs = [
        (true_labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    accuracy = np.mean([label == predicted for label, predicted in held_out_pairs])
    assert (
        accuracy >= 0.93
        and accuracy > np.mean([label for label, _ in held_out_pairs]) + 0.05
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_quality = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    baseline_model = queries.quality_model(docs_df, labels_df)
    flipped_model = queries.quality_model(
        docs_df, labels_df.withColumn("quality", flipped_quality)
    )
    assert np.array_equal(baseline_model.labels, flipped_model.labels)
