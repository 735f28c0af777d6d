"""Document quality classification with weighted k-nearest neighbours (k-NN).

Texts are converted to weighted term vectors, which latent semantic analysis (LSA) reduces to a few
dozen dimensions. The training set is a bounded sample, so the model has a fixed size and is
broadcast. Each document is compared with every training example, in blocks and without a shuffle.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.arrays import binary_array, flatten_bytes
from flowsieve.llm.execution import materialize, make_text_udf, with_row_key
from flowsieve.llm.text_terms import N_TERMS, term_weights

logger = logging.getLogger(__name__)

_BLOCK_ROWS = 64
# A neighbour's weight halves for every 0.05 of cosine similarity below the nearest neighbour's.
_COSINE_HALF_LIFE = 0.05
# Similarities within this tolerance are tied, so rounding error never breaks a tie.
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """The LSA projection matrix, plus the unit vectors and labels of the training examples."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's weighted fraction of neighbour votes for label 1."""
        if not len(self.labels):
            return np.ones(len(texts))
        vectors = _normalize_rows(term_weights(texts) @ self.projection)
        scores = np.zeros(len(texts))
        nonzero_rows = np.flatnonzero(vectors.any(axis=1))
        for start in range(0, len(nonzero_rows), _BLOCK_ROWS):
            block = nonzero_rows[start : start + _BLOCK_ROWS]
            scores[block] = self._vote(vectors[block] @ self.vectors.T)
        return scores.round(9)

    def _vote(self, cosines: np.ndarray) -> np.ndarray:
        k = min(self.n_neighbours, len(self.labels))
        top_k = np.partition(cosines, -k)[:, -k:]
        flat_indices = np.flatnonzero(cosines >= top_k[:, :1] - _EPSILON)
        rows, neighbours = np.divmod(flat_indices, len(self.labels))
        weights = np.exp2(
            (cosines[rows, neighbours] - top_k.max(axis=1)[rows]) / _COSINE_HALF_LIFE
        )
        return np.bincount(rows, weights * self.labels[neighbours]) / np.bincount(
            rows, weights
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8192,
    n_dimensions: int = 48,
    n_neighbours: int = 15,
) -> QualityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    At most `max_examples` labelled rows are sampled by id hash. This bounds the model size and the
    training memory, at about 10 KB per example. Labels that are null, are neither 0 nor 1, or have
    no matching document are ignored. Multiple labels for the same id are averaged. Logs a warning
    if there are fewer than `n_neighbours` examples or all have the same label, since such a model
    cannot discriminate between documents.
    """
    rows, key = with_row_key(docs.select("doc_id", "text"))
    targets = labels.select("doc_id", F.col("quality").cast("double")).filter(
        "quality IN (0, 1)"
    )
    labelled = rows.drop("text").join(
        targets.groupBy("doc_id").avg("quality"), "doc_id"
    )
    selected = labelled.orderBy(F.xxhash64("doc_id"), key).limit(max_examples)
    sample = materialize(selected.drop("doc_id").toDF(key, "label")).rows
    terms = make_text_udf(docs.sparkSession, _pack_term_weights, "binary")(
        F.col("text").cast("string")
    )
    examples = rows.join(F.broadcast(sample), key).select(
        key, "label", terms.alias("terms")
    )
    table = examples.toArrow().sort_by(key)
    weights = (
        flatten_bytes(table["terms"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, N_TERMS)
    )
    model = fit_quality_model(
        weights, table["label"].to_numpy(), n_dimensions, n_neighbours
    )
    if len(model.labels) < n_neighbours or len(set(model.labels)) < 2:
        counts = len(model.labels), np.count_nonzero(model.labels)
        logger.warning(
            "the quality model has only %d examples, %d of them good", *counts
        )
    return model


def fit_quality_model(
    weights: np.ndarray, labels: np.ndarray, n_dimensions: int, n_neighbours: int
) -> QualityModel:
    """Fit LSA on the examples' `term_weights`, scaled by inverse document frequency (IDF)."""
    has_terms = weights.any(axis=1)
    weights = weights[has_terms]
    labels = labels[has_terms]
    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    blocks = np.array_split(weights, len(weights) // 1024 + 1)
    scatter = sum(
        rows.T @ rows for rows in (_normalize_rows(block * idf) for block in blocks)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    projection = (
        idf[:, None] * eigenvectors[:, eigenvalues > _EPSILON][:, -n_dimensions:]
    )
    vectors = np.vstack([_normalize_rows(block @ projection) for block in blocks])
    return QualityModel(projection, vectors, labels, n_neighbours)


def score_quality(
    docs: DataFrame, model: QualityModel, *, threshold: float = 0.7
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and `predicted` (1 if `score >= threshold`, else 0).

    A score depends only on the text, which is never truncated. All neighbours tied for k-th place
    vote. Null and empty texts match no example and score 0. A model with no examples scores every
    row 1, so it rejects nothing. Rows with null or duplicate ids are scored independently. Other
    columns are neither read nor returned, regardless of their names. Empty input returns no rows.
    """
    scored = docs.select(
        "doc_id", _score_column(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, *, threshold: float = 0.7
) -> DataFrame:
    """Filter `docs` to the rows for which `score_quality` predicts 1, preserving all columns."""
    return docs.filter(_score_column(docs.sparkSession, model) >= threshold)


def _score_column(spark: SparkSession, model: QualityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return make_text_udf(spark, score, "double", block_bytes=2**19)(
        F.col("text").cast("string")
    )


def _pack_term_weights(texts: pa.Array) -> pa.Array:
    return binary_array(
        term_weights(texts).ravel(), N_TERMS * np.arange(len(texts) + 1)
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > _EPSILON)
