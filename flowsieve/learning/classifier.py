"""Random forest classifier on behavioural flow features, excluding ids, hosts and timestamps.

Categorical features are target-encoded: each value is represented by its majority class and that
class's smoothed relative frequency. The encodings are a lookup table joined to the flows, so no
value or label is dropped, regardless of cardinality.
"""

import re

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.aggregates import most_frequent
from flowsieve.functions.columns import column
from flowsieve.learning.features import numeric_features
from flowsieve.operators.joins import lookup_join
from flowsieve.operators.reshape import unpivot_columns
from flowsieve.plans.labels import NO_LABEL
from flowsieve.schema import CATEGORICAL_COLUMNS
from flowsieve.sources.folders import exists, is_complete, list_folder
from flowsieve.sources.scratch import Stored, store
from flowsieve.sources.tables import read_parquet

# Pseudocount added to the denominator of `reliability` to down-weight rare values.
_SMOOTHING_WEIGHT = 2


class FlowClassifier:
    """A trained model that handles null and unseen feature values and can be saved and loaded."""

    def __init__(self, model: PipelineModel, encodings: Stored):
        self._model = model
        self._habits = encodings

    @classmethod
    def fit(
        cls,
        flows: DataFrame,
        label_col: str,
        n_trees: int = 12,
        max_depth: int | None = None,
        seed: int = 7,
    ) -> "FlowClassifier":
        """Train on all cleaned `flows` with a non-null `label_col`, casting the label to string.

        `max_depth` defaults to eight levels more than the depth needed to separate all classes.
        """
        flows = flows.withColumn("_label", column(label_col).cast("string")).dropna(
            subset="_label"
        )
        labels = sorted(name for (name,) in flows.select("_label").distinct().collect())
        if not labels:
            raise ValueError(f"there are no flows with a {label_col} to learn from")
        # Dummy classes stop MLlib from attaching its binary classification summary, which
        # references the session and in Spark 4.1 prevents serialising the model to executors.
        dummy_label = labels[-1] + "_"
        label_indexer = StringIndexerModel.from_labels(
            [*labels, dummy_label], "_label", "_class", "keep"
        )
        flows = label_indexer.transform(flows)
        encodings = store(_habits(flows))
        train_df = _with_features(flows, encodings)
        feature_columns = [
            name for name in train_df.columns if name not in flows.columns
        ]
        assembler = VectorAssembler(inputCols=feature_columns, outputCol="_vector")
        forest = RandomForestClassifier(
            featuresCol="_vector",
            labelCol="_class",
            predictionCol="_prediction",
            rawPredictionCol="",
            probabilityCol="_probabilities",
            numTrees=n_trees,
            maxDepth=max_depth or len(labels).bit_length() + 8,
            maxBins=len(labels) + 64,
            impurity="entropy",
            featureSubsetStrategy="0.5",
            seed=seed,
        ).fit(assembler.transform(train_df))
        label_converter = IndexToString(
            inputCol="_prediction", outputCol="_name", labels=labels
        )
        return cls(PipelineModel([assembler, forest, label_converter]), encodings)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "FlowClassifier":
        """Load the latest fully written model version from `model_dir`."""
        for version in reversed(_versions(spark, model_dir)):
            if is_complete(spark, f"{model_dir}/v{version}/habits"):
                encodings = store(read_parquet(spark, f"{model_dir}/v{version}/habits"))
                return cls(
                    PipelineModel.load(f"{model_dir}/v{version}/forest"), encodings
                )
        raise FileNotFoundError(f"{model_dir} holds no saved model")

    def save(self, model_dir: str) -> None:
        """Save the model as the next version in `model_dir`, keeping earlier versions."""
        version = (
            max(_versions(self._habits.rows.sparkSession, model_dir), default=0) + 1
        )
        self._model.save(f"{model_dir}/v{version}/forest")
        self._habits.rows.write.parquet(f"{model_dir}/v{version}/habits")

    def predict(self, flows: DataFrame) -> DataFrame:
        """Add `probabilities` (a label-to-probability map) and the `most_likely` label."""
        labels = self._model.stages[-1].getLabels()
        probabilities = F.slice(
            vector_to_array(F.col("_probabilities")), 1, len(labels)
        )
        argmax = F.array_position(probabilities, F.array_max(probabilities)).cast("int")
        return self._model.transform(_with_features(flows, self._habits)).select(
            *map(column, flows.columns),
            F.map_from_arrays(F.lit(labels), probabilities).alias("probabilities"),
            F.element_at(F.lit(labels), argmax).alias("most_likely"),
        )


def train_attack_classifier(historical_flows: DataFrame) -> FlowClassifier:
    """Train a binary classifier to distinguish attacks from benign flows."""
    return FlowClassifier.fit(historical_flows, "label_binary")


def score_attacks(classifier: FlowClassifier, flows: DataFrame) -> DataFrame:
    """Return each flow's actual label, attack probability (`score`) and `predicted` label."""
    score = F.coalesce(F.col("probabilities")["true"], F.lit(0.0))
    scored_df = classifier.predict(flows).select(
        "row_id", "label_binary", score.alias("score")
    )
    return scored_df.withColumn("predicted", F.col("score") >= 0.5)


def train_tactic_classifier(historical_flows: DataFrame) -> FlowClassifier:
    """Train a tactic classifier on attack flows that have a tactic label."""
    train_df = historical_flows.filter(
        F.col("label_binary") & (F.col("label_tactic") != NO_LABEL)
    )
    return FlowClassifier.fit(train_df, "label_tactic")


def suggest_tactics(classifier: FlowClassifier, flows: DataFrame) -> DataFrame:
    """Return the labelled tactic and `predicted_tactic` for each attack flow."""
    predictions = classifier.predict(flows.filter("label_binary"))
    return predictions.selectExpr(
        "row_id", "label_tactic", "most_likely AS predicted_tactic"
    )


def _habits(flows: DataFrame) -> DataFrame:
    """Compute each categorical value's majority class (`usual`) and smoothed `reliability`."""
    n = F.col("count")
    counts_df = (
        unpivot_columns(flows, CATEGORICAL_COLUMNS, ["_class"])
        .groupBy("column_name", "value", "_class")
        .count()
    )
    return counts_df.groupBy("column_name", "value").agg(
        most_frequent(F.col("_class"), n).alias("usual"),
        (F.max(n) / (F.sum(n) + _SMOOTHING_WEIGHT)).alias("reliability"),
    )


def _with_features(flows: DataFrame, encodings: Stored) -> DataFrame:
    features_df = flows.withColumns(
        {f"_{name}": value for name, value in numeric_features().items()}
    )
    for name in CATEGORICAL_COLUMNS:
        lookup_df = encodings.rows.filter(F.col("column_name") == name).select(
            F.col("value").alias(name),
            F.col("usual").alias(f"_{name}_usual"),
            F.col("reliability").alias(f"_{name}_reliability"),
        )
        features_df = lookup_join(
            features_df,
            encodings.narrowed(lookup_df),
            [name],
            "left",
            match_nulls=True,
            keys_from=flows,
        )
        features_df = features_df.fillna(0.0, lookup_df.columns[1:])
    return features_df


def _versions(spark: SparkSession, model_dir: str) -> list[int]:
    entries = list_folder(spark, model_dir) if exists(spark, model_dir) else []
    return sorted(
        int(entry.name[1:]) for entry in entries if re.fullmatch("v[0-9]+", entry.name)
    )
