"""Evaluation metrics for binary and multiclass classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.aggregates import sum_if
from flowsieve.functions.columns import column
from flowsieve.operators.ordered import with_preceding_aggregates
from flowsieve.operators.reshape import unpivot_columns
from flowsieve.sources.scratch import store


def compute_binary_metrics(
    scored_df: DataFrame, label_col: str, score_col: str, threshold: float = 0.5
) -> DataFrame:
    """Return one row with confusion matrix counts and exact ROC AUC, giving ties half credit."""
    score_counts = store(
        scored_df.groupBy(column(score_col).alias("score")).agg(
            F.count_if(column(label_col)).alias("positives"),
            F.count_if(~column(label_col)).alias("negatives"),
        )
    )
    ranked_df = with_preceding_aggregates(
        score_counts, [], "score", F.sum, {"negatives_below": "negatives"}
    ).fillna(0)
    positives = F.col("positives")
    negatives = F.col("negatives")
    is_predicted_positive = F.col("score") >= threshold
    u_statistic = F.sum(positives * (F.col("negatives_below") + negatives / 2))
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return ranked_df.agg(
        sum_if(is_predicted_positive, positives).alias("true_positives"),
        sum_if(is_predicted_positive, negatives).alias("false_positives"),
        sum_if(~is_predicted_positive, positives).alias("false_negatives"),
        sum_if(~is_predicted_positive, negatives).alias("true_negatives"),
        F.try_divide(u_statistic, n_pairs).alias("roc_auc"),
    )


def compute_per_class_metrics(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return support, predicted count, true positives, precision and recall for each class."""
    confusion_df = predictions.groupBy(column(label_col), column(prediction_col)).agg(
        F.count("*").alias("n")
    )
    confusion_df = confusion_df.withColumn(
        "is_right", column(label_col) == column(prediction_col)
    )
    is_label = F.col("column_name") == label_col
    n = F.col("n")
    counts_df = (
        unpivot_columns(
            confusion_df, [label_col, prediction_col], keep=["n", "is_right"]
        )
        .groupBy(F.col("value").alias(label_col))
        .agg(
            sum_if(is_label, n).alias("n_labelled"),
            sum_if(~is_label, n).alias("n_predicted"),
            sum_if(is_label & F.col("is_right"), n).alias("n_right"),
        )
    )
    return counts_df.withColumns(
        {
            "precision": F.try_divide("n_right", "n_predicted"),
            "recall": F.try_divide("n_right", "n_labelled"),
        }
    )
