"""Association measures for categorical columns: functional dependency and mutual information."""

from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.aggregates import sum_or_zero
from flowsieve.functions.columns import column
from flowsieve.functions.numbers import binary_entropy
from flowsieve.operators.reshape import (
    cast_to_string,
    unpivot_as_strings,
    union_all,
    with_placeholder_rows,
)
from flowsieve.sources.tables import create_small_dataframe


def column_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure the functional dependency `determinant` -> `dependent` for each ordered column pair.

    `n_groups` is the number of distinct determinant values, `n_violations` is the minimum number of
    rows to remove for the dependency to hold, and `strength` is the fraction of rows remaining.
    """
    # Pre-aggregate duplicate rows so that only distinct combinations are exploded into pairs.
    row_counts = cast_to_string(
        df.groupBy(*map(column, columns)).agg(F.count("*").alias("_n")), columns
    )
    structs = [
        F.struct(F.lit(name).alias("name"), column(name).alias("value"))
        for name in columns
    ]
    pairs = F.explode(F.array(*(F.array(*pair) for pair in combinations(structs, 2))))
    joint_counts = (
        row_counts.select(pairs.alias("pair"), "_n")
        .selectExpr(
            "pair[0].name a",
            "pair[0].value x",
            "pair[1].name b",
            "pair[1].value y",
            "_n",
        )
        .groupBy("a", "x", "b", "y")
        .agg(F.sum("_n").alias("n"))
    )
    group_counts = (
        joint_counts.selectExpr(
            "stack(2, a, b, x, b, a, y) AS (determinant, dependent, value)", "n"
        )
        .groupBy("determinant", "dependent", "value")
        .agg(F.sum("n").alias("n"), F.max("n").alias("n_agreeing"))
    )
    all_pairs = create_small_dataframe(
        df.sparkSession,
        permutations(columns, 2),
        "determinant string, dependent string",
    )
    n_violations = sum_or_zero(F.col("n") - F.col("n_agreeing"))
    return (
        union_all([group_counts, all_pairs])
        .groupBy("determinant", "dependent")
        .agg(
            F.count("n").alias("n_groups"),
            n_violations.alias("n_violations"),
            (1 - F.try_divide(n_violations, F.sum("n"))).alias("strength"),
        )
    )


def label_mutual_information(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute the mutual information between each column and a boolean label.

    It is reported in bits and as a fraction of the label's entropy. Every distinct value, including
    null, is treated as a category.
    """
    category_counts = (
        unpivot_as_strings(df, columns, keep=[label_col])
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"), F.count_if(column(label_col)).alias("n_true"))
    )
    n = F.col("n")
    positive_rate = F.col("n_true") / F.col("n")
    entropies = (
        with_placeholder_rows(category_counts, columns)
        .groupBy("column_name")
        .agg(
            F.count(n).alias("n_categories"),
            binary_entropy(F.sum("n_true") / F.sum(n)).alias("entropy"),
            (F.sum(n * binary_entropy(positive_rate)) / F.sum(n)).alias("entropy_left"),
        )
    )
    mutual_info = F.greatest(F.col("entropy") - F.col("entropy_left"), F.lit(0.0))
    return entropies.select(
        "column_name",
        "n_categories",
        mutual_info.alias("information_bits"),
        F.try_divide(mutual_info, F.col("entropy")).alias("explained_share"),
    )
