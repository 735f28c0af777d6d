"""Checks and summaries of the label columns of cleaned flows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.text import split_comma_list, strip_lower
from flowsieve.operators.joins import lookup_join
from flowsieve.sources.scratch import store

NO_LABEL = "none"


def label_contradictions(flows: DataFrame) -> DataFrame:
    """Return one row per flow and failed label consistency check, named in `problem`."""
    is_attack = F.col("label_binary")
    has_tactic = F.col("label_tactic") != NO_LABEL
    is_listed = F.array_contains(
        split_comma_list(F.col("mitre_attack_tactics")),
        strip_lower(F.col("label_tactic")),
    )
    checks = {
        "attack_without_tactic": is_attack & ~has_tactic,
        "tactic_on_benign": ~is_attack & has_tactic,
        "technique_without_tactic": ~has_tactic
        & (F.col("label_technique") != NO_LABEL),
        "tactic_not_listed": has_tactic & ~is_listed,
    }
    problems = F.array(*(F.when(condition, name) for name, condition in checks.items()))
    return flows.select("row_id", F.explode(problems).alias("problem"), "uid").dropna(
        subset="problem"
    )


def tactic_cooccurrence(flows: DataFrame) -> DataFrame:
    """Return the flow count (`n_both`) and Jaccard index for each pair of co-occurring tactics.

    A tactic paired with itself gives its own frequency. Identical lists are aggregated before they
    are split, so pairs are generated once per distinct list rather than per flow.
    """
    tactics = F.array_except(
        split_comma_list(F.col("mitre_attack_tactics")), F.lit(["", NO_LABEL])
    )
    pairs = store(
        flows.groupBy("mitre_attack_tactics")
        .agg(F.count("*").alias("n"))
        .select("n", F.sort_array(tactics).alias("items"))
        .select("n", "items", F.posexplode("items").alias("index", "tactic_a"))
        .withColumn(
            "tactic_b", F.explode(F.slice("items", F.col("index") + 1, F.size("items")))
        )
        .groupBy("tactic_a", "tactic_b")
        .agg(F.sum("n").alias("n_both"))
    )
    totals = pairs.rows.filter(F.col("tactic_a") == F.col("tactic_b")).select(
        "tactic_a", "n_both"
    )
    joined = lookup_join(
        pairs.rows, pairs.narrowed(totals.toDF("tactic_a", "n_a")), ["tactic_a"]
    )
    joined = lookup_join(
        joined, pairs.narrowed(totals.toDF("tactic_b", "n_b")), ["tactic_b"]
    )
    jaccard = F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))
    return joined.select("tactic_a", "tactic_b", "n_both", jaccard.alias("jaccard"))
