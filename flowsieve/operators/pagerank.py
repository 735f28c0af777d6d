"""Weighted PageRank with a proven error bound.

Every node starts with a score of 1. In each iteration, a node's residual (the score it just gained)
is damped and propagated along its outgoing edges. Mass lost at dangling nodes would be distributed
uniformly, like the initial scores, so normalizing the totals at the end yields PageRank.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.operators.joins import lookup_join
from flowsieve.session import shuffle_partitions, max_rows_per_task
from flowsieve.sources.scratch import Stored, store

_STEPS_PER_CHECK = 4

# Below this many links per partition, task startup overhead dominates an iteration.
_MIN_LINKS = 20_000


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.0005
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from (source, destination) rows.

    Edges are weighted by their row count, and self-loops are ignored. Scores sum to 1, and each
    is within the relative `tolerance` of its converged value.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edge_counts = store(edges.toDF("node", "target").groupBy("node", "target").count())
    nodes = store(
        _build_nodes(edge_counts.rows), has_hubs=F.bool_or(F.col("n_parts") > 1)
    )
    join_keys = ["node", "part"] if nodes.figures["has_hubs"] else ["node"]

    # Partition and cache the links once so that each iteration shuffles only the scores.
    n_partitions = min(
        shuffle_partitions(edges.sparkSession), edge_counts.n_rows // _MIN_LINKS + 2
    )
    links = _build_links(edge_counts.rows, nodes, damping).repartition(
        n_partitions, *join_keys
    )
    links = links.sortWithinPartitions(*join_keys).persist()
    try:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        links.count()
        state = nodes.rows.selectExpr(
            "node", "n_parts", "1D AS score", "1D AS residual"
        )
        n_iterations, error = 0, 1.0
        while error > tolerance:
            for _ in range(_STEPS_PER_CHECK):
                state = _run_iteration(state, links, join_keys, n_partitions)
            n_iterations += _STEPS_PER_CHECK
            checkpoint = store(
                state, total=F.sum("score"), error=_error_bound(n_iterations)
            )
            state, error = checkpoint.rows, checkpoint.figures["error"] or 0.0
    finally:
        links.unpersist()
    return state.select(
        "node", (F.col("score") / checkpoint.figures["total"]).alias("score")
    )


def _build_nodes(edge_counts: DataFrame) -> DataFrame:
    """Return each node with its outgoing weight and the number of parts its edges are split into."""
    endpoints = edge_counts.selectExpr(
        "stack(2, node, if(node = target, NULL, count), target, NULL) AS (node, weight)"
    )
    n_parts = (
        F.floor(F.count("weight") / max_rows_per_task(edge_counts.sparkSession)) + 1
    )
    return endpoints.groupBy("node").agg(
        F.sum("weight").alias("out_weight"), n_parts.alias("n_parts")
    )


def _build_links(edge_counts: DataFrame, nodes: Stored, damping: float) -> DataFrame:
    """Return edges with damped transition weight `share`, plus self-links that carry node state."""
    transitions = lookup_join(
        edge_counts.filter(F.col("node") != F.col("target")), nodes, ["node"]
    ).select(
        "node",
        F.pmod(F.xxhash64("target"), F.col("n_parts")).alias("part"),
        "target",
        (damping * F.col("count") / F.col("out_weight")).alias("share"),
    )
    return transitions.unionByName(
        nodes.rows.selectExpr("node", "0L AS part", "node AS target", "0D AS share")
    )


def _run_iteration(
    state: DataFrame, links: DataFrame, join_keys: list[str], n_partitions: int
) -> DataFrame:
    if "part" in join_keys:
        state = state.withColumn("part", F.expr("explode(sequence(0L, n_parts - 1))"))
    return (
        links.join(state.repartition(n_partitions, *join_keys).hint("merge"), join_keys)
        .groupBy("target")
        .agg(
            F.expr("max(n_parts) FILTER (WHERE node = target) AS n_parts"),
            F.expr("sum(if(node = target, score, share * residual)) AS score"),
            F.expr("sum(share * residual) AS residual"),
        )
        .withColumnRenamed("target", "node")
    )


def _error_bound(n_iterations: int) -> Column:
    """Return an upper bound on the fraction of its final score that any node has yet to gain.

    Residuals of at most e can add at most e times the total contribution of the initial scores.
    Residuals of at most e times the current scores can add that much per iteration so far.
    """
    relative_bound = F.max(F.col("residual") / F.col("score")) * (n_iterations + 1)
    return F.least(F.max("residual"), relative_bound)
