"""Connected components by randomised contraction.

Each iteration merges every node into the neighbour with the lowest random priority, unless its own
is lower (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
The graph shrinks by a constant factor per iteration regardless of its diameter, and a high-degree
node needs only a partial aggregate rather than an adjacency list.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.operators.joins import lookup_join
from flowsieve.session import max_rows_per_task
from flowsieve.sources.scratch import Stored, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` of a two-column edge list with its `component`.

    A component is identified by one of its nodes. Edge direction, duplicate edges and self-loops
    are ignored.
    """
    remaining = store(_normalize_edges(edges.toDF("a", "b")))
    contractions: list[Stored] = []
    while not contractions or remaining.n_rows > max_rows_per_task(edges.sparkSession):
        leaders = store(_choose_leaders(remaining.rows, seed=len(contractions)))
        remaining = store(
            _normalize_edges(_relabel_nodes(remaining.rows, leaders, "a", "b"))
        )
        contractions.append(leaders)

    components = (
        _solve_in_single_task(remaining.rows)
        if remaining.n_rows
        else contractions.pop().rows
    )
    for leaders in reversed(contractions):
        components = _relabel_nodes(leaders.rows, store(components), "component")
    return components


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's node. An isolated node is its own component."""
    return _relabel_nodes(
        df.withColumn("component", F.col(node_col)), store(components), "component"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node_priority, neighbour_priority = (
        F.xxhash64(F.lit(seed), name) for name in ("node", "neighbour")
    )
    should_merge = F.min(neighbour_priority) < node_priority
    if seed % 2:
        # Merging leaves regardless of priority collapses a star graph in one step. An isolated
        # pair would only swap labels, so apply this rule on alternate iterations.
        should_merge |= F.count("*") == 1
    leader = F.when(should_merge, F.min_by("neighbour", neighbour_priority)).otherwise(
        F.col("node")
    )
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    return symmetric_edges.groupBy("node").agg(leader.alias("component"))


def _relabel_nodes(df: DataFrame, components: Stored, *node_cols: str) -> DataFrame:
    """Replace the nodes in `node_cols` with their components, leaving unmatched nodes unchanged."""
    relabelled = df
    for name in node_cols:
        mapping = components.narrowed(components.rows.toDF(name, "_new_name"))
        relabelled = lookup_join(relabelled, mapping, [name], "left", keys_from=df)
        relabelled = relabelled.withColumn(name, F.coalesce("_new_name", name)).drop(
            "_new_name"
        )
    return relabelled


def _solve_in_single_task(edges: DataFrame) -> DataFrame:
    """Run union-find on a contracted graph known to fit in one task, saving further iterations."""

    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            [*table["a"].chunks, *table["b"].chunks]
        ).dictionary_encode()
        nodes, (a, b) = endpoints.dictionary, np.split(endpoints.indices.to_numpy(), 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "component": nodes.take(root)})

    return edges.coalesce(1).mapInArrow(
        find_components, edges.toDF("node", "component").schema
    )
