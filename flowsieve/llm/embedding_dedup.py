"""Exact search for near-duplicate embeddings using dual-tree traversal of a cover tree.

Identical vectors are deduplicated into one weighted point, and each label gets its own tree. Spark
builds and traverses the upper levels (see `cover_levels`). Node pairs entirely within the threshold
are counted without comparing their points. The remaining nodes are split into leaves of bounded
size, and the traversal continues inside tasks (see `cover_tree`). Tasks emit one row per linked
point instead of one per pair, so the pairs of a dense cluster are never materialized as rows.

As with any exact metric tree, the speedup depends on the data: uniformly distributed
high-dimensional vectors allow little pruning, so all leaf pairs within a label are compared.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.cover_levels import TreeLevels, build_levels
from flowsieve.llm.cover_tree import (
    NODE,
    CoverTree,
    Directions,
    build_tree,
    cosine_to_distance,
    nonzero_rows_and_columns,
    threshold_pairs,
)
from flowsieve.llm.execution import (
    Batches,
    skew_join_groups,
    map_batches,
    map_groups,
    materialize,
    store_groups,
    column_type_ddl,
    with_row_key,
)
from flowsieve.operators.components import connected_components
from flowsieve.session import shuffle_partitions

_LINKS_SCHEMA = "point bigint, n_links bigint, leader bigint"
_DIGEST_COLUMNS = ["digest_low", "digest_high"]
_MEMBER_COLUMNS = ["point", "weight", "vector"]
_MAX_LEAVES_PER_TILE = 32


def find_similar_embeddings(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.98,
    leaf_size: int = 2048,
    sample_size: int = 1000,
) -> DataFrame:
    """Find near-duplicates in a DataFrame of `vec_id`, `embedding` and `label`.

    Returns one row per input row with `vec_id`, `n_links`, `component_id` and `kept`. Two rows are
    linked if they share a label and their double-precision cosine similarity is at least
    `min_cosine`. `n_links` counts the other rows linked directly. `component_id` is the smallest id
    in the connected component, and exactly one row with that id is `kept`.

    `leaf_size` is the approximate maximum number of points a task holds per side, and `sample_size`
    limits the points sampled to choose a node's centres. Neither affects the result.

    A row has no links if its label is null, or if its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows are linked
    to each other, and null ids sort last. Other columns are neither read nor returned, regardless
    of their names. Empty input produces no rows.
    """
    if not 0 < min_cosine <= 1 or leaf_size < 1 or sample_size < 1:
        raise ValueError(
            "the cosine must be above 0 and at most 1, and sizes must be positive"
        )
    keyed_df, key = with_row_key(
        embeddings.select("vec_id", "embedding", "label"), "vec_id"
    )
    is_float = column_type_ddl(keyed_df, "embedding") == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float else "array<double>")
    df = keyed_df.select(
        F.col(key).alias("row"), "vec_id", "label", vector.alias("vector")
    )
    is_valid = F.coalesce(
        F.isnotnull("label") & _is_finite_nonzero(F.col("vector")), F.lit(False)
    )
    digest_exprs = {
        name: F.xxhash64(F.lit(name), "label", "vector") for name in _DIGEST_COLUMNS
    }
    valid_df = df.filter(is_valid).withColumns(digest_exprs)

    first_row = F.min(F.struct(F.isnull("vec_id"), "vec_id", "row")).alias("first")
    vector_counts = valid_df.groupBy("label", "vector", *_DIGEST_COLUMNS).agg(
        F.count("*").alias("weight"), first_row
    )
    distinct_vectors = materialize(
        vector_counts.withColumn("point", F.col("first.row"))
    ).rows
    root = F.concat_ws(":", F.size("vector"), F.col("label").cast("string")).alias(
        "node"
    )
    points = distinct_vectors.select(root, "point", "weight", "vector")
    levels = build_levels(
        points, float(cosine_to_distance(min_cosine)), leaf_size, sample_size
    )
    links = materialize(
        _node_level_links(levels).union(_leaf_links(levels, min_cosine, leaf_size))
    ).rows

    valid_results = skew_join_groups(
        valid_df,
        store_groups(_resolve_components(distinct_vectors, links)),
        _DIGEST_COLUMNS,
    ).select("vec_id", "n_links", "best.vec_id", F.col("row") == F.col("best.row"))
    invalid_results = df.filter(~is_valid).select(
        "vec_id", F.lit(0), "vec_id", F.lit(True)
    )
    return valid_results.toDF("vec_id", "n_links", "component_id", "kept").union(
        invalid_results
    )


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector is nonzero and has no null or non-finite elements.

    Spark sorts NaN above infinity, so checking the maximum absolute value detects both.
    """
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (
        (max_abs > 0)
        & (max_abs < float("inf"))
        & ~F.exists(vector, lambda x: x.isNull())
    )


def _node_level_links(levels: TreeLevels) -> DataFrame:
    """Return `_LINKS_SCHEMA` rows for fully linked node pairs, connected by their first points."""
    pairs = levels.pairs.filter("whole").select("a", "b")
    symmetric_pairs = pairs.union(pairs.filter("a != b").select("b", "a"))
    nodes_a = levels.nodes.rows.selectExpr("node AS a", "size", "first")
    nodes_b = levels.nodes.rows.selectExpr(
        "node AS b", "total_weight", "first AS leader"
    )
    node_links = symmetric_pairs.join(nodes_b.hint("merge"), "b").join(
        nodes_a.hint("merge"), "a"
    )
    node_totals = store_groups(
        node_links.groupBy(F.col("a").alias("node"), "size", "first").agg(
            F.sum("total_weight").alias("n_links"),
            F.expr("bool_or(a = b) AS has_itself"),
        )
    )
    member_links = skew_join_groups(levels.points, node_totals, ["node"]).selectExpr(
        "point", "n_links - if(has_itself, weight, 0) AS n_links", "first AS leader"
    )
    links = member_links.union(node_links.selectExpr("first", "0L", "leader"))
    return links if node_totals.n_rows else links.limit(0)


def _leaf_links(levels: TreeLevels, min_cosine: float, leaf_size: int) -> DataFrame:
    """Return `_LINKS_SCHEMA` rows for the remaining node pairs, building each leaf's tree once."""
    n_leaves = F.ceil(F.col("size") / leaf_size)
    n_partitions = shuffle_partitions(levels.points.sparkSession)
    leaves_per_tile = F.least(
        F.ceil(n_leaves / n_partitions), F.lit(_MAX_LEAVES_PER_TILE)
    )
    leaf_id = F.pmod(F.xxhash64("node", "point"), n_leaves)
    members = skew_join_groups(levels.points, levels.nodes, ["node"]).select(
        "node",
        leaf_id.alias("leaf"),
        F.floor(leaf_id / leaves_per_tile).alias("tile"),
        *_MEMBER_COLUMNS,
    )
    key_schema = members.drop(*_MEMBER_COLUMNS).schema
    ddl = f"{key_schema.toDDL()}, members binary, tree binary"
    leaves = materialize(map_groups(members, key_schema.names, _build_leaf, ddl)).rows

    leaf_counts = levels.nodes.rows.select("node", n_leaves, leaves_per_tile)
    candidate_pairs = _leaf_pairs(levels.pairs.filter("NOT whole"), leaves, leaf_counts)
    return map_batches(
        candidate_pairs, partial(_link_leaves, min_cosine), _LINKS_SCHEMA
    )


def _leaf_pairs(
    pairs: DataFrame, leaves: DataFrame, leaf_counts: DataFrame
) -> DataFrame:
    """Expand node pairs into leaf pairs, given each node's total and per-tile leaf counts.

    Leaves on side `b` are grouped into tiles, so each leaf on side `a` is shuffled once per tile.
    """
    n_partitions = shuffle_partitions(pairs.sparkSession)
    for side in "ab":
        pairs = pairs.join(
            leaf_counts.toDF(side, f"n_{side}", f"per_tile_{side}").hint("merge"), side
        )
    leaves_a = leaves.drop("tile").toDF("a", "leaf_a", "members_a", "tree_a")
    tiles = "sequence(if(a = b, leaf_a, 0) div per_tile_b, (n_b - 1) div per_tile_b)"
    # Set the partition count so Spark doesn't coalesce partitions: each row is costly to process.
    replicated_leaves = (
        pairs.selectExpr("*", "explode(sequence(0, n_a - 1)) AS leaf_a")
        .repartition(n_partitions, "a", "leaf_a")
        .join(leaves_a.hint("merge"), ["a", "leaf_a"])
        .selectExpr(
            "a",
            "leaf_a",
            "members_a",
            "tree_a",
            "b AS node",
            f"explode({tiles}) AS tile",
        )
        .repartition(n_partitions, "node", "tile")
    )
    return (
        replicated_leaves.join(leaves.hint("merge"), ["node", "tile"])
        .filter("a != node OR leaf_a <= leaf")
        .selectExpr(
            "members_a",
            "tree_a",
            "members",
            "tree",
            "a = node AND leaf_a = leaf AS same",
        )
    )


def _resolve_components(distinct_vectors: DataFrame, links: DataFrame) -> DataFrame:
    """Return each distinct vector's row count (`size`), `n_links` and component's `best` row."""
    degrees = links.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select("point", "leader")).toDF(
        "point", "component"
    )
    members = materialize(
        distinct_vectors.join(degrees.hint("merge"), "point", "left")
        .join(components.hint("merge"), "point", "left")
        .selectExpr(
            *_DIGEST_COLUMNS,
            "first",
            "weight",
            "coalesce(n_links, 0) + weight - 1 AS n_links",
            "coalesce(component, point) AS component",
        )
    ).rows
    groups = members.groupBy("component").agg(
        F.count("*").alias("size"), F.min("first").alias("best")
    )
    return skew_join_groups(members, store_groups(groups), ["component"]).selectExpr(
        *_DIGEST_COLUMNS, "weight AS size", "n_links", "best"
    )


def _build_leaf(batches: Batches) -> Iterator[dict]:
    """Build a leaf's cover tree and serialize the leaf into a single row.

    Members are stored as one binary value so Spark copies them in bulk, not element by element.
    """
    rows = pa.concat_batches(list(batches))
    order, nodes = build_tree(Directions.of(rows["vector"]))
    members = rows.select(_MEMBER_COLUMNS).take(order)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, members.schema) as writer:
        writer.write_batch(members)
    yield {
        **{name: rows[name][:1] for name in ("node", "leaf", "tile")},
        "members": [sink.getvalue().to_pybytes()],
        "tree": [nodes.tobytes()],
    }


def _deserialize_leaf(
    members: pa.BinaryScalar, nodes: pa.BinaryScalar
) -> tuple[pa.RecordBatch, CoverTree]:
    rows = pa.ipc.open_stream(members.as_py()).read_next_batch()
    return rows, CoverTree(
        Directions.of(rows["vector"]), np.frombuffer(nodes.as_py(), NODE)
    )


def _link_leaves(min_cosine: float, batches: Batches) -> Iterator[dict]:
    """Yield each linked point's weighted link count and component representative per leaf pair."""
    for batch in batches:
        for *serialized, is_self_pair in zip(*batch.columns, strict=True):
            (a, tree_a), (b, tree_b) = _deserialize_leaf(
                *serialized[:2]
            ), _deserialize_leaf(*serialized[2:])
            adjacency = threshold_pairs(tree_a, tree_b, min_cosine)
            if is_self_pair.as_py():
                adjacency = np.triu(adjacency, 1)
            rows, columns = nonzero_rows_and_columns(adjacency)
            a = a.take(rows)
            b = b.take(columns)
            adjacency = adjacency[rows][:, columns]
            a_weights = a["weight"].to_numpy()
            b_weights = b["weight"].to_numpy()
            yield {
                "point": pa.concat_arrays([a["point"], b["point"]]),
                "n_links": np.concatenate(
                    [adjacency @ b_weights, a_weights @ adjacency]
                ),
                "leader": a["point"].take(_component_representatives(adjacency)),
            }


def _component_representatives(adjacency: np.ndarray) -> np.ndarray:
    """Label each row, then each column, with the smallest row index in its connected component."""
    row_labels, column_labels = (np.full(count, -1) for count in adjacency.shape)
    for start in range(len(row_labels)):
        frontier = [start] if row_labels[start] < 0 else []
        while len(frontier):
            row_labels[frontier] = start
            new_columns = adjacency[frontier].any(axis=0) & (column_labels < 0)
            column_labels[new_columns] = start
            frontier = np.flatnonzero(
                adjacency[:, new_columns].any(axis=1) & (row_labels < 0)
            )
    return np.concatenate([row_labels, column_labels])
