"""Construction and dual-tree traversal of a cover tree's upper levels, using DataFrames.

Each pass splits the nodes that are too large for one task. Centres at the next radius are selected
from a bounded sample, and every point within that radius of a centre is assigned to its child node.
The remaining points stay in their node, and any further splitting is left to task-local trees. The
same pass expands each node pair into the child pairs that cannot be pruned by their covering radii.
Radii are computed over all points, so the sample affects only the shape of the tree.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.cover_tree import (
    SLACK,
    Directions,
    greedy_cover,
    cosine_to_distance,
    next_level_radius,
)
from flowsieve.llm.execution import (
    Batches,
    skew_join_groups,
    map_groups,
    materialize,
    store_groups,
)
from flowsieve.operators.frequencies import top_k_per_group
from flowsieve.sources.scratch import Stored

_DIAMETER = 2.0
# To become a node, a centre must cover at least this many sampled points and a quarter of a leaf.
_MIN_SAMPLE_SIZE = 3
# Reassigning a smaller fraction of a node's points does not justify another pass.
_MIN_COVERED_FRACTION = 1 / 8


class TreeLevels(NamedTuple):
    """The leaf nodes of the distributed tree, their points, and node pairs that may contain edges.

    - `points`: `node`, `point`, `weight` and `vector`.
    - `nodes`: `node`, `size` (point count), `total_weight` and `first` (smallest point id).
    - `pairs`: one row per node pair `a` and `b`, with `whole` set if they are fully connected.
    """

    points: DataFrame
    nodes: Stored
    pairs: DataFrame


def build_levels(
    points: DataFrame, reach: float, leaf_size: int, sample_size: int
) -> TreeLevels:
    """Build and traverse one tree per `node` value to find pairs within distance `reach`."""
    root_columns = {"centre": F.lit(None).cast("bigint"), "distance": F.lit(_DIAMETER)}
    points = points.withColumns({"parent": F.col("node"), **root_columns})
    nodes = _aggregate_nodes(points)
    stored_points = None
    pairs = nodes.rows.selectExpr("node AS a", "node AS b", "false AS whole")
    while (nodes.figures["largest"] or 0) > leaf_size:
        needs_split = (F.col("size") > leaf_size) & (
            2 * F.col("radius") + SLACK >= reach
        )
        oversized = store_groups(
            nodes.rows.filter(needs_split).select("node", "size", "radius")
        )
        joined = skew_join_groups(
            points.withColumn("parent", F.col("node")), oversized, ["node"], "left"
        )
        members = joined.filter("size IS NOT NULL")
        unchanged = joined.filter("size IS NULL")
        centres = materialize(_select_centres(members, leaf_size, sample_size))
        if not centres.n_rows:
            break
        reassigned = _assign_to_children(members, centres.rows, leaf_size)
        previous_points = stored_points
        stored_points = materialize(
            reassigned.select(points.columns).union(unchanged.select(points.columns))
        )
        points = stored_points.rows
        nodes = _aggregate_nodes(stored_points.rows)
        pairs = materialize(_child_pairs(pairs, nodes.rows, points, reach)).rows
        if previous_points:
            previous_points.release()
    return TreeLevels(points.select("node", "point", "weight", "vector"), nodes, pairs)


def _aggregate_nodes(points: DataFrame) -> Stored:
    return store_groups(
        points.groupBy("node", "parent", "centre").agg(
            F.count("*").alias("size"),
            F.sum("weight").alias("total_weight"),
            F.min("point").alias("first"),
            F.max("distance").alias("radius"),
        )
    )


def _select_centres(members: DataFrame, leaf_size: int, sample_size: int) -> DataFrame:
    """Select child centres from `members`. A node's own centre sorts first so that levels nest."""
    is_centre = F.col("point").eqNullSafe(F.col("centre"))
    sample = top_k_per_group(
        members, ["node"], sample_size, is_centre.desc(), F.xxhash64("point")
    )
    sample = sample.select("node", "size", "radius", "position", "point", "vector")
    return map_groups(
        sample, ["node"], partial(_pick_centres, leaf_size), sample.schema.toDDL()
    )


def _pick_centres(leaf_size: int, batches: Batches) -> Iterator[dict]:
    sample = pa.concat_batches(list(batches)).sort_by("position")
    size = sample["size"][0].as_py()
    radius = sample["radius"][0].as_py()
    n_covered = np.bincount(
        greedy_cover(Directions.of(sample["vector"]), next_level_radius(radius))
    )
    selected = np.flatnonzero(
        n_covered >= max(_MIN_SAMPLE_SIZE, len(sample) * leaf_size / (4 * size))
    )
    if (
        n_covered[selected].sum() >= _MIN_COVERED_FRACTION * len(sample)
        and radius > 2 * SLACK
    ):
        yield dict(zip(sample.schema.names, sample.take(selected).columns, strict=True))


def _assign_to_children(
    members: DataFrame, centres: DataFrame, leaf_size: int
) -> DataFrame:
    """Assign each member to its child node.

    Members are hashed into buckets of bounded size, and their node's centres are replicated to each.
    """
    n_buckets = F.ceil(F.col("size") / leaf_size)
    bucketed = members.withColumn(
        "part", F.pmod(F.xxhash64("node", "point"), n_buckets)
    )
    replicated_centres = centres.withColumn(
        "part", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    cogrouped = bucketed.groupBy("node", "part").cogroup(
        replicated_centres.groupBy("node", "part")
    )
    return cogrouped.applyInArrow(_assign_to_centres, bucketed.schema)


def _assign_to_centres(members: pa.Table, centres: pa.Table) -> pa.Table:
    if not members.num_rows or not centres.num_rows:
        return members
    centres = centres.sort_by("position")
    member_vectors, centre_vectors = (
        Directions.of(table["vector"].combine_chunks()) for table in (members, centres)
    )
    cosines = member_vectors.cosines(centre_vectors)
    nearest = cosines.argmax(axis=1)
    distances = cosine_to_distance(cosines.max(axis=1))
    is_covered = distances <= next_level_radius(members["radius"][0].as_py())
    # Uncovered points go to child 0, so node ids are never reused.
    child_index = pa.array(np.where(is_covered, nearest + 1, 0)).cast(pa.string())
    updates = {
        "node": pc.binary_join_element_wise(
            child_index, members["node"].cast(pa.string()), "."
        ),
        "centre": pc.if_else(
            is_covered, centres["point"].take(nearest), members["centre"]
        ),
        "distance": pc.if_else(is_covered, distances, members["distance"]),
    }
    columns = {name: updates.get(name, members[name]) for name in members.column_names}
    return pa.table(columns, members.schema)


def _child_pairs(
    pairs: DataFrame, nodes: DataFrame, points: DataFrame, reach: float
) -> DataFrame:
    """Return child pairs that may be within `reach`. Pairs missing a centre are never pruned."""
    vectors = points.selectExpr("point AS centre", "CAST(vector AS array<double>) AS v")
    node_bounds = (
        nodes.join(vectors.hint("merge"), "centre", "left")
        .withColumn("peak", F.expr("greatest(array_max(v), -array_min(v))"))
        .withColumn(
            "norm", F.expr("sqrt(aggregate(v, 0D, (sum, x) -> sum + pow(x / peak, 2)))")
        )
        .selectExpr(
            "parent", "node", "radius", "transform(v, x -> x / peak / norm) AS unit"
        )
    )
    node_bounds = materialize(node_bounds).rows
    for side in "ab":
        children = node_bounds.toDF(
            side, f"child_{side}", f"radius_{side}", f"unit_{side}"
        )
        pairs = pairs.join(children.hint("merge"), side)
    squared_diffs = "zip_with(unit_a, unit_b, (x, y) -> (x - y) * (x - y))"
    centre_distance = F.expr(
        f"coalesce(sqrt(aggregate({squared_diffs}, 0D, (sum, x) -> sum + x)), 0D)"
    )
    radius_sum = F.col("radius_a") + F.col("radius_b") + SLACK
    return (
        pairs.filter("a != b OR child_a <= child_b")
        .filter(centre_distance - radius_sum <= reach)
        .select("child_a", "child_b", centre_distance + radius_sum < reach)
        .toDF("a", "b", "whole")
    )
