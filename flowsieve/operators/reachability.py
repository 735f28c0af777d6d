"""Temporal graph reachability along time-respecting paths.

After k hops, the state holds each node's earliest arrival time over paths of at most k edges.
Only the frontier (nodes whose arrival time just improved) sends messages in the next hop.

Edges are partitioned and cached once, so each hop shuffles only messages. Several hops run in one
job, after which only the changes are written. These are compacted with earlier change tables of a
similar size, so each row is rewritten at most a logarithmic number of times.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.operators.joins import lookup_join
from flowsieve.operators.reshape import union_all
from flowsieve.session import settings, shuffle_partitions, max_rows_per_task
from flowsieve.sources.scratch import Stored, store

_HOPS_PER_JOB = 8

# Below this many edges per partition, task startup overhead dominates a hop.
_MIN_EDGES = 50_000


def temporal_reachability(edges: DataFrame) -> DataFrame:
    """Find the nodes reachable from any origin, given (source, target, timestamp) edges.

    An origin has outgoing edges but no incoming ones; self-loops are ignored. Each edge of a path
    leaves the previous edge's target at the same time or later, and path length is unbounded.
    Returns `node`, its `min_hops` over all paths, and its earliest arrival time as `first_reached`.
    """
    spark = edges.sparkSession
    edges = (
        edges.toDF("node", "target", "time")
        .dropna()
        .filter(F.col("node") != F.col("target"))
    )
    temporal_edges = store(edges.withColumn("time", F.unix_micros("time")))
    nodes = store(
        _build_nodes(temporal_edges.rows), has_hubs=F.bool_or(F.col("n_parts") > 1)
    )
    traversable = store(_filter_traversable_edges(temporal_edges.rows, nodes))
    temporal_edges.release()
    nodes.release()

    join_keys = ["node", "part"] if nodes.figures["has_hubs"] else ["node"]
    n_partitions = min(shuffle_partitions(spark), traversable.n_rows // _MIN_EDGES + 2)
    # A fixed partition count keeps each hop's output co-partitioned with the edges.
    conf_overrides = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf_overrides):
        links = (
            traversable.rows.filter("NOT from_origin")
            .repartition(*join_keys)
            .sortWithinPartitions(*join_keys)
        )
        try:
            changes = _propagate_arrivals(
                traversable.rows.filter("from_origin"), links.persist(), join_keys
            )
        finally:
            links.unpersist()
    traversable.release()
    return _min_per_node(changes).select(
        "node", "min_hops", F.timestamp_micros("arrival").alias("first_reached")
    )


def _build_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's earliest incoming edge time and how many parts its outgoing edges need."""
    endpoints = edges.selectExpr(
        "stack(2, node, NULL, target, time) AS (node, time_in)"
    )
    n_parts = (
        F.floor(F.count_if(F.isnull("time_in")) / max_rows_per_task(edges.sparkSession))
        + 1
    )
    return endpoints.groupBy("node").agg(
        F.min("time_in").alias("first_in"), n_parts.alias("n_parts")
    )


def _filter_traversable_edges(edges: DataFrame, nodes: Stored) -> DataFrame:
    """Drop edges that precede their source's first incoming edge, and add the target's `n_parts`."""
    traversable = (
        lookup_join(edges, nodes, ["node"])
        .filter("first_in IS NULL OR time >= first_in")
        .selectExpr(
            *edges.columns,
            "first_in IS NULL AS from_origin",
            "pmod(xxhash64(target, time), n_parts) AS part",
        )
    )
    targets = nodes.narrowed(
        nodes.rows.selectExpr("node AS target", "n_parts AS target_parts")
    )
    return lookup_join(traversable, targets, ["target"], keys_from=edges).distinct()


def _propagate_arrivals(
    origin_edges: DataFrame, links: DataFrame, join_keys: list[str]
) -> list[Stored]:
    """Return change tables whose minimum `min_hops` and `arrival` per `node` are the final result."""
    state = origin_edges.groupBy(F.col("target").alias("node")).agg(
        F.max("target_parts").alias("n_parts"),
        F.lit(1).alias("min_hops"),
        F.min("time").alias("arrival"),
        F.lit(True).alias("is_fresh"),
        F.lit(1).alias("hops"),
    )
    changes = []
    while True:
        for _ in range(_HOPS_PER_JOB):
            state = _expand_frontier(state, links, join_keys)
        updates = _filter_improved_arrivals(
            store(state, n_fresh=F.count_if("is_fresh")), changes
        )
        if not updates.figures["n_fresh"]:
            return [*changes, updates]
        changes = [*_compact_changes(changes), updates]
        state = updates.rows.filter("is_fresh")


def _expand_frontier(
    state: DataFrame, links: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Propagate candidate arrival times one hop from the frontier (`is_fresh`) nodes.

    The state is read once, so the query plan grows linearly. The hop count is tracked in the `hops`
    column so that all hops reuse the same generated code.
    """
    if "part" in join_keys:
        state = state.selectExpr(
            "*", "explode(sequence(0L, if(is_fresh, n_parts - 1, 0))) AS part"
        )
    messages = state.join(links.hint("merge"), join_keys, "left").selectExpr(
        "hops",
        """stack(2,
            node, n_parts, min_hops, arrival, NULL,
            if(is_fresh AND time >= arrival, target, NULL), target_parts, hops + 1, NULL, time
        ) AS (node, n_parts, min_hops, known, offer)""",
    )
    return (
        messages.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.expr("max(n_parts) AS n_parts"),
            F.expr("min(min_hops) AS min_hops"),
            F.expr("least(min(known), min(offer)) AS arrival"),
            F.expr("coalesce(min(offer) < min(known), min(known) IS NULL) AS is_fresh"),
            F.expr("max(hops) + 1 AS hops"),
        )
    )


def _filter_improved_arrivals(candidates: Stored, changes: list[Stored]) -> Stored:
    """Keep the candidate arrivals that are earlier than any already recorded for their node."""
    if not changes:
        return candidates
    history = lookup_join(
        union_all(table.rows for table in changes), candidates, ["node"], "left_semi"
    )
    best_known = history.groupBy("node").agg(F.min("arrival").alias("known"))
    improved = candidates.rows.join(best_known, "node", "left").filter(
        "known IS NULL OR arrival < known"
    )
    updates = store(improved.drop("known"), n_fresh=F.count_if("is_fresh"))
    candidates.release()
    return updates


def _compact_changes(changes: list[Stored]) -> list[Stored]:
    """Compact the change tables so that each is larger than all later ones combined."""
    for index, table in enumerate(changes):
        if table.n_rows <= sum(later.n_rows for later in changes[index + 1 :]):
            merged = store(_min_per_node(changes[index:]))
            for replaced in changes[index:]:
                replaced.release()
            return [*changes[:index], merged]
    return changes


def _min_per_node(changes: list[Stored]) -> DataFrame:
    min_exprs = (F.min(name).alias(name) for name in ("min_hops", "arrival"))
    return union_all(table.rows for table in changes).groupBy("node").agg(*min_exprs)
