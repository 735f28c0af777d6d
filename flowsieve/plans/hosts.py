"""Host-level traffic analysis of cleaned flows. A host is a whitespace-trimmed IP address."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.numbers import finite_or_zero
from flowsieve.functions.text import strip
from flowsieve.operators.components import connected_components, with_component
from flowsieve.operators.frequencies import top_counts
from flowsieve.operators.joins import lookup_join
from flowsieve.operators.pagerank import pagerank
from flowsieve.operators.reachability import temporal_reachability
from flowsieve.sources.scratch import store


def with_hosts(flows: DataFrame) -> DataFrame:
    """Add each flow's `source` and `destination` host."""
    return flows.withColumns(
        {
            "source": strip(F.col("src_ip_zeek")),
            "destination": strip(F.col("dest_ip_zeek")),
        }
    )


def traffic_profile(flows: DataFrame) -> DataFrame:
    """Summarize each host's flows, attacks and bytes by direction, peer count and first/last seen."""
    # Aggregate to one row per host pair. Direction is relative to the host that sorts first.
    is_outgoing = F.col("source") <= F.col("destination")
    is_attack = F.col("label_binary")

    def sum_bytes_sent(is_originator: Column) -> Column:
        bytes_sent = F.when(is_originator, F.col("orig_bytes")).otherwise(
            F.col("resp_bytes")
        )
        return F.sum(finite_or_zero(bytes_sent))

    endpoints = ("source", "destination")
    pairs = (
        with_hosts(flows)
        .groupBy(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .agg(
            F.count_if(is_outgoing).alias("flows_ab"),
            F.count_if(~is_outgoing).alias("flows_ba"),
            F.count_if(is_outgoing & is_attack).alias("attacks_ab"),
            F.count_if(~is_outgoing & is_attack).alias("attacks_ba"),
            sum_bytes_sent(is_outgoing).alias("bytes_ab"),
            sum_bytes_sent(~is_outgoing).alias("bytes_ba"),
            F.min("datetime").alias("first_seen"),
            F.max("datetime").alias("last_seen"),
        )
    )
    metrics = (
        "flows_out",
        "flows_in",
        "attacks_out",
        "attacks_in",
        "bytes_sent",
        "bytes_received",
    )
    a_columns = (
        "a",
        "flows_ab",
        "flows_ba",
        "attacks_ab",
        "attacks_ba",
        "bytes_ab",
        "bytes_ba",
    )
    b_columns = (
        "b",
        "flows_ba",
        "flows_ab",
        "attacks_ba",
        "attacks_ab",
        "bytes_ba",
        "bytes_ab",
    )
    unpivoted = pairs.select(
        "*", F.stack(F.lit(2), *a_columns, *b_columns).alias("host", *metrics)
    )
    return unpivoted.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in metrics),
        F.count_if(F.col("a") != F.col("b")).alias("n_peers"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def top_targets(flows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each tactic's most attacked (host, port) pairs, with source counts and share of flows."""
    target_cols = F.col("destination").alias("host"), F.col("dest_port_zeek").alias(
        "port"
    )
    targets = (
        _attack_flows(flows)
        .groupBy("label_tactic", *target_cols)
        .agg(
            F.count("*").alias("n_flows"), F.count_distinct("source").alias("n_sources")
        )
    )
    share = (F.col("n_flows") / F.col("total")).alias("share")
    return top_counts(
        targets, "label_tactic", "n_flows", ["host", "port"], top_n
    ).select("label_tactic", "position", "host", "port", "n_flows", "n_sources", share)


def campaigns(flows: DataFrame) -> DataFrame:
    """Group hosts into connected components of the attack graph, each named by its minimum host."""
    edges = store(_attack_flows(flows).groupBy("source", "destination").count()).rows
    hosts = (
        edges.selectExpr("stack(2, source, count, destination, 0L) AS (host, n_sent)")
        .groupBy("host")
        .agg(F.sum("n_sent").alias("n_sent"))
    )
    members = with_component(hosts, "host", connected_components(edges.drop("count")))
    groups = members.groupBy("component").agg(
        F.min("host").alias("group_host"),
        F.count("*").alias("n_hosts"),
        F.sum("n_sent").alias("n_flows"),
    )
    return lookup_join(members, groups, ["component"]).select(
        "host", "group_host", "n_hosts", "n_flows"
    )


def attack_spread(flows: DataFrame) -> DataFrame:
    """Return the hosts reachable from attack origins, with minimum hop count and earliest arrival."""
    edges = _attack_flows(flows).select("source", "destination", "datetime")
    return temporal_reachability(edges).withColumnRenamed("node", "host")


def host_rank(flows: DataFrame) -> DataFrame:
    """Compute each host's PageRank `score`, with edges weighted by flow count."""
    edges = with_hosts(flows).select("source", "destination")
    return pagerank(edges).withColumnRenamed("node", "host")


def _attack_flows(flows: DataFrame) -> DataFrame:
    return with_hosts(flows.filter("label_binary"))
