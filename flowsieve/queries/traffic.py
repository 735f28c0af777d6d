"""Traffic and attack analysis by protocol, time, tactic and host."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.plans import hosts, labels, traffic
from flowsieve.queries.inputs import archived_flows, cleaned_flows


def protocol_attack_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivery's distinct valid connections and attacks by protocol and service."""
    return traffic.protocol_attack_summary(cleaned_flows(spark, data_dir))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived flows by hour, including empty hours, with a rolling 24-hour count."""
    return traffic.hourly_traffic(archived_flows(spark, data_dir))


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than ten minutes between consecutive archived flows."""
    return traffic.capture_gaps(archived_flows(spark, data_dir))


def label_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived flows with inconsistent label columns."""
    return labels.label_contradictions(archived_flows(spark, data_dir))


def tactic_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each tactic and the co-occurrences of each tactic pair."""
    return labels.tactic_cooccurrence(archived_flows(spark, data_dir))


def host_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each host's inbound and outbound traffic, peer count and attack counts."""
    return hosts.traffic_profile(archived_flows(spark, data_dir))


def top_targets_per_tactic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most attacked (host, port) pairs for each tactic."""
    return hosts.top_targets(archived_flows(spark, data_dir))


def attack_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into campaigns, the connected components of the attack flow graph."""
    return hosts.campaigns(archived_flows(spark, data_dir))


def attack_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace attack propagation from origin hosts through victims along time-ordered paths."""
    return hosts.attack_spread(archived_flows(spark, data_dir))


def host_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hosts by the traffic that reaches them, directly or through other hosts."""
    return hosts.host_rank(archived_flows(spark, data_dir))
