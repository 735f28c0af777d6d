"""Alternative deduplication strategies, and reports on data lost by keeping the first record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import applied
from flowsieve.functions.labels import is_attack
from flowsieve.functions.text import MISSING_TOKENS, fingerprint, null_if_missing
from flowsieve.operators.components import connected_components, with_component
from flowsieve.operators.dedup import (
    find_conflicting_duplicates,
    keep_first_with_counts,
    find_duplicate_keys,
)
from flowsieve.operators.joins import lookup_join
from flowsieve.plans.cleaning import FlowCleaning, convert_types, nullify_placeholders
from flowsieve.rules import FLOW_RULES
from flowsieve.schema import ID_COLUMNS
from flowsieve.sources.scratch import store


def deduplicate_by_id(raw: DataFrame, id_column: str) -> DataFrame:
    """Return the first raw row per id, with its `n_copies`. Rows missing the id form one group."""
    return keep_first_with_counts(raw, applied(null_if_missing, id_column), "row_id")


def deduplicate_by_content(raw: DataFrame) -> DataFrame:
    """Return the first raw row per content fingerprint, with its `n_copies` and `n_files`."""
    content_fingerprint = fingerprint(
        applied(null_if_missing, name) for name in FLOW_RULES.data_columns(raw.columns)
    )
    return keep_first_with_counts(
        raw, content_fingerprint, "row_id", n_files=F.count_distinct("source_file")
    )


def conflicting_records(raw: DataFrame) -> DataFrame:
    """Return the uids whose typed records conflict, and the columns that differ."""
    rows_with_uid = convert_types(raw).filter(F.col("uid").isNotNull())
    return find_conflicting_duplicates(
        rows_with_uid, "uid", "row_id", FLOW_RULES.data_columns(raw.columns)
    )


def lost_connections(cleaning: FlowCleaning) -> DataFrame:
    """Return the uids dropped because their first record is invalid, though a later one is valid."""
    fault_column = cleaning.validation.fault
    is_valid = F.isnull(fault_column)
    validated = cleaning.validation.with_fault(
        cleaning.filled.filter(F.col("uid").isNotNull())
    )
    connections = validated.groupBy("uid").agg(
        F.min("row_id").alias("first_row_id"),
        F.min_by(fault_column, "row_id").alias(fault_column),
        F.min(F.when(is_valid, F.col("row_id"))).alias("rescue_row_id"),
        F.count_if(is_valid).alias("n_valid"),
    )
    failed_stage = cleaning.validation.failed_stage.alias("failed_stage")
    return connections.filter(F.col("first_row_id") < F.col("rescue_row_id")).select(
        "uid", "first_row_id", failed_stage, "rescue_row_id", "n_valid"
    )


def merged_labels(raw: DataFrame) -> DataFrame:
    """Merge labels per uid: whether any record is an attack, and all distinct tactics and techniques."""
    tactics, techniques = (
        F.sort_array(
            F.collect_set(applied(null_if_missing, name, (*MISSING_TOKENS, "none")))
        )
        for name in ("label_tactic", "label_technique")
    )
    rows_with_uid = raw.filter(applied(null_if_missing, "uid").isNotNull())
    return rows_with_uid.groupBy("uid").agg(
        F.count("*").alias("n_rows"),
        F.min("row_id").alias("first_row_id"),
        F.bool_or(applied(is_attack, "label_binary")).alias("is_attack"),
        tactics.alias("tactics"),
        techniques.alias("techniques"),
    )


def linked_groups(raw: DataFrame) -> DataFrame:
    """Group rows into connected components linked by shared uids and community ids.

    Returns each `row_id` with its `group_id` (the group's minimum row id), `group_size` and
    `is_first`. Each duplicated id is represented by its first row, so only rows with two duplicated
    ids become edges, and no pairwise edges are generated within an id.
    """
    ids = df = nullify_placeholders(raw.select("row_id", *ID_COLUMNS))
    first_row_columns = [f"first_of_{name}" for name in ID_COLUMNS]
    for name, first_row_column in zip(ID_COLUMNS, first_row_columns, strict=True):
        duplicate_keys = find_duplicate_keys(ids, [name], "row_id", first_row_column)
        df = lookup_join(df, duplicate_keys, [name], "left", keys_from=ids)
    df = store(df.select("row_id", *first_row_columns)).rows

    row_nodes = df.select("row_id", F.coalesce(*first_row_columns).alias("anchor"))
    members = with_component(
        row_nodes, "anchor", connected_components(df.select(*first_row_columns))
    )
    groups = members.groupBy("component").agg(
        F.min("row_id").alias("group_id"), F.count("*").alias("group_size")
    )
    group_id = F.coalesce("group_id", "row_id")
    return lookup_join(members, groups, ["component"], "left").select(
        "row_id",
        group_id.alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (group_id == F.col("row_id")).alias("is_first"),
    )
