"""Data quality audits of a raw batch: how cleaning affects its rows, values and files, and why."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.addresses import canonical_ip, has_ip_shape, ip_family
from flowsieve.functions.aggregates import most_frequent, sum_if, sum_or_zero
from flowsieve.functions.columns import all_of, applied, column
from flowsieve.functions.numbers import percentage
from flowsieve.functions.text import null_if_missing
from flowsieve.functions.times import MAX_UNIX_TIME
from flowsieve.operators.cleaning import fill_missing, all_not_null
from flowsieve.operators.dedup import find_duplicate_keys
from flowsieve.operators.frequencies import top_counts, value_counts
from flowsieve.operators.joins import lookup_join
from flowsieve.operators.profiling import null_counts
from flowsieve.operators.reshape import unpivot_columns, existing_columns, union_all
from flowsieve.plans.cleaning import (
    ADDRESS,
    DUPLICATE,
    RANGE,
    REQUIRED,
    FlowCleaning,
    Validation,
    clean_flows,
    convert_types,
    standardize,
    nullify_placeholders,
)
from flowsieve.rules import COUNTER_COLUMNS, FLOW_RULES, CleaningRules
from flowsieve.schema import ADDRESS_COLUMNS, PORT_COLUMNS


def rejected_rows(raw: DataFrame, rules: CleaningRules = FLOW_RULES) -> DataFrame:
    """Return every row that cleaning rejects, with its raw values and the rejection reason.

    Adds the `stage`, the `failed_column` and its `raw_value`. For duplicates, `first_row_id` is the
    row that deduplication retained. `rules.order_by` must be a single id column.
    """
    (row_id,) = rules.order_by
    cleaning = FlowCleaning(_with_raw_copy(raw, raw.columns), rules.carrying("_raw"))
    validation = cleaning.validation
    key = cleaning.key
    validated = validation.with_fault(fill_missing(cleaning.typed, rules.fillers))
    duplicate_keys = find_duplicate_keys(
        cleaning.filled, key.columns, row_id, "first_row_id"
    )

    is_duplicate = all_not_null(rules.required) & (
        F.col("first_row_id") < column(row_id)
    )
    stage = F.when(is_duplicate, DUPLICATE).otherwise(validation.failed_stage)
    failed_column = F.when(is_duplicate, key.name).otherwise(validation.failed_column)
    checked_columns = sorted(
        {*key.columns, *(check.column_name for check in validation.checks)}
    )
    raw_values = F.map_from_arrays(
        F.lit(checked_columns),
        F.array(*(F.col("_raw")[name].cast("string") for name in checked_columns)),
    )
    rejection = F.struct(
        stage.alias("stage"),
        failed_column.alias("failed_column"),
        raw_values[failed_column].alias("raw_value"),
        F.when(is_duplicate, F.col("first_row_id")).alias("first_row_id"),
    )
    # inline emits nothing for retained rows. A filter would be pushed down and repeat all the parsing.
    return lookup_join(
        validated, duplicate_keys, key.columns, "left", match_nulls=True
    ).select("_raw.*", F.inline(F.when(stage.isNotNull(), F.array(rejection))))


def rule_violation_overlap(raw: DataFrame) -> DataFrame:
    """Count rows per combination of rule violations, evaluating each rule independently."""
    filled = fill_missing(convert_types(raw), FLOW_RULES.fillers)
    checks = Validation(filled).checks

    def fails_any_check(stage: str, columns: Sequence[str]) -> Column:
        return ~all_of(
            c.passes for c in checks if c.stage == stage and c.column_name in columns
        )

    flags = {
        "missing_required": fails_any_check(REQUIRED, FLOW_RULES.required),
        "bad_address": ~all_of(
            F.isnull(name) | applied(has_ip_shape, name) for name in ADDRESS_COLUMNS
        ),
        "bad_port": fails_any_check(RANGE, PORT_COLUMNS),
        "negative_counter": fails_any_check(RANGE, COUNTER_COLUMNS),
    }
    duplicate_uids = find_duplicate_keys(filled, ["uid"], "row_id", "first_of_uid")
    return (
        lookup_join(filled.withColumns(flags), duplicate_uids, ["uid"], "left")
        .withColumn(
            "repeated_uid", F.coalesce("first_of_uid", "row_id") < F.col("row_id")
        )
        .groupBy(
            "missing_required",
            "repeated_uid",
            "bad_address",
            "bad_port",
            "negative_counter",
        )
        .agg(F.count("*").alias("n"), F.min("row_id").alias("first_row_id"))
    )


def file_scorecard(
    cleaning: FlowCleaning, file_column: str = "source_file"
) -> DataFrame:
    """Summarize each file: rejections per stage, and its retained rows' attack count and time range."""
    input_stats = cleaning.typed.groupBy(file_column).agg(
        F.count("*").alias("rows_in"),
        F.count_if(~all_not_null(cleaning.rules.required)).alias("n_required"),
    )
    stage = cleaning.validation.failed_stage
    is_valid = F.isnull(cleaning.validation.fault)
    deduplicated_stats = (
        standardize(cleaning.deduplicated, cleaning.rules)
        .groupBy(file_column)
        .agg(
            F.count("*").alias("n_first"),
            F.count_if(stage == ADDRESS).alias("n_address"),
            F.count_if(stage == RANGE).alias("n_range"),
            F.count_if(is_valid).alias("rows_kept"),
            F.count_if(is_valid & column(cleaning.rules.label)).alias("n_attack"),
            F.min(F.when(is_valid, F.col("datetime"))).alias("first_seen"),
            F.max(F.when(is_valid, F.col("datetime"))).alias("last_seen"),
        )
    )
    return (
        input_stats.join(deduplicated_stats, file_column, "left")
        .fillna(0)
        .select(
            file_column,
            "rows_in",
            "n_required",
            (F.col("rows_in") - F.col("n_required") - F.col("n_first")).alias(
                "n_duplicate"
            ),
            "n_address",
            "n_range",
            "rows_kept",
            percentage(F.col("rows_kept"), F.col("rows_in")).alias("retention_pct"),
            "n_attack",
            "first_seen",
            "last_seen",
        )
    )


def null_counts_by_stage(
    raw: DataFrame, rules: CleaningRules = FLOW_RULES
) -> DataFrame:
    """Count nulls per column at the raw, typed, filled and cleaned stages, with a `*` total row."""
    columns = rules.data_columns(raw.columns)
    null_mask = F.array(*(applied(F.isnull, name) for name in columns))
    cleaning = FlowCleaning(raw.withColumn("n_raw", null_mask), rules.carrying("n_raw"))

    # The first three stages are row-level, so their null masks can be counted in a single pass.
    stages = ("n_raw", "n_typed", "n_filled")
    mask_counts = (
        fill_missing(cleaning.typed.withColumn("n_typed", null_mask), rules.fillers)
        .withColumn(
            "n_filled",
            F.when(all_not_null(rules.required), null_mask).otherwise(F.array()),
        )
        .groupBy(*stages)
        .count()
        .select(
            "count",
            F.inline(F.arrays_zip(F.lit(columns).alias("column_name"), *stages)),
        )
        .withColumns({stage: F.when(F.col(stage), F.col("count")) for stage in stages})
    )
    cleaned_counts = null_counts(cleaning.cleaned, columns).withColumnRenamed(
        "n_null", "n_clean"
    )
    sums = (sum_or_zero(stage).alias(stage) for stage in (*stages, "n_clean"))
    return (
        union_all([mask_counts, cleaned_counts])
        .rollup("column_name")
        .agg(*sums)
        .fillna("*")
    )


def conversion_losses(
    raw: DataFrame, rules: CleaningRules = FLOW_RULES, top_n: int = 10
) -> DataFrame:
    """Return each parsed column's most frequent unparseable values and total failures (`n_lost`)."""
    columns = existing_columns(
        raw, (*rules.timestamps, *rules.numbers, *rules.booleans)
    )
    unparsed = nullify_placeholders(raw.select(*map(column, columns)), rules)
    typed = convert_types(_with_raw_copy(unparsed, columns), rules.carrying("_raw"))
    failures = typed.select(
        *(
            F.when(column(name).isNull(), F.col("_raw")[name]).alias(name)
            for name in columns
        )
    )
    return top_counts(
        value_counts(failures, columns), "column_name", "n", ["value"], top_n
    ).selectExpr(
        "column_name", "position", "value AS raw_value", "n", "total AS n_lost"
    )


def raw_value_variants(
    raw: DataFrame, columns: Sequence[str], rules: CleaningRules = FLOW_RULES
) -> DataFrame:
    """Return the sorted raw variants (`spellings`) in retained rows, per column and cleaned `value`."""
    flows = clean_flows(_with_raw_copy(raw, columns), rules.carrying("_raw"))
    variants = (
        F.struct(
            F.lit(name).alias("column_name"),
            column(name).alias("value"),
            null_if_missing(F.col("_raw")[name], rules.missing_tokens).alias(
                "spelling"
            ),
        )
        for name in columns
    )
    return (
        flows.select(F.inline(F.array(*variants)))
        .distinct()
        .groupBy("column_name", "value")
        .agg(F.sort_array(F.collect_list("spelling")).alias("spellings"))
    )


def clock_disagreement(raw: DataFrame, tolerance_seconds: int = 1) -> DataFrame:
    """Count `datetime` and `ts` mismatches per file, and find the most frequent offset in seconds.

    A `usual_offset` of whole hours suggests that the export wrote local time as UTC.
    """
    ts = F.col("ts")
    offset = F.col("offset")
    n = F.col("n")
    is_unix_time = ts.between(0, MAX_UNIX_TIME)
    offset_seconds = F.when(is_unix_time, F.unix_seconds("datetime") - F.floor(ts))
    is_mismatch = F.abs(offset) > tolerance_seconds
    return (
        convert_types(raw.select("source_file", "datetime", "ts"))
        .groupBy("source_file", offset_seconds.alias("offset"))
        .agg(F.count("*").alias("n"))
        .groupBy("source_file")
        .agg(
            sum_or_zero(n).alias("n_rows"),
            sum_if(offset.isNotNull(), n).alias("n_compared"),
            sum_if(is_mismatch, n).alias("n_off"),
            most_frequent(F.when(is_mismatch, offset), n).alias("usual_offset"),
            F.max(F.when(is_mismatch, F.abs(offset))).alias("max_abs_offset"),
        )
    )


def address_flags(raw: DataFrame) -> DataFrame:
    """Add flags for whether the source, the destination and both pass the IP format check."""
    src_valid, dest_valid = (applied(has_ip_shape, name) for name in ADDRESS_COLUMNS)
    flagged = raw.withColumns({"src_valid": src_valid, "dest_valid": dest_valid})
    return flagged.withColumn("keep", F.col("src_valid") & F.col("dest_valid"))


def canonical_addresses(raw: DataFrame) -> DataFrame:
    """Return each distinct raw address with its count, format check and strictly parsed form."""
    addresses = unpivot_columns(
        nullify_placeholders(raw.select(*ADDRESS_COLUMNS)), ADDRESS_COLUMNS
    ).dropna()
    return (
        addresses.groupBy(F.col("value").alias("raw_value"))
        .agg(F.count("*").alias("n_uses"))
        .withColumn("canonical", applied(canonical_ip, "raw_value"))
        .select(
            "raw_value",
            "n_uses",
            applied(has_ip_shape, "raw_value").alias("passes_shape"),
            applied(ip_family, "canonical").alias("family"),
            "canonical",
        )
    )


def _with_raw_copy(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a `_raw` struct that preserves the original values of `columns` through cleaning."""
    return raw.withColumn("_raw", F.struct(*map(column, columns)))
