"""Repair invalid IP addresses, ports and timestamps from redundant columns in the same record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.addresses import has_ip_shape
from flowsieve.functions.columns import applied, column, evaluate_once
from flowsieve.functions.numbers import is_within
from flowsieve.functions.parsing import parse_number
from flowsieve.functions.times import MAX_UNIX_TIME
from flowsieve.plans.cleaning import clean_flows, convert_types
from flowsieve.rules import FLOW_RULES, CleaningRules

REPAIRED_COLUMNS_FIELD = "repaired_columns"


def repair(raw: DataFrame, rules: CleaningRules = FLOW_RULES) -> DataFrame:
    """Convert column types and replace each invalid value that has a valid fallback.

    An address or port falls back to its alias column, and a null `datetime` to `ts` truncated to
    seconds. Valid values are kept even if the fallback differs. `REPAIRED_COLUMNS_FIELD` holds the
    sorted names of the repaired columns.
    """
    typed = convert_types(raw, rules)
    # Without the generator, each value would be parsed again for every check that references it.
    typed = typed.select(evaluate_once(F.struct("*")).alias("row")).select("row.*")
    repairs = dict(sorted(_repair_expressions(typed.columns, rules).items()))
    repaired_names = (F.when(expr.isNotNull(), name) for name, expr in repairs.items())
    return typed.withColumns(
        {
            **{name: F.coalesce(expr, column(name)) for name, expr in repairs.items()},
            REPAIRED_COLUMNS_FIELD: F.array_compact(
                F.array(*repaired_names).cast("array<string>")
            ),
        }
    )


def repair_and_clean(raw: DataFrame, rules: CleaningRules = FLOW_RULES) -> DataFrame:
    """Repair and then clean the rows, so that deduplication can retain a repaired record."""
    return clean_flows(repair(raw, rules), rules.carrying(REPAIRED_COLUMNS_FIELD))


def _repair_expressions(columns: list[str], rules: CleaningRules) -> dict[str, Column]:
    """Map each repairable column to its replacement expression, null where no repair applies."""
    repairs = {}
    for alias, primary in rules.twins.items():
        if alias not in columns or primary not in columns:
            continue
        if primary in rules.addresses:
            fallback = column(alias)
            is_repairable = ~applied(has_ip_shape, primary) & applied(
                has_ip_shape, alias
            )
            repairs[primary] = F.when(is_repairable, fallback)
        elif primary in rules.bounds:
            fallback = applied(parse_number, alias)
            bounds = rules.bounds[primary]
            is_repairable = ~applied(is_within, primary, *bounds) & is_within(
                fallback, *bounds
            )
            repairs[primary] = F.when(is_repairable, fallback)
    if {"datetime", "ts"} <= set(columns):
        is_repairable = F.isnull("datetime") & F.col("ts").between(0, MAX_UNIX_TIME)
        repairs["datetime"] = F.when(is_repairable, F.timestamp_seconds(F.floor("ts")))
    return repairs
