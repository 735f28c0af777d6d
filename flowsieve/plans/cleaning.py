"""The cleaning pipeline for flow tables.

The order of the stages affects the result:

1. Replace placeholders with null and parse strings, so an unparseable counter counts as missing.
2. Drop rows without an address or protocol, before they can affect deduplication or its key.
3. Fill missing values.
4. Deduplicate, keeping the first row of each key.
5. Validate addresses, ports and counters. If a key's first row fails, the key is dropped entirely.
6. Standardize text and labels. This runs last, so `TCP` and `tcp` are distinct in stage 4.

Stage 4 is the only shuffle.
"""

from collections.abc import Sequence
from copy import copy
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.addresses import has_ip_shape
from flowsieve.functions.columns import applied, column, unique_column_name
from flowsieve.functions.numbers import is_within
from flowsieve.operators import cleaning
from flowsieve.operators.dedup import DedupKey, choose_dedup_key, keep_first
from flowsieve.operators.profiling import column_summary, observe_column_summary
from flowsieve.operators.reshape import existing_columns
from flowsieve.rules import FLOW_RULES, CleaningRules
from flowsieve.sources.scratch import store

# The stages that remove rows, in order.
REQUIRED, DUPLICATE, ADDRESS, RANGE = STAGES = (
    "required",
    "duplicate",
    "address",
    "range",
)

# Default name of the column holding the index of a row's first failed check; null for a valid row.
FAULT_COLUMN = "_fault"


def nullify_placeholders(
    raw: DataFrame, rules: CleaningRules = FLOW_RULES
) -> DataFrame:
    """Replace missing-value placeholders with null."""
    return cleaning.nullify_tokens(
        raw, rules.data_columns(raw.columns), rules.missing_tokens
    )


def convert_types(raw: DataFrame, rules: CleaningRules = FLOW_RULES) -> DataFrame:
    """Replace placeholders with null, and parse timestamps, numbers and booleans."""
    return (
        nullify_placeholders(raw, rules)
        .transform(cleaning.coerce_timestamps, rules.timestamps, rules.time_layout)
        .transform(cleaning.coerce_numbers, rules.numbers)
        .transform(cleaning.coerce_booleans, rules.booleans)
    )


def handle_missing_values(
    typed: DataFrame, rules: CleaningRules = FLOW_RULES
) -> DataFrame:
    """Drop rows that lack a required value, and fill other nulls with their defaults."""
    return cleaning.fill_missing(
        cleaning.drop_null_rows(typed, rules.required), rules.fillers
    )


def standardize(flows: DataFrame, rules: CleaningRules = FLOW_RULES) -> DataFrame:
    """Normalize categorical values and convert the label to a boolean attack flag."""
    flows = cleaning.standardize_text(flows, rules.lower_case, rules.upper_case)
    return cleaning.normalize_label(flows, rules.label, rules.attack_words)


class Check(NamedTuple):
    """A validation check on one column of a typed and filled row."""

    stage: str
    column_name: str
    passes: Column


class Validation:
    """The row-level checks that apply to a table, in the order in which they reject rows.

    The result is the index of the first failed check, in a new column named by `fault`. Reports can
    shuffle that single integer instead of the ten columns it was derived from.
    """

    def __init__(self, df: DataFrame, rules: CleaningRules = FLOW_RULES):
        self.fault = unique_column_name(FAULT_COLUMN, df.columns)
        self.checks = [
            *(
                Check(REQUIRED, name, applied(F.isnotnull, name))
                for name in rules.required
            ),
            *(
                Check(ADDRESS, name, applied(has_ip_shape, name))
                for name in existing_columns(df, rules.addresses)
            ),
            *(
                Check(RANGE, name, applied(is_within, name, *rules.bounds[name]))
                for name in existing_columns(df, rules.bounds)
            ),
        ]

    def with_fault(self, filled: DataFrame) -> DataFrame:
        """Add the index of the first failed check to typed and filled rows, or null if all pass."""
        failures = (
            F.when(~check.passes, index) for index, check in enumerate(self.checks)
        )
        return filled.withColumn(
            self.fault, F.coalesce(*failures, F.lit(None).cast("int"))
        )

    @property
    def failed_stage(self) -> Column:
        """The stage of a row's first failed check, or null."""
        return F.get(F.lit([check.stage for check in self.checks]), self.fault)

    @property
    def failed_column(self) -> Column:
        """The column name of a row's first failed check, or null."""
        return F.get(F.lit([check.column_name for check in self.checks]), self.fault)


class CompletenessCounts(NamedTuple):
    """Row counts: total, complete (all required values), and complete with a null primary key."""

    n_raw: int
    n_complete: int
    n_without_key: int | None


def completeness_aggregates(
    columns: Sequence[str], rules: CleaningRules = FLOW_RULES
) -> list[Column]:
    """Build the `CompletenessCounts` aggregates for typed rows with the given data columns."""
    is_complete = cleaning.all_not_null(rules.required)
    n_without_key = F.lit(None).cast("bigint")
    if rules.primary_key in columns:
        n_without_key = F.count_if(is_complete & column(rules.primary_key).isNull())
    aggregates = F.count("*"), F.count_if(is_complete), n_without_key
    return [
        agg.alias(name)
        for name, agg in zip(CompletenessCounts._fields, aggregates, strict=True)
    ]


class FlowCleaning:
    """The cleaning pipeline for one raw table. Each stage is a lazy DataFrame that reports can use.

    The deduplication key depends on the data, so the first access to `deduplicated` or a later
    stage computes the completeness counts (`census`) in one scan of the required columns and the
    primary key. Pass `totals` with precomputed `completeness_aggregates` to skip that scan.
    """

    def __init__(
        self,
        raw: DataFrame,
        rules: CleaningRules = FLOW_RULES,
        totals: DataFrame | None = None,
    ):
        cleaning.require_columns(raw, (*rules.required, *rules.order_by))
        self.raw = raw
        self.rules = rules
        self.columns = rules.data_columns(raw.columns)
        self.validation = Validation(raw, rules)
        self.typed = convert_types(raw, rules)
        self.filled = handle_missing_values(self.typed, rules)
        self._totals = totals

    @cached_property
    def census(self) -> CompletenessCounts:
        """The completeness counts used to choose the deduplication key."""
        totals = self._totals or self.typed.agg(
            *completeness_aggregates(self.columns, self.rules)
        )
        (counts,) = totals.select(*CompletenessCounts._fields).collect()
        return CompletenessCounts(*counts)

    @cached_property
    def key(self) -> DedupKey:
        """The deduplication key that identifies a connection in this table."""
        return choose_dedup_key(
            self.columns,
            self.rules.primary_key,
            self.rules.fallback_key,
            primary_is_complete=self.census.n_without_key == 0,
        )

    @cached_property
    def deduplicated(self) -> DataFrame:
        """The first row of each key, valid or not, with its validation result."""
        validated = self.validation.with_fault(self.filled)
        return keep_first(validated, self.key.columns, self.rules.order_by)

    @property
    def valid(self) -> DataFrame:
        """The deduplicated rows that pass validation, before text and labels are standardized."""
        return self.deduplicated.filter(F.isnull(self.validation.fault)).drop(
            self.validation.fault
        )

    @property
    def cleaned(self) -> DataFrame:
        """The valid rows after standardization, constant columns included."""
        return standardize(self.valid, self.rules)

    @cached_property
    def summary(self) -> DataFrame:
        """The `column_summary` of the cleaned rows."""
        return column_summary(self.cleaned, self.columns)

    def stored(self, summarize: bool = False) -> "FlowCleaning":
        """Return a copy with `deduplicated` eagerly materialized to a scratch table.

        Later stages read that table, so parsing and the shuffle run only once. With `summarize`,
        the `summary` is computed in the same pass.
        """
        df = self.deduplicated
        materialized = copy(self)
        if not summarize:
            materialized.deduplicated = store(df).rows
            return materialized
        original_column = unique_column_name("_delivered", df.columns)
        standardized = standardize(
            df.withColumn(original_column, F.struct("*")), self.rules
        )
        observed, get_summary = observe_column_summary(
            standardized, self.columns, self.validation.fault
        )
        materialized.deduplicated = store(observed.select(f"{original_column}.*")).rows
        materialized.summary = get_summary()
        return materialized


def clean_flows(raw: DataFrame, rules: CleaningRules = FLOW_RULES) -> DataFrame:
    """Parse, fill, deduplicate, validate and standardize a raw flow table."""
    return FlowCleaning(raw, rules).cleaned
