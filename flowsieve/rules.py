"""Configuration for the cleaning job, with defaults for labelled network flows."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from flowsieve import schema
from flowsieve.functions.labels import ATTACK_LABEL_VALUES, BENIGN_LABEL_VALUES
from flowsieve.functions.text import MISSING_TOKENS

# Depending on the column, null means no traffic, an unknown service or state, or no label.
FILL_VALUES = {
    **dict.fromkeys((*schema.MEASURE_COLUMNS, "vlan"), 0.0),
    "service": "unknown",
    "conn_state": "unknown",
    "history": "",
    **dict.fromkeys(schema.TEXT_LABEL_COLUMNS, "none"),
}

# Inclusive bounds on ports and counters. Durations and IP-level byte counts are not bounded.
COUNTER_COLUMNS = ("orig_bytes", "resp_bytes", "orig_pkts", "resp_pkts", "missed_bytes")
BOUNDS = {
    **dict.fromkeys(schema.PORT_COLUMNS, (0, 65535)),
    **dict.fromkeys(COUNTER_COLUMNS, (0, None)),
}


@dataclass(frozen=True)
class CleaningRules:
    """Column-level cleaning rules. Only the `required` and `order_by` columns must exist.

    `order_by` defines the load order, which determines the row kept during deduplication, and must
    be unique per row. The `order_by` and `provenance` columns are lineage metadata: they pass
    through unchanged and are never compared, profiled or dropped. `time_layout` is a Spark datetime
    pattern for exports whose timestamps are not ISO 8601.
    """

    order_by: tuple[str, ...] = ("row_id",)
    provenance: tuple[str, ...] = ("source_file",)
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    timestamps: tuple[str, ...] = ("datetime",)
    time_layout: str | None = None
    numbers: tuple[str, ...] = schema.NUMERIC_COLUMNS
    booleans: tuple[str, ...] = schema.LOCAL_FLAG_COLUMNS
    required: tuple[str, ...] = (*schema.ADDRESS_COLUMNS, "proto")
    fillers: Mapping[str, str | float] = field(default_factory=FILL_VALUES.copy)
    primary_key: str = "uid"
    fallback_key: str = "community_id"
    addresses: tuple[str, ...] = schema.ADDRESS_COLUMNS
    bounds: Mapping[str, tuple[float | None, float | None]] = field(
        default_factory=BOUNDS.copy
    )
    lower_case: tuple[str, ...] = ("proto", "service")
    upper_case: tuple[str, ...] = ("conn_state",)
    label: str = "label_binary"
    attack_words: tuple[str, ...] = ATTACK_LABEL_VALUES
    benign_words: tuple[str, ...] = BENIGN_LABEL_VALUES
    twins: Mapping[str, str] = field(default_factory=schema.ALIAS_COLUMNS.copy)

    def data_columns(self, columns: list[str]) -> list[str]:
        """Return `columns` without the `order_by` and `provenance` metadata columns."""
        return [
            name for name in columns if name not in (*self.order_by, *self.provenance)
        ]

    def undeclared(self, columns: list[str]) -> list[str]:
        """Return the data columns that have no type or role declared in these rules."""
        typed_columns = (
            *self.timestamps,
            *self.numbers,
            *self.booleans,
            *self.fillers,
            self.label,
        )
        string_columns = (
            *self.required,
            *self.addresses,
            *self.lower_case,
            *self.upper_case,
        )
        declared_columns = {
            *typed_columns,
            *string_columns,
            self.primary_key,
            self.fallback_key,
        }
        return [
            name for name in self.data_columns(columns) if name not in declared_columns
        ]

    def unfilled(self, columns: list[str]) -> list[str]:
        """Return the columns whose nulls are not filled: the null is kept or the row is dropped."""
        return [
            name
            for name in columns
            if name not in self.fillers or name in self.required
        ]

    def carrying(self, *columns: str) -> "CleaningRules":
        """Return a copy of these rules with `columns` added as pass-through columns."""
        return replace(self, provenance=(*self.provenance, *columns))


FLOW_RULES = CleaningRules()
