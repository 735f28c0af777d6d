"""Predicates for the free-text attack label."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.functions.text import strip_lower

# Recognised label values, after stripping and lowercasing.
ATTACK_LABEL_VALUES = ("true", "1", "yes", "attack", "malicious")
BENIGN_LABEL_VALUES = ("false", "0", "no", "benign", "normal")


def is_attack(
    label: Column, attack_words: Sequence[str] = ATTACK_LABEL_VALUES
) -> Column:
    """Check whether the label indicates an attack. Null and unrecognised labels count as benign."""
    return F.coalesce(strip_lower(label).isin(*attack_words), F.lit(False))


def is_unknown_label(
    label: Column, known: Sequence[str] = ATTACK_LABEL_VALUES + BENIGN_LABEL_VALUES
) -> Column:
    """Check whether the label is non-null but not one of the `known` values."""
    return F.coalesce(~strip_lower(label).isin(*known), F.lit(False))
