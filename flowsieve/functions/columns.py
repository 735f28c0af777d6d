"""Helpers for naming columns and combining expressions."""

import operator
from collections.abc import Callable, Hashable, Iterable
from functools import lru_cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=4096)
def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


@lru_cache(maxsize=4096, typed=True)
def applied(function: Callable[..., Column], name: str, *arguments: Hashable) -> Column:
    """Return `function(column(name), *arguments)`, cached per process.

    Building each expression node requires a JVM call, and the cleaning rules have thousands.
    Expressions are immutable and not bound to a DataFrame, so queries and micro-batches can
    share them.
    """
    return function(column(name), *arguments)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more expressions."""
    return reduce(operator.add, terms)


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so downstream filters reuse it instead of recomputing it."""
    return F.explode(F.array(value))


def unique_column_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Return a temporary column name that does not collide with `existing_names`, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate
