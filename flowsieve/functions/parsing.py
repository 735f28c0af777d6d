"""Strict parsers from strings to typed values. Invalid input becomes null.

Spark's built-in casts are too permissive for dirty exports: they parse `7d` and `0x1p4` as numbers,
`yes` as true and `08:15:00` as a timestamp on the current date. Each parser therefore validates the
format first.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.functions.text import matches, matches_stripped, strip, strip_whitespace

_INTEGER = "[+-]?[0-9]++"
_NUMBER = (
    r"[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf|infinity))"
)
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"
_ZONE = "(?:Z|[+-][0-9]{2}:[0-9]{2})"

# Epoch seconds from the start of year 1 to the end of year 9999, inclusive.
_VALID_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def is_number(text: Column) -> Column:
    """Check whether `parse_number` accepts the text."""
    return matches_stripped(text, _NUMBER)


def parse_number(text: Column) -> Column:
    """Parse a decimal (with optional sign, point and exponent) or infinity as a double."""
    fast_path = F.when(matches(text, _NUMBER), text)
    return fast_path.when(is_number(text), strip_whitespace(text)).cast("double")


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer, returning null on overflow."""
    return F.when(matches_stripped(text, _INTEGER), strip(text)).try_cast("bigint")


def parse_boolean(text: Column) -> Column:
    """Parse `true` or `false`, ignoring case. Surrounding whitespace is not allowed."""
    lowercased = F.lower(text)
    return F.when(lowercased == "true", True).when(lowercased == "false", False)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date with optional time and zone, truncating to microseconds.

    The time zone defaults to UTC, and date-only values are parsed as midnight UTC.
    """
    suffix = (
        F.when(matches_stripped(text, _DATE + _TIME + _ZONE), "")
        .when(matches_stripped(text, _DATE + _TIME), "Z")
        .when(matches_stripped(text, _DATE), "T00:00:00Z")
    )
    return F.concat(strip(text), suffix).try_cast("timestamp_ltz")


def parse_timestamp_as(text: Column, layout: str) -> Column:
    """Parse a timestamp in years 1 to 9999 that fully matches the Spark datetime pattern `layout`.

    UTC is assumed unless the pattern includes a zone or offset.
    """
    text = strip(text)
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", layout)):
        text = F.concat(text, F.lit(" Z"))
        layout = f"{layout} X"
    timestamp = F.try_to_timestamp(text, F.lit(layout))
    return F.when(
        F.unix_seconds(timestamp).between(*_VALID_EPOCH_SECONDS_RANGE), timestamp
    )
