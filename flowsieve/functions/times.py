"""UTC calendar arithmetic on Unix time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Larger epoch values are assumed to be in another unit, such as milliseconds.
MAX_UNIX_TIME = 1e11


def period_index(timestamp: Column, window_seconds: int) -> Column:
    """Return the index of the timestamp's tumbling window, counting from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / window_seconds)


def period_start(timestamp: Column, window_seconds: int) -> Column:
    """Truncate the timestamp to the start of its tumbling window."""
    return F.timestamp_seconds(period_index(timestamp, window_seconds) * window_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed time from `start` to `end` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in seconds, rounded down."""
    return F.unix_seconds(F.timestamp_micros(micros_between(start, end)))


def gap_exceeds(start: Column, end: Column, seconds: int) -> Column:
    """Check whether `end` is more than `seconds` after `start`."""
    return micros_between(start, end) > seconds * MICROS_PER_SECOND
