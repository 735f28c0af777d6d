"""String helpers for whitespace, case normalisation and missing-value placeholders."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace (highest code point U+3000), as characters and as a zero-or-more regex.
WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITESPACE_PATTERN = (
    r"[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]*+"
)

# Placeholders treated as missing when they match the entire value.
MISSING_TOKENS = ("", "None")


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def strip(text: Column) -> Column:
    """Like `strip_whitespace`, but several times faster when both ends are visible ASCII."""
    last_char = F.substring(text, -1, 1)
    is_stripped = (text > "!") & (text < "~") & (last_char > "!") & (last_char < "~")
    return F.when(is_stripped, text).otherwise(strip_whitespace(text))


def strip_lower(text: Column) -> Column:
    """Strip whitespace and convert to lowercase."""
    return F.lower(strip(text))


def strip_upper(text: Column) -> Column:
    """Strip whitespace and convert to uppercase."""
    return F.upper(strip(text))


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace values that exactly match one of `tokens` with null."""
    return F.when(~text.isin(*tokens), text)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the text fully matches `pattern`."""
    return text.rlike(rf"^(?:{pattern})\z")


def matches_stripped(text: Column, pattern: str) -> Column:
    """Check whether the text fully matches `pattern`, ignoring surrounding whitespace."""
    return matches(text, f"{WHITESPACE_PATTERN}(?:{pattern}){WHITESPACE_PATTERN}")


def split_comma_list(text: Column) -> Column:
    """Split a comma-separated string into an array of stripped, lowercase items."""
    return F.transform(F.split(text, ","), strip_lower)


def fingerprint(columns: Iterable[Column]) -> Column:
    """Compute a SHA-256 row hash to shuffle in place of the given string columns.

    Bytes FF and FE never occur in UTF-8, so they are unambiguous as separator and null marker.
    """
    separator = F.lit(b"\xff").cast("string")
    null_marker = F.lit(b"\xfe").cast("string")
    concatenated = F.call_function(
        "concat_ws", separator, *(F.coalesce(text, null_marker) for text in columns)
    )
    return F.unhex(F.sha2(concatenated, 256))
