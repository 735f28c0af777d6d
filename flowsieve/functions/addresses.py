"""IP address helpers: a fast format check and a strict parser that normalises to canonical form."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.functions.text import matches, matches_stripped, strip_whitespace

# IPv4: four octets, leading zeros allowed. IPv6: three to eight groups of up to four hex digits.
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4_PATTERN = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_IPV6_PATTERN = "[0-9a-fA-F]{0,4}(?::[0-9a-fA-F]{0,4}){2,7}"

# Strict IPv6 notation: full (eight groups) or compressed (optional groups around a single `::`).
_GROUP = "[0-9a-fA-F]{1,4}"
_OPTIONAL_GROUPS = f"(?:{_GROUP}(?::{_GROUP}){{0,6}})?"
_IPV6_FULL = f"{_GROUP}(?::{_GROUP}){{7}}"
_IPV6_COMPRESSED = f"{_OPTIONAL_GROUPS}::{_OPTIONAL_GROUPS}"


def has_ip_shape(text: Column) -> Column:
    """Check whether the stripped text looks like an IPv4 or IPv6 address; false for null.

    This is a loose format check: `:::` and MAC addresses pass, while `::ffff:10.0.0.1` fails.
    """
    return F.coalesce(
        matches_stripped(text, f"{_IPV4_PATTERN}|{_IPV6_PATTERN}"), F.lit(False)
    )


def canonical_ip(text: Column) -> Column:
    """Normalise an IP address, returning null if it is invalid.

    IPv4 leading zeros are removed. IPv6 is expanded to eight groups of four lowercase hex digits.
    """
    address = strip_whitespace(text)
    ipv4 = F.regexp_replace(address, r"\b0+(?=[0-9])", "")
    without_zone = F.substring_index(address, "%", 1)
    ipv6 = _expand_ipv6(_ipv4_suffix_to_hex(without_zone))
    return F.when(matches(address, _IPV4_PATTERN), ipv4).otherwise(ipv6)


def ip_family(canonical: Column) -> Column:
    """Return the IP version (4 or 6) of an address normalised by `canonical_ip`."""
    return F.when(canonical.contains(":"), 6).when(canonical.isNotNull(), 4)


def _ipv4_suffix_to_hex(address: Column) -> Column:
    """Rewrite a trailing IPv4 part, as in `::ffff:10.0.0.1`, as two groups."""
    suffix = F.substring_index(address, ":", -1)
    octets = [F.split(suffix, r"\.")[index].cast("int") for index in range(4)]
    prefix = F.left(address, F.length(address) - F.length(suffix))
    hex_address = F.format_string("%s%02x%02x:%02x%02x", prefix, *octets)
    return F.when(matches(suffix, _IPV4_PATTERN), hex_address).otherwise(address)


def _expand_ipv6(address: Column) -> Column:
    n_omitted = 8 - F.regexp_count(address, F.lit("[^:]+"))
    zeros = F.concat(F.repeat(F.lit(":0"), n_omitted), F.lit(":"))
    expanded = F.when(matches(address, _IPV6_FULL), address).when(
        matches(address, _IPV6_COMPRESSED) & (n_omitted > 0),
        F.btrim(F.replace(address, F.lit("::"), zeros), F.lit(":")),
    )
    groups = F.transform(
        F.split(F.lower(expanded), ":"), lambda group: F.lpad(group, 4, "0")
    )
    return F.array_join(groups, ":")
