"""Unit tests for column expressions."""

import ipaddress
import math
import random
from datetime import UTC, datetime

from flowsieve.functions.addresses import canonical_ip, has_ip_shape
from flowsieve.functions.labels import is_attack, is_unknown_label
from flowsieve.functions.numbers import doubling_bucket
from flowsieve.functions.parsing import (
    parse_boolean,
    parse_integer,
    parse_number,
    parse_timestamp,
)
from flowsieve.functions.text import matches_stripped, strip, strip_lower, strip_upper
from tests.support.expressions import evaluate


def assert_evaluates_to(spark, function, expected: dict, ddl: str = "string"):
    assert evaluate(spark, function, list(expected), ddl) == expected


def test_strip_and_matches_stripped_agree_on_whitespace(spark):
    expected = {
        f"{char}x{char}": char.isspace() for char in map(chr, [*range(0x3100), 0xFEFF])
    }
    assert_evaluates_to(spark, lambda text: strip(text) == "x", expected)
    assert_evaluates_to(spark, lambda text: matches_stripped(text, "x"), expected)


def test_case_conversion_follows_unicode(spark):
    assert_evaluates_to(
        spark, strip_lower, {" TCP ": "tcp", "\tTÉLÉ": "télé", " ": "", None: None}
    )
    assert_evaluates_to(
        spark, strip_upper, {"s0\u3000": "S0", "straße": "STRASSE", "i": "I"}
    )


def test_parse_number(spark):
    accepted = {" 12\xa0": 12, "1e3": 1000, "-.5": -0.5, "7.": 7, "+8": 8, "1E-2": 0.01}
    infinite = {
        "inf": math.inf,
        "+INF": math.inf,
        " -iNfInItY": -math.inf,
        "1e999": math.inf,
    }
    rejected = [
        "",
        "-",
        ".",
        "NaN",
        "1,024",
        "1_000",
        "7d",
        "1f",
        "0x1p4",
        "٣",
        "1e",
        "1 2",
        None,
    ]
    assert_evaluates_to(
        spark, parse_number, accepted | infinite | dict.fromkeys([*rejected, "\x001"])
    )


def test_integers_must_fit_64_bits(spark):
    accepted = {" +5": 5, "-0": 0, "0" * 30 + "7": 7}
    accepted |= {str(limit): limit for limit in (2**63 - 1, -(2**63))}
    assert_evaluates_to(
        spark, parse_integer, accepted | dict.fromkeys([str(2**63), "5.0", "1e3", "+"])
    )


def test_parse_boolean_rejects_padding_and_aliases(spark):
    rejected = dict.fromkeys(["T", "F", "1", "yes", " true", "", None])
    assert_evaluates_to(spark, parse_boolean, {"True": True, "FALSE": False} | rejected)


def test_parse_timestamp(spark):
    base_time = datetime(2024, 3, 1, 10, tzinfo=UTC)
    equivalent_inputs = [
        "2024-03-01T10:00:00Z",
        "2024-03-01 04:30:00-05:30",
        " 2024-03-01 10:00:00\n",
    ]
    edge_cases = {
        "2024-03-01": base_time.replace(hour=0),
        "2024-03-01T10:00:00.123456999999Z": base_time.replace(microsecond=123456),
        "1500-03-01 10:00:00": base_time.replace(year=1500),
    }
    out_of_range = ["2023-02-29", "2024-13-01", "0000-01-01"]
    out_of_range += ["2024-03-01T24:00:00", "2024-03-01 10:00:60"]
    missing_date = ["12:30:00", "now", "epoch", "2024", "", None]
    expected = (
        dict.fromkeys(equivalent_inputs, base_time)
        | edge_cases
        | dict.fromkeys(out_of_range + missing_date)
    )
    assert_evaluates_to(spark, parse_timestamp, expected)


def test_detects_attack_and_unknown_labels(spark):
    attacks = ["True", "1", " YES ", "attack", "Malicious"]
    benign = ["False", "0", "no", "Benign", "normal", None]
    unknown = ["Duplicate", "1.0", " "]
    labels = attacks + benign + unknown
    assert_evaluates_to(spark, is_attack, {label: label in attacks for label in labels})
    assert_evaluates_to(
        spark, is_unknown_label, {label: label in unknown for label in labels}
    )


def test_has_ip_shape_checks_format_only(spark):
    accepted = [
        "10.0.0.1",
        "255.255.255.255",
        "010.001.000.099",
        " 10.0.0.1\n",
        "::",
        "FE80::1",
    ]
    accepted += ["1:2:3:4:5:6:7:8", ":::", "1::2::3", "aa:bb:cc:dd:ee:ff", "12:30:00"]
    rejected = [
        "256.0.0.1",
        "1.2.3",
        "1.2.3.4.5",
        "0001.2.3.4",
        "10.0.0.0/8",
        "1:2",
        "12345::1",
        "",
    ]
    rejected += [
        "::ffff:10.0.0.1",
        "fe80::1%eth0",
        "1:2:3:4:5:6:7::",
        "١.2.3.4",
        "1" * 10**5,
        None,
    ]
    assert_evaluates_to(
        spark, has_ip_shape, {text: text in accepted for text in accepted + rejected}
    )


def test_canonical_ip_normalizes_addresses(spark):
    expected = {
        " 010.001.000.099": "10.1.0.99",
        "100.0.00.200": "100.0.0.200",
        "FE80::1%lan0": "fe80:0000:0000:0000:0000:0000:0000:0001",
        "::ffff:010.0.0.1": "0000:0000:0000:0000:0000:ffff:0a00:0001",
        "1:2:3:4:5:6:7::": "0001:0002:0003:0004:0005:0006:0007:0000",
    }
    invalid = [
        ":::",
        "aa:bb:cc:dd:ee:ff",
        "[::1]",
        "::/0",
        "10.0.0.1%lan0",
        "1:2:3:4::5:6:7:8",
    ]
    invalid += ["::1.2.3.256", " ", None]
    assert_evaluates_to(spark, canonical_ip, expected | dict.fromkeys(invalid))


def test_canonical_ipv6_matches_standard_library(spark):
    def canonicalize(text):
        try:
            return ipaddress.IPv6Address(text).packed.hex(":", 2)
        except ValueError:
            return None

    rng = random.Random(3)
    groups = ["", "", "0", "1", "aB", "ffff", "0db8", "12345", "1.2.3.4"]
    candidates = [
        ":".join(rng.choices(groups, k=rng.randint(2, 9))) for _ in range(5000)
    ]
    expected = {text: canonicalize(text) for text in candidates}
    assert sum(value is not None for value in expected.values()) > 100
    assert_evaluates_to(spark, canonical_ip, expected)


def test_doubling_bucket_is_exact_at_power_of_two_boundaries(spark):
    expected = {-0.1: -1, 0.0: 0, 1.7e308: 1024}
    for exponent in range(1024):
        expected |= {
            math.nextafter(2.0**exponent, 0): exponent,
            2.0**exponent: exponent + 1,
        }
    assert_evaluates_to(spark, doubling_bucket, expected, "double")
