"""Edge-case tests for column expressions. The malformed strings are synthetic."""

import ipaddress
import random
import re
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from tests.support import evaluate, table, values
from wardline.functions.addresses import ipv4_number, range_length
from wardline.functions.numbers import (
    clamp_to_bigint,
    exact_sum,
    floor_divide,
    read_bigint,
)
from wardline.functions.text import (
    ascii_lower,
    percent_decode,
    split_at_commas,
    split_csv,
    strip,
)
from wardline.functions.times import (
    floor_time,
    parse_iso_time,
    parse_repaired_time,
    parse_time,
    utc_date,
)

NOON = datetime(2026, 1, 1, 12, tzinfo=UTC)
LARGEST, SMALLEST = 2**63 - 1, -(2**63)


def assert_evaluates_to(spark, expression, expected):
    assert dict(zip(expected, evaluate(spark, expression, expected))) == expected


def test_strict_repaired_and_iso_timestamp_parsing(spark):
    expected_by_input = {
        "2026-01-01T12:00:00": (NOON, NOON, NOON),
        "2026-01-01T12:00:00Z": (None, NOON, NOON),
        "  2026-01-01T12:00:00 ": (None, NOON, NOON),
        "2026-01-01T12:00:00\n": (None, NOON, None),
        "[2026-01-01T12:00:00]": (None, NOON, None),
        "2026-01-01T12:00:00.987": (None, None, NOON),
        "2026-01-01T13:00:00+01:00": (None, None, NOON),
        "2026-01-01T08:30-0330": (None, None, NOON),
        "2026-01-01T12:00:00 UTC": (None, None, NOON),
        "2026-01-01 12:00:00": (None, None, NOON),
        "2026-01-01T12:00": (None, None, NOON),
        **dict.fromkeys(
            (
                "2026-02-30T12:00:00",
                "2026-01-01T24:00:00",
                "2026-01-01T12:00:60",
                "2026-1-1T1:1:1",
            ),
            (None, None, None),
        ),
        **dict.fromkeys(
            ("2026-01-01", "1767268800", "junk", "", None), (None, None, None)
        ),
    }
    for index, parse in enumerate((parse_time, parse_repaired_time, parse_iso_time)):
        assert_evaluates_to(
            spark,
            parse,
            {text: timestamps[index] for text, timestamps in expected_by_input.items()},
        )


def test_time_buckets_use_utc_and_round_down_before_epoch(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    midnight = datetime(2026, 3, 8, tzinfo=UTC)
    assert_evaluates_to(
        spark, utc_date, {before_epoch: date(1969, 12, 31), midnight: date(2026, 3, 8)}
    )
    floored = {
        before_epoch: before_epoch.replace(second=50, microsecond=0),
        midnight: midnight,
    }
    assert_evaluates_to(spark, lambda timestamp: floor_time(timestamp, 10), floored)


def test_read_bigint_accepts_only_ascii_digits_with_optional_sign(spark):
    valid = {
        "12": 12,
        " 12\t": 12,
        "+8": 8,
        "-5": -5,
        "007": 7,
        str(SMALLEST): SMALLEST,
    }
    invalid = [
        "12.7",
        "12.",
        "1e3",
        "1,024",
        "",
        "-",
        "٣",
        "\xa012",
        str(LARGEST + 1),
        None,
    ]
    assert_evaluates_to(spark, read_bigint, {**valid, **dict.fromkeys(invalid)})


def test_sums_are_exact_beyond_64_bits_before_clamping(spark):
    rng = random.Random(1)
    groups = [
        [LARGEST, LARGEST, 5],
        [SMALLEST, -1],
        [LARGEST, LARGEST, SMALLEST, SMALLEST],
        [2**32 - 1, 2**32, -(2**32) - 1, None],
        *[[rng.randint(SMALLEST, LARGEST) for _ in range(5)] for _ in range(20)],
    ]
    rows = [
        (key, value) for key, group in enumerate([*groups, [None]]) for value in group
    ]
    sum_expr = exact_sum(F.col("value"))
    sums_df = (
        table(spark, key=[key for key, _ in rows], value=[value for _, value in rows])
        .groupBy("key")
        .agg(sum_expr.alias("exact"), clamp_to_bigint(sum_expr).alias("clamped"))
    )
    exact_totals = [sum(filter(None, group)) for group in groups]
    expected = [
        (key, total, max(min(total, LARGEST), SMALLEST))
        for key, total in enumerate(exact_totals)
    ]
    assert values(sums_df, "key", "exact", "clamped") == [
        *expected,
        (len(groups), None, None),
    ]


def test_floor_divide_rounds_down_without_precision_loss(spark):
    numbers = [0, 99, 100, -1, -100, -101, 2**53 + 99, LARGEST]
    assert_evaluates_to(
        spark, lambda number: floor_divide(number, 100), {n: n // 100 for n in numbers}
    )


def test_strip_removes_unicode_whitespace_but_not_zero_width_characters(spark):
    assert_evaluates_to(
        spark,
        strip,
        {"\xa0\t a b\u3000\r": "a b", "\u200ba": "\u200ba", " ": "", None: None},
    )


def test_split_at_commas_matches_python_split_and_strip(spark):
    rng = random.Random(1)
    lines = {
        "".join(rng.choices(',,  \t\r\n\xa0\x85\u2003a"😀', k=7)) for _ in range(1000)
    }
    lines.add("a" + " " * 200_000 + "b ,")
    expected = {line: [field.strip() for field in line.split(",")] for line in lines}
    assert_evaluates_to(spark, split_at_commas, expected)
    assert_evaluates_to(spark, strip, {line: line.strip() for line in lines})


def test_ascii_lower_changes_only_ascii_letters(spark):
    assert_evaluates_to(spark, ascii_lower, {"AbÉİZ": "abÉİz"})


def test_percent_decode_matches_regex_substitution(spark):
    rng = random.Random(1)
    tokens = [
        "%",
        "%25",
        "%2",
        "%00",
        "%7f",
        "%80",
        "%2B",
        "+",
        "2e",
        "F",
        "é",
        "😀",
        "\n",
    ]
    texts = {"".join(rng.choices(tokens, k=6)) for _ in range(500)}
    escape_pattern = re.compile("%(?!00)([0-7][0-9a-fA-F])")
    decoded = {
        text: escape_pattern.sub(lambda match: chr(int(match[1], 16)), text)
        for text in texts
    }
    assert_evaluates_to(spark, percent_decode, decoded)


def test_split_csv_handles_quoted_fields(spark):
    long_field = 'x,"' * 20_000
    expected = {
        "a,b,": ["a", "b", ""],
        '1,"x,y",3': ["1", "x,y", "3"],
        '"say ""hi""",""': ['say "hi"', ""],
        '"' + long_field.replace('"', '""') + '"': [long_field],
        ' a ," b , c "': ["a", "b , c"],
        "": [""],
        **dict.fromkeys(['a,"open', 'a,b"c', '"a"b,c', 'a, "b"']),
    }
    assert_evaluates_to(spark, split_csv, expected)


def test_ipv4_addresses_and_cidr_ranges_require_strict_notation(spark):
    valid = ["0.0.0.0", "10.1.2.3", "255.255.255.255"]
    invalid = [
        "10.1.2",
        "10.1.2.256",
        "10.01.2.3",
        " 10.1.2.3",
        "10.1.2.3\n",
        "::1",
        "",
        None,
    ]
    expected = {address: int(ipaddress.ip_address(address)) for address in valid}
    assert_evaluates_to(spark, ipv4_number, {**expected, **dict.fromkeys(invalid)})
    invalid_cidrs = ["10.0.0.0/33", "10.0.0.0/08", "10.0.0.0", "10.0/8", "::/0", None]
    assert_evaluates_to(
        spark,
        range_length,
        {"0.0.0.0/0": 0, "10.0.0.1/32": 32, **dict.fromkeys(invalid_cidrs)},
    )
