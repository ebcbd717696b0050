"""Tests for pattern rules and their regex optimization. All attack payloads are synthetic."""

import random
import time

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate, make_log, make_logs_df, values
from wardline.functions.patterns import contains_match
from wardline.operators.detectors import pattern_alerts
from wardline.rules import FAMILIES, PATH_TRAVERSAL, SQL_INJECTION, TOOLS, XSS

# Per family: one positive example per rule, in rule order, and near misses that match no rule.
EXAMPLES = {
    TOOLS: (
        [
            "SQLMap/1",
            "sqlninja",
            "x sqldict",
            "DirBuster",
            "GOBUSTER/3",
            "Nikto",
            "Nmap Scripting",
        ],
        ["nmap", "nmap\nscript", "script nmap", "Browser/1", ""],
    ),
    SQL_INJECTION: (
        [
            *(
                "SELECT a FROM b",
                "insert into",
                "update t set",
                "delete from",
                "drop database",
            ),
            *(
                "create table",
                "alter a table",
                "truncate table",
                "?color=red",
                "?brand=x",
            ),
            *("1 = 1", "1=2", "true=true", "FALSE=false", "/a--b", "/*x*/", "a#b"),
        ],
        [
            *("selection from", "select\nfrom", "1=10", "x1=1"),
            *("order=1", "true = true", "/p #x", "/*/"),
        ],
    ),
    XSS: (
        [
            *("<script>a</script>", "<script\nsrc>", "</script>"),
            *("javascript:", "vbscript:", "data:text/html,"),
        ],
        ["<SCRIPT>", "<script", "JavaScript:", "%3Cscript%3E"],
    ),
    PATH_TRAVERSAL: (
        [
            "/../",
            "..\\",
            "..%2f",
            "..%5c",
            "%2e%2e%2f",
            "%2e%2e%5c",
            "..%252f",
            "..%255c",
        ],
        ["%2E%2E%2F", "..%2F", "/a..b", "./."],
    ),
}


def family_name(family):
    return family.alert_type


def match_each_pattern(family):
    return lambda text: F.array(
        *[
            contains_match(text, [pattern], family.ignore_case)
            for pattern in family.patterns
        ]
    )


def agrees_with_plain_regex(text, patterns, ignore_case):
    flag = "(?i)" if ignore_case else ""
    expected = F.greatest(
        F.lit(False), *[text.rlike(flag + pattern) for pattern in patterns]
    )
    return contains_match(text, patterns, ignore_case) == expected


@pytest.mark.parametrize("family", FAMILIES, ids=family_name)
def test_rules_match_positive_examples_and_reject_near_misses(spark, family):
    positives, negatives = EXAMPLES[family]
    assert len(positives) == len(family.patterns)
    matches = evaluate(spark, match_each_pattern(family), [*positives, *negatives])
    assert [matches[i][i] for i in range(len(positives))] == [True] * len(positives)
    assert not any(any(rule_matches) for rule_matches in matches[len(positives) :])

    rows = [
        make_log(0, **{family.field: text}) for text in (*positives, *negatives, None)
    ]
    assert values(
        pattern_alerts(make_logs_df(spark, rows), [family]), family.field
    ) == sorted(positives)


@pytest.mark.parametrize("family", FAMILIES, ids=family_name)
def test_regex_rewrite_matches_rlike_for_builtin_rules(spark, family):
    rng = random.Random(1)
    words = [
        word for texts in EXAMPLES[family] for text in texts for word in text.split()
    ]
    fragments = [word[: rng.randint(1, 12)] for word in words * 3] + list(
        " =_1/*é😀\n\r\u2028"
    ) * 8
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(5000)]
    match_args = (family.patterns, family.ignore_case)
    results = evaluate(
        spark, lambda text: agrees_with_plain_regex(text, *match_args), texts
    )
    assert [text for text, agrees in zip(texts, results) if not agrees] == []


def test_regex_rewrite_matches_rlike_for_random_patterns(spark):
    rng = random.Random(2)
    tokens = [
        *["a", "b", "ab", "B", ".*", ".*", r"\b"] * 4,
        *(
            "a+",
            "b?",
            "a*",
            "a{2}",
            "a+?",
            "b*+",
            ".*?",
            ".",
            "^",
            "$",
            r"\s",
            "[^a]",
            "(a|b-)",
        ),
        *(
            "-",
            "&",
            " ",
            r"\.",
            r"\^",
            r"\]",
            r"\\",
            r"\n",
            "|",
            "(?=a)",
            r"(a)\1",
            "é",
        ),
    ]
    pattern_lists = [
        [
            "".join(rng.choices(tokens, k=rng.randint(1, 5)))
            for _ in range(rng.randint(1, 3))
        ]
        for _ in range(200)
    ]
    texts = [
        "".join(rng.choices("aaabbAB -&.^]\\é\n", k=rng.randint(0, 9)))
        for _ in range(400)
    ]

    def compare_with_rlike(text):
        checks = [
            agrees_with_plain_regex(text, patterns, i % 2 == 0)
            for i, patterns in enumerate(pattern_lists)
        ]
        return F.array(*checks)

    for text, results in zip(texts, evaluate(spark, compare_with_rlike, texts)):
        assert [
            patterns for patterns, agrees in zip(pattern_lists, results) if not agrees
        ] == [], text


def test_redos_payload_is_fully_scanned_within_time_limit(spark):
    payload = "or " * 100_000 + "=" * 300_000
    rows = [
        make_log(0, request_path=payload, log_id=1),
        make_log(0, request_path=payload + "x", log_id=2),
    ]
    start_time = time.monotonic()
    assert values(pattern_alerts(make_logs_df(spark, rows)), "log_id") == [2]
    assert time.monotonic() - start_time < 60
