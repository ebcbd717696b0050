"""Tests for user-defined site rules. All rules and traffic are synthetic."""

import pytest

from tests.rough_data import generate_dirty_tables
from tests.support import assert_same_rows, make_df, make_log, make_logs_df, values
from wardline.operators.site_rules import SiteRule, validate_rules, apply_site_rules


@pytest.fixture(scope="module")
def rule_table(spark):
    return make_df(spark, "site_rules", generate_dirty_tables(seed=1)["site_rules"])


def test_validation_reports_invalid_rules_and_skips_disabled_rules(rule_table, caplog):
    result = validate_rules(rule_table)
    assert [rule.rule_id for rule in result.usable] == [2, 3, 4, 2**40]
    assert sorted(result.problems) == [5, 6, 7, 8, 9]
    assert "malformed" in result.problems[5]
    assert "site rule 6 is skipped: it has no pattern" in caplog.messages


def test_alert_lists_matched_rules_and_uses_highest_severity(spark, rule_table):
    rows = [
        make_log(0, source_ip=None, request_path=path) for path in ("/admin", "/", None)
    ]
    alerts_df = apply_site_rules(
        make_logs_df(spark, rows), validate_rules(rule_table).usable
    )
    assert values(alerts_df, "severity", "rule_ids") == [
        ("critical", [2, 3, 2**40]),
        ("low", [3]),
        ("low", [3]),
    ]


def test_splitting_rules_across_scans_produces_same_alerts(spark, rule_table):
    logs_df = make_logs_df(spark, generate_dirty_tables(seed=1)["network_logs"])
    rules = validate_rules(rule_table).usable
    assert_same_rows(
        apply_site_rules(logs_df, rules, rules_per_scan=1),
        apply_site_rules(logs_df, rules),
    )


def test_regex_with_repeated_group_handles_long_fields(spark):
    anchored_rule = SiteRule(
        1, "script", "request_path", r"^/(?:\w|%[0-9a-f]{2})+\.php", weight=5
    )
    unanchored_rule = SiteRule(
        2, "script", "user_agent", r"(?:\w|%[0-9a-f]{2})+\.php", weight=5
    )
    rows = [
        make_log(0, log_id=length * sign, request_path=f"/{'a' * length}%2f{extension}")
        for length in (1, 490, 8000, 500_000)
        for sign, extension in ((1, ".php"), (-1, ".txt"))
    ]
    rows.append(
        make_log(0, log_id=0, request_path="/a.php", user_agent="a" * 8000 + ".php")
    )
    alerts_df = apply_site_rules(
        make_logs_df(spark, rows), [anchored_rule, unanchored_rule]
    )
    assert values(alerts_df, "log_id", "rule_ids") == [
        (0, [1, 2]),
        *((length, [1]) for length in (1, 490, 8000, 500_000)),
    ]
