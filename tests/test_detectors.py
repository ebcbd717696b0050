"""Boundary tests for the three detectors and the scoreboard. All traffic is synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.rough_data import generate_dirty_tables
from tests.support import (
    MIB,
    at,
    make_blocked_log,
    make_log,
    make_logs_df,
    collect_rows,
    make_transfer_log,
    values,
)
from wardline.operators.detectors import (
    run_all_detectors,
    brute_force_alerts,
    pattern_alerts,
    volume_alerts,
)
from wardline.operators.scoring import sessionize_alerts, scoreboard
from wardline.operators.signals import (
    reaches_threshold,
    extract_signals,
    aggregate_signals,
)
from wardline.rules import BRUTE_FORCE, VOLUME, RuleFamily, RuleSet

ALL_FAMILIES_FIELDS = {"user_agent": "nikto", "request_path": "/../<script>--"}


def test_brute_force_requires_five_attempts_per_ip_pair_in_tumbling_minute(spark):
    rows = [
        *[make_blocked_log(second, source_ip="five") for second in (0, 1, 1, 30, 59)],
        *[make_blocked_log(second, source_ip="four") for second in range(4)],
        *[
            make_blocked_log(second, source_ip="across the edge")
            for second in range(57, 63)
        ],
        *[
            make_blocked_log(0, source_ip="spread", dest_ip=f"10.9.9.{host % 2}")
            for host in range(8)
        ],
        *[make_log(0, source_ip="misspelt", action="Blocked") for _ in range(5)],
        *[make_blocked_log(None, source_ip="no time") for _ in range(5)],
    ]
    assert collect_rows(brute_force_alerts(make_logs_df(spark, rows))) == [
        {
            "window_start": at(0),
            "window_end": at(60),
            "source_ip": "five",
            "dest_ip": "10.9.9.9",
            "attempts": 5,
            "protocol": "TCP",
            "alert_type": "brute force",
            "severity": "high",
            "description": "brute force detected : 5 attempts targeted to 10.9.9.9",
        }
    ]


def test_null_ip_is_valid_grouping_key(spark):
    rows = [
        make_blocked_log(0, source_ip=None, dest_ip=None, protocol=None)
        for _ in range(5)
    ]
    alerts_df = brute_force_alerts(make_logs_df(spark, rows))
    assert values(alerts_df, "source_ip", "attempts", "description") == [
        (None, 5, None)
    ]


def test_volume_requires_ten_mib_per_source_in_ten_second_window(spark):
    transfers_by_ip = {
        "enough": [(0, 10 * MIB - 1), (9, 1), (5, "12.7")],
        "one short": [(0, 10 * MIB - 1)],
        "across the edge": [(9, 9 * MIB), (10, 9 * MIB)],
        "refunded": [(0, 10 * MIB), (1, -1)],
        "overflowing": [(0, 2**63 - 1), (1, 2**63 - 1)],
        "unreadable": [(0, "1e9")],
    }
    rows = [
        make_transfer_log(*transfer, source_ip=ip)
        for ip, transfers in transfers_by_ip.items()
        for transfer in transfers
    ]
    alerts_df = volume_alerts(make_logs_df(spark, rows))
    assert values(alerts_df, "source_ip", "volume_transferred", "description") == [
        ("enough", 10 * MIB, "volume attack detected : 10485760 bytes transferred"),
        (
            "overflowing",
            2**63 - 1,
            f"volume attack detected : {2**63 - 1} bytes transferred",
        ),
    ]


def test_request_alerts_once_per_rule_family_even_without_timestamp(spark):
    alerts_df = pattern_alerts(
        make_logs_df(spark, [make_log(None, **ALL_FAMILIES_FIELDS), make_log(0)])
    )
    assert values(alerts_df, "alert_type", "severity") == [
        ("PATH_TRAVERSAL", "high"),
        ("SQL_INJECTION", "critical"),
        ("XSS_PATTERNS", "high"),
        ("tool_based_attack", "medium"),
    ]


def test_alert_ids_are_unique_for_resent_rows_and_stable_as_window_grows(spark):
    rows = [
        make_blocked_log(0, bytes_transferred=str(2 * MIB), **ALL_FAMILIES_FIELDS)
        for _ in range(5)
    ]
    alert_ids = values(run_all_detectors(make_logs_df(spark, rows)), "alert_id")
    assert len(set(alert_ids)) == 2 + 5 * 4
    assert (
        values(
            run_all_detectors(make_logs_df(spark, [make_blocked_log(1), *rows])),
            "alert_id",
        )
        == alert_ids
    )


def test_scoreboard_weights_alerts_and_excludes_only_null_ips(spark):
    rows = [
        *[make_blocked_log(70, source_ip="a") for _ in range(9)],
        make_log(5, source_ip="a", **ALL_FAMILIES_FIELDS),
        make_log(None, source_ip="", user_agent="nikto"),
        make_log(0, source_ip=None, user_agent="nikto"),
    ]
    scores_df = scoreboard(run_all_detectors(make_logs_df(spark, rows)))
    attack_types = [
        "PATH_TRAVERSAL",
        "SQL_INJECTION",
        "XSS_PATTERNS",
        "brute force",
        "tool_based_attack",
    ]
    assert values(scores_df, *scores_df.columns) == [
        ("", 5, 1, None, ["tool_based_attack"]),
        ("a", 55, 5, at(60), attack_types),
    ]


def test_incident_continues_across_gap_of_exactly_thirty_minutes(spark):
    rows = [make_log(second, user_agent="nikto") for second in (0, 1800, 3600, 5401)]
    incidents_df = sessionize_alerts(run_all_detectors(make_logs_df(spark, rows)))
    assert values(incidents_df, "started_at", "ended_at", "alerts") == [
        (at(0), at(3600), 3),
        (at(5401), at(5401), 1),
    ]


def test_single_pass_matches_detectors_with_custom_rules(spark):
    rules = RuleSet(
        replace(BRUTE_FORCE, seconds=7, threshold=2),
        replace(VOLUME, seconds=3600, threshold=MIB),
        (RuleFamily("ADMIN", "low", "request_path", ("^/admin", r"(.)\1")),),
    )
    logs_df = make_logs_df(spark, generate_dirty_tables(seed=3)["network_logs"])
    totals_df = aggregate_signals(extract_signals(logs_df, rules, row_id=["log_id"]))
    key_columns = ("alert_type", "source_ip", "dest_ip", "event_time")
    expected = values(run_all_detectors(logs_df, rules), *key_columns)
    assert {alert[0] for alert in expected} == set(rules.severities)
    assert (
        values(totals_df.where(reaches_threshold(F.col("total"), rules)), *key_columns)
        == expected
    )


@pytest.mark.parametrize("setting", ["seconds", "threshold"])
def test_window_rule_settings_must_be_positive(setting):
    with pytest.raises(ValueError, match="must be positive"):
        replace(BRUTE_FORCE, **{setting: 0})
