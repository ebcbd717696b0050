"""Boundary tests for report and hunting queries, using synthetic rows and hand-computed results."""

from collections.abc import Callable
from datetime import date
from itertools import accumulate

import pytest

from tests.rough_data import DAY, HOUR
from tests.support import (
    CSV_HEADER,
    MIB,
    at,
    make_blocked_log,
    make_csv_line_rows,
    append_to_table,
    make_log,
    record,
    make_transfer_log,
    values,
)
from wardline.plans import catalogue

QueryRunner = Callable[..., list]
CASES: dict[str, Callable[[QueryRunner], None]] = {}


def case(check):
    """Register a test case for the catalogue query with the same name."""
    CASES[check.__name__] = check
    return check


def make_scanner_log(second, **fields):
    return make_log(second, user_agent="nikto", **fields)


def attempts(*seconds, **fields):
    return [make_blocked_log(second, **fields) for second in seconds]


def make_alert(alert_id, source_ip, severity, second, attack_type="XSS_PATTERNS"):
    columns = ("alert_id", "ip_source", "severity", "detected_at", "attack_type")
    return dict(zip(columns, (alert_id, source_ip, severity, at(second), attack_type)))


def make_records_at_offsets(row, *offsets):
    return [record(row, offset) for offset in offsets]


@case
def encoded_attack_alerts(run):
    paths = [
        "%3cscript>",
        "%253Cscript>",
        "%25253cscript>",
        "<SCRIPT>",
        "<script>",
        "%bcscript>",
    ]
    actual = run(
        "request_path decoded_path", [make_log(0, request_path=path) for path in paths]
    )
    assert actual == [
        (path, "<script>") for path in ("%253Cscript>", "%3cscript>", "<SCRIPT>")
    ]


@case
def rolling_brute_force(run):
    rows = [
        *attempts(30, 31, 61, 62, 89, source_ip="59 seconds"),
        *attempts(30, 31, 61, 62, 90, source_ip="60 seconds"),
        *attempts(0, 0, 0, 0, 0, 0, source_ip="one minute"),
    ]
    actual = run("source_ip event_time attempts missed_by_minute", rows)
    assert actual == [("59 seconds", at(89), 5, True), ("one minute", at(0), 6, False)]


@case
def distributed_brute_force(run):
    rows = [make_blocked_log(59, source_ip=source_ip) for source_ip in "abcdee"]
    rows += [
        make_blocked_log(60, source_ip=source_ip) for source_ip in (*"abcdd", None)
    ]
    assert run("window_start sources attempts max_source_attempts", rows) == [
        (at(0), 5, 6, 2)
    ]


@case
def host_sweeps(run):
    rows = [make_log(59, dest_ip=f"host {n}") for n in range(10)] + attempts(
        0, dest_ip="host 0"
    )
    rows += [make_log(60, dest_ip=host) for host in (*"abcdefghii", None)]
    assert run("window_start destinations log_rows blocked_rows", rows) == [
        (at(0), 10, 11, 1)
    ]


@case
def beaconing_pairs(run):
    gaps = {
        "jitter 0.1": [90, 110] * 5,
        "jitter 0.11": [89, 111] * 5,
        "ten contacts": [10] * 9 + [0],
        "nine contacts": [10] * 8 + [0],
        "too fast": [9] * 10,
    }
    rows = [
        make_log(second, source_ip=ip)
        for ip in gaps
        for second in accumulate(gaps[ip], initial=0)
    ]
    assert run("source_ip contacts mean_gap jitter", rows) == [
        ("jitter 0.1", 11, 100, pytest.approx(0.1)),
        ("ten contacts", 10, 10, 0),
    ]


@case
def volume_baseline_outliers(run):
    def make_transfers(source_ip, current_bytes, max_age_hours):
        history = zip([max_age_hours, 5, 4, 3, 2, 1], [1, 2, 10, 11, 50, 900])
        baseline_rows = [
            make_transfer_log(-hours * HOUR, size, source_ip=source_ip)
            for hours, size in history
        ]
        return [
            *baseline_rows,
            make_transfer_log(0, current_bytes, source_ip=source_ip),
        ]

    rows = [
        *make_transfers("over", 211, 72),
        *make_transfers("exactly", 210, 72),
        *make_transfers("too old", 9999, 73),
    ]
    assert run("source_ip baseline_hours baseline_median", rows) == [("over", 6, 10.5)]


@case
def attack_chains(run):
    stage_times = {
        "a day apart": (-2 * DAY, -DAY),
        "old probe": (-2 * DAY - 1, -DAY),
        "old exploit": (-2 * DAY, -DAY - 1),
        "probe at once": (-5, -5),
        "exploit at once": (-5, 0),
    }
    rows = []
    for ip, (probe_time, exploit_time) in stage_times.items():
        rows += [
            make_scanner_log(probe_time, source_ip=ip),
            make_log(exploit_time, source_ip=ip, request_path="../"),
        ]
        rows.append(make_transfer_log(9, 10 * MIB, source_ip=ip))
    actual = run("source_ip probe_time exploit_time", rows)
    assert actual == [("a day apart", at(-2 * DAY), at(-DAY))]


@case
def alert_context(run):
    rows = attempts(*[5] * 5) + [
        make_log(second, dest_ip="other") for second in (-301, -300, 359, 360)
    ]
    actual = run(
        "log_rows blocked_rows destinations total_bytes first_seen last_seen", rows
    )
    assert actual == [(7, 5, 2, 7, at(-300), at(359))]


@case
def rule_hit_report(run):
    rows = [
        make_scanner_log(0),
        make_log(
            0, user_agent="SQLMap nikto", threat_label="malicious", source_ip=None
        ),
    ]
    actual = run("hits rule_no sole_hits benign_hits sources", rows)
    assert len(actual) == 38
    assert [row for row in actual if row[0]] == [(1, 1, 0, 0, 0), (2, 6, 1, 1, 1)]


@case
def detector_accuracy(run):
    labels = ["malicious", "suspicious", "benign", "unknown", None]
    rows = [make_blocked_log(0, threat_label=label) for label in labels]
    rows += [make_log(0, threat_label=label) for label in labels]
    columns = (
        "true_positives false_positives false_negatives true_negatives precision_rate"
    )
    actual = {
        alert_type: metrics
        for alert_type, *metrics in run(f"alert_type {columns} recall_rate", rows)
    }
    assert actual["any"] == actual["brute force"] == [2, 1, 2, 1, 2 / 3, 0.5]
    assert len(actual) == 7 and actual["volume_attack"] == [0, 0, 4, 2, None, 0]


@case
def threshold_sweep(run):
    rows = [
        *attempts(0, 0, 59, 60),
        *attempts(0, 0, source_ip=None),
        make_transfer_log(30, 2 * MIB),
    ]
    actual = run("threshold alerts sources", rows)
    assert len(actual) == 26
    assert [row for row in actual if row[1]] == [
        (2, 2, 1),
        (3, 1, 1),
        (MIB, 1, 1),
        (2 * MIB, 1, 1),
    ]


@case
def lateness_sweep(run):
    rows = [
        make_blocked_log(0, received, bytes_transferred=None)
        for received in (0, 0, 60, 61, 120, 121)
    ]
    actual = run("wait_seconds counted_rows dropped_rows alerts missed_alerts", rows)
    assert actual[:3] == [(0, 6, 3, 1, 1), (60, 6, 1, 1, 0), (600, 6, 0, 1, 0)]


@case
def resend_inflated_alerts(run):
    rows = [
        *attempts(1, 2, 3, 4, 4, source_ip="falls"),
        *attempts(1, 2, 3, 4, 5, 5, 5, source_ip="stands"),
        *attempts(1, 2, 3, 4, 5, source_ip="no copies"),
    ]
    actual = run("source_ip copies total total_without_copies stands", rows)
    assert actual == [("falls", 1, 5, 4, False), ("stands", 2, 7, 5, True)]


@case
def batch_metrics(run):
    records = [
        *make_records_at_offsets(make_blocked_log(0), *range(95, 104)),
        record(make_scanner_log(0), 199),
        record(b"?", 200),
    ]
    columns = "batch_no records rows_kept brute_force_alerts pattern_alerts skipped"
    actual = run(columns, topic_records=records)
    assert actual == [
        (0, 5, 5, 1, 0, False),
        (1, 5, 5, 0, 1, False),
        (2, 1, 0, 0, 0, True),
    ]


@case
def batch_previews(run):
    records = make_records_at_offsets(make_scanner_log(0, action="blocked"), *range(6))
    assert run("section slot found detail", topic_records=records) == [
        ("brute_force", 1, 1, "brute force"),
        *(("pattern", slot, 6, "tool_based_attack") for slot in range(1, 6)),
        *(("received", slot, 6, "blocked") for slot in range(1, 4)),
    ]


@case
def batch_cut_losses(run):
    records = [
        *make_records_at_offsets(make_blocked_log(0), *range(96, 104)),
        *make_records_at_offsets(make_blocked_log(60), *range(195, 204)),
        *make_records_at_offsets(make_blocked_log(120), *range(295, 305)),
    ]
    actual = run("total batches batch_alerts outcome", topic_records=records)
    assert actual == [(8, 2, 0, "missed"), (9, 2, 1, "caught"), (10, 2, 2, "repeated")]


@case
def parse_mode_differences(run):
    utc_suffix_row = make_blocked_log(0) | {"timestamp": "2026-03-07T12:00:00Z"}
    records = [
        *make_records_at_offsets(utc_suffix_row, *range(5)),
        record(make_scanner_log(None), 5),
        record(make_scanner_log(0), 6),
    ]
    actual = run(
        "alert_type lenient_alerts cleaned_alerts score_change", topic_records=records
    )
    assert actual == [("brute force", 0, 1, 10), ("tool_based_attack", 2, 1, -5)]


@case
def log_quality_report(run):
    rows = [
        *(make_log(0, received) for received in (-1, 0, 60, 61)),
        make_log(
            None,
            source_ip="",
            dest_ip=None,
            bytes_transferred="1e3",
            action=" Blocked\t",
        ),
        make_blocked_log(0, source_ip=None),
    ]
    columns = (
        "no_time no_source no_dest unreadable_bytes near_blocked late_rows early_rows"
    )
    assert run(f"log_rows {columns}", rows) == [(6, 1, 2, 1, 1, 1, 1, 1)]


@case
def csv_file_audit(run):
    lines = make_csv_line_rows(
        "a",
        CSV_HEADER,
        "," * 8,
        "," * 9,
        '"x,y"' + "," * 9,
        f" {CSV_HEADER}",
        first_line=3,
    )
    lines += make_csv_line_rows(
        "b", CSV_HEADER.replace("timestamp,source_ip", "source_ip,Timestamp")
    )
    columns = (
        "data_lines short_lines wide_lines repeated_headers missing_fields key_field"
    )
    actual = run(columns, csv_lines=lines)
    assert actual == [
        (0, 0, 0, 0, ["timestamp"], "Timestamp"),
        (4, 1, 1, 1, [], "source_ip"),
    ]


@case
def score_by_network(run):
    cidrs = [("10.0.0.0/8", "wide"), ("10.1.0.9/24", "narrow"), ("10.1.0.0/24", "tied")]
    ranges = [{"cidr": cidr, "network_name": name} for cidr, name in cidrs]
    source_ips = [
        "10.1.0.255",
        "10.1.0.255",
        "10.1.0.0",
        "10.1.1.0",
        "11.0.0.0",
        "10.01.0.1",
    ]
    rows = [make_scanner_log(0, source_ip=source_ip) for source_ip in source_ips]
    actual = run(
        "network_name addresses threat_score max_score", rows, network_ranges=ranges
    )
    assert actual == [(None, 2, 10, 5), ("narrow", 2, 15, 10), ("wide", 1, 5, 5)]


@case
def target_exposure(run):
    rows = [
        *attempts(*[0] * 5, source_ip="b"),
        *(make_scanner_log(0, source_ip="a") for _ in range(2)),
    ]
    rows += [
        make_log(0, source_ip=None, request_path="--"),
        make_transfer_log(0, 10 * MIB, source_ip="b"),
    ]
    actual = run(
        "brute_force tool sql_injection xss score attackers top_attacker", rows
    )
    assert actual == [(1, 2, 1, 0, 40, 2, "a")]


@case
def site_rule_rescore(run):
    rule = {
        "rule_id": 1,
        "alert_type": "ftp",
        "target_field": "protocol",
        "pattern": "FTP",
    }
    rows = [
        make_scanner_log(0, source_ip="a"),
        make_scanner_log(0, source_ip="b", protocol="FTP"),
    ]
    rows.append(make_log(0, source_ip="c", protocol="FTP"))
    rules = [rule | {"severity": "medium", "enabled": True}]
    actual = run(
        "ip_source old_score new_score old_rank new_rank", rows, site_rules=rules
    )
    assert actual == [("a", 5, 5, 1, 2), ("b", 5, 10, 1, 1), ("c", None, 5, None, 2)]


@case
def alert_rollup(run):
    feed = [
        make_alert("1", "a", "high", 12 * HOUR - 1),
        make_alert("2", "a", "HIGH", 12 * HOUR),
    ]
    feed.append(make_alert("3", None, "low", 12 * HOUR))
    actual = run("grain alert_date alerts score sources", alert_feed=feed)
    assert len(actual) == 8 and actual[:3] == [
        ("all", None, 3, 12, 1),
        ("day", date(2026, 3, 7), 1, 10, 1),
        ("day", date(2026, 3, 8), 2, 2, 1),
    ]


@case
def top_attackers_daily(run):
    feed = [make_alert(ip, ip, "high", 0) for ip in "abcdefghij"]
    feed += [
        *(make_alert(alert_id, "z", "medium", 0) for alert_id in "12"),
        make_alert("3", "j", "low", DAY),
    ]
    actual = run("alert_date place ip_source previous_score", alert_feed=feed)
    assert "".join(row[2] for row in actual) == "zabcdefghij"
    assert actual[-1] == (date(2026, 3, 8), 1, "j", 10)


@case
def latest_alerts_per_ip(run):
    feed = [
        make_alert(alert_id, "a", "low", second)
        for alert_id, second in zip("uvwxyz", [1, 1, 2, 3, 3, 4])
    ]
    counters = [{"ip_source": ip, "threat_score": 7, "alert_count": 1} for ip in "ab"]
    tables = {"alert_feed": feed, "ip_counters": counters, "ip_metadata": []}
    actual = run("recency alert_id threat_score last_seen", **tables)
    assert actual == [
        (recency, alert_id, 7, None) for recency, alert_id in enumerate("zxywu", 1)
    ]


@case
def decayed_threat_scores(run):
    feed = [
        make_alert("1", "a", "critical", -14 * DAY),
        make_alert("2", "a", "high", -3.5 * DAY),
    ]
    actual = run(
        "plain_score decayed_score", alert_feed=[*feed, make_alert("3", None, "low", 0)]
    )
    assert actual == [(30, pytest.approx(20 / 4 + 10 / 2**0.5))]


@pytest.mark.parametrize("name", CASES)
def test_query_boundary_conditions(spark, tmp_path, side_by_side, name):
    def check(name):
        def run(columns, network_logs=(), **tables):
            for table, rows in {"network_logs": network_logs, **tables}.items():
                append_to_table(tmp_path / name, table, rows)
            return values(
                catalogue()[name](spark, str(tmp_path / name)), *columns.split()
            )

        CASES[name](run)

    side_by_side(check)
