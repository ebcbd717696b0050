"""Generate small synthetic test tables with many ties, nulls, edge values and corrupted text.

The data is skewed: one source IP has a third of the rows. Timestamps cluster around minute
boundaries, midnight and a daylight saving time transition. Many rows arrive late, and some have
clock skew of several centuries.
"""

import csv
import io
import random
from datetime import UTC, datetime

from tests.support import (
    CSV_HEADER,
    MIB,
    START,
    at,
    make_csv_line_rows,
    append_to_table,
    make_log,
    encode_payload,
    record,
)
from wardline.schema import LOG_FIELDS

HOUR, DAY = 3600, 86400
HOSTS = [
    f"10.0.{third_octet}.{fourth_octet}"
    for third_octet in (0, 1)
    for fourth_octet in (1, 2, 130)
]
EDGE_CASE_ADDRESSES = [
    None,
    "",
    " 10.0.0.2",
    "10.0.0.02",
    "10.0.0.256",
    "2001:db8::1",
    "é",
    "10.0.0.1\n",
]
SIZES = [
    *(str(size * MIB) for size in (1, 2, 3, 5, 5, 10, -4, -9)),
    *("1", "-1", " 7\t", "+8", "007", "12.7", "1e3", "", "-", "\x007", "٣", None),
]
HUGE_SIZES = ["9223372036854775807", "9223372036854775808"]
USER_AGENTS = [
    None,
    None,
    "Browser/1",
    'A, "B"',
    "sqlmap/1",
    "DirBuster",
    "nmap",
    "Nmap\nscript",
]
PATHS = [
    *(
        None,
        None,
        "",
        "/",
        "/admin",
        "/a?color=red",
        "/a--b",
        "/q=select 1\rfrom",
        "/../x",
    ),
    *(
        "/<script>/../--",
        "/%2E%2E%2F",
        "/%253Cscript%253E",
        "/<SCRIPT>+%",
        "/%00%80%zz%4",
    ),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "[2026-03-07T12:00:01]",
        "2026-03-07T12:00:02Z",
        " 2026-03-07T12:00:03\u200b",
        "",
        None,
    ),
    *(
        "2026-03-07 12:00:04",
        "2026-03-07T12:00:05.5",
        "2026-02-30T00:00:00",
        "2026-03-07T24:00:00",
    ),
]
TYPES = ["brute force", "SQL_INJECTION", "retired"]
SEVERITIES = ["critical", "high", "medium", "low", "HIGH", "info"]


def write_dirty_tables(data_dir, seed):
    """Write all tables, splitting each across several files."""
    for name, rows in generate_dirty_tables(seed).items():
        for part in range(3):
            append_to_table(data_dir, name, rows[part::3])
    return str(data_dir)


def generate_dirty_tables(seed):
    rng = random.Random(seed)
    return {
        "network_logs": generate_dirty_logs(rng),
        "topic_records": generate_dirty_records(rng),
        "csv_lines": _generate_csv_lines(rng),
        "alert_feed": generate_dirty_feed(rng),
        "ip_counters": _generate_counters(rng),
        "ip_metadata": _generate_metadata(rng),
        "site_rules": _make_site_rules(),
        "network_ranges": _make_network_ranges(),
    }


def generate_dirty_logs(rng):
    """Generate log rows sorted by arrival time."""
    rows = [
        *_generate_bursts(rng),
        *_generate_scans(rng),
        *_generate_steady_traffic(rng),
        *_generate_lateral_movement(rng),
    ]
    rows += _generate_clock_skew_logs(rng)
    rows += [dict(row) for row in rng.sample(rows, 60)]
    for row, log_id in zip(rows, rng.sample(range(2**40, 2**40 + 10**5), len(rows))):
        row["log_id"] = log_id * rng.choice([1, 1, 1, -1])
    return sorted(rows, key=lambda row: (row["received_at"], row["log_id"]))


def generate_dirty_records(rng):
    """Generate topic records sorted by arrival time."""
    offsets = {0: 2**53 + 60, 1: -130, 7: 2**18 - 200}
    records = []
    for row in generate_dirty_logs(rng):
        if rng.random() < 0.15:
            row["timestamp"] = rng.choice(EDGE_CASE_TIMESTAMPS)
        partition = rng.choice([0, 0, 0, 0, 1, 7])
        offsets[partition] += rng.choices([1, 2, 150, 10**6], [200, 3, 1, 1])[0]
        topic_record = record(row, offsets[partition], partition)
        if rng.random() < 0.05:
            payload = encode_payload(row)
            wrong_case_payload = payload.replace(b"timestamp", b"Timestamp")
            duplicate_key_payload = (
                payload[:-1]
                + b', "source_ip": 7, "action": null, "x": {"dest_ip": "no"}}'
            )
            malformed_payloads = [
                None,
                b"",
                b" ",
                b"5",
                b"null",
                b"{}",
                b"\xff\xfe",
                payload[:-9],
                b"[%s]" % payload,
            ]
            topic_record["msg_value"] = rng.choice(
                [*malformed_payloads, wrong_case_payload, duplicate_key_payload]
            )
        records.append(topic_record)
    return sorted(
        records, key=lambda r: (r["appended_at"], r["partition_id"], r["msg_offset"])
    )


def generate_dirty_feed(rng):
    """Generate stored alerts sorted by detection time, with many tied timestamps."""
    time_offsets = [
        rng.randrange(-20, 2) * DAY + rng.choice([0, 12 * HOUR, 0.5]) for _ in range(30)
    ]
    return [
        {
            "alert_id": f"{rng.choice('aZé')}{index}",
            "ip_source": _random_source_ip(rng),
            "attack_type": rng.choice(TYPES),
            "severity": rng.choice(SEVERITIES),
            "detected_at": at(second),
        }
        for index, second in enumerate(sorted(rng.choices(time_offsets, k=400)))
    ]


def _random_source_ip(rng):
    return (
        HOSTS[0] if rng.random() < 0.33 else rng.choice([*HOSTS, *EDGE_CASE_ADDRESSES])
    )


def _random_log_row(rng, second, **overrides):
    delay = rng.choices([0, 1, 1.5, -30, 600, 601, 4 * DAY], [20, 10, 5, 1, 2, 2, 2])[0]
    random_fields = {
        "protocol": rng.choice(["SSH", "SSH", "TCP", "", None]),
        "action": rng.choice(
            ["blocked"] * 5 + ["allowed", "allowed", "Blocked ", None]
        ),
        "threat_label": rng.choice(
            ["benign", "malicious", "suspicious", "unknown", None]
        ),
        "log_type": rng.choice(["ids", "firewall", "", None]),
        "bytes_transferred": rng.choice(HUGE_SIZES if rng.random() < 0.02 else SIZES),
        "user_agent": rng.choice(USER_AGENTS),
        "request_path": rng.choice(PATHS),
    }
    event_time = rng.choices([second, second + 0.25, None], [40, 1, 1])[0]
    return make_log(event_time, second + delay, **{**random_fields, **overrides})


def _generate_bursts(rng):
    for _ in range(70):
        start = rng.choice([-3 * DAY, -DAY, 0, 0, 12 * HOUR, 17.5 * HOUR, DAY, 3 * DAY])
        start += rng.choice([-20, 0, 50, 300, 600, 650, 1200, 1800])
        endpoints = {
            "source_ip": _random_source_ip(rng),
            "dest_ip": rng.choice([*HOSTS[:3], None]),
        }
        for _ in range(rng.randrange(3, 25)):
            yield _random_log_row(
                rng,
                start + rng.choice([0, 0, 1, 5, 9, 10, 10, 20, 59, 60]),
                **endpoints,
            )


def _generate_scans(rng):
    wordlist = [f"/word{index}" for index in range(20)]
    for scanner_id in range(14):
        scanner_fields = {
            "source_ip": f"172.16.0.{scanner_id}",
            "user_agent": "nikto",
            "action": "blocked",
        }
        for index, path in enumerate(
            wordlist[:12] if scanner_id < 3 else rng.sample(wordlist, 12)
        ):
            yield _random_log_row(
                rng,
                2 * DAY,
                request_path=path,
                dest_ip=f"10.7.0.{index}",
                **scanner_fields,
            )
        for path_id in rng.sample(range(14), 2):
            yield _random_log_row(
                rng,
                2 * DAY,
                source_ip=scanner_fields["source_ip"],
                request_path=f"/../{path_id}",
            )


def _generate_steady_traffic(rng):
    for step in range(21):
        yield make_log(2 * HOUR + step * 10 + step % 2, source_ip="10.5.0.1")
        yield make_log(12 * HOUR + (step - 10) * 60, source_ip="10.5.0.2")
    for step in range(80):
        size = rng.choices([10, 11, 200, 210, 500], [10, 10, 1, 1, 2])[0]
        yield make_log(
            (step - 40) * HOUR, source_ip="10.5.0.3", bytes_transferred=str(size)
        )
        yield make_log(
            step * 200 + rng.choice([0, 1]), source_ip="10.5.0.4", request_path="/../x"
        )


def _generate_lateral_movement(rng):
    servers = [*HOSTS[:3], *[f"10.8.0.{index}" for index in range(12)]]
    for _ in range(70):
        endpoints = {"source_ip": rng.choice(servers), "dest_ip": rng.choice(servers)}
        yield make_log(rng.randrange(-8, 8) * 12 * HOUR, protocol="SSH", **endpoints)


def _generate_clock_skew_logs(rng):
    for year in (1500, 1970, 2900):
        year_start_offset = (datetime(year, 1, 1, tzinfo=UTC) - START).total_seconds()
        for _ in range(30):
            second = year_start_offset + rng.choice([-10, -1, 0, 5])
            yield _random_log_row(
                rng, second, source_ip="10.6.0.1", received_at=at(3 * DAY + HOUR)
            )


def _random_csv_line(rng, row):
    timestamp = row["timestamp"]
    timestamp = (
        timestamp.strftime("%Y-%m-%dT%H:%M:%S")
        if timestamp
        else rng.choice(EDGE_CASE_TIMESTAMPS)
    )
    fields = [timestamp, *[row[name] for name in LOG_FIELDS[1:]]]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL] * 9 + [csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting).writerow(
        (field or "").replace("\n", "") for field in fields
    )
    line = buffer.getvalue().removesuffix("\r\n")
    corrupted_lines = [
        "",
        line[:40],
        line + ",more",
        line + '"',
        line.replace(",", "\xa0,\t"),
        CSV_HEADER,
    ]
    return rng.choice(corrupted_lines) if rng.random() < 0.1 else line


def _generate_csv_lines(rng):
    lines = [_random_csv_line(rng, row) for row in generate_dirty_logs(rng)]
    headers = [
        CSV_HEADER + ",zone",
        CSV_HEADER.replace(",", " , "),
        CSV_HEADER.replace("source_ip,dest_ip", "dest_ip,source_ip"),
        CSV_HEADER.replace("dest_ip", "source_ip"),
        CSV_HEADER.replace("timestamp", "Timestamp"),
        CSV_HEADER.replace("action", '"action"'),
        CSV_HEADER.replace("action", 'act"ion'),
        "timestamp",
    ]
    files = [
        make_csv_line_rows("big", CSV_HEADER, *lines),
        make_csv_line_rows("only a header", CSV_HEADER, first_line=5),
    ]
    files.append(
        make_csv_line_rows(
            "returns", *[f"{line}\r" for line in (CSV_HEADER, *lines[:30])]
        )
    )
    files += [
        make_csv_line_rows(
            f"odd {index}", header, *rng.sample(lines, 30), first_line=index - 2
        )
        for index, header in enumerate(headers)
    ]
    return [line for file in files for line in file]


def _sample_stored_addresses(rng):
    return rng.sample([*HOSTS, *EDGE_CASE_ADDRESSES[1:], "1.1.1.1", "2.2.2.2"], 11)


def _generate_counters(rng):
    return [
        {
            "ip_source": address,
            "threat_score": rng.choice([0, 100, 2**40]),
            "alert_count": rng.choice([0, 10, 1000]),
        }
        for address in _sample_stored_addresses(rng)
    ]


def _generate_metadata(rng):
    return [
        {
            "ip_source": address,
            "last_seen": at(rng.choice([None, -30 * DAY, 900 * DAY])),
            "attack_types": rng.choice([None, [], TYPES, ["retired", None, "retired"]]),
        }
        for address in _sample_stored_addresses(rng)
    ]


def _make_site_rules():
    columns = (
        "rule_id",
        "alert_type",
        "target_field",
        "pattern",
        "severity",
        "enabled",
    )
    rules = [
        (2**40, "ADMIN", "request_path", "^/a", "low", True),
        (2, "ADMIN", "request_path", "(?i)^/ADMIN", "critical", True),
        (3, "ADMIN", "protocol", "^TCP", "HIGH", True),
        (4, "it's odd", "source_ip", "", None, True),
        (5, "BROKEN", "request_path", "(", "high", True),
        (6, "BROKEN", "request_path", None, "high", True),
        (7, "BROKEN", "timestamp", "2026", "high", True),
        (8, "BROKEN", None, "a", "high", True),
        (9, "BROKEN", "Protocol", "TCP", "high", True),
        (10, "OFF", "protocol", "TCP", "high", False),
        (11, "OFF", "protocol", "TCP", "high", None),
    ]
    return [dict(zip(columns, rule)) for rule in rules]


def _make_network_ranges():
    ranges = [
        ("0.0.0.0/0", "everywhere", False),
        ("10.0.0.0/8", "b", True),
        ("10.0.0.0/8", "b", True),
        ("10.9.9.9/8", "Z", None),
        ("10.0.1.200/25", "upper half", False),
        ("10.0.0.2/32", "one host", True),
        *[
            (cidr, "invalid", True)
            for cidr in (None, "10.0.0.1/33", "10.0.0.1/032", "10.0/16")
        ],
        *[
            (cidr, "invalid", True)
            for cidr in ("2001:db8::/32", "10.0.0.01/32", "10.0.0.1")
        ],
    ]
    return [dict(zip(("cidr", "network_name", "trusted"), row)) for row in ranges]
