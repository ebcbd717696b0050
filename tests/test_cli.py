"""End-to-end CLI tests, from CSV files to the scoreboard, using synthetic traffic."""

from datetime import timedelta

import pytest

from tests.rough_data import DAY, write_dirty_tables
from tests.support import (
    CSV_HEADER,
    START,
    assert_matches_sql,
    at,
    make_blocked_log,
    append_to_table,
    make_log,
    record,
    values,
)
from wardline.cli import build_parser, main
from wardline.plans import catalogue
from wardline.sinks.alert_store import AlertStore
from wardline.sinks.database import TargetTable
from wardline.sources.tables import read_logs
from wardline.views import VIEWS

BLOCKED_CSV_LINE = "2026-03-07T12:00:00,10.0.0.1,10.9.9.9,SSH,blocked,benign,ids,12,,"
DETECT_COMMAND = "detect --topic t --store s --checkpoint c"
UNBOUNDED_LATENESS_ARG = "--lateness 1000000d"
TOPIC_ARG = "--topic ~/topic_records.parquet"
# Maps each SQL query name to the equivalent streaming command and the views holding its output.
STREAM_COMMANDS = {
    "detect_stream_lenient": (
        f"detect {TOPIC_ARG} --mode lenient {UNBOUNDED_LATENESS_ARG}",
        "scoreboard",
    ),
    "stream_volume": (
        f"watch volume --data ~ {UNBOUNDED_LATENESS_ARG}",
        "volume_alerts",
    ),
    "stream_early_warnings": (
        f"watch early-warnings --data ~ {UNBOUNDED_LATENESS_ARG}",
        "warnings",
    ),
    "stream_breach_alerts": ("watch breaches --data ~", "breaches"),
    "stream_alert_throttle": ("watch throttle --data ~", "notifications"),
    "stream_allowlist_filter": ("watch allowlist --data ~", "checked_alerts"),
    "stream_blocklist": ("watch blocklist --data ~", "running_scores blocklist"),
}


@pytest.fixture
def wardline(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ~ to tmp_path and returns the captured stdout."""

    def run(command):
        main([arg.replace("~", str(tmp_path)) for arg in command.split()], spark)
        return capsys.readouterr().out

    return run


@pytest.fixture
def stored(spark, tmp_path):
    return lambda store, view: VIEWS[view](AlertStore(spark, tmp_path / store))


def test_list_prints_every_query_with_description(wardline):
    descriptions = dict(line.split(": ", 1) for line in wardline("list").splitlines())
    assert list(descriptions) == list(catalogue())
    assert all(description.endswith(".") for description in descriptions.values())


def test_csv_to_scoreboard_and_archive_end_to_end(wardline, stored, tmp_path):
    (tmp_path / "export.csv").write_text(
        "\n".join([CSV_HEADER, *[BLOCKED_CSV_LINE] * 3, "cut,off"])
    )
    replay_output = wardline("replay ~/export.csv --topic ~/topic --store ~/replays")
    assert replay_output == "3 records sent, 1 lines rejected\n"

    stream_args = "--topic ~/topic --until caught-up"
    detect_command = f"detect {stream_args} --store ~/alerts --checkpoint ~/detecting"
    detect_output = wardline(f"{detect_command} --attempts 3 --preview 5")
    assert (
        "|10.0.0.1 |brute force|" in detect_output
        and "3 attempts targeted to 10.9.9.9" in detect_output
    )
    assert values(stored("alerts", "counters"), "ip_source", "threat_score") == [
        ("10.0.0.1", 10)
    ]
    assert "[brute force]" in wardline("show scoreboard --store ~/alerts")

    wardline(f"archive {stream_args} --store ~/archive --checkpoint ~/archiving")
    assert stored("archive", "log_archive").count() == 1
    wardline("load ~/export.csv --store ~/loaded")
    assert stored("loaded", "logs").count() == 3


def test_ingested_records_have_unique_ids_and_are_queryable(
    wardline, stored, spark, tmp_path
):
    partitions = [0, 1, 65536, -(2**62) + 5]
    valid_records = [
        record(make_blocked_log(0), offset, partition)
        for partition in partitions
        for offset in (0, 2**40)
    ]
    stream_args = "--topic ~/topic_records.parquet --until caught-up"
    for records in (valid_records, [record(b"broken", 7)]):
        append_to_table(tmp_path, "topic_records", records)
        wardline(f"ingest {stream_args} --data ~ --checkpoint ~/ingesting")
    ids = values(read_logs(spark, tmp_path), "log_id")
    assert len(ids) == len(set(ids)) == 9
    assert "8 attempts targeted to 10.9.9.9" in wardline(
        "query brute_force_alerts --data ~"
    )

    wardline(f"quarantine {stream_args} --store ~/dropped --checkpoint ~/dropping")
    assert values(stored("dropped", "quarantine"), "msg_value") == [b"broken"]


def test_migrate_scan_retain_and_mirror_end_to_end(wardline, stored, spark, tmp_path):
    old_alert = {"alert_id": "old", "attack_type": "retired", "severity": "low"}
    legacy_feed = [
        {**old_alert, "ip_source": "10.0.0.1", "detected_at": at(-3650 * DAY)}
    ]
    for name, rows in {
        "alert_feed": legacy_feed,
        "ip_counters": [],
        "ip_metadata": [],
    }.items():
        append_to_table(tmp_path, name, rows)
    append_to_table(tmp_path, "network_logs", [make_log(0, user_agent="nikto")])

    wardline("migrate --data ~ --store ~/alerts")
    assert wardline("scan ~/network_logs.parquet --store ~/alerts") == ""
    assert "applied before" in wardline("scan ~/network_logs.parquet/ --store ~/alerts")
    wardline("retain --store ~/alerts")
    assert values(stored("alerts", "counters"), "threat_score", "alert_count") == [
        (7, 2)
    ]
    assert values(stored("alerts", "feed"), "attack_type") == ["tool_based_attack"]
    assert values(stored("alerts", "feed_archive"), "attack_type") == ["retired"]
    assert f"{tmp_path}/alerts/feed/segment=" in wardline("unused --store ~/alerts")

    wardline(
        "mirror --store ~/alerts --database parquet --database-option path=~/copy/{table}"
    )
    assert values(spark.read.parquet(f"{tmp_path}/copy/counters"), "threat_score") == [
        7
    ]


def test_query_stream_and_backfill_detect_same_attack(
    wardline, stored, spark, tmp_path
):
    append_to_table(
        tmp_path, "network_logs", [make_blocked_log(second) for second in range(6)]
    )
    wardline("query brute_force_alerts --data ~ --output ~/result")
    wardline(
        "watch brute-force --data ~ --store ~/watched --checkpoint ~/state --until finished"
    )
    wardline("backfill ~/network_logs.parquet --store ~/history")
    results = [
        spark.read.parquet(f"{tmp_path}/result"),
        stored("watched", "brute_force_alerts"),
        stored("history", "maintained_alerts"),
    ]
    assert [values(result, "attempts") for result in results] == [[6]] * 3


def test_scan_and_backfill_process_new_files_incrementally(wardline, stored, tmp_path):
    logs_path = "~/100%/network_logs.parquet"
    for _ in range(2):
        rows = [
            *[make_blocked_log(0) for _ in range(3)],
            make_log(0, user_agent="nikto"),
        ]
        append_to_table(tmp_path / "100%", "network_logs", rows)
        assert wardline(f"scan {logs_path} --store ~/alerts") == ""
        assert wardline(f"backfill {logs_path} --store ~/history") == ""
    assert "applied before" in wardline(f"backfill {logs_path} --store ~/history")
    assert values(stored("alerts", "counters"), "threat_score", "alert_count") == [
        (20, 3)
    ]
    assert values(stored("history", "maintained_alerts"), "attempts") == [None, None, 6]


@pytest.mark.parametrize("name", STREAM_COMMANDS)
def test_streaming_command_output_matches_sql(spark, tmp_path, side_by_side, name):
    def check(name):
        data_dir = write_dirty_tables(tmp_path / name, seed=8)
        command, views = STREAM_COMMANDS[name]
        args = (
            f"{command} --store ~/store --checkpoint ~/state --until finished".split()
        )
        main([arg.replace("~", data_dir) for arg in args], spark)
        store = AlertStore(spark, f"{data_dir}/store")
        result, *other_dfs = (VIEWS[view](store) for view in views.split())
        for other_df in other_dfs:
            result = result.join(other_df, "ip_source", "left")
        assert_matches_sql(result, data_dir, name)

    side_by_side(check)


def test_parses_timestamps_durations_and_connector_options():
    options = "--start 2026-03-07T12:00 --lateness 1.5h --topic-option a=b=c"
    options += " --database-table feed=soc.alerts:alert_id,severity"
    arguments = build_parser().parse_args(f"{DETECT_COMMAND} {options}".split())
    assert (arguments.start, arguments.topic_option) == (START, [("a", "b=c")])
    assert arguments.database_table == [
        ("feed", TargetTable("soc.alerts", ["alert_id", "severity"]))
    ]
    assert (arguments.lateness, arguments.trigger) == (
        timedelta(minutes=90),
        timedelta(seconds=5),
    )


@pytest.mark.parametrize(
    "option", ["--start soon", "--trigger 5", "--attempts 0", "--topic-option a"]
)
def test_malformed_option_is_rejected_before_spark_starts(option, capsys):
    with pytest.raises(SystemExit):
        main(f"{DETECT_COMMAND} {option}".split())
    assert f"argument {option.split()[0]}" in capsys.readouterr().err
