"""Micro-batch tests for the streaming detection job. All traffic is synthetic."""

import random
from dataclasses import dataclass, field
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tests.rough_data import DAY, generate_dirty_tables
from tests.support import (
    PAST_OFFSET_SECONDS,
    MIB,
    at,
    make_blocked_log,
    append_to_table,
    make_log,
    record,
    make_transfer_log,
    values,
)
from wardline.cli import main
from wardline.operators.signals import is_row_count
from wardline.sinks.alert_store import COUNTERS, FEED, METADATA
from wardline.sinks.database import DatabaseMirror, TargetTable
from wardline.sources.tables import table_path
from wardline.sources.topic import FolderTopic
from wardline.streaming.detection import DetectionJob
from wardline.streaming.per_batch import BATCH_TOTALS, PerBatchJob
from wardline.streaming.preview import Preview
from wardline.streaming.recovery import crash

SCORE_COLUMNS = ("threat_score", "alert_count", "last_seen", "attack_types")


@dataclass
class DetectionHarness:
    """Runs jobs against a local topic, store and checkpoint, with one micro-batch per send()."""

    spark: SparkSession
    folder: Path
    reports: list = field(default_factory=list)

    def send(self, *rows):
        records = [row if "msg_value" in row else record(row) for row in rows]
        append_to_table(self.folder, "topic_records", records)

    def job(self, job_type=DetectionJob, **options):
        topic = FolderTopic(table_path(self.folder, "topic_records"))
        paths = (f"{self.folder}/store", f"{self.folder}/checkpoint")
        options = {"batch_limit": 1, "on_batch": self.reports.append, **options}
        return job_type(self.spark, topic, *paths, **options)

    def mirror(self):
        return DatabaseMirror("parquet", {"path": f"{self.folder}/database/{{table}}"})


@pytest.fixture
def site(spark, tmp_path):
    return DetectionHarness(spark, tmp_path)


def make_scanner_log(second, **fields):
    return make_log(second, user_agent="nikto", **fields)


def test_stores_alerts_in_triggering_batch_and_skips_idle_writes(site):
    site.send(*[make_blocked_log(0) for _ in range(3)], record(b"broken"))
    site.send(*[make_blocked_log(1) for _ in range(3)], make_scanner_log(2))
    site.send()
    site.send(make_blocked_log(3))
    store = site.job().catch_up().store

    assert [
        (report.batch_id, report.rows, *report.alerts.values())
        for report in site.reports
    ] == [
        (0, 3, 0, 0, 0),
        (1, 4, 1, 0, 1),
        (2, 0, 0, 0, 0),
        (3, 1, 0, 0, 0),
    ]
    assert all(report.seconds > 0 for report in site.reports)
    assert store.version == 1
    attack_types = ["brute force", "tool_based_attack"]
    assert values(store.scoreboard(), *SCORE_COLUMNS) == [(15, 2, at(2), attack_types)]


def test_running_job_processes_records_arriving_after_start(site):
    job = site.job(decoding="lenient")
    query = job.start(trigger_seconds=0.1)
    try:
        query.processAllAvailable()
        site.send(make_scanner_log(None), make_scanner_log(0, source_ip=None))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.store.feed(), "ip_source") == [None, "10.0.0.1"]
    assert values(job.store.scoreboard(), *SCORE_COLUMNS) == [
        (5, 1, None, ["tool_based_attack"])
    ]


def test_start_latest_skips_backlog_only_on_first_run(site):
    site.send(make_scanner_log(0, source_ip="backlog"))
    assert site.job(start="latest").catch_up().store.version == 0
    site.send(make_scanner_log(-DAY, received=1, source_ip="while stopped"))
    store = site.job(start="latest").catch_up().store
    assert values(store.feed(), "ip_source") == ["while stopped"]


def test_alert_withdrawn_by_negative_bytes_can_be_restored_in_store_and_mirror(
    site, spark
):
    mirror = site.mirror()

    def run_and_verify_mirror():
        store = site.job(mirror=mirror).catch_up().store
        scores_df = mirror.read(spark, COUNTERS).join(
            mirror.read(spark, METADATA), "ip_source"
        )
        active_alerts_df = mirror.read(spark, FEED).where("NOT withdrawn")
        assert values(active_alerts_df, "alert_id") == values(store.feed(), "alert_id")
        stored_scores = values(store.scoreboard(), *SCORE_COLUMNS)
        assert (
            values(scores_df.where("alert_count > 0"), *SCORE_COLUMNS) == stored_scores
        )
        return stored_scores

    site.send(
        make_scanner_log(0),
        make_transfer_log(50, 10 * MIB),
        make_transfer_log(50, 10 * MIB, source_ip="nothing else"),
    )
    site.send(
        make_transfer_log(51, -1), make_transfer_log(51, -1, source_ip="nothing else")
    )
    assert run_and_verify_mirror() == [(5, 1, at(0), ["tool_based_attack"])]
    site.send(make_transfer_log(52, 1))
    assert run_and_verify_mirror() == [
        (15, 2, at(50), ["tool_based_attack", "volume_attack"])
    ]


def test_restart_recovers_from_crash_between_store_and_database_writes(site, spark):
    site.send(make_scanner_log(0))
    with pytest.raises(StreamingQueryException, match="after storing batch 0"):
        site.job(mirror=site.mirror(), on_batch=crash).catch_up()
    assert not (site.folder / "database").exists()

    store = site.job(mirror=site.mirror()).catch_up().store
    for counters_df in (store.counters(), site.mirror().read(spark, COUNTERS)):
        assert values(counters_df, "threat_score", "alert_count") == [(5, 1)]


def test_watermark_closes_old_windows_and_ignores_future_timestamps(site, spark):
    now = PAST_OFFSET_SECONDS + DAY
    site.send(
        *[make_blocked_log(PAST_OFFSET_SECONDS, source_ip="too late") for _ in range(4)]
    )
    site.send(
        make_blocked_log(now),
        *[make_blocked_log(36_500 * DAY, source_ip="wrong clock") for _ in range(5)],
    )
    site.send(make_blocked_log(now))
    fifth_attempt = make_scanner_log(
        PAST_OFFSET_SECONDS, source_ip="too late", action="blocked"
    )
    site.send(*[make_blocked_log(now) for _ in range(3)], fifth_attempt)
    job = site.job(lateness=timedelta(minutes=10)).catch_up()

    assert values(job.store.feed(), "ip_source", "attack_type") == [
        ("10.0.0.1", "brute force"),
        ("too late", "tool_based_attack"),
        ("wrong clock", "brute force"),
    ]
    state_df = spark.read.format("statestore").load(job.checkpoint).select("key.*")
    assert set(values(state_df.where(~is_row_count()), "source_ip")) == {
        "10.0.0.1",
        "wrong clock",
    }
    assert sum(report.late_rows for report in site.reports) == 1


def test_per_batch_detection_groups_by_offset_not_micro_batch(site):
    def make_attempts(source_ip, *offsets):
        return [
            record(make_blocked_log(0, source_ip=source_ip), offset)
            for offset in offsets
        ]

    site.send(
        *make_attempts("caught", 0, 1, 2, 3, 4), *make_attempts("missed", 7, 8, 9)
    )
    site.send(*make_attempts("caught", 5), *make_attempts("missed", 10, 11))
    site.send(*make_attempts("twice", *range(15, 25)))
    job = site.job(PerBatchJob, batch_size=10).catch_up()
    assert values(job.alerts(), "source_ip", "batch_no", "attempts") == [
        ("caught", 0, 6),
        ("twice", 1, 5),
        ("twice", 2, 5),
    ]
    assert values(job.store.counters(), "ip_source", "alert_count") == [
        ("caught", 1),
        ("twice", 2),
    ]
    assert len(set(values(job.store.feed(), "alert_id"))) == 3


@pytest.mark.parametrize("part", [3, 5])
def test_batch_alerts_once_when_remaining_records_are_delayed(site, part):
    site.send(
        *[record(make_blocked_log(0), offset) for offset in range(part)],
        record(make_log(0), 10_100),
    )
    site.send()
    site.send(
        *[record(make_blocked_log(0), offset) for offset in range(part, 2 * part)]
    )
    job = site.job(PerBatchJob).catch_up()
    assert values(job.alerts(), "batch_no", "attempts") == [(0, 2 * part)]
    assert values(job.store.counters(), "threat_score") == [10]
    assert (job.store.feed().count(), job.store.version) == (1, 2)


def test_complete_batch_retains_only_alerts(site):
    site.send(*[record(make_blocked_log(0), offset) for offset in range(5)])
    job = site.job(PerBatchJob, batch_size=5).catch_up()
    assert values(job.store.read(BATCH_TOTALS), "alert_type") == ["brute force"]


@pytest.mark.parametrize("job_type", [DetectionJob, PerBatchJob])
def test_out_of_order_micro_batches_match_single_batch(spark, tmp_path, job_type):
    records = generate_dirty_tables(seed=3)["topic_records"]
    single_batch = DetectionHarness(spark, tmp_path / "whole")
    shuffled = DetectionHarness(spark, tmp_path / "shuffled")
    single_batch.send(*records)
    random.Random(1).shuffle(records)
    for batch_index in range(3):
        shuffled.send(*records[batch_index::3])
    expected, store = (
        harness.job(job_type).catch_up().store for harness in (single_batch, shuffled)
    )
    alert_ids = values(store.feed(), "alert_id")
    assert alert_ids == values(expected.feed(), "alert_id") == sorted(set(alert_ids))
    assert values(store.scoreboard(), *SCORE_COLUMNS) == values(
        expected.scoreboard(), *SCORE_COLUMNS
    )


@pytest.mark.parametrize("lateness", [[], ["--lateness", "7d"]])
def test_detect_command_loses_no_alerts_to_historical_clock_skew(site, spark, lateness):
    site.send(make_log(PAST_OFFSET_SECONDS + 60 * DAY, received=PAST_OFFSET_SECONDS))
    site.send(make_log(PAST_OFFSET_SECONDS))
    site.send(*[make_blocked_log(PAST_OFFSET_SECONDS) for _ in range(6)])
    paths = {
        "topic": "topic_records.parquet",
        "store": "store",
        "checkpoint": "checkpoint",
    }
    options = [f"--{option}={site.folder}/{name}" for option, name in paths.items()]
    main(["detect", *options, "--batch-limit=1", "--until=caught-up", *lateness], spark)
    assert values(site.job().store.feed(), "attack_type") == ["brute force"]


def test_batch_is_parsed_once(site, capsys):
    site.send(make_scanner_log(0))
    query = site.job().start(trigger_seconds=0.1)
    try:
        query.processAllAvailable()
        query.explain()
    finally:
        query.stop()
    assert capsys.readouterr().out.count("from_json") == 1


def test_alert_withdrawal_does_not_rewrite_tables(site):
    site.send(
        make_transfer_log(0, 10 * MIB), make_scanner_log(0, source_ip="bystander")
    )
    store = site.job().catch_up().store
    files_before = {
        table: set(store.read(table).inputFiles())
        for table in (FEED, COUNTERS, METADATA)
    }
    site.send(make_transfer_log(1, -1))
    store = site.job().catch_up().store
    assert all(
        files <= set(store.read(table).inputFiles())
        for table, files in files_before.items()
    )
    assert values(store.scoreboard(), "ip_source") == ["bystander"]
    assert values(store.read_since(METADATA, 1), "ip_source") == ["10.0.0.1"]


@pytest.mark.parametrize("job_type", [DetectionJob, PerBatchJob])
def test_preview_shows_received_rows_and_alert_details(site, job_type):
    rows = [
        *[make_blocked_log(0) for _ in range(6)],
        make_transfer_log(20, 10 * MIB),
        make_scanner_log(1, request_path="/a"),
    ]
    site.send(*[record(row, offset) for offset, row in enumerate(rows)])
    columns_by_section = {
        "received": ["source_ip"],
        "brute_force alerts": ["dest_ip", "attempts"],
        "volume alerts": ["description"],
        "pattern alerts": ["severity", "user_agent", "request_path"],
    }
    previews = []

    def capture_preview(title, df, count):
        previews.append(
            values(df, *columns_by_section[title.removeprefix("batch 0: ")])
        )

    site.job(job_type, preview=Preview(show=capture_preview)).catch_up()
    assert previews == [
        ["10.0.0.1"] * 3,
        [("10.9.9.9", 6)],
        ["volume attack detected : 10485760 bytes transferred"],
        [("medium", "nikto", "/a")],
    ]


def test_database_mirror_uses_custom_table_names_and_columns(site, spark):
    site.send(make_scanner_log(0))
    targets = {
        "counters": TargetTable("soc.scores", ["ip_source AS ip", "threat_score"])
    }
    site.job(
        mirror=DatabaseMirror("parquet", site.mirror().options, targets)
    ).catch_up()
    (row,) = spark.read.parquet(f"{site.folder}/database/soc.scores").collect()
    assert row.asDict() == {"ip": "10.0.0.1", "threat_score": 5}
