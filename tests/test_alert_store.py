"""Tests for the alert store and the batch jobs that maintain it, using synthetic traffic."""

from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.rough_data import DAY, generate_dirty_tables
from tests.support import (
    MIB,
    assert_same_rows,
    at,
    make_blocked_log,
    make_df,
    make_log,
    make_logs_df,
    make_transfer_log,
    values,
)
from wardline.jobs import backfill
from wardline.jobs.migration import migrate
from wardline.jobs.retention import apply_retention, union_feed_and_archive
from wardline.jobs.snapshots import write_alerts
from wardline.operators.detectors import run_all_detectors
from wardline.operators.feed_reports import find_store_inconsistencies
from wardline.operators.scoring import scoreboard
from wardline.rules import BRUTE_FORCE, DEFAULT_RULES
from wardline.sinks.alert_store import COUNTERS, AlertStore
from wardline.sinks.table_store import Delivery, TableStore


@pytest.fixture(scope="module")
def rough():
    return generate_dirty_tables(seed=4)


def make_legacy_tables(spark, rows_by_table):
    names = ("alert_feed", "ip_counters", "ip_metadata")
    return [make_df(spark, name, rows_by_table[name]) for name in names]


def test_overlapping_and_repeated_loads_deduplicate_alerts(spark, tmp_path, rough):
    logs = make_logs_df(spark, rough["network_logs"])
    alerts = write_alerts(logs, TableStore(spark, tmp_path / "alerts"))
    store = AlertStore(spark, tmp_path / "store")
    assert store.record(alerts.where("alert_id < 'a'"), Delivery("first"))
    assert store.record(alerts.where("alert_id > '5'"), Delivery("second"))
    assert not store.record(alerts, Delivery("second"))
    assert values(store.feed(), "alert_id") == values(alerts, "alert_id")
    assert_same_rows(store.scoreboard(), scoreboard(alerts))


def test_counter_only_writes_are_idempotent_by_delivery_name(spark, tmp_path):
    existing_counters = [
        {"ip_source": "10.0.0.1", "threat_score": 2**40, "alert_count": 7}
    ]
    alerts = run_all_detectors(make_logs_df(spark, [make_log(0, user_agent="nikto")]))
    for _ in range(2):
        store = AlertStore(spark, tmp_path)
        store.take_over(counters=make_df(spark, "ip_counters", existing_counters))
        store.record(alerts, Delivery("monday"), [COUNTERS])
    assert values(store.counters(), "threat_score", "alert_count") == [(2**40 + 5, 8)]


def test_append_preserves_existing_alerts_and_files(spark, tmp_path, rough):
    existing_feed = make_df(spark, "alert_feed", rough["alert_feed"])
    store = AlertStore(spark, tmp_path)
    store.take_over(feed=existing_feed)
    files = set(store.feed().inputFiles())
    duplicate_logs = [make_log(0, user_agent="nikto"), make_log(0, user_agent="nikto")]
    store.record(
        run_all_detectors(make_logs_df(spark, duplicate_logs)), Delivery("new")
    )

    assert files < set(store.feed().inputFiles())
    assert_same_rows(
        store.feed().where("version = 1").select(*existing_feed.columns), existing_feed
    )
    added = dict(values(store.feed().where("version = 2"), "alert_id", "detected_at"))
    assert len(added) == 2 and all(added) and all(added.values())


def test_write_alerts_is_idempotent(spark, tmp_path):
    logs = make_logs_df(
        spark, [make_blocked_log(0, user_agent="nikto") for _ in range(5)]
    )
    first, second = (write_alerts(logs, TableStore(spark, tmp_path)) for _ in range(2))
    assert first.count() == 6
    assert_same_rows(second, first)


def test_migration_repairs_all_store_inconsistencies(spark, tmp_path, rough):
    tables = make_legacy_tables(spark, rough)
    assert len(set(values(find_store_inconsistencies(*tables), "problem"))) == 5
    for _ in range(2):
        store = AlertStore(spark, tmp_path)
        migrate(*tables, store)
    assert store.feed().count() == len(rough["alert_feed"])
    assert (
        find_store_inconsistencies(
            store.feed(), store.counters(), store.metadata()
        ).collect()
        == []
    )


def test_retention_is_idempotent_and_preserves_alert_totals(spark, tmp_path, rough):
    store = AlertStore(spark, tmp_path)
    store.take_over(feed=make_df(spark, "alert_feed", rough["alert_feed"]))
    apply_retention(store, keep_days=14)
    after_first_run = union_feed_and_archive(store)
    apply_retention(store, keep_days=14)
    assert_same_rows(union_feed_and_archive(store), after_first_run)

    apply_retention(store, keep_days=1)
    assert sum(values(union_feed_and_archive(store), "alerts")) == len(
        rough["alert_feed"]
    )
    assert len({time.date() for time in values(store.feed(), "detected_at")}) == 1


def test_late_rows_insert_update_and_delete_window_alerts(spark, tmp_path):
    initial_rows = [
        *[make_blocked_log(0, source_ip="grows") for _ in range(5)],
        *[make_blocked_log(0, source_ip="tips over") for _ in range(4)],
        make_transfer_log(0, 10 * MIB, source_ip="falls back"),
        make_transfer_log(0, 10 * MIB, source_ip="stays"),
        make_transfer_log(-DAY, 10 * MIB, source_ip="long ago"),
    ]
    late_rows = [
        make_blocked_log(59, source_ip="grows"),
        make_blocked_log(59, source_ip="tips over"),
        make_transfer_log(9, -1, source_ip="falls back"),
        make_transfer_log(9, 0, source_ip="stays"),
        make_log(None, source_ip="no time", user_agent="nikto"),
    ]
    store = TableStore(spark, tmp_path)
    backfill.add_logs(make_logs_df(spark, initial_rows), store, Delivery("early"))
    assert backfill.add_logs(make_logs_df(spark, late_rows), store, Delivery("late"))
    assert not backfill.add_logs(
        make_logs_df(spark, late_rows), store, Delivery("late")
    )
    assert values(
        backfill.stored_alerts(store), "source_ip", "event_time", "outcome"
    ) == [
        ("grows", at(0), "updated"),
        ("long ago", at(-DAY), "unchanged"),
        ("no time", None, "inserted"),
        ("stays", at(0), "unchanged"),
        ("tips over", at(0), "inserted"),
    ]


def test_incremental_backfills_match_full_recompute(spark, tmp_path, rough):
    rows = rough["network_logs"]
    store = TableStore(spark, tmp_path)
    for part in range(3):
        backfill.add_logs(
            make_logs_df(spark, rows[part::3]), store, Delivery(f"part {part}")
        )
    expected = run_all_detectors(make_logs_df(spark, rows))
    assert_same_rows(backfill.stored_alerts(store).drop("outcome"), expected)


def test_backfill_computes_dates_once_and_skips_merging_low_volume_windows(
    spark, tmp_path, monkeypatch
):
    initial_rows = [
        make_transfer_log(0, 6 * MIB),
        *(make_transfer_log(10 * n, 1) for n in range(1, 50)),
    ]
    late_rows = [
        make_transfer_log(0, 5 * MIB),
        *(make_transfer_log(10 * n, 1) for n in range(50, 100)),
    ]
    store = TableStore(spark, tmp_path)
    backfill.add_logs(make_logs_df(spark, initial_rows), store, Delivery("early"))
    for name in ("may_match", "_merge_volumes"):
        monkeypatch.setattr(backfill, name, Mock(wraps=getattr(backfill, name)))
    backfill.add_logs(make_logs_df(spark, late_rows), store, Delivery("late"))
    assert values(backfill.stored_alerts(store), "volume_transferred") == [11 * MIB]
    assert values(*backfill._merge_volumes.call_args.args, "total_bytes") == [
        5 * MIB,
        6 * MIB,
    ]
    assert backfill.may_match.call_count == 1


def test_backfill_handles_null_ips_duplicates_and_empty_input(spark, tmp_path):
    null_ip_log = make_blocked_log(
        0, source_ip=None, dest_ip=None, bytes_transferred=None
    )
    initial_rows = [*[null_ip_log] * 3, make_transfer_log(0, 10 * MIB)]
    late_rows = [
        *[null_ip_log] * 2,
        make_transfer_log(0, "unreadable"),
        *[make_transfer_log(0, 5 * MIB, source_ip=None)] * 2,
    ]
    store = TableStore(spark, tmp_path)
    backfill.add_logs(make_logs_df(spark, initial_rows), store, Delivery("early"))
    backfill.add_logs(make_logs_df(spark, late_rows), store, Delivery("late"))
    columns = ("source_ip", "attempts", "volume_transferred", "outcome")
    assert values(backfill.stored_alerts(store), *columns) == [
        (None, None, 10 * MIB, "inserted"),
        (None, 5, None, "inserted"),
        ("10.0.0.1", None, 10 * MIB, "unchanged"),
    ]
    assert backfill.add_logs(make_logs_df(spark, []), store, Delivery("nothing"))
    assert values(backfill.stored_alerts(store), "outcome") == ["unchanged"] * 3


def test_backfill_applies_new_threshold_only_to_affected_windows(spark, tmp_path):
    initial_rows = [
        make_blocked_log(0, source_ip=source) for source in ("touched", "untouched") * 5
    ]
    stricter_rules = replace(
        DEFAULT_RULES, brute_force=replace(BRUTE_FORCE, threshold=9)
    )
    store = TableStore(spark, tmp_path)
    backfill.add_logs(make_logs_df(spark, initial_rows), store, Delivery("early"))
    backfill.add_logs(
        make_logs_df(spark, initial_rows[:1]), store, Delivery("late"), stricter_rules
    )
    assert values(backfill.stored_alerts(store), "source_ip") == ["untouched"]


def test_batches_are_counted_once_regardless_of_order_or_delivery_name(spark, tmp_path):
    first, second = (
        run_all_detectors(make_logs_df(spark, [make_log(n, user_agent="nikto")]))
        for n in (0, None)
    )
    store = AlertStore(spark, tmp_path)
    assert store.record(second, Delivery("week", 2), [COUNTERS])
    assert store.record(first, Delivery("week", 1), [COUNTERS])
    store.record(first.union(second), Delivery("all again"))
    assert values(store.counters(), "threat_score", "alert_count") == [(10, 2)]
    assert store.feed().count() == 2


def test_retention_preserves_retained_files_and_still_deduplicates_expired_ids(
    spark, tmp_path
):
    alerts = run_all_detectors(make_logs_df(spark, [make_log(0, user_agent="nikto")]))
    latest_alert = {"alert_id": "newest", "detected_at": at(36_500 * DAY)}
    store = AlertStore(spark, tmp_path)
    store.record(alerts, Delivery("first"))
    store.take_over(feed=make_df(spark, "alert_feed", [latest_alert]))
    files = set(tmp_path.glob("feed/*/*/*.parquet"))
    apply_retention(store)
    assert set(tmp_path.glob("feed/*/*/*.parquet")) == files
    assert store.unused_folders() == [str(min(files).parent)]

    store.record(
        alerts.union(alerts.withColumn("alert_id", F.lit("new"))),
        Delivery("overlapping"),
    )
    assert values(store.counters(), "alert_count") == [2]
    assert values(store.feed(), "alert_id") == ["new", "newest"]


def test_loads_and_backfills_prune_unaffected_date_partitions(spark, tmp_path):
    def load(name, *seconds):
        logs = make_logs_df(spark, [make_blocked_log(second) for second in seconds * 5])
        AlertStore(spark, tmp_path / "store").record(
            run_all_detectors(logs), Delivery(name)
        )
        return backfill.add_logs(
            logs, TableStore(spark, tmp_path / "history"), Delivery(name)
        )

    load("first", 0, -DAY)
    # Corrupt the previous day's files so that the next load fails if it reads any of them.
    previous_day_files = list(tmp_path.glob("*/*/*/[el]*_date=2026-03-06/*.parquet"))
    for path in previous_day_files:
        path.write_bytes(b"unreadable")
    assert len(previous_day_files) == 4 and load("second", 0, -55 * 365 * DAY)
