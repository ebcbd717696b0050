"""Tests that early warnings identify the row that crosses a threshold. All traffic is synthetic."""

from unittest.mock import patch

import pytest

from tests.support import (
    MIB,
    make_blocked_log,
    append_to_table,
    make_log,
    physical_plan,
    make_transfer_log,
    values,
)
from wardline.operators.skew import with_running_total
from wardline.sinks.table_store import TableStore
from wardline.sources.tables import stream_table
from wardline.streaming import early_warnings


def make_blocked_burst():
    return [make_blocked_log(second, log_id=-second) for second in range(7)]


def flood():
    """Build a hot key: more attempts than fit in one block, all with the same arrival time."""
    log_ids = range(10**9, 10**9 + early_warnings._IDS_PER_BLOCK + 1)
    return [
        make_blocked_log(0, source_ip="flood", log_id=log_id)
        for log_id in reversed(log_ids)
    ]


def run(spark, data_dir, *deliveries):
    for rows in deliveries:
        append_to_table(data_dir, "network_logs", rows)
    logs_df = stream_table(spark, data_dir, "network_logs", 1)
    job = early_warnings.EarlyWarningJob(
        logs_df, f"{data_dir}/store", f"{data_dir}/checkpoint"
    )
    return job.catch_up().warnings()


@pytest.fixture
def cut_into_blocks(monkeypatch):
    """Capture the source IPs whose running totals are computed in blocks."""
    source_ips = set()

    def spy_running_total(df, *args, blocks, **kwargs):
        if blocks:
            source_ips.update(
                values(df.select("window.source_ip").distinct(), "source_ip")
            )
        return with_running_total(df, *args, blocks=blocks, **kwargs)

    monkeypatch.setattr(early_warnings, "with_running_total", spy_running_total)
    return source_ips


def test_rows_are_sorted_once_without_skew(spark, tmp_path):
    with patch.object(
        TableStore, "commit", autospec=True, side_effect=TableStore.commit
    ) as mock_commit:
        warnings_df = run(spark, tmp_path, make_blocked_burst())
    assert values(warnings_df, "log_id", "total") == [(-4, 5)]
    plan = physical_plan(mock_commit.call_args.kwargs["add"][early_warnings.WARNINGS])
    assert plan.count(") Window\n") == 1


def test_only_hot_keys_are_split_into_blocks(spark, tmp_path, cut_into_blocks):
    warnings_df = run(spark, tmp_path, [*make_blocked_burst(), *flood()])
    assert values(warnings_df, "log_id", "total") == [(-4, 5), (10**9 + 4, 5)]
    assert cut_into_blocks == {"flood"}


@pytest.mark.parametrize("others", [list, flood], ids=["alone", "beside a flood"])
def test_skew_does_not_change_warnings_for_null_duplicate_and_malformed_rows(
    spark, tmp_path, others
):
    null_ip_row = make_blocked_log(0, source_ip=None, dest_ip=None, log_id=-1)
    duplicate_row = make_transfer_log(1, 6 * MIB, log_id=-2)
    malformed_rows = [
        make_log(None),
        make_transfer_log(0, "unreadable"),
        make_log(0, bytes_transferred=None),
    ]
    nulls_last_rows = [
        make_transfer_log(
            0, 6 * MIB, source_ip="no arrival", log_id=-4, received_at=None
        ),
        make_transfer_log(0, 5 * MIB, source_ip="no arrival", log_id=-3),
        make_transfer_log(0, 6 * MIB, source_ip="no id", log_id=None),
        make_transfer_log(0, 5 * MIB, source_ip="no id"),
    ]
    last_batch = [
        *[null_ip_row, duplicate_row] * 3,
        *malformed_rows,
        *nulls_last_rows,
        *others(),
    ]
    warnings_df = run(spark, tmp_path, [null_ip_row] * 3, [], last_batch)
    non_skewed_df = warnings_df.where("source_ip IS DISTINCT FROM 'flood'")
    assert values(non_skewed_df, "source_ip", "dest_ip", "log_id", "total") == [
        (None, None, -1, 5),
        ("10.0.0.1", None, -2, 12 * MIB),
        ("no arrival", None, -4, 11 * MIB),
        ("no id", None, None, 11 * MIB),
    ]
