"""Check that jobs with bounded lateness emit results and evict state as the watermark advances.

All traffic is synthetic.
"""

from datetime import timedelta

from tests.rough_data import DAY, HOUR
from tests.support import (
    PAST_OFFSET_SECONDS,
    MIB,
    START,
    at,
    make_blocked_log,
    append_to_table,
    make_log,
    record,
    make_transfer_log,
    values,
)
from wardline.sources.tables import stream_table
from wardline.streaming.archive import ArchiveJob
from wardline.streaming.breaches import PENDING_OUTCOMES, BreachJob
from wardline.streaming.early_warnings import EarlyWarningJob
from wardline.streaming.final_windows import BruteForceJob, VolumeJob

PRE_EPOCH_OFFSET_SECONDS = -START.timestamp() - DAY
FUTURE_OFFSET_SECONDS = 36_500 * DAY


def run(job_type, spark, base_dir, *deliveries, table="network_logs", **options):
    """Append and process each delivery as one micro-batch, with ten minutes of allowed lateness."""
    for rows in deliveries:
        append_to_table(base_dir, table, rows)
    job_args = (
        stream_table(spark, base_dir, table, 1),
        f"{base_dir}/store",
        f"{base_dir}/checkpoint",
    )
    return job_type(*job_args, lateness=timedelta(minutes=10), **options).catch_up()


def make_blocked_burst(offset_seconds, attempts=5):
    return [
        make_blocked_log(PAST_OFFSET_SECONDS + offset_seconds) for _ in range(attempts)
    ]


def test_closed_window_is_emitted_once_and_state_is_evicted(spark, tmp_path):
    clock_skewed_logs = [
        make_blocked_log(offset)
        for offset in (PRE_EPOCH_OFFSET_SECONDS, FUTURE_OFFSET_SECONDS) * 7
    ]
    job = run(
        BruteForceJob, spark, tmp_path, [*make_blocked_burst(0), *clock_skewed_logs]
    )
    assert job.alerts().collect() == []

    job = run(
        BruteForceJob,
        spark,
        tmp_path,
        [*make_blocked_burst(59, 1), *make_blocked_burst(HOUR)],
    )
    assert values(job.alerts(), "window_start", "attempts") == [
        (at(PAST_OFFSET_SECONDS), 6)
    ]
    state_df = spark.read.format("statestore").load(job.checkpoint)
    open_window_starts = values(state_df.select("key.window.start"), "start")
    assert open_window_starts == [
        at(PRE_EPOCH_OFFSET_SECONDS),
        at(PAST_OFFSET_SECONDS + HOUR),
        at(FUTURE_OFFSET_SECONDS),
    ]

    job.close_windows()
    job = run(
        BruteForceJob,
        spark,
        tmp_path,
        [
            *make_blocked_burst(0),
            *make_blocked_burst(2 * HOUR, 8),
            *make_blocked_burst(DAY, 1),
        ],
    )
    assert values(job.alerts(), "attempts") == [5, 6, 7, 7, 8]
    assert job.dropped_as_late == 1


def test_sliding_windows_detect_burst_across_window_boundary(spark, tmp_path):
    batches = [make_transfer_log(9, 6 * MIB)], [make_transfer_log(10, 6 * MIB)]
    job = run(VolumeJob, spark, tmp_path, *batches, slide_seconds=5)
    job.close_windows()
    assert values(job.alerts(), "window_start", "volume_transferred") == [
        (at(5), 12 * MIB)
    ]


def test_warning_is_emitted_immediately_and_never_retracted_or_duplicated(
    spark, tmp_path
):
    first_batch = [
        make_transfer_log(0, 9 * MIB),
        make_transfer_log(1, 2 * MIB, log_id=-7),
        make_transfer_log(2, -5 * MIB),
    ]
    for rows in (first_batch, [make_transfer_log(3, 8 * MIB)]):
        job = run(EarlyWarningJob, spark, tmp_path, rows)
        assert values(job.warnings(), "log_id", "total") == [(-7, 11 * MIB)]


def test_archive_evicts_expired_state_and_keeps_clock_skewed_events(spark, tmp_path):
    time_offsets = [
        PRE_EPOCH_OFFSET_SECONDS,
        PAST_OFFSET_SECONDS,
        PAST_OFFSET_SECONDS + HOUR,
        FUTURE_OFFSET_SECONDS,
    ]
    pre_epoch, old, new, future = (record(make_log(offset)) for offset in time_offsets)
    deliveries = [old, future, old], [old, pre_epoch], [future, new, pre_epoch]
    job = run(ArchiveJob, spark, tmp_path, *deliveries, table="topic_records")

    assert values(job.archive(), "timestamp") == [at(offset) for offset in time_offsets]
    state_keys_df = spark.read.format("statestore").load(job.checkpoint).select("key.*")
    assert at(PAST_OFFSET_SECONDS) not in values(state_keys_df, "timestamp")


def test_breach_is_emitted_only_after_watermark_passes(spark, tmp_path):
    job = run(
        BreachJob,
        spark,
        tmp_path,
        [make_log(PAST_OFFSET_SECONDS + 300), make_log(FUTURE_OFFSET_SECONDS)],
        make_blocked_burst(0),
    )
    assert job.breaches().collect() == []

    earlier_success = make_log(PAST_OFFSET_SECONDS + 200)
    later_row = make_log(PAST_OFFSET_SECONDS + 2 * HOUR)
    job = run(
        BreachJob,
        spark,
        tmp_path,
        [earlier_success],
        [later_row],
        [make_log(PAST_OFFSET_SECONDS + DAY)],
    )
    assert values(job.breaches(), "attempts", "success_time") == [
        (5, at(PAST_OFFSET_SECONDS + 200))
    ]
    pending_df = job.store.read(PENDING_OUTCOMES)
    assert values(pending_df, "timestamp") == [
        at(PAST_OFFSET_SECONDS + DAY),
        at(FUTURE_OFFSET_SECONDS),
    ]
    assert run(BreachJob, spark, tmp_path, make_blocked_burst(0)).dropped_as_late == 1


def test_pending_outcomes_are_pre_aggregated(spark, tmp_path):
    burst_logs = [
        *(make_blocked_log(PAST_OFFSET_SECONDS + n % 60) for n in range(300)),
        *(make_log(PAST_OFFSET_SECONDS) for _ in range(50)),
    ]
    job = run(BreachJob, spark, tmp_path, burst_logs)
    assert values(job.store.read(PENDING_OUTCOMES), "allowed", "rows") == [
        (False, 300),
        (True, 50),
    ]
