"""Check that streaming results are independent of micro-batch boundaries, restarts and crashes."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from tests.rough_data import generate_dirty_tables
from tests.support import assert_matches_sql, append_to_table
from wardline.plans.streams import UNBOUNDED_LATENESS
from wardline.sources.tables import read_table, stream_table, table_path
from wardline.sources.topic import FolderTopic
from wardline.streaming.allowlist import AllowlistJob
from wardline.streaming.archive import ArchiveJob
from wardline.streaming.blocklist import BlocklistJob
from wardline.streaming.breaches import BreachJob
from wardline.streaming.detection import DetectionJob, TopicJob
from wardline.streaming.early_warnings import EarlyWarningJob
from wardline.streaming.final_windows import BruteForceJob, VolumeJob
from wardline.streaming.late_logs import LateLogJob
from wardline.streaming.per_batch import PerBatchJob
from wardline.streaming.throttle import ThrottleJob

ARRIVAL_COLUMNS = {
    "network_logs": "received_at",
    "topic_records": "appended_at",
    "alert_feed": "detected_at",
}


@dataclass
class StreamCase:
    job_type: type
    table: str
    result: Callable
    options: Callable = lambda spark, data_dir: {}

    def job(self, spark, base_dir):
        data_dir = f"{base_dir}/data"
        paths = (f"{base_dir}/store", f"{base_dir}/checkpoint")
        options = self.options(spark, data_dir)
        if issubclass(self.job_type, TopicJob):
            topic = FolderTopic(table_path(data_dir, self.table))
            return self.job_type(spark, topic, *paths, batch_limit=1, **options)
        return self.job_type(
            stream_table(spark, data_dir, self.table, 1), *paths, **options
        )


def never_late(spark, data_dir):
    return {"lateness": UNBOUNDED_LATENESS}


CASES = {
    "detect_stream_lenient": StreamCase(
        DetectionJob,
        "topic_records",
        lambda job: job.store.scoreboard(),
        lambda spark, data_dir: {"decoding": "lenient"},
    ),
    "detect_stream_restart": StreamCase(
        DetectionJob, "topic_records", lambda job: job.store.feed()
    ),
    "detect_stream_per_batch": StreamCase(
        PerBatchJob, "topic_records", PerBatchJob.alerts
    ),
    "stream_brute_force": StreamCase(
        BruteForceJob, "network_logs", BruteForceJob.alerts, never_late
    ),
    "stream_volume": StreamCase(
        VolumeJob, "network_logs", VolumeJob.alerts, never_late
    ),
    "stream_early_warnings": StreamCase(
        EarlyWarningJob, "network_logs", EarlyWarningJob.warnings
    ),
    "stream_log_archive": StreamCase(
        ArchiveJob, "topic_records", ArchiveJob.archive, never_late
    ),
    "stream_late_logs": StreamCase(
        LateLogJob,
        "network_logs",
        lambda job: job.late_logs().withColumnRenamed("timestamp", "event_time"),
    ),
    "stream_alert_throttle": StreamCase(
        ThrottleJob, "network_logs", ThrottleJob.notifications
    ),
    "stream_allowlist_filter": StreamCase(
        AllowlistJob,
        "network_logs",
        AllowlistJob.alerts,
        lambda spark, data_dir: {
            "ranges": read_table(spark, data_dir, "network_ranges")
        },
    ),
    "stream_breach_alerts": StreamCase(BreachJob, "network_logs", BreachJob.breaches),
    "stream_blocklist": StreamCase(BlocklistJob, "alert_feed", BlocklistJob.scoreboard),
}


def split_at_arrival_ties(rows, arrival_col, pieces):
    """Rows in arrival order, cut only between rows that arrive at the same instant."""
    tie_indices = [
        i
        for i in range(1, len(rows))
        if rows[i][arrival_col] == rows[i - 1][arrival_col]
    ]
    boundaries = [tie_indices[len(tie_indices) * i // pieces] for i in range(1, pieces)]
    return [rows[start:end] for start, end in pairwise([0, *boundaries, len(rows)])]


def fail():
    raise RuntimeError("power cut")


@pytest.mark.parametrize("name", CASES)
def test_stream_matches_sql_across_batches_restarts_and_crash(
    spark, tmp_path, side_by_side, name
):
    side_by_side(lambda name: run_in_micro_batches(spark, tmp_path / name, name))


def run_in_micro_batches(spark, base_dir, name):
    case = CASES[name]
    data_dir = base_dir / "data"
    tables = generate_dirty_tables(seed=2)
    append_to_table(data_dir, "network_ranges", tables["network_ranges"])
    first_batch, second_batch, *remaining_batches = split_at_arrival_ties(
        tables[case.table], ARRIVAL_COLUMNS[case.table], pieces=6
    )

    append_to_table(data_dir, case.table, first_batch)
    case.job(spark, base_dir).catch_up()

    append_to_table(data_dir, case.table, second_batch)
    failing_job = case.job(spark, base_dir)
    failing_job.after_batch = fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        failing_job.catch_up()

    for batch in ([], *remaining_batches):
        append_to_table(data_dir, case.table, batch)
    recovered_job = case.job(spark, base_dir).finish()
    assert_matches_sql(case.result(recovered_job), data_dir, name)

    rerun_job = case.job(spark, base_dir).finish()
    assert_matches_sql(case.result(rerun_job), data_dir, name)
