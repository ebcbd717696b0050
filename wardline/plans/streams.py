"""Streaming jobs, each run over a stored table until all available data is processed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.jobs.replay import replay
from wardline.rules import VOLUME
from wardline.session import new_workspace_path
from wardline.sinks.alert_store import COUNTERS, METADATA
from wardline.sinks.database import DatabaseMirror
from wardline.sinks.table_store import TableStore
from wardline.sources.tables import (
    get_max_timestamp,
    read_logs,
    read_table,
    stream_table,
    table_path,
)
from wardline.sources.topic import FolderTopic, Topic
from wardline.streaming.allowlist import AllowlistJob
from wardline.streaming.archive import ArchiveJob
from wardline.streaming.blocklist import BlocklistJob
from wardline.streaming.breaches import BreachJob
from wardline.streaming.detection import DetectionJob
from wardline.streaming.early_warnings import EarlyWarningJob
from wardline.streaming.final_windows import DEFAULT_LATENESS, BruteForceJob, VolumeJob
from wardline.streaming.ingest import IngestJob
from wardline.streaming.late_logs import LateLogJob
from wardline.streaming.per_batch import PerBatchJob
from wardline.streaming.recovery import run_recovery_drill
from wardline.streaming.throttle import ThrottleJob

# Exceeds any possible gap between log timestamps, so historical replays drop no rows as late.
UNBOUNDED_LATENESS = timedelta(days=366 * 10_000)


def detect_stream_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detection job on topic records with a valid timestamp and return the scores."""
    job = DetectionJob(
        spark,
        _get_topic(data_dir),
        *_new_store_and_checkpoint_paths(spark, "detect"),
        decoding="cleaned",
    )
    return job.catch_up().store.scoreboard()


def detect_stream_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detection job on all records, with or without a timestamp, and return the scores."""
    job = DetectionJob(
        spark,
        _get_topic(data_dir),
        *_new_store_and_checkpoint_paths(spark, "detect"),
        decoding="lenient",
    )
    return job.catch_up().store.scoreboard()


def detect_stream_from_latest(
    spark: SparkSession, data_dir: str, started_at: datetime | None = None
) -> DataFrame:
    """Run the lenient job as if first started at `started_at`, skipping the earlier backlog.

    `started_at` defaults to 72 hours before the topic's latest record.
    """
    topic = _get_topic(data_dir)
    start_time = started_at or get_max_timestamp(
        topic.read(spark), "appended_at"
    ) - timedelta(hours=72)
    job = DetectionJob(
        spark,
        topic,
        *_new_store_and_checkpoint_paths(spark, "detect"),
        decoding="lenient",
        start=start_time,
    )
    return job.catch_up().store.scoreboard()


def detect_stream_per_batch(
    spark: SparkSession, data_dir: str, batch_size: int = 100
) -> DataFrame:
    """Run the detectors on each batch of offsets independently and return the stored alerts."""
    paths = _new_store_and_checkpoint_paths(spark, "detect-per-batch")
    return (
        PerBatchJob(spark, _get_topic(data_dir), *paths, batch_size=batch_size)
        .catch_up()
        .alerts()
    )


def detect_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the detection job after a write, restart it and return the duplicate-free feed."""
    records_df = read_table(spark, data_dir, "topic_records")
    feed_df = run_recovery_drill(
        records_df, new_workspace_path(spark, "restart-drill")
    ).feed()
    return feed_df.select(
        "alert_id", "ip_source", "attack_type", "severity", "event_time", "detected_at"
    )


def detect_live_broker_to_store(
    spark: SparkSession,
    data_dir: str,
    topic: Topic | None = None,
    database: DatabaseMirror | None = None,
) -> DataFrame:
    """Run the live detection job on a five-second trigger until idle, mirroring to a database.

    Return the scores stored in the database. `topic` defaults to the stored records, and
    `database` defaults to a Parquet directory. Use `wardline detect` to run indefinitely.
    """
    path_template = f"{new_workspace_path(spark, 'mirror')}/{{table}}"
    database = database or DatabaseMirror("parquet", {"path": path_template})
    job = DetectionJob(
        spark,
        topic or _get_topic(data_dir),
        *_new_store_and_checkpoint_paths(spark, "live"),
        mirror=database,
    )
    job.run_until_idle()
    if not job.store.version:
        return job.store.scoreboard()
    counters_df, metadata_df = (
        database.read(spark, table) for table in (COUNTERS, METADATA)
    )
    return counters_df.join(metadata_df, "ip_source").where("alert_count > 0")


def csv_to_alert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the CSV exports to a topic, run the detection job on it and return the scores."""
    workspace = new_workspace_path(spark, "replay")
    topic = FolderTopic(f"{workspace}/topic")
    replay(
        read_table(spark, data_dir, "csv_lines"), topic, TableStore(spark, workspace)
    )
    return (
        DetectionJob(spark, topic, *_new_store_and_checkpoint_paths(spark, "detect"))
        .catch_up()
        .store.scoreboard()
    )


def stream_brute_force(
    spark: SparkSession, data_dir: str, lateness: timedelta = UNBOUNDED_LATENESS
) -> DataFrame:
    """Detect brute force with stateful counts, emitting one final alert per window."""
    job = BruteForceJob(
        _stream_logs(spark, data_dir),
        *_new_store_and_checkpoint_paths(spark, "brute-force"),
        lateness=lateness,
    )
    return job.finish().alerts()


def stream_volume(
    spark: SparkSession, data_dir: str, lateness: timedelta = UNBOUNDED_LATENESS
) -> DataFrame:
    """Detect volume attacks with stateful totals, emitting one final alert per window."""
    job = VolumeJob(
        _stream_logs(spark, data_dir),
        *_new_store_and_checkpoint_paths(spark, "volume"),
        lateness=lateness,
    )
    return job.finish().alerts()


def stream_sliding_volume(
    spark: SparkSession,
    data_dir: str,
    lateness: timedelta = UNBOUNDED_LATENESS,
    slide_seconds: int = 5,
) -> DataFrame:
    """Detect volume attacks in sliding windows; `aligned` flags those matching tumbling windows."""
    job_args = (
        _stream_logs(spark, data_dir),
        *_new_store_and_checkpoint_paths(spark, "sliding-volume"),
    )
    job = VolumeJob(*job_args, lateness=lateness, slide_seconds=slide_seconds)
    is_aligned = (F.unix_seconds("window_start") % VOLUME.seconds == 0).alias("aligned")
    columns = (
        "window_start",
        "source_ip",
        "volume_transferred",
        is_aligned,
        "alert_type",
        "severity",
    )
    return job.finish().alerts().select(*columns)


def stream_early_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a warning on the row where a window reaches its threshold, before the window closes."""
    job = EarlyWarningJob(
        _stream_logs(spark, data_dir),
        *_new_store_and_checkpoint_paths(spark, "early-warnings"),
    )
    return job.catch_up().warnings()


def stream_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into the log table used by batch queries, adding IDs and arrival times."""
    workspace = new_workspace_path(spark, "ingest")
    records_df = stream_table(spark, data_dir, "topic_records")
    IngestJob(
        records_df, table_path(workspace, "network_logs"), f"{workspace}/checkpoint"
    ).catch_up()
    return read_logs(spark, workspace)


def stream_log_archive(
    spark: SparkSession, data_dir: str, lateness: timedelta = UNBOUNDED_LATENESS
) -> DataFrame:
    """Archive the topic to a cleaned, date-partitioned table, deduplicating resent records."""
    records_df = stream_table(spark, data_dir, "topic_records")
    return (
        ArchiveJob(
            records_df,
            *_new_store_and_checkpoint_paths(spark, "archive"),
            lateness=lateness,
        )
        .catch_up()
        .archive()
    )


def stream_late_logs(
    spark: SparkSession, data_dir: str, lateness: timedelta = DEFAULT_LATENESS
) -> DataFrame:
    """Capture rows that exceed a streaming detector's allowed lateness (ten minutes by default)."""
    job = LateLogJob(
        _stream_logs(spark, data_dir),
        *_new_store_and_checkpoint_paths(spark, "late-logs"),
        lateness=lateness,
    )
    late_df = job.catch_up().late_logs().withColumnRenamed("timestamp", "event_time")
    return late_df.select(
        "log_id",
        "source_ip",
        "event_time",
        "received_at",
        "high_mark",
        "behind_seconds",
    )


def stream_alert_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notify at most once in ten minutes per source and pattern type; count suppressed alerts."""
    job = ThrottleJob(
        _stream_logs(spark, data_dir),
        *_new_store_and_checkpoint_paths(spark, "throttle"),
    )
    return job.catch_up().notifications()


def stream_allowlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check pattern alerts against the trusted networks, and set aside those from inside them."""
    ranges_df = read_table(spark, data_dir, "network_ranges")
    job = AllowlistJob(
        _stream_logs(spark, data_dir),
        *_new_store_and_checkpoint_paths(spark, "allowlist"),
        ranges=ranges_df,
    )
    return job.catch_up().alerts()


def stream_breach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when brute force is followed by an allowed connection between the same IPs."""
    return (
        BreachJob(
            _stream_logs(spark, data_dir),
            *_new_store_and_checkpoint_paths(spark, "breaches"),
        )
        .finish()
        .breaches()
    )


def stream_blocklist(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Maintain a running score per IP over the alert feed and blocklist IPs that reach `limit`."""
    feed_df = stream_table(spark, data_dir, "alert_feed")
    return (
        BlocklistJob(
            feed_df, *_new_store_and_checkpoint_paths(spark, "blocklist"), limit=limit
        )
        .catch_up()
        .scoreboard()
    )


def _get_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "topic_records"))


def _stream_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "network_logs")


def _new_store_and_checkpoint_paths(
    spark: SparkSession, purpose: str
) -> tuple[str, str]:
    """Return the store and checkpoint paths for a new workspace."""
    workspace = new_workspace_path(spark, purpose)
    return f"{workspace}/store", f"{workspace}/checkpoint"
