"""Registry of named views for reading a job's stored output without running the job."""

from collections.abc import Callable
from operator import methodcaller

from pyspark.sql import DataFrame

from wardline.jobs.backfill import MAINTAINED_ALERTS, stored_alerts
from wardline.jobs.csv_load import LOADED_LOGS
from wardline.jobs.replay import REJECTED_LINES, REPLAYED_FILES
from wardline.jobs.retention import FEED_ARCHIVE
from wardline.jobs.snapshots import QUARANTINE
from wardline.sinks.alert_store import COUNTERS, METADATA, AlertStore
from wardline.streaming.allowlist import CHECKED_ALERTS
from wardline.streaming.archive import LOG_ARCHIVE
from wardline.streaming.blocklist import BLOCKLIST, RUNNING_SCORES
from wardline.streaming.breaches import BREACHES
from wardline.streaming.early_warnings import WARNINGS
from wardline.streaming.final_windows import BruteForceJob, VolumeJob
from wardline.streaming.late_logs import LATE_LOGS
from wardline.streaming.throttle import NOTIFICATIONS

_PLAIN_TABLES = (
    COUNTERS,
    METADATA,
    FEED_ARCHIVE,
    LOADED_LOGS,
    REJECTED_LINES,
    REPLAYED_FILES,
    QUARANTINE,
    LOG_ARCHIVE,
    BruteForceJob.table,
    VolumeJob.table,
    WARNINGS,
    BREACHES,
    LATE_LOGS,
    NOTIFICATIONS,
    CHECKED_ALERTS,
    RUNNING_SCORES,
    BLOCKLIST,
)

VIEWS: dict[str, Callable[[AlertStore], DataFrame]] = {
    "scoreboard": AlertStore.scoreboard,
    "feed": AlertStore.feed,
    MAINTAINED_ALERTS.name: stored_alerts,
    **{table.name: methodcaller("read", table) for table in _PLAIN_TABLES},
}
