"""Recovery drill to verify that a crash causes no data loss on your own cluster and storage."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.sinks.alert_store import AlertStore
from wardline.sources.topic import FolderTopic
from wardline.streaming.detection import BatchReport, DetectionJob


class PlannedCrash(Exception):
    """Fails a job after its batch is stored but before its progress is checkpointed."""


def run_recovery_drill(records: DataFrame, work_dir: str) -> AlertStore:
    """Send `records` in two halves to a detection job that crashes on the first and restarts.

    Return the alert store, which must match that of an uninterrupted run.
    """
    topic = FolderTopic(f"{work_dir}/topic")
    job_args = (
        records.sparkSession,
        topic,
        f"{work_dir}/store",
        f"{work_dir}/checkpoint",
    )
    appended_micros = F.unix_micros("appended_at")
    median_micros = (
        records.agg(F.percentile_approx(appended_micros, 0.5, 100)).first()[0] or 0
    )

    records.where(appended_micros <= median_micros).write.mode("append").parquet(
        topic.path
    )
    try:
        DetectionJob(*job_args, on_batch=crash).catch_up()
    except StreamingQueryException as error:
        if PlannedCrash.__name__ not in str(error):
            raise
    records.where(appended_micros > median_micros).write.mode("append").parquet(
        topic.path
    )
    return DetectionJob(*job_args).catch_up().store


def crash(report: BatchReport) -> None:
    """An `on_batch` callback that fails the job."""
    raise PlannedCrash(f"after storing batch {report.batch_id}")
