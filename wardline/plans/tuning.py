"""Reports for tuning rules, thresholds and batch sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardline.jobs.snapshots import write_batch_metrics, write_source_sketches
from wardline.operators import batches, delivery, sketches, tuning
from wardline.session import new_workspace_path
from wardline.sinks.table_store import TableStore
from wardline.sources.tables import read_logs, read_table


def rule_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total, exclusive and benign hits for each built-in pattern."""
    return tuning.count_rule_hits(read_logs(spark, data_dir))


def detector_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for each alert type against the logs' threat labels."""
    return tuning.detector_accuracy(read_logs(spark, data_dir))


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    attempt_thresholds: Sequence[int] = tuning.ATTEMPT_THRESHOLDS,
    volume_thresholds: Sequence[int] = tuning.VOLUME_THRESHOLDS,
) -> DataFrame:
    """Count the alerts and flagged sources for each candidate window threshold."""
    return tuning.sweep_thresholds(
        read_logs(spark, data_dir), attempt_thresholds, volume_thresholds
    )


def lateness_sweep(
    spark: SparkSession, data_dir: str, waits: Sequence[int] = delivery.WAIT_SECONDS
) -> DataFrame:
    """Count the rows and window alerts that a stream would lose for each allowed lateness."""
    return delivery.sweep_allowed_lateness(read_logs(spark, data_dir), waits)


def resend_inflated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List window alerts that include duplicate rows and whether they fire after deduplication."""
    return delivery.find_alerts_with_duplicates(read_logs(spark, data_dir))


def batch_metrics(
    spark: SparkSession, data_dir: str, batch_size: int = batches.BATCH_SIZE
) -> DataFrame:
    """Write a table of record, valid row and alert counts for each batch of the topic."""
    store = TableStore(spark, new_workspace_path(spark, "batch-metrics"))
    return write_batch_metrics(
        read_table(spark, data_dir, "topic_records"), store, batch_size
    )


def batch_previews(
    spark: SparkSession, data_dir: str, batch_size: int = batches.BATCH_SIZE
) -> DataFrame:
    """Return a preview of each batch: three input rows and five alerts per detector."""
    return batches.batch_previews(
        read_table(spark, data_dir, "topic_records"), batch_size
    )


def batch_boundary_report(
    spark: SparkSession, data_dir: str, batch_size: int = batches.BATCH_SIZE
) -> DataFrame:
    """Report which window alerts per-batch detection would miss, detect or duplicate."""
    return batches.audit_batch_boundaries(
        read_table(spark, data_dir, "topic_records"), batch_size
    )


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of bytes per source and window to tune the volume threshold."""
    return sketches.estimate_volume_quantiles(read_logs(spark, data_dir))


def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each destination's distinct sources per day and overall, from stored sketches."""
    store = TableStore(spark, new_workspace_path(spark, "source-sketches"))
    return sketches.estimate_distinct_sources(
        write_source_sketches(read_logs(spark, data_dir), store)
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IPs, user agents and paths that each account for at least 1% of the traffic."""
    return sketches.find_heavy_hitters(read_logs(spark, data_dir))
