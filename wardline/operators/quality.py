"""Data quality checks for log issues that cause missed detections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.logs import byte_count, is_allowed, is_blocked
from wardline.functions.times import MINUTE, seconds_between, utc_date


def build_quality_report(logs: DataFrame, max_delay_seconds: int = MINUTE) -> DataFrame:
    """Count total rows and rows failing each quality check, by received date and log type."""
    delay = seconds_between("timestamp", "received_at")
    is_unknown_action = ~is_blocked() & ~is_allowed()
    failure_conditions = {
        "no_time": F.isnull("timestamp"),
        "no_source": F.expr("coalesce(source_ip, '') = ''"),
        "no_dest": F.expr("coalesce(dest_ip, '') = ''"),
        "unreadable_bytes": byte_count().isNull(),
        "near_blocked": is_unknown_action
        & F.col("action").rlike(r"(?iu)^\s*blocked\s*\z"),
        "late_rows": delay > max_delay_seconds,
        "early_rows": delay < 0,
    }
    return logs.groupBy(utc_date("received_at").alias("received_date"), "log_type").agg(
        F.count("*").alias("log_rows"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ],
    )
