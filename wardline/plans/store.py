"""Alert table maintenance. Tables in the data directory are copied, never modified in place."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.times import utc_date
from wardline.jobs import backfill, migration, retention
from wardline.operators.detectors import run_all_detectors
from wardline.session import new_workspace_path
from wardline.sinks.alert_store import COUNTERS, FEED, METADATA, AlertStore
from wardline.sinks.table_store import Delivery, TableStore
from wardline.sources.tables import (
    get_max_timestamp,
    read_alert_tables,
    read_logs,
    read_table,
)

_STORED_LOGS = Delivery("stored logs")


def upsert_ip_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert detected alerts into the per-IP counters and return each row with its outcome."""
    existing_df = read_table(spark, data_dir, "ip_counters")
    store = AlertStore(spark, new_workspace_path(spark, "counters"))
    store.take_over(counters=existing_df)
    store.record(
        run_all_detectors(read_logs(spark, data_dir)), _STORED_LOGS, [COUNTERS]
    )
    outcome = (
        F.when(F.isnull("earlier_count"), "inserted")
        .when(F.col("alert_count") != F.col("earlier_count"), "updated")
        .otherwise("unchanged")
    )
    return (
        store.counters()
        .join(
            existing_df.selectExpr("ip_source", "alert_count AS earlier_count"),
            "ip_source",
            "left",
        )
        .select(*COUNTERS.columns, outcome.alias("outcome"))
    )


def upsert_ip_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert detected alerts into the per-IP metadata: last-seen timestamp and attack types."""
    store = AlertStore(spark, new_workspace_path(spark, "metadata"))
    store.take_over(metadata=read_table(spark, data_dir, "ip_metadata"))
    store.record(
        run_all_detectors(read_logs(spark, data_dir)), _STORED_LOGS, [METADATA]
    )
    return store.metadata()


def append_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append detected alerts to the live feed exactly once and return the full feed."""
    store = AlertStore(spark, new_workspace_path(spark, "feed"))
    store.take_over(feed=read_table(spark, data_dir, "alert_feed"))
    store.record(run_all_detectors(read_logs(spark, data_dir)), _STORED_LOGS, [FEED])
    return (
        store.feed()
        .withColumn("is_new", F.col("version") == store.version)
        .drop("version")
    )


def migrate_alert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the three alert tables, repair crash inconsistencies and return the scores."""
    store = AlertStore(spark, new_workspace_path(spark, "migration"))
    migration.migrate(*read_alert_tables(spark, data_dir), store)
    return store.scoreboard()


def alert_feed_retention(
    spark: SparkSession, data_dir: str, keep_days: int = retention.KEEP_DAYS
) -> DataFrame:
    """Roll up alerts older than `keep_days` into a daily archive; return the feed and archive."""
    store = AlertStore(spark, new_workspace_path(spark, "retention"))
    store.take_over(feed=read_table(spark, data_dir, "alert_feed"))
    retention.apply_retention(store, keep_days)
    return retention.union_feed_and_archive(store)


def late_log_backfill(
    spark: SparkSession, data_dir: str, cut: datetime | None = None
) -> DataFrame:
    """Store alerts for logs received before `cut`, then backfill them with the remaining logs.

    The cutoff defaults to 72 hours before the latest `received_at`.
    """
    logs_df = read_logs(spark, data_dir)
    is_before_cutoff = F.col("received_at") < (
        cut or get_max_timestamp(logs_df, "received_at") - timedelta(hours=72)
    )
    store = TableStore(spark, new_workspace_path(spark, "backfill"))
    backfill.add_logs(
        logs_df.where(is_before_cutoff), store, Delivery("before the cut")
    )
    backfill.add_logs(
        logs_df.where(~is_before_cutoff), store, Delivery("from the cut on")
    )
    return backfill.stored_alerts(store).select(
        "alert_type",
        "source_ip",
        "dest_ip",
        "event_time",
        "log_id",
        "attempts",
        "volume_transferred",
        utc_date("event_time").alias("alert_date"),
        "outcome",
    )
