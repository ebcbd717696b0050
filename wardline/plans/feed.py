"""Dashboard queries and consistency checks for the stored alert feed."""

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import feed_reports
from wardline.sources.tables import get_max_timestamp, read_alert_tables, read_table


def alert_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored alerts by day, attack type and severity, with subtotals."""
    return feed_reports.rollup(read_table(spark, data_dir, "alert_feed"))


def top_attackers_daily(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return each day's highest-scoring IPs (ten by default) with their previous day's score."""
    return feed_reports.get_top_attackers(
        read_table(spark, data_dir, "alert_feed"), places
    )


def latest_alerts_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's five latest alerts with its stored score and last-seen time."""
    return feed_reports.get_latest_alerts(*read_alert_tables(spark, data_dir))


def decayed_threat_scores(
    spark: SparkSession, data_dir: str, half_life_days: float = 7
) -> DataFrame:
    """Score IPs with exponential time decay, relative to the feed's latest alert."""
    feed = read_table(spark, data_dir, "alert_feed")
    return feed_reports.compute_decayed_scores(
        feed, get_max_timestamp(feed, "detected_at"), half_life_days
    )


def store_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs whose counters or metadata are missing or lag behind the alert feed."""
    return feed_reports.find_store_inconsistencies(*read_alert_tables(spark, data_dir))
