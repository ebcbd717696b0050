"""Queries that run the detectors on stored logs and compute scores from their alerts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wardline import rules
from wardline.jobs.snapshots import write_alerts
from wardline.operators import detectors, scoring, site_rules
from wardline.operators.networks import NetworkLookup, aggregate_scores_by_network
from wardline.session import new_workspace_path
from wardline.sinks.table_store import TableStore
from wardline.sources.tables import read_logs, read_table


def brute_force_alerts(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = rules.BRUTE_FORCE.seconds,
    threshold: int = rules.BRUTE_FORCE.threshold,
) -> DataFrame:
    """Find sources blocked at least five times against one destination in a one-minute window."""
    rule = replace(rules.BRUTE_FORCE, seconds=window_seconds, threshold=threshold)
    return detectors.brute_force_alerts(read_logs(spark, data_dir), rule).drop(
        "window_end"
    )


def volume_alerts(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = rules.VOLUME.seconds,
    threshold: int = rules.VOLUME.threshold,
) -> DataFrame:
    """Find sources that transfer at least 10 MiB within a ten-second window."""
    rule = replace(rules.VOLUME, seconds=window_seconds, threshold=threshold)
    return detectors.volume_alerts(read_logs(spark, data_dir), rule).drop("window_end")


def tool_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests whose user agent matches a known attack tool."""
    return detectors.pattern_alerts(read_logs(spark, data_dir), [rules.TOOLS])


def sql_injection_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests whose path matches a SQL injection pattern."""
    return detectors.pattern_alerts(read_logs(spark, data_dir), [rules.SQL_INJECTION])


def xss_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests whose path matches a cross-site scripting pattern."""
    return detectors.pattern_alerts(read_logs(spark, data_dir), [rules.XSS])


def path_traversal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests whose path matches a path traversal pattern."""
    return detectors.pattern_alerts(read_logs(spark, data_dir), [rules.PATH_TRAVERSAL])


def pattern_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four rule families in one scan, with one alert per request and matching family."""
    return detectors.pattern_alerts(read_logs(spark, data_dir))


def all_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write alerts from all three detectors to one table, each with a stable ID."""
    store = TableStore(spark, new_workspace_path(spark, "alerts"))
    return write_alerts(read_logs(spark, data_dir), store)


def ip_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source IP's threat score, alert count, last-seen time and attack types."""
    return scoring.scoreboard(detectors.run_all_detectors(read_logs(spark, data_dir)))


def score_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate IP scores by the most specific network range that contains each IP."""
    networks = NetworkLookup(read_table(spark, data_dir, "network_ranges"))
    return aggregate_scores_by_network(ip_scoreboard(spark, data_dir), networks)


def target_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each destination's exposure, with its alert counts by type and its top attacker."""
    return scoring.compute_target_exposure(read_logs(spark, data_dir))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each source's alerts into incidents, splitting on gaps of over 30 minutes."""
    return scoring.sessionize_alerts(
        detectors.run_all_detectors(read_logs(spark, data_dir))
    )


def site_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the user-defined site rules; invalid rules are logged and skipped."""
    validation_result = site_rules.validate_rules(
        read_table(spark, data_dir, "site_rules")
    )
    return site_rules.apply_site_rules(
        read_logs(spark, data_dir), validation_result.usable
    )


def site_rule_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each IP's score and rank before and after adding the site rules."""
    built_in_alerts = detectors.run_all_detectors(read_logs(spark, data_dir))
    return site_rules.rescore(built_in_alerts, site_rule_alerts(spark, data_dir))
