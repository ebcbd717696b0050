"""Threat hunting queries: detection evasion, attack chains, campaigns and lateral movement."""

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import graphs, hunting, investigation, similarity
from wardline.plans.detection import ip_scoreboard
from wardline.sources.tables import read_logs


def encoded_attack_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect attacks that evade the path rules using percent-encoding or uppercase letters."""
    return hunting.detect_encoded_attacks(read_logs(spark, data_dir))


def rolling_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect five blocked attempts in a rolling 60-second window, even across minute boundaries."""
    return hunting.detect_rolling_brute_force(read_logs(spark, data_dir))


def distributed_brute_force(
    spark: SparkSession, data_dir: str, min_sources: int = 5
) -> DataFrame:
    """Find destinations attacked by many sources in one minute, regardless of per-source counts."""
    return hunting.detect_distributed_brute_force(
        read_logs(spark, data_dir), min_sources
    )


def host_sweeps(
    spark: SparkSession, data_dir: str, min_destinations: int = 10
) -> DataFrame:
    """Detect network scans: sources that contact many destinations in one minute."""
    return hunting.detect_host_sweeps(read_logs(spark, data_dir), min_destinations)


def beaconing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible C2 beaconing: sources that contact a destination at regular intervals."""
    return hunting.detect_beaconing(read_logs(spark, data_dir))


def volume_baseline_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a source transfers more than 20 times its baseline volume."""
    return hunting.detect_volume_outliers(read_logs(spark, data_dir))


def attack_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attack chains: a tool scan, then an exploit attempt, then a large transfer."""
    return investigation.find_attack_chains(read_logs(spark, data_dir))


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the source's activity in the five minutes before and after each window alert."""
    return investigation.alert_context(read_logs(spark, data_dir))


def attack_campaigns(
    spark: SparkSession, data_dir: str, max_senders: int = 5
) -> DataFrame:
    """Group attackers into campaigns by the rare attack requests they share."""
    return graphs.attack_campaigns(read_logs(spark, data_dir), max_senders)


def lateral_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the hosts that an intruder could have reached over SSH after a breach."""
    return graphs.lateral_movement(read_logs(spark, data_dir))


def host_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hosts by exposure, propagating threat scores along allowed connections."""
    return graphs.compute_host_risk(
        read_logs(spark, data_dir), ip_scoreboard(spark, data_dir)
    )


def similar_scanners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scanner pairs that request nearly the same paths, suggesting a shared wordlist."""
    return similarity.similar_scanners(read_logs(spark, data_dir))
