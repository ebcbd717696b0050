"""Per-address alert aggregations: attacker scores, incidents and target exposure."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.alerts import severity_of_weight, weight
from wardline.functions.times import MINUTE, seconds_between, time_bucket_index
from wardline.operators.detectors import brute_force_alerts, find_pattern_matches
from wardline.rules import BRUTE_FORCE, PATH_TRAVERSAL, SQL_INJECTION, TOOLS, XSS

_EXPOSURE_COUNTS = {
    "brute_force": BRUTE_FORCE,
    "tool": TOOLS,
    "sql_injection": SQL_INJECTION,
    "xss": XSS,
    "path_traversal": PATH_TRAVERSAL,
}


def scoreboard(alerts: DataFrame) -> DataFrame:
    """Compute the threat score, alert count, last event time and attack types per source."""
    return (
        alerts.where("source_ip IS NOT NULL")
        .groupBy(F.col("source_ip").alias("ip_source"))
        .agg(
            F.sum(weight()).alias("threat_score"),
            F.count("*").alias("alert_count"),
            F.max("event_time").alias("last_seen"),
            F.sort_array(F.collect_set("alert_type")).alias("attack_types"),
        )
    )


def merged_attack_types() -> Column:
    """Return the sorted union of a group's `attack_types` arrays."""
    distinct_types = F.array_distinct(
        F.array_compact(F.flatten(F.collect_set("attack_types")))
    )
    return F.sort_array(distinct_types).alias("attack_types")


def sessionize_alerts(
    alerts: DataFrame, max_gap_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Group each source's alerts into incidents, splitting on gaps longer than `max_gap_seconds`.

    Alerts in the same `max_gap_seconds` time bucket always belong to the same incident. They are
    pre-aggregated, so only one row per source and bucket is sorted, regardless of alert volume.
    """
    bucket_totals = (
        alerts.where("source_ip IS NOT NULL AND event_time IS NOT NULL")
        .withColumn("weight", weight())
        .groupBy("source_ip", time_bucket_index("event_time", max_gap_seconds))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("alerts"),
            F.sum("weight").alias("score"),
            F.max("weight").alias("top_weight"),
            F.sort_array(F.collect_set("alert_type")).alias("attack_types"),
        )
    )
    source_window = Window.partitionBy("source_ip").orderBy("started_at")
    gap_seconds = seconds_between(F.lag("ended_at").over(source_window), "started_at")
    return (
        bucket_totals.withColumn("opens", gap_seconds > max_gap_seconds)
        .withColumn("incident", F.count_if("opens").over(source_window))
        .groupBy("source_ip", "incident")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("alerts").alias("alerts"),
            F.sum("score").alias("score"),
            severity_of_weight(F.max("top_weight")).alias("top_severity"),
            merged_attack_types(),
        )
        .drop("incident")
    )


def compute_target_exposure(logs: DataFrame) -> DataFrame:
    """Compute alert counts by type, score, attacker count and top attacker per destination."""
    columns = ("dest_ip", "source_ip", "alert_type", "severity")
    valid_logs = logs.where("dest_ip IS NOT NULL")
    alerts = (
        brute_force_alerts(valid_logs)
        .select(*columns)
        .union(find_pattern_matches(valid_logs).select(*columns))
    )
    count_exprs = [
        F.count_if(F.col("alert_type") == rule.alert_type).alias(name)
        for name, rule in _EXPOSURE_COUNTS.items()
    ]
    attacker_sort_key = F.when(
        F.isnotnull("source_ip"), F.struct(-F.col("score"), "source_ip")
    )
    return (
        alerts.groupBy("dest_ip", "source_ip")
        .agg(*count_exprs, F.sum(weight()).alias("score"))
        .groupBy("dest_ip")
        .agg(
            *[F.sum(name).alias(name) for name in (*_EXPOSURE_COUNTS, "score")],
            F.count("source_ip").alias("attackers"),
            F.min(attacker_sort_key)["source_ip"].alias("top_attacker"),
        )
    )
