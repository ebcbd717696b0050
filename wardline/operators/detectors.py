"""The three detectors: brute force, traffic volume and attack patterns.

Each accepts a batch or streaming DataFrame of logs. The two windowed detectors partially
aggregate before their single shuffle, so a hot key produces one row per window and task.
Pattern detection requires no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.alerts import alert_id
from wardline.functions.logs import byte_count, is_blocked, matched_types
from wardline.functions.numbers import clamp_to_bigint, exact_sum
from wardline.functions.text import map_values
from wardline.rules import (
    BRUTE_FORCE,
    DEFAULT_RULES,
    FAMILIES,
    VOLUME,
    RuleFamily,
    RuleSet,
    WindowRule,
)
from wardline.schema import ALERT_SCHEMA, parse_column_types

_REQUEST_COLUMNS = ("log_id", "source_ip", "protocol", "user_agent", "request_path")


def assign_windows(
    logs: DataFrame, rule: WindowRule, slide_seconds: int | None = None
) -> DataFrame:
    """Add an event-time `window` column, dropping rows with a null timestamp.

    Windows are tumbling by default; set `slide_seconds` for sliding windows.
    """
    duration = f"{rule.seconds} seconds"
    slide = f"{slide_seconds or rule.seconds} seconds"
    return logs.withColumn("window", F.window("timestamp", duration, slide))


def aggregate_attempts(windowed_logs: DataFrame, *extra_keys: str) -> DataFrame:
    """Count blocked attempts per window, source and destination in `assign_windows` output."""
    return (
        windowed_logs.where(is_blocked())
        .groupBy("window", "source_ip", "dest_ip", *extra_keys)
        .agg(F.count("*").alias("attempts"), F.min("protocol").alias("protocol"))
    )


def volume_totals(windowed_logs: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the exact `total_bytes` per window and source in `assign_windows` output."""
    total_bytes = exact_sum(byte_count()).alias("total_bytes")
    return windowed_logs.groupBy("window", "source_ip", *extra_keys).agg(total_bytes)


def brute_force_description() -> Column:
    """Build the brute-force alert description from `attempts` and `dest_ip`."""
    return F.concat(
        F.lit("brute force detected : "),
        "attempts",
        F.lit(" attempts targeted to "),
        "dest_ip",
    )


def volume_description() -> Column:
    """Build the volume alert description from `volume_transferred`."""
    return F.format_string(
        "volume attack detected : %d bytes transferred", "volume_transferred"
    )


def apply_attempt_threshold(
    totals: DataFrame, rule: WindowRule = BRUTE_FORCE
) -> DataFrame:
    """Return an alert for each `aggregate_attempts` row that reaches the threshold."""
    columns = ["source_ip", "dest_ip", "attempts", "protocol"]
    flagged = totals.where(F.col("attempts") >= rule.threshold)
    return _build_window_alerts(flagged, rule, columns, brute_force_description())


def apply_volume_threshold(totals: DataFrame, rule: WindowRule = VOLUME) -> DataFrame:
    """Return an alert for each `volume_totals` row that reaches the threshold."""
    total_bytes = F.col("total_bytes")
    flagged = totals.where(total_bytes >= rule.threshold).withColumn(
        "volume_transferred", clamp_to_bigint(total_bytes)
    )
    return _build_window_alerts(
        flagged, rule, ["source_ip", "volume_transferred"], volume_description()
    )


def brute_force_alerts(logs: DataFrame, rule: WindowRule = BRUTE_FORCE) -> DataFrame:
    """Detect source-destination pairs whose blocked attempts in a window reach the threshold."""
    return apply_attempt_threshold(aggregate_attempts(assign_windows(logs, rule)), rule)


def volume_alerts(logs: DataFrame, rule: WindowRule = VOLUME) -> DataFrame:
    """Detect sources whose bytes transferred in a window reach the threshold."""
    return apply_volume_threshold(volume_totals(assign_windows(logs, rule)), rule)


def find_pattern_matches(
    logs: DataFrame, families: Sequence[RuleFamily] = FAMILIES
) -> DataFrame:
    """Return each log row once per matching rule family, adding `alert_type` and `severity`."""
    severity_by_type = {family.alert_type: family.severity for family in families}
    matches = F.array(*matched_types(families)).cast("array<string>")
    return (
        logs.withColumn("alert_type", F.explode(matches))
        .where("alert_type IS NOT NULL")
        .withColumn("severity", map_values(F.col("alert_type"), severity_by_type))
    )


def pattern_alerts(
    logs: DataFrame, families: Sequence[RuleFamily] = FAMILIES
) -> DataFrame:
    """Return requests whose user agent or path matches a rule family, once per family."""
    return find_pattern_matches(logs, families).select(
        *_REQUEST_COLUMNS, "alert_type", "severity"
    )


def run_all_detectors(logs: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Run all three detectors and return their alerts in a common schema with stable IDs.

    Each detector reads only the columns it needs, which suits columnar storage. For input that is
    expensive to scan, such as JSON, `extract_signals` finds the same alerts in a single pass.
    """
    window_alerts = normalize_window_alerts(
        brute_force_alerts(logs, rules.brute_force), volume_alerts(logs, rules.volume)
    )
    return window_alerts.union(build_normalized_pattern_alerts(logs, rules.families))


def normalize_window_alerts(
    brute_force_alerts: DataFrame, volume_alerts: DataFrame
) -> DataFrame:
    """Union the brute-force and volume alerts and conform them to `ALERT_SCHEMA`."""
    window_alerts = brute_force_alerts.unionByName(
        volume_alerts, allowMissingColumns=True
    )
    return _to_alert_schema(
        window_alerts.withColumn("event_time", F.col("window_start"))
    )


def build_normalized_pattern_alerts(
    logs: DataFrame, families: Sequence[RuleFamily]
) -> DataFrame:
    """The pattern alerts of `logs` in the shape of `ALERT_SCHEMA`."""
    matches = find_pattern_matches(logs, families)
    return _to_alert_schema(
        matches.selectExpr(
            *_REQUEST_COLUMNS, "alert_type", "severity", "timestamp AS event_time"
        )
    )


def _to_alert_schema(alerts: DataFrame) -> DataFrame:
    select_exprs = [
        name if name in alerts.columns else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in parse_column_types(ALERT_SCHEMA).items()
    ]
    return alerts.selectExpr(*select_exprs).withColumn("alert_id", alert_id("log_id"))


def _build_window_alerts(
    totals: DataFrame, rule: WindowRule, columns: Sequence[str], description: Column
) -> DataFrame:
    return totals.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *columns,
        F.lit(rule.alert_type).alias("alert_type"),
        F.lit(rule.severity).alias("severity"),
        description.alias("description"),
    )
