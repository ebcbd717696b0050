"""Measure how late-arriving and duplicate log rows affect window alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.numbers import clamp_to_bigint, exact_sum
from wardline.functions.text import map_values
from wardline.functions.times import DAY, HOUR, MINUTE, seconds_between
from wardline.operators.signals import (
    WINDOW_KEY,
    reaches_threshold,
    extract_signals,
    aggregate_signals,
)
from wardline.operators.skew import Lookup
from wardline.rules import DEFAULT_RULES, RuleSet
from wardline.schema import LOG_FIELDS

WAIT_SECONDS = (0, MINUTE, 10 * MINUTE, HOUR, DAY, 7 * DAY)


def sweep_allowed_lateness(
    logs: DataFrame,
    lateness_limits: Sequence[int] = WAIT_SECONDS,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Count rows, dropped rows, alerts and missed alerts per window detector and allowed lateness.

    A row is dropped if it arrives more than the allowed lateness after its window ends. An alert
    is missed if the remaining rows fall below its threshold. All limits are evaluated in one pass.
    """
    window_seconds = {
        rule.alert_type: rule.seconds for rule in (rules.brute_force, rules.volume)
    }
    lateness = seconds_between("event_time", "received_at") - map_values(
        F.col("alert_type"), window_seconds
    )
    amount = F.col("amount")
    lateness_aggs = [
        F.struct(
            F.lit(allowed_lateness).cast("bigint").alias("wait_seconds"),
            F.count_if(F.col("overdue") > allowed_lateness).alias("dropped"),
            exact_sum(F.when(F.col("overdue") <= allowed_lateness, amount)).alias(
                "in_time"
            ),
        )
        for allowed_lateness in sorted(set(lateness_limits))
    ]
    is_alert, is_detected = (
        reaches_threshold(F.col(name), rules) for name in ("total", "in_time")
    )
    return (
        _extract_window_signals(logs, rules, "received_at")
        .withColumn("overdue", lateness)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count("*").alias("rows"),
            exact_sum(amount).alias("total"),
            F.array(*lateness_aggs).alias("trials"),
        )
        .select("alert_type", "rows", "total", F.inline("trials"))
        .groupBy("alert_type", "wait_seconds")
        .agg(
            F.sum("rows").alias("counted_rows"),
            F.sum("dropped").alias("dropped_rows"),
            F.count_if(is_alert).alias("alerts"),
            F.count_if(is_alert & ~is_detected).alias("missed_alerts"),
        )
    )


def find_alerts_with_duplicates(
    logs: DataFrame, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Return the window alerts that include duplicate rows, with their deduplicated totals.

    Rows are duplicates if all ten fields match. Only rows in windows with an alert are compared.
    """
    window_key = F.struct(*WINDOW_KEY).alias("window")
    signals = _extract_window_signals(
        logs.withColumn("event", F.struct(*LOG_FIELDS)), rules, "event"
    )
    alerts = (
        aggregate_signals(signals)
        .where(reaches_threshold(F.col("total"), rules))
        .select(window_key, "total")
    )
    return (
        Lookup.build(alerts)
        .attach(signals.select(window_key, "event", "amount"), ["window"])
        .groupBy("window", "total", "event", "amount")
        .count()
        .groupBy("window", "total")
        .agg(
            F.sum(F.col("count") - 1).alias("copies"),
            exact_sum(F.col("amount")).alias("once"),
        )
        .where("copies > 0")
        .select(
            "window.alert_type",
            F.col("window.event_time").alias("window_start"),
            "window.source_ip",
            "window.dest_ip",
            "copies",
            clamp_to_bigint(F.col("total")).alias("total"),
            clamp_to_bigint(F.col("once")).alias("total_without_copies"),
            "once",
        )
        .withColumn("stands", reaches_threshold(F.col("once"), rules))
        .drop("once")
    )


def _extract_window_signals(
    logs: DataFrame, rules: RuleSet, keep_col: str
) -> DataFrame:
    signals = extract_signals(
        logs, rules.windows_only(), keep=[keep_col], row_id=["log_id"]
    )
    return signals.where("amount IS NOT NULL")
